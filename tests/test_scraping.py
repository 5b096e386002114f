"""Test downloads and scraping with fake HTTP transports instead of network access."""

import io
import urllib.error
import urllib.request
from email.message import Message

import pytest

from cityloom.plans import scraping
from cityloom.runtime import create_local_df
from cityloom.sources.downloads import HttpResponse, fetch, http_get
from tests.support import assert_same_rows


def make_fake_transport(pages: dict[str, bytes]):
    def transport(request: dict) -> HttpResponse:
        if "slow" in request["url"]:
            raise TimeoutError("timed out")
        return (
            HttpResponse(200, "text/plain", pages[request["url"]])
            if request["url"] in pages
            else HttpResponse(404, None, b"no")
        )

    return transport


def create_urls_df(spark, *urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def test_fetch_returns_response_or_error_for_each_url(spark):
    urls = [
        "http://a.example/?v=1#top",
        "http://a.example/gone",
        "http://slow.example",
        "file:///etc/hosts",
        None,
    ]
    responses_df = fetch(
        create_urls_df(spark, *urls),
        make_fake_transport({"http://a.example/?v=1&q=a+b#top": b"hi"}),
        {"q": "a b"},
    )
    scheme_error = (None, None, None, "Only http and https addresses are fetched")
    outcomes = [(200, "text/plain", b"hi", None), (404, None, b"no", "HTTP 404")]
    outcomes += [
        (None, None, None, "TimeoutError: timed out"),
        scheme_error,
        scheme_error,
    ]
    assert_same_rows(
        responses_df, [(url, *outcome) for url, outcome in zip(urls, outcomes)]
    )


def test_http_get_forwards_timeout_and_preserves_error_body(monkeypatch):
    def raise_http_error(request, timeout):
        headers = Message()
        headers["Content-Type"] = "text/plain"
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", headers, io.BytesIO(b"waited %d" % timeout)
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get({"url": "https://a.example", "timeout": 30}) == (
        503,
        "text/plain",
        b"waited 30",
    )


def test_scrapes_urls_into_tables(spark, warehouse):
    pages = {
        "http://a.example/a.csv": b"x;y\n1;2\n",
        "http://a.example/b.json": b'[{"y": 3}]',
        "http://a.example/page": "<table><td>é</table>".encode("cp1252"),
    }
    transport, (csv_url, api_url, page_url) = make_fake_transport(pages), pages
    scraping.scrape_files(
        warehouse,
        create_urls_df(spark, csv_url, api_url, "http://a.example/gone"),
        "things",
        transport,
    ).check()
    assert_same_rows(
        warehouse.read("downloaded_things").select("x", "y"), [("1", "2"), (None, "3")]
    )
    scraping.scrape_tables(
        warehouse, create_urls_df(spark, page_url), "cells", transport=transport
    ).check()
    with pytest.raises(ConnectionError, match="HTTP 404"):
        scraping.scrape_tables(
            warehouse,
            create_urls_df(spark, page_url),
            "cells",
            transport=make_fake_transport({}),
        )
    assert warehouse.read("cells").first().asDict()["0"] == "é"
    scraping.scrape_api(
        warehouse, create_urls_df(spark, api_url), "fields", transport=transport
    ).check()
    updated_transport = make_fake_transport({api_url: b'[{"y": 4.5}]'})
    scraping.scrape_api(
        warehouse,
        create_urls_df(spark, api_url),
        "fields",
        append=True,
        transport=updated_transport,
    ).check()
    assert_same_rows(warehouse.read("fields").select("y"), [(3.0,), (4.5,)])
