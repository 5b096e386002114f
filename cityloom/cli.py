"""The command line: ``python -m cityloom COMMAND``. It exits with 1 if a step of a job did not complete."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from typing import get_type_hints

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cityloom.catalog import discover_jobs
from cityloom.models.tracking import model_history
from cityloom.operators.sql import RefusedQuery
from cityloom.plans import (
    assets,
    console,
    elt,
    exports,
    inventory,
    loading,
    named_uploads,
    refresh,
    scraping,
    texts,
    training,
    valuation,
)
from cityloom.runtime import build_session, create_local_df
from cityloom.sources.image_files import read_image_files
from cityloom.sources.run_log import COMPLETED, JobRun, read_run_history
from cityloom.sources.schemas import DELIVERY_SCHEMAS
from cityloom.sources.tables import UnknownTable
from cityloom.sources.untyped import SOURCE_TYPES
from cityloom.sources.warehouse import Warehouse
from cityloom.streaming.uploads import load_upload_folder

Options = argparse.Namespace


def _run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run one of the jobs that `jobs` lists."""
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    settings = {
        name: _parse_value(text, get_type_hints(job).get(name))
        for name, text in options.set
    }
    if "warehouse" in parameters:
        settings["warehouse"] = warehouse
    result = job(warehouse.spark, options.data, **settings)
    if not options.save:
        return result
    warehouse.replace(options.save, result)
    return warehouse.read(options.save)


def _load(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Load CSV deliveries into the star schema, and validate it if all subjects are given."""
    paths = dict(options.deliveries)
    load = (
        loading.load_warehouse
        if paths.keys() == DELIVERY_SCHEMAS.keys()
        else loading.load_deliveries
    )
    return [load(warehouse, paths)]


def _refresh(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Rebuild the housing, transport and energy marts from CSV deliveries."""
    rebuild = elt.run_elt if options.via_messages else refresh.refresh_marts
    return rebuild(warehouse, dict(options.deliveries), options.only)


def _ingest(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Load files of any schema as a table, and optionally build SQL models on it."""
    source = elt.Source(options.path, options.type)
    if not options.models:
        return [elt.ingest(warehouse, source, options.table, options.append)]
    models = [elt.SqlModel(**model) for model in json.loads(options.models.read_text())]
    return [elt.run_custom_elt(warehouse, source, options.table, models)]


def _upload(warehouse: Warehouse, options: Options) -> DataFrame | list[JobRun]:
    """Append CSV files to a table of any name, new or stored, and list what became of each."""
    files = named_uploads.list_upload_files(warehouse.spark, options.path)
    run = named_uploads.load_upload_files(warehouse, options.path, options.table)
    if run.status != COMPLETED:
        return [run]
    return warehouse.read(named_uploads.REPORT).join(
        files.select("file_id"), "file_id", "semi"
    )


def _assets(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Rebuild one asset with those it needs, or all."""
    return [
        assets.city_assets(warehouse.spark, options.data).refresh(
            warehouse, options.name
        )
    ]


def _scrape(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Download data files, HTML tables or API records into a table."""
    addresses = create_local_df(
        warehouse.spark, [(url,) for url in set(options.urls)], "url string"
    )
    scrapers = {
        "files": scraping.scrape_files,
        "tables": partial(
            scraping.scrape_tables, table_index=options.index, append=options.append
        ),
        "api": partial(scraping.scrape_api, append=options.append),
    }
    return [scrapers[options.kind](warehouse, addresses, options.table)]


def _pictures(warehouse: Warehouse, options: Options) -> list[JobRun]:
    """Decode a folder of PNG, JPEG, GIF or BMP files into a table of pictures."""
    run = JobRun(warehouse, "ingest")
    run.step(
        options.table,
        lambda: warehouse.replace(
            options.table, read_image_files(warehouse.spark, options.path)
        ),
    )
    return [run]


def _watch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load the resale files that are new in an upload folder."""
    return load_upload_folder(warehouse, options.folder)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Preview a read query over the warehouse, or over a data folder."""
    parameters = [_parse_value(text) for text in options.parameters]
    if options.data:
        return console.query_inputs(
            warehouse.spark, options.data, options.query, parameters
        )
    return console.query_warehouse(warehouse, options.query, parameters)


def _export(warehouse: Warehouse, options: Options) -> str:
    """Export a table of the warehouse and print the folder of its files."""
    export = exports.export_table(
        warehouse, options.table, warehouse.read(options.table), options.format
    )
    return warehouse.folders(export)[0]


def _tables(warehouse: Warehouse, options: Options) -> DataFrame | str:
    """Count the rows of every stored table, or list the folders that no table needs any more."""
    if options.obsolete:
        return "\n".join(
            folder
            for name in warehouse.names()
            for folder in warehouse.obsolete_folders(name)
        )
    return inventory.count_tables(warehouse).orderBy("table_name")


def _profile(warehouse: Warehouse, options: Options) -> DataFrame:
    """Profile and chart some tables of the warehouse, or all that hold data."""
    inventory.profile_warehouse(warehouse, options.tables).check()
    return warehouse.read(inventory.COLUMNS)


def _train(warehouse: Warehouse, options: Options) -> DataFrame | list[JobRun]:
    """Train one type of model, or all, on a table of the warehouse: the named one, or the first that suits."""
    given = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(training.Choices)
    }
    choices = training.Choices(
        **{name: value for name, value in given.items() if value is not None}
    )
    model_types = training.MODEL_TYPES if options.type == "all" else [options.type]
    run = (
        training.Training(warehouse, options.table, choices=choices)
        .train(model_types)
        .run
    )
    return model_history(warehouse) if run.status == COMPLETED else [run]


def _classify(warehouse: Warehouse, options: Options) -> DataFrame:
    """Give the texts of any table their topics, by the stored topic model."""
    if options.fit:
        texts.store_topic_model(warehouse, warehouse.read(options.fit))
    scored = texts.classify_with_stored_model(
        warehouse, warehouse.read(options.table), options.column
    )
    warehouse.replace(f"{options.table}_topics", scored)
    return warehouse.read(f"{options.table}_topics")


def _appraise(warehouse: Warehouse, options: Options) -> DataFrame:
    """Give the resales of any table their price, by the stored forest."""
    if options.fit:
        valuation.store_valuation_model(warehouse, warehouse.read(options.fit))
    warehouse.replace(
        f"{options.table}_valued",
        valuation.predict_resale_prices(warehouse, warehouse.read(options.table)),
    )
    return warehouse.read(f"{options.table}_valued")


def _history(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the latest steps of all runs, or all model scores, newest first."""
    return (
        read_run_history(warehouse)
        if options.of == "runs"
        else model_history(warehouse)
    )


def _parse_value(text: str, wanted: object = None) -> object:
    """The text as the wanted type if that is text, a time or a span such as ``2h``; otherwise as JSON or text."""
    for kind, parse in {
        str: str,
        datetime: datetime.fromisoformat,
        timedelta: pd.Timedelta,
    }.items():
        if wanted in (kind, kind | None):
            return parse(text)
    try:
        return json.loads(text)
    except ValueError:
        return text


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cityloom", description="City analytics on PySpark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` takes.")

    def command(action: Callable, needs_warehouse: bool = True) -> Callable:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="the folder of the stored tables",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        return sub.add_argument

    deliveries = {
        "nargs": "+",
        "type": _pair,
        "metavar": "SUBJECT=PATH",
        "help": f"subjects: {', '.join(DELIVERY_SCHEMAS)}",
    }

    argument = command(_run, needs_warehouse=False)
    argument("job", choices=discover_jobs(), metavar="JOB")
    argument("--data", required=True, help="the folder of the input tables")
    argument(
        "--set",
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    argument("--save", metavar="TABLE", help="store the whole result in the warehouse")

    argument = command(_load)
    argument("deliveries", **deliveries)

    argument = command(_refresh)
    argument("deliveries", **deliveries)
    argument("--only", choices=refresh.REFRESHES)
    argument(
        "--via-messages",
        action="store_true",
        help="extract the rows as messages and load those",
    )

    argument = command(_ingest)
    argument("path")
    argument("table")
    argument("--type", choices=SOURCE_TYPES, default="csv")
    argument("--append", action="store_true")
    argument(
        "--models",
        type=Path,
        help="a JSON list of objects with name, query and depends_on",
    )

    argument = command(_upload)
    argument("path")
    argument("table", nargs="?", default=named_uploads.DEFAULT_TABLE)

    argument = command(_assets)
    argument("name", nargs="?")
    argument("--data", required=True)

    argument = command(_scrape)
    argument("kind", choices=["files", "tables", "api"])
    argument("table")
    argument("urls", nargs="+")
    argument(
        "--append",
        action="store_true",
        help="extend the table instead of replacing it; files always do",
    )
    argument("--index", type=int, default=0, help="which table of each page, from 0")

    argument = command(_pictures)
    argument("path")
    argument("table")

    command(_watch)("folder")

    argument = command(_sql, needs_warehouse=False)
    argument("query")
    argument("parameters", nargs="*")
    argument("--data")

    argument = command(_export)
    argument("table")
    argument("--format", choices=[*exports.FORMATS, "messages"], default="csv")

    command(_tables)(
        "--obsolete", action="store_true", help="list what a retention job may remove"
    )
    command(_profile)("tables", nargs="*")

    argument = command(_train)
    argument("type", choices=[*training.MODEL_TYPES, "all"])
    argument("table", nargs="?")
    argument("--id", dest="row_id", help="a unique column; by default one is made")
    argument("--target", help="the measure to predict or forecast; by default the last")
    argument(
        "--features",
        nargs="+",
        help="the measures to cluster by; by default the first six",
    )
    for role in ("date", "text", "topic", "sentiment"):
        argument(f"--{role}-column")
    argument(
        "--date-format",
        help="the Spark pattern of dates in text, such as dd/MM/yyyy; by default ISO",
    )
    argument("--window", type=int, help="the points in a moving average")
    argument("--alpha", type=float, help="the weight of the newest point in smoothing")

    argument = command(_classify)
    argument("table")
    argument("column")
    argument(
        "--fit",
        metavar="TABLE",
        help="first fit the model on this table's columns text and topic",
    )

    argument = command(_appraise)
    argument("table")
    argument(
        "--fit", metavar="TABLE", help="first fit the forest on this table of resales"
    )

    command(_history)("of", choices=["runs", "models"])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "save", None) and not options.warehouse:
        parser.error("--save needs --warehouse")
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = build_session()
    warehouse = (
        Warehouse(spark, options.warehouse)
        if options.warehouse
        else Warehouse.scratch(spark)
    )
    try:
        return _print_result(options.action(warehouse, options), options.show)
    except (RefusedQuery, UnknownTable, AnalysisException, ConnectionError) as error:
        parser.exit(2, f"{error}\n")


def _print_result(result: DataFrame | str | list[JobRun], rows_shown: int) -> int:
    match result:
        case DataFrame() as rows:
            rows.show(rows_shown, truncate=60)
        case str() as text:
            print(text)
        case runs:
            for run in runs:
                for step, outcome in run.outcomes.items():
                    print(
                        f"{run.job_name}: {step}: {outcome.status}: {outcome.message or f'{outcome.rows} rows'}"
                    )
            return int(any(run.status != COMPLETED for run in runs))
    return 0
