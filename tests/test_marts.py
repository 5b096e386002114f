from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cityloom.plans import elt, marts
from cityloom.plans.assets import Assets, city_assets
from cityloom.plans.refresh import refresh_audit, refresh_marts
from cityloom.runtime import create_local_df
from tests.deliveries import RECORDS, write_delivery_csvs, write_delivery_csv
from tests.sample_files import build_workbook
from tests.support import as_tuples, assert_same_rows


def get_step_statuses(run) -> dict[str, str]:
    return {step: outcome.status for step, outcome in run.outcomes.items()}


@pytest.mark.parametrize("build", [refresh_marts, elt.run_elt])
def test_refresh_and_elt_build_same_marts(spark, warehouse, tmp_path, build):
    paths = write_delivery_csvs(tmp_path) | {
        "resale": write_delivery_csv(tmp_path, "resale", RECORDS["resale"][:5])
    }
    for run in build(warehouse, paths):
        run.check()
    expected_towns = [
        ("NORTH", 3, 150.0, 50.0, 300.0, 10.0, 12.5),
        ("SOUTH", 2, 100.0, 100.0, 100.0, 10.0, 10.0),
    ]
    assert_same_rows(warehouse.read("mart_towns"), expected_towns)
    assert warehouse.read("mart_monthly").count() == 4
    assert_same_rows(
        warehouse.read("mart_lines"),
        [("Red", "red", 2, 13, 5, 18, 0.417), ("Blue", "blue", 1, 2, 2, 4, None)],
    )
    assert_same_rows(
        warehouse.read("mart_yearly"),
        [(2024, "", "Grid", -1.01, 2.0, None), (2024, "Homes", "Grid", 1.0, 2.0, 3.0)],
    )


def test_only_refresh_builds_station_rankings(spark, warehouse, tmp_path):
    elt.run_elt(warehouse, write_delivery_csvs(tmp_path), "transport")[0].check()
    assert not warehouse.exists("mart_rankings")
    refresh_marts(warehouse, write_delivery_csvs(tmp_path), "transport")[0].check()
    assert_same_rows(
        warehouse.read("mart_rankings").select("total_trips", "trip_rank"),
        [(9, 1), (9, 1), (4, 3), (0, 4)],
    )


def test_failed_refresh_skips_its_marts_without_affecting_other_jobs(
    spark, warehouse, tmp_path
):
    runs = refresh_marts(
        warehouse, write_delivery_csvs(tmp_path) | {"resale": str(tmp_path / "absent")}
    )
    assert [run.status for run in runs] == ["partial_failure", "completed", "completed"]
    assert get_step_statuses(runs[0]) == {
        "raw": "error",
        "monthly": "skipped",
        "towns": "skipped",
        "quality": "skipped",
    }
    audit = {
        row.step_name: row for row in refresh_audit(warehouse, runs[1:2]).collect()
    }
    assert {step: row.rows_processed for step, row in audit.items()} == {
        "raw": 4,
        "lines": 2,
        "rankings": 4,
    }
    assert (
        audit["raw"].started_at
        <= audit["raw"].completed_at
        <= audit["lines"].started_at
    )
    with pytest.raises(ValueError, match="Unknown refresh"):
        refresh_marts(warehouse, {}, "weather")


def test_empty_or_invalid_extract_preserves_raw_table(spark, warehouse, tmp_path):
    def run_energy_elt(records=None):
        return elt.run_elt(
            warehouse,
            {"energy": write_delivery_csv(tmp_path, "energy", records)},
            "energy",
        )[0]

    run_energy_elt().check()
    run_energy_elt([]).check()
    assert warehouse.read("raw_energy_messages").count() == 1
    assert list(
        get_step_statuses(run_energy_elt(["soon,1,Homes,Grid,1,2,3"])).values()
    ) == ["completed", "error", "skipped", "skipped"]
    assert warehouse.read("raw_energy").count() == 2


def test_failed_model_skips_only_downstream_models(spark, warehouse, tmp_path):
    models = [
        elt.STAGED_ENROLLMENT,
        elt.SqlModel("destructive", "DROP TABLE raw_schools"),
        elt.enrollment_by_year("dependant", "zone", source="destructive"),
        elt.enrollment_by_year("zone_years", "zone"),
    ]
    run = elt.run_custom_elt(
        warehouse,
        elt.Source(write_delivery_csv(tmp_path, "schools")),
        "raw_schools",
        models,
    )
    expected = [
        ("raw_schools", 0, "completed", 2, 40),
        ("stg_enrollment", 1, "completed", 1, 30),
        ("destructive", 2, "error", None, None),
        ("dependant", 3, "skipped", None, None),
        ("zone_years", 4, "completed", 1, 30),
    ]
    assert_same_rows(elt.model_report(run, "enrollment_count"), expected)


@pytest.mark.parametrize(
    ("source_type", "content"),
    [
        ("csv", b"code,size\n007,1\n8,2.5\n"),
        ("json", b'[{"code": "007", "size": 1},\n {"code": "8", "size": 2.5}]'),
        ("json_lines", b'{"code": "007", "size": "1"}\n{"code": 8, "size": 2.5}\n'),
        ("excel", build_workbook([["Code", "Size"], ["007", 1], [8, 2.5]])),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_ingests_and_appends_each_source_type(
    spark, warehouse, tmp_path, source_type, content
):
    (tmp_path / "input").write_bytes(content)
    for _ in range(2):
        elt.ingest(
            warehouse,
            elt.Source(str(tmp_path / "input"), source_type),
            "things",
            append=True,
        ).check()
    assert warehouse.read("things").dtypes == [("code", "string"), ("size", "double")]
    assert_same_rows(warehouse.read("things"), [("007", 1.0), ("8", 2.5)] * 2)


def test_price_index_is_not_weighted_by_transaction_count(spark):
    stats = [("A", 100.0, 3), ("A", 200.0, 1), ("B", 300.0, 1), ("C", None, 0)]
    index_df = marts.price_index(
        create_local_df(spark, stats, "town string, avg_price double, txn_count bigint")
    )
    assert_same_rows(
        index_df, [("A", 150.0, 4, 50.0), ("B", 300.0, 1, 100.0), ("C", None, 0, None)]
    )


def test_asset_refresh_builds_only_target_and_its_dependencies(
    spark, warehouse, sample_dir
):
    assets = city_assets(spark, sample_dir).add(
        "years", lambda df: df.agg(F.max("year").alias("last")), ["stg_energy_trends"]
    )
    assets.refresh(warehouse, "years").check()
    assert warehouse.names() == ["raw_energy", "run_log", "stg_energy_trends", "years"]
    assert as_tuples(warehouse.read("years")) == [(2024,)]
    with pytest.raises(ValueError, match="Unknown asset"):
        assets.refresh(warehouse, "absent")


def test_failed_asset_skips_only_downstream_assets(spark, warehouse):
    assets = (
        Assets()
        .add("source", lambda: spark.range(3))
        .add("broken", lambda df: df.select("absent"), ["source"])
        .add("waiting", lambda df: df, ["source"], after=["broken"])
        .add("other", lambda df: df, ["source"])
    )
    expected = {
        "source": "completed",
        "broken": "error",
        "waiting": "skipped",
        "other": "completed",
    }
    assert get_step_statuses(assets.refresh(warehouse)) == expected


def test_stored_messages_are_compressed(warehouse, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "sale_id,town\n" + "".join(f"{i},NORTH\n" for i in range(5000))
    )
    elt.run_custom_elt(warehouse, elt.Source(f"{tmp_path}/sales.csv"), "sales").check()
    messages = [row.message for row in warehouse.read("sales_messages").collect()]
    stored_bytes = sum(
        file.stat().st_size
        for file in Path(warehouse.folders("sales_messages")[0]).glob("part-*")
    )
    assert len(messages) == 5001 and 0 < stored_bytes < sum(map(len, messages)) / 4
    assert_same_rows(warehouse.read("sales"), [(i, "NORTH") for i in range(5000)])
