import pytest

from cityloom.plans import star
from cityloom.plans.console import query_warehouse
from cityloom.plans.loading import load_deliveries, load_warehouse, warehouse_row_counts
from cityloom.sources.warehouse import Warehouse
from tests.deliveries import RECORDS, write_delivery_csvs, write_delivery_csv
from tests.support import as_tuples, assert_same_rows


@pytest.fixture(scope="module")
def loaded_twice(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("loading")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    for _ in range(2):
        load_warehouse(warehouse, write_delivery_csvs(base_dir)).check()
    return warehouse


def test_load_is_idempotent(loaded_twice):
    assert dict(warehouse_row_counts(loaded_twice).collect()) == {
        "raw_resale": 6,
        "dim_location": 2,
        "dim_property_type": 2,
        "dim_station": 1,
        "dim_school": 1,
        "dim_time": 3,
        "fact_resale": 3,
        "fact_ridership": 2,
        "fact_enrollment": 1,
        "fact_population": 2,
        "fact_energy": 1,
        "user_feedback": 1,
    }


def test_dimension_attributes_come_from_first_row(loaded_twice):
    resale_df = star.resale_view(loaded_twice)
    assert_same_rows(
        resale_df.select(
            "resale_id",
            "quarter",
            "month_name",
            "remaining_lease",
            "floor_area_sqm",
            "price_per_sqm",
        ),
        [
            (1, 1, "January", "60 years", 10.0, 10.0),
            (2, 1, "January", "60 years", 10.0, 15.0),
            (3, 2, "April", None, 0.0, 0.0),
        ],
    )
    ridership_df = star.ridership_view(loaded_twice).select(
        "usage_id", "station_name", "year", "total_trips", "peak_hour_pct"
    )
    assert_same_rows(
        ridership_df, [(1, "Alpha", 2024, 9, 0.5), (3, "Alpha", 2025, 4, None)]
    )
    assert as_tuples(
        star.enrollment_view(loaded_twice).select(
            "enrollment_id", "zone", "postal_code"
        )
    ) == [(2, "East", "012345")]


def test_standalone_facts_keep_duplicates_with_unique_surrogate_keys(loaded_twice):
    population_rows = loaded_twice.read("fact_population").collect()
    assert len({row.pop_id for row in population_rows}) == 2
    assert [row.density_per_sqkm for row in population_rows] == [None, None]
    assert loaded_twice.read("fact_energy").first()[1:] == (
        2024,
        13,
        "",
        "Grid",
        -1.005,
        2.0,
        None,
    )


@pytest.mark.parametrize(
    ("subject", "reasons"),
    [
        ("resale", ["bad_month", "malformed_record", "missing_price"]),
        ("ridership", ["bad_month", "unknown_station"]),
        ("population", ["missing_year"]),
        ("schools", ["missing_year"]),
        ("energy", ["missing_month"]),
        ("feedback", ["module_required"]),
    ],
)
def test_rejected_rows_are_quarantined_with_a_reason(loaded_twice, subject, reasons):
    assert (
        sorted(
            row.reason for row in loaded_twice.read(f"quarantine_{subject}").collect()
        )
        == reasons
    )


def test_warehouse_is_validated_and_queryable(loaded_twice):
    issues_df = query_warehouse(
        loaded_twice,
        "SELECT check_name FROM validation_report WHERE status <> 'pass' ORDER BY 1",
    )
    assert [row.check_name for row in issues_df.collect()] == [
        "invalid_floor_area",
        "null:resale_price",
        "town_diversity",
    ]
    assert (
        query_warehouse(loaded_twice, "SELECT sum(resale_price) FROM V_RESALE").first()[
            1
        ]
        == 450
    )


def test_surrogate_keys_are_stable_across_loads(spark, warehouse, tmp_path):
    load_deliveries(
        warehouse, {"resale": write_delivery_csv(tmp_path, "resale")}
    ).check()
    existing_locations = set(warehouse.read("dim_location").collect())
    new_record = RECORDS["resale"][0].replace("1,2024-01,NORTH", "0,2023-01,EAST")
    load_deliveries(
        warehouse,
        {
            "resale": write_delivery_csv(
                tmp_path, "resale", [new_record, RECORDS["resale"][1]]
            )
        },
    ).check()
    (new_location,) = set(warehouse.read("dim_location").collect()) - existing_locations
    assert new_location.town == "EAST"
    assert new_location.location_id > max(row.location_id for row in existing_locations)
    assert_same_rows(
        star.resale_view(warehouse).select("resale_id", "floor_area_sqm"),
        [(0, 10.0), (2, 10.0)],
    )


@pytest.mark.parametrize(
    ("broken", "validation"), [("energy", "skipped"), ("feedback", "completed")]
)
def test_failed_load_is_isolated_and_preserves_existing_table(
    spark, warehouse, tmp_path, broken, validation
):
    paths = write_delivery_csvs(tmp_path)
    load_deliveries(warehouse, {broken: paths[broken]}).check()
    run = load_warehouse(warehouse, paths | {broken: paths["population"]})
    statuses = {step: outcome.status for step, outcome in run.outcomes.items()}
    assert statuses == dict.fromkeys(paths, "completed") | {
        broken: "error",
        "validate": validation,
    }
    assert (
        warehouse.read("fact_energy").count()
        == warehouse.read("user_feedback").count()
        == 1
    )


def test_malformed_feedback_is_quarantined_once_per_distinct_batch(warehouse, tmp_path):
    for record in ("first,,,,", "second,,,,", "second,,,,"):
        load_deliveries(
            warehouse, {"feedback": write_delivery_csv(tmp_path, "feedback", [record])}
        ).check()
    assert_same_rows(
        warehouse.read("quarantine_feedback").select("malformed_record"),
        [("first,,,,",), ("second,,,,",)],
    )
