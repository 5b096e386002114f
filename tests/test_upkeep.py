import math

from cityloom.plans import upkeep
from cityloom.plans.feedback import feedback_intake
from cityloom.plans.star import DIM_LOCATION
from tests.support import as_tuples, assert_same_rows, read_rows


def test_new_locations_get_surrogate_keys_above_existing_max(
    spark, warehouse, data_dir
):
    expected = {}
    for table, sort_col in (
        ("resale_flats", "resale_id"),
        ("resale_resent", "resend_id"),
    ):
        for row in sorted(read_rows(data_dir, table), key=lambda row: row[sort_col]):
            area = row["floor_area_sqm"]
            attributes = (
                area if area is not None and math.isfinite(area) else None,
                table == "resale_resent",
            )
            if row["town"] is not None:
                expected.setdefault(
                    tuple(row[name] for name in DIM_LOCATION.key), attributes
                )
    rows = upkeep.location_dimension_increment(spark, data_dir, warehouse).collect()
    assert {row[:5]: row[5:7] for row in rows} == expected
    assert len({row.location_id for row in rows}) == len(rows) == len(expected)
    assert all(
        row.id_before == (None if row.is_new else row.location_id) for row in rows
    )
    assert min(row.location_id for row in rows if row.is_new) > max(
        row.id_before or 0 for row in rows
    )
    rerun_rows = upkeep.location_dimension_increment(
        spark, data_dir, warehouse
    ).collect()
    assert {(*row[:6], row.location_id) for row in rerun_rows} == {
        (*row[:6], row.location_id) for row in rows
    }


def test_resale_upsert_is_idempotent(spark, warehouse, sample_dir):
    upkeep.resale_upsert(spark, sample_dir, warehouse)
    first_run_rows = as_tuples(warehouse.read(upkeep.RESALES))
    upkeep.resale_upsert(spark, sample_dir, warehouse)
    assert_same_rows(warehouse.read(upkeep.RESALES), first_run_rows)
    null_id_count = sum(
        row["resale_id"] is None for row in read_rows(sample_dir, "resale_resent")
    )
    assert warehouse.read("quarantine_resale_merge").count() == null_id_count > 0


def test_month_reload_is_idempotent(spark, warehouse, hostile_dir):
    upkeep.resale_month_reload(spark, hostile_dir, warehouse)
    first_run_rows = as_tuples(warehouse.read(upkeep.RESALES_BY_MONTH))
    report = upkeep.resale_month_reload(spark, hostile_dir, warehouse).collect()
    assert_same_rows(warehouse.read(upkeep.RESALES_BY_MONTH), first_run_rows)
    reloaded_count = sum(row.rows_after for row in report if row.reloaded)
    assert reloaded_count + warehouse.read("quarantine_month_reload").count() == len(
        read_rows(hostile_dir, "resale_resent")
    )


def test_feedback_intake_is_idempotent(spark, warehouse, hostile_dir):
    first_run_rows = as_tuples(feedback_intake(spark, hostile_dir, warehouse))
    assert_same_rows(feedback_intake(spark, hostile_dir, warehouse), first_run_rows)
