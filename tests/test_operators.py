import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from cityloom.operators import grids, profiling
from cityloom.operators.maintenance import delete_where, update_where
from cityloom.operators.ordering import with_row_number, with_rank
from cityloom.operators.quality import validate_schema
from cityloom.plans.validation import preload_schema_check
from cityloom.runtime import create_local_df
from tests.support import as_tuples, assert_same_rows, read_rows


@pytest.fixture
def skewed(spark, many_partitions):
    """Return skewed rows and their DataFrame, with one hot key that spans several partitions."""
    rng = random.Random(1)
    values = [None, *(float(number) for number in range(-50, 150))]
    rows = [
        (row_id, rng.choice(["hot"] * 6 + ["cold", "", None]), rng.choice(values))
        for row_id in range(1500)
    ]
    return rows, create_local_df(
        spark, rows, "id bigint, town string, value double"
    ).repartition(5)


def test_row_numbers_are_consecutive_across_partitions(skewed):
    rows, df = skewed
    sorted_rows = sorted(
        rows, key=lambda row: (math.inf if row[2] is None else -row[2], row[0])
    )
    result_df = with_row_number(df, [desc("value"), "id"], "place", start=10)
    assert_same_rows(
        result_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 10)],
    )


@pytest.mark.parametrize("by", [[], ["town"]])
def test_rank_is_one_plus_count_of_higher_values(skewed, by):
    rows, df = skewed

    def expected_rank(town, value):
        group_values = [
            other
            for _, other_town, other in rows
            if other is not None and (not by or other_town == town)
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    assert_same_rows(
        with_rank(df, "value", "rank", by),
        [(*row, expected_rank(*row[1:])) for row in rows],
    )


def test_quartiles_are_exact_across_partitions(skewed):
    rows, df = skewed
    for group in profiling.describe_groups(df, ["town"], "value").collect():
        values = [
            value for _, town, value in rows if town == group.town and value is not None
        ]
        assert [group.q1, group.median, group.q3] == np.quantile(
            values, [0.25, 0.5, 0.75]
        ).tolist()
        assert group.m2 / group.value_count == pytest.approx(np.var(values))


def test_constant_column_has_zero_variance_and_one_histogram_bin(spark):
    df = create_local_df(spark, [(0.1,)] * 7, "value double")
    assert profiling.describe_groups(df, [], "value").select(
        "mean", "m2", "m3"
    ).first() == (0.1, 0, 0)
    assert as_tuples(profiling.histogram(df, "value")) == [(0, 0.1, 0.1, 7)]


def test_top_categories_defaults_to_first_string_and_measure_columns(spark):
    df = create_local_df(
        spark,
        [(1, "a", 1.0), (2, "a", 2.0), (3, "b", 9.0)],
        "row_id int, name string, size double",
    )
    assert as_tuples(profiling.top_categories(df)) == [(1, "b", 9.0), (2, "a", 1.5)]


def test_update_and_delete_skip_rows_where_condition_is_null(spark):
    df = create_local_df(spark, [(1, 10), (None, 20), (3, 30)], "a int, b int")
    swapped_df = update_where(df, col("a") < 2, {"a": col("b"), "b": col("a")})
    assert_same_rows(swapped_df, [(10, 1), (None, 20), (3, 30)])
    assert_same_rows(delete_where(df, col("a") < 2), [(None, 20), (3, 30)])


def test_headers_are_normalized_to_unique_column_names(spark):
    headers = lit([" Price (net) ", "price_net", "", None, "_id", "北区"])
    (names,) = spark.range(1).select(grids.column_names(headers)).first()
    assert names == [
        "price_net",
        "price_net__2",
        "column__3",
        "column__4",
        "id",
        "北区",
    ]


def test_appending_wide_batches_merges_schemas(spark, warehouse):
    for batch_id, field_indices in enumerate([range(205), range(3, 208)]):
        record = {f"f{i}": str(i + batch_id) for i in field_indices}
        wide_df = grids.expand_record_map(
            create_local_df(
                spark, [(batch_id, record)], "id int, record map<string,string>"
            )
        )
        warehouse.append("wide", wide_df, add_columns=True)
    stored_df = warehouse.read("wide")
    assert stored_df.columns == ["_id", *(f"f{i}" for i in range(208))]
    assert_same_rows(
        stored_df.select("f0", "f204", "f207"),
        [("0", "204", None), (None, "205", "208")],
    )


def test_null_rate_check_passes_at_exactly_fifty_percent(spark):
    df = create_local_df(
        spark,
        [(None, math.nan, ""), (None, None, ""), (1, None, ""), (2, 1.0, "")],
        "a int, b double, c string",
    )
    assert as_tuples(validate_schema(df, {"a": "integer", "b": "float"})) == [
        ("high_null_rate", "b", None, None, 3)
    ]
    assert as_tuples(validate_schema(df.limit(0), {})) == [
        ("empty_table", None, None, None, None)
    ]


def test_preload_schema_check_reports_school_table_issues(spark, sample_dir):
    null_cluster_count = sum(
        row["cluster"] is None for row in read_rows(sample_dir, "school_enrollment")
    )
    expected = [
        ("missing_column", "planning_area", "text", "MISSING", None),
        ("type_mismatch", "postal_code", "integer", "text", None),
        ("high_null_rate", "cluster", None, None, null_cluster_count),
    ]
    assert_same_rows(preload_schema_check(spark, sample_dir), expected)
