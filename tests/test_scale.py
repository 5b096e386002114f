"""Scalability tests for query plan shape and fallback strategies for tables too large to broadcast."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from cityloom.catalog import discover_jobs
from cityloom.operators import maintenance, relational
from cityloom.plans import prices, star
from cityloom.plans.loading import land
from cityloom.runtime import materialize, spread, get_compute_partition_count
from cityloom.sources.tables import read_table
from tests.deliveries import RECORDS, write_delivery_csv
from tests.support import as_tuples, assert_matches_sql, assert_same_rows

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "above_average_resales",
        "asset_refresh_price_index",
        "correlation_matrix",
        "feedback_intake",
        "numeric_summary",
        "price_iqr_outliers",
        "price_rank_in_town",
        "resale_upsert",
        "ridership_as_of_lookup",
        "school_address_overwrite",
        "star_monthly_prices",
        "town_vs_overall_price",
    ],
)
def test_jobs_run_without_broadcast_or_nested_loop_joins(
    spark, hostile_dir, many_partitions, settings, monkeypatch, plan_of, name
):
    settings({"autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(relational, "MAX_HASHED_BYTES", -1)
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    result_df = JOBS[name](spark, hostile_dir)
    assert_matches_sql(
        result_df,
        hostile_dir,
        (Path(prices.__file__).parent / "sql" / f"{name}.sql").read_text(),
    )
    for plan in map(plan_of, [*written_dfs, result_df]):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        ), "a global window"


def test_label_encoding_matches_with_and_without_broadcast(
    spark, hostile_dir, monkeypatch
):
    broadcast_rows = as_tuples(JOBS["price_feature_table"](spark, hostile_dir))
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(relational, "MAX_HASHED_BYTES", -1)
    assert_same_rows(JOBS["price_feature_table"](spark, hostile_dir), broadcast_rows)


def test_underestimated_table_uses_shuffled_hash_join_with_skew_handling(
    spark, settings, plan_of
):
    settings(
        {
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    lookup_df = materialize(
        spark.range(20_000).withColumn("text", repeat(lit("x"), 8000))
    )
    facts_df = spark.range(300_000).selectExpr(
        "if(id % 20 = 0, id % 20000, 7) AS id", "xxhash64(id) AS noise"
    )
    joined_df = facts_df.join(relational.with_join_hint(lookup_df), "id").agg(
        count("*"), F.max("noise")
    )
    assert joined_df.collect()[0][0] == 300_000
    assert "ShuffledHashJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "resale_wrangle",
        "schema_discovery",
        "text_top_terms",
        "topic_classify_texts",
        "image_augment",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, settings, plan_of, name):
    settings({"files.maxPartitionBytes": "500"})
    assert "Exchange" not in plan_of(JOBS[name](spark, sample_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(prices.town_type_price_pivot(spark, sample_dir))
    assert (
        "ReadSchema: struct<town:string,flat_type:string,resale_price:double>" in plan
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(resale_price.*In\(flat_type", plan
    )


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(partitioned_df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_csv_without_multiline_fields_is_split_across_tasks(
    warehouse, settings, tmp_path
):
    settings({"files.maxPartitionBytes": "10k"})
    assert (
        land(
            warehouse,
            "energy",
            write_delivery_csv(tmp_path, "energy", RECORDS["energy"] * 1000),
        )
        == 2000
    )
    assert len(warehouse.read("raw_energy").inputFiles()) > 1
    assert_same_rows(
        warehouse.read("raw_energy").groupBy("sector", "month").count(),
        [("", 13, 1000), ("Homes", None, 1000)],
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_bucketed_location_join_avoids_shuffle_and_distributes_hot_key(
    spark, warehouse, sample_dir, settings, monkeypatch, plan_of, crowded
):
    settings({"autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(maintenance, "MAX_FACTS_PER_KEY", 5000)
    resales_df = read_table(spark, sample_dir, "resale_flats")
    use_hot_key = lit(crowded) & (F.hash("resale_id") % 2 == 0)
    resales_df = resales_df.withColumns(
        {
            name: when(use_hot_key, "ONE").otherwise(col(name))
            for name in star.DIM_LOCATION.key
        }
    )
    star.extend_location_dimension(
        warehouse, resales_df.where("month < '2018'"), "resale_id"
    )
    settings({"shuffle.partitions": get_compute_partition_count(spark) * (1 + crowded)})
    loaded_count = star.load_resales(warehouse, resales_df)
    assert (
        warehouse.buckets("fact_resale")
        == warehouse.buckets("dim_location")
        == ("location_id", get_compute_partition_count(spark))
    )
    joined_df = star.DIM_LOCATION.describe(
        warehouse, warehouse.read("fact_resale", in_buckets=True), "town"
    )
    assert not re.search(r"\bExchange" if crowded else "Exchange", plan_of(joined_df))
    result_pdf = joined_df.select(
        "resale_id", "town", spark_partition_id().alias("task")
    ).toPandas()
    town_by_id = dict(resales_df.select("resale_id", "town").collect())
    assert len(result_pdf) == loaded_count and result_pdf.town.equals(
        result_pdf.resale_id.map(town_by_id)
    )
    assert result_pdf.task.value_counts().max() < loaded_count / 4
    full_join_df = warehouse.read(star.DIM_LOCATION.table).join(
        warehouse.read("fact_resale"), "location_id", "full"
    )
    assert full_join_df.selectExpr("count(resale_id, town)").first()[0] == loaded_count


def test_deduplication_bounds_partition_size_and_preaggregates_hot_keys(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(relational, "ROWS_PER_AGGREGATION", 1000)
    special_floats_expr = "array(double('nan'), 0d, -0d, null)[int(id % 4)] AS number"
    text_expr = "if(id < 5000, null, string(id div 8)) AS text"
    df = materialize(
        spark.range(30_000).selectExpr("id", text_expr, special_floats_expr)
    )
    args = df, ["text", "number"], "id", "copies"
    deduplicated_df = relational.deduplicate_by_key(*args)
    assert plan_of(deduplicated_df).count(") Exchange") == 2
    assert_same_rows(deduplicated_df, relational.first_per_key(*args))
    result_pdf = deduplicated_df.select(
        "copies", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        result_pdf[result_pdf.copies < 1000].groupby("task").copies.sum().max() < 1500
    )
    assert set(result_pdf[result_pdf.copies < 1000].task).isdisjoint(
        result_pdf[result_pdf.copies >= 1000].task
    )
