"""Check that joins above the broadcast threshold shuffle only the texts that may match."""

import pytest
from pyspark.sql import DataFrameWriter

from cityloom.llm import sparse_joins
from cityloom.llm.exact_dedup import drop_exact_copies
from cityloom.llm.near_dedup import with_near_duplicate_groups
from cityloom.llm.substring_dedup import with_repeats_removed
from cityloom.operators import relational
from cityloom.runtime import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

DUPLICATED_IDS = range(0, 600, 100)


def get_shuffle_sizes(plan) -> list[int]:
    """Return the size in bytes of each shuffle exchange in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_sizes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_sizes(plan.plan())
    child_sizes = [
        size
        for i in range(plan.children().size())
        for size in get_shuffle_sizes(plan.children().apply(i))
    ]
    return child_sizes + (
        [plan.metrics().apply("dataSize").value()]
        if plan.nodeName() == "Exchange"
        else []
    )


@pytest.mark.parametrize(
    ("untouched", "dropped"),
    [
        (drop_exact_copies, [*DUPLICATED_IDS]),
        (lambda df: with_near_duplicate_groups(df).filter("kept"), [*range(600, 606)]),
        (
            lambda df: with_repeats_removed(df).filter("length(kept_bytes) > 0"),
            [*DUPLICATED_IDS, *range(600, 606)],
        ),
    ],
    ids=["exact", "near", "substring"],
)
def test_each_shuffle_is_small_relative_to_corpus(
    spark, settings, monkeypatch, untouched, dropped
):
    texts = [generate_text(seed, 1500) for seed in [*range(600), *DUPLICATED_IDS]]
    docs_df = materialize(
        documents(spark, texts).repartition(spark.sparkContext.defaultParallelism)
    )
    settings({"autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    shuffle_sizes = []
    original_init = DataFrameWriter.__init__

    def record_shuffle_sizes(writer, df):
        if "bitmap" in str(df._jdf.queryExecution().analyzed().toString()):
            df.toArrow()
            shuffle_sizes.extend(
                get_shuffle_sizes(df._jdf.queryExecution().executedPlan())
            )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffle_sizes)
    deduplicated_df = materialize(untouched(docs_df).select("doc_id", "text"))
    assert_same_rows(
        deduplicated_df, [row for row in enumerate(texts) if row[0] not in dropped]
    )
    assert 0 < max(shuffle_sizes) < sum(map(len, texts)) / 20


def test_saturated_filter_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(sparse_joins, "MAX_FILTER_BYTES", 1)
    right_df = materialize(spark.range(0, 60_000, 2).selectExpr("nullif(id, 0) AS key"))
    left_df = spark.range(60_000).selectExpr("nullif(id, 0) AS own")
    joined_df = sparse_joins.left_join_sparse(left_df, "own", right_df, "found")
    counts_df = joined_df.selectExpr(
        "count(*)", "count(found)", "count_if(own = found.key)"
    )
    assert_same_rows(counts_df, [(60_000, 30_000, 29_999)])
