import math
import random
from collections import Counter

import numpy as np
import pytest

from cityloom.llm import mixing
from cityloom.llm.mixing import assign_cyclic_weights, explode_copies, with_mix_copies
from cityloom.llm.queries import source_mix
from cityloom.runtime import materialize, create_local_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted_by_id
from tests.support import as_tuples, assert_same_rows, read_rows

WORDS_BY_SOURCE = {"B": 60_000, "a": 500, "b": 7000, "é": 20_000, "𠮷": 0, None: 12_500}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(5), []
    for source, remaining_words in WORDS_BY_SOURCE.items():
        rows.append((len(rows), None, None, source))
        while remaining_words:
            size = min(remaining_words, rng.choice([1, 20, 75, 400]))
            rows.append((len(rows), "\x0bw w " * size, None, source))
            remaining_words -= size
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def planned(docs):
    return materialize(with_mix_copies(docs, assign_cyclic_weights(docs, (1, 2, 3))))


def collect_source_rows(df, source) -> list[dict]:
    return [row for row in collect_sorted_by_id(df) if row["source"] == source]


def test_caps_targets_at_3x_source_size_and_redistributes_excess_by_weight(planned):
    targets = {
        "B": 20_000.0,
        "a": 1500.0,
        "b": 21_000.0,
        "é": 20_000.0,
        "𠮷": 0.0,
        None: 37_500.0,
    }
    expected = [
        (source, num_words, targets[source])
        for source, num_words in WORDS_BY_SOURCE.items()
    ]
    assert_same_rows(
        planned.select("source", "source_size", "target").distinct(), expected
    )


@pytest.mark.parametrize("source", WORDS_BY_SOURCE)
def test_sampling_rates_meet_target_and_copy_counts_approximate_it(planned, source):
    rows = collect_source_rows(planned, source)
    assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
        rows[0]["target"], abs=0.25
    )
    assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= 200
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        for row in rows
    )


def test_log_rate_is_proportional_to_document_size_within_source(planned):
    slopes = [
        math.log(row["rate"]) / row["size"]
        for row in collect_source_rows(planned, "B")
        if row["size"]
    ]
    assert max(slopes) < 0 and min(slopes) == pytest.approx(max(slopes))


def test_ids_only_gives_same_result_without_rescanning_text(docs, planned, plan_of):
    renamed_df = materialize(docs.withColumnRenamed("doc_id", "key"))
    result_df = with_mix_copies(
        renamed_df, assign_cyclic_weights(docs, (1, 2, 3)), "key", ids_only=True
    )
    assert result_df.columns == ["key", *planned.columns[len(docs.columns) :]]
    assert_same_rows(
        result_df, as_tuples(planned.select("doc_id", *result_df.columns[1:]))
    )
    assert "text:string" not in plan_of(result_df)


def test_result_is_independent_of_partitioning(docs, planned, many_partitions):
    repartitioned_df = docs.repartition(5, "text")
    assert collect_sorted_by_id(
        with_mix_copies(
            repartitioned_df, assign_cyclic_weights(repartitioned_df, (1, 2, 3))
        )
    ) == collect_sorted_by_id(planned)


def test_explode_copies_emits_one_row_per_planned_copy(planned):
    expected = [
        (row["doc_id"], copy_index + 1)
        for row in collect_sorted_by_id(planned)
        for copy_index in range(row["copies"])
    ]
    assert (
        sorted(as_tuples(explode_copies(planned).select("doc_id", "copy_no")))
        == expected
    )


def test_target_just_below_cap_with_edge_case_rows(spark):
    sizes = [1, 2, 30, 30, 500, 100_000]
    rows = [(None if size < 30 else size, "w " * size, None, "a") for size in sizes] + [
        (9, "w", None, "unlisted")
    ]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'x' AS size", "0 AS key", "1 AS weight", "2 AS target"
    )
    weights_df = create_local_df(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    result_df = materialize(with_mix_copies(docs, weights_df, share=2.999))
    source_rows = collect_source_rows(result_df, "a")
    assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
        2.999 * (sum(sizes) + 1), abs=0.25
    )
    assert (
        max(row["copies"] for row in source_rows) == 3
        and source_rows[0]["copies"] == source_rows[1]["copies"]
    )
    assert [row["copies"] for row in collect_source_rows(result_df, "unlisted")] == [0]


def test_zero_size_power_gives_uniform_rate_within_source(docs):
    result_df = with_mix_copies(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), size_power=0
    )
    assert {
        round(row["rate"], 5)
        for row in collect_source_rows(result_df, "B")
        if row["size"]
    } == {0.33333}


def test_empty_input(spark):
    docs = create_local_df(spark, [], DOCUMENTS_SCHEMA)
    assert with_mix_copies(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def bisect_root(func, target: float, low: float, high: float) -> float:
    for _ in range(200):
        low, high = (
            (middle, high)
            if func(middle := (low + high) / 2) < target
            else (low, middle)
        )
    return high


def test_sample_targets_and_rates_match_bisection_reference(spark, sample_dir):
    input_rows = sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    result_pdf = source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    sources = np.array([row["source"] for row in input_rows])
    sizes = np.array([len(row["text"].encode().split()) for row in input_rows])
    totals = Counter(
        {source: sizes[sources == source].sum() for source in sorted(set(sources))}
    )

    def compute_targets(scale: float) -> list[float]:
        return [
            min(scale * (1 + i % 3), 3 * total)
            for i, total in enumerate(totals.values())
        ]

    assert np.array_equal(result_pdf["size"], sizes)
    scale = bisect_root(
        lambda scale: sum(compute_targets(scale)), totals.total(), 0, totals.total()
    )
    for (source, total), target in zip(totals.items(), compute_targets(scale)):
        source_pdf, lengths = result_pdf[sources == source], sizes[sources == source]

        def compute_rates(multiplier: float) -> np.ndarray:
            return np.exp(np.minimum(multiplier * lengths, math.log(3))) * (lengths > 0)

        np.testing.assert_allclose(
            source_pdf[["source_size", "target"]], [[total, target]] * len(source_pdf)
        )
        expected = compute_rates(
            bisect_root(
                lambda multiplier: compute_rates(multiplier) @ lengths, target, -5, 5
            )
        )
        np.testing.assert_allclose(source_pdf.rate, expected, atol=1e-3)
        assert (
            abs(source_pdf.taken.sum() - target) <= lengths.max() / 2
            and (source_pdf.taken <= 3 * lengths).all()
        )


def test_raises_when_solver_does_not_converge(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not reach"):
        with_mix_copies(docs, assign_cyclic_weights(docs, (1, 2, 3)))
