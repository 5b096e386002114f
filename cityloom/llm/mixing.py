"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet every source's target word count, those closest in relative entropy to sampling
each document once are exponential tilts, ``exp(multiplier * size)``, with one multiplier per source. Newton's method
solves the convex dual for the multipliers, computing the gradient and diagonal Hessian in one aggregation per step.
The multipliers stay in a DataFrame, so there is no limit on the number of sources. Document text is never sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cityloom.functions.columns import column
from cityloom.llm.rows import text_of, with_lookup
from cityloom.operators.ordering import with_row_number, with_running_total
from cityloom.operators.relational import (
    estimate_memory_bytes,
    join_null_safe,
    with_join_hint,
)
from cityloom.runtime import (
    with_column_once,
    materialize,
    materialize_with_metrics,
    spread,
    stores_result,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The solver converges when every source's expected word count is within either tolerance of its target.
RELATIVE_TOLERANCE, WORD_TOLERANCE = 1e-7, 0.25
MAX_NEWTON_STEPS = 200


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle``, round-robin in code-point order with nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    numbered_df = with_row_number(sources, [asc_nulls_last("source")], "place", start=0)
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def with_mix_copies(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    *,
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
    ids_only: bool = False,
) -> DataFrame:
    """Compute a copy count for each document so that sources contribute words in proportion to ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. The word budget is ``share`` times the corpus word count.
    Each source's target is capped at ``max_copies`` times its size, and the excess is redistributed to the other
    sources by weight. Sampling rates are tilted by ``size ** size_power``: a power of 1 measures entropy over
    documents, and 0 measures it over words, which gives a uniform rate within each source.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count), ``rate``, ``copies``
    (the rate rounded up or down) and ``taken`` (word count across all copies). Each source deviates from its target
    by at most half the size of its longest document. The result is deterministic for the same rows and seed;
    duplicate rows are rounded together, as one longer document. Null is treated as a regular source. Documents with
    no words and sources without a positive weight get zero copies. Texts are never truncated. Empty input produces
    empty output, and existing columns with the output names are overwritten.

    With ``ids_only``, the id is the only input column returned, and each text is read once instead of twice.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and at least one copy must be allowed"
        )
    text = text_of(text_column)
    source = column(source_column)
    size = regexp_count(text, lit(WORD_PATTERN)).cast("bigint")
    row_hash = xxhash64(lit(seed), column(id_column), text)
    tilting = _SamplingRate(max_copies, size_power)
    ids = [column(id_column).alias("id")] if ids_only else []
    doc_stats = materialize(
        spread(docs).select(
            *ids, source.alias("key"), size.alias("size"), row_hash.alias("lot")
        )
    )
    plan = _build_source_plan(doc_stats, weights, share, tilting)
    if ids_only:
        copy_counts = _with_copy_counts(
            doc_stats, col("key"), col("lot"), plan, tilting
        )
        return copy_counts.drop("key", "lot").withColumnRenamed("id", id_column)
    return _with_copy_counts(
        with_column_once(docs, "size", size), source, row_hash, plan, tilting
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode the output of ``with_mix_copies`` into one row per copy, with a one-based ``copy_no``."""
    return df.withColumn(
        "copy_no", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )


@dataclass(frozen=True)
class _SamplingRate:
    """Computes a document's sampling rate from a struct of its source's size, target, typical size and multiplier."""

    max_copies: int
    size_power: float

    def feature(self, source: Column, size: Column) -> Column:
        return F.pow(try_divide(size, source["typical_size"]), self.size_power)

    def exceeds_cap(self, source: Column, size: Column) -> Column:
        source_at_cap = source["target"] >= source["source_size"] * self.max_copies
        return source_at_cap | (
            source["multiplier"] * self.feature(source, size)
            > math.log(self.max_copies)
        )

    def rate(self, source: Column, size: Column) -> Column:
        cap = lit(float(self.max_copies))
        return (
            when((size == 0) | (source["target"] <= 0), 0.0)
            .when(self.exceeds_cap(source, size), cap)
            .otherwise(
                least(exp(source["multiplier"] * self.feature(source, size)), cap)
            )
        )


def _with_copy_counts(
    df: DataFrame,
    source: Column,
    row_hash: Column,
    plan: DataFrame,
    tilting: _SamplingRate,
) -> DataFrame:
    def build_columns(source_plan: Column) -> dict[str, Column]:
        rate = tilting.rate(source_plan, col("size"))
        rounds_up = coalesce(
            _pareto_rank(rate, row_hash) <= source_plan["cutoff"], lit(False)
        )
        copies = floor(rate) + rounds_up.cast("bigint")
        totals = {name: source_plan[name] for name in ("source_size", "target")}
        return totals | {"rate": rate, "copies": copies, "taken": copies * col("size")}

    return with_lookup(df, source, plan, build_columns)


@stores_result
def _build_source_plan(
    measured: DataFrame, weights: DataFrame, share: float, tilting: _SamplingRate
) -> DataFrame:
    histogram = materialize(
        measured.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sum_of_squares = F.sum(col("size").cast("decimal(19)") * col("words")).cast(
        "double"
    )
    sources = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        try_divide(sum_of_squares, F.sum("words")).alias("typical_size"),
    )
    weights = weights.groupBy(col("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(sources, weights, ["key"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, metrics = materialize_with_metrics(
        sources, bytes=estimate_memory_bytes(sources.schema) * 2
    )

    targets = _with_targets(sources, share, tilting.max_copies)
    multipliers = _solve_multipliers(histogram, targets, metrics["bytes"], tilting)
    cutoffs = _rounding_cutoffs(
        _join_sources(measured, multipliers, metrics["bytes"]), tilting
    )
    return join_null_safe(multipliers, cutoffs, ["key"], "left")


def _join_sources(rows: DataFrame, sources: DataFrame, size: int) -> DataFrame:
    return join_null_safe(
        rows,
        with_join_hint(sources.select("key", struct("*").alias("source")), size),
        ["key"],
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the remaining budget.
    """
    max_words = col("source_size") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = max_words <= weight * scale
        remaining = F.sum("source_size") * share - zeroifnull(
            F.sum(when(is_capped, max_words))
        )
        next_scale = sources.agg(
            try_divide(remaining, _deterministic_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * scale)
            ).drop("weight")
        scale = next_scale


def _solve_multipliers(
    histogram: DataFrame, targets: DataFrame, size: int, tilting: _SamplingRate
) -> DataFrame:
    """Solve for each source's ``multiplier`` and add it as a column.

    Applies Newton's method to the logarithm of the constraint, which is nearly linear. ``low`` and ``high`` bracket
    the root. The rate cap can push a step outside the bracket, in which case the solver falls back to bisection.
    """
    null_bound = lit(None).cast("double")
    state = targets.withColumns(
        {"multiplier": lit(0.0), "low": null_bound, "high": null_bound}
    )
    source, multiplier, target, expected = map(
        col, ("source", "multiplier", "target", "expected")
    )
    words = col("words") * tilting.rate(source, col("size"))
    curvature = when(
        ~tilting.exceeds_cap(source, col("size")),
        words * tilting.feature(source, col("size")),
    )

    converged = F.abs(expected - target) <= greatest(
        target * RELATIVE_TOLERANCE, lit(WORD_TOLERANCE)
    )
    low = when(expected < target, multiplier).otherwise(col("low"))
    high = when(expected > target, multiplier).otherwise(col("high"))
    newton = multiplier + try_divide(
        log(try_divide(target, expected)) * expected, col("curvature")
    )
    in_bracket = (newton > coalesce(low, lit(-math.inf))) & (
        newton < coalesce(high, lit(math.inf))
    )
    next_multiplier = (
        when(converged, multiplier).when(in_bracket, newton).otherwise((low + high) / 2)
    )
    for _ in range(MAX_NEWTON_STEPS):
        sums = _join_sources(histogram, state, size).groupBy("source")
        sums = sums.agg(
            _deterministic_sum(words).alias("expected"),
            _deterministic_sum(curvature).alias("curvature"),
        )
        next_state = sums.select("source.*", "expected", "curvature").withColumns(
            {
                "multiplier": next_multiplier,
                "low": low,
                "high": high,
                "open": ~converged.eqNullSafe(True),
            }
        )
        state, metrics = materialize_with_metrics(
            next_state.select(*state.columns, "open"), open=count_if("open")
        )
        state = state.drop("open")
        if not metrics["open"]:
            return state.drop("low", "high")
    raise ArithmeticError(
        f"{metrics['open']} sources did not reach their target in {MAX_NEWTON_STEPS} steps"
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and bit-identical across runs."""
    return F.sum(values.cast("decimal(38, 15)")).cast("double")


def _pareto_rank(rate: Column, row_hash: Column) -> Column:
    """Return the Pareto sampling rank for rounding up: lower for larger fractional parts, null for integer rates."""
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    fraction = rate - floor(rate)
    return try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)


def _rounding_cutoffs(documents: DataFrame, tilting: _SamplingRate) -> DataFrame:
    """Find the rank cutoff for rounding up that brings each source closest to its target word count."""
    rate = tilting.rate(col("source"), col("size"))
    ranks = documents.groupBy(
        "key",
        col("source.target").alias("target"),
        _pareto_rank(rate, col("lot")).alias("rank"),
    )
    ranks = ranks.agg(
        F.sum("size").alias("words"), F.sum(floor(rate) * col("size")).alias("certain")
    )
    totals = with_running_total(
        materialize(ranks),
        ["key"],
        [asc_nulls_last("rank")],
        "words",
        base=col("certain"),
    )
    should_round_up = col("base") + col("before") + col("words") / 2 <= col("target")
    return (
        totals.filter(should_round_up).groupBy("key").agg(F.max("rank").alias("cutoff"))
    )
