"""Correlations, trend lines and significance tests, computed from grouped aggregates."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cityloom.functions.columns import all_not_null, column
from cityloom.functions.distributions import chi_square_upper_p, student_two_sided_p
from cityloom.functions.numbers import finite_or_null, is_finite, has_variation
from cityloom.operators.comoments import Comoments
from cityloom.operators.ordering import with_row_number, with_running_total
from cityloom.operators.relational import (
    with_join_hint,
    explode_entries,
    materialize_lookup,
)
from cityloom.runtime import (
    run_concurrently,
    materialize,
    create_local_df,
    get_compute_partition_count,
)


def pearson_correlations(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``pearson`` for every ordered pair of columns in one scan, without a shuffle.

    Each pair uses the rows in which both values are finite. The coefficient is null if either column is constant.
    """
    moments = Comoments.of(rows, names)
    idx_a, idx_b = np.indices(moments.counts.shape).reshape(2, -1)
    matrix = {
        "column_a": pa.array(names).take(idx_a),
        "column_b": pa.array(names).take(idx_b),
        "pair_count": moments.counts.ravel().astype(np.int64),
        "pearson": pa.array(
            moments.pearson()[np.minimum(idx_a, idx_b), np.maximum(idx_a, idx_b)],
            from_pandas=True,
        ),
    }
    return rows.sparkSession.createDataFrame(pa.table(matrix))


def correlations(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``pearson_correlations`` plus a ``spearman`` column, ranking values within each pair's valid rows."""
    pairs = list(combinations(names, 2))
    diagonal = when(col("column_a") == col("column_b"), col("pearson"))
    if not pairs:
        return pearson_correlations(rows, names).withColumn("spearman", diagonal)
    scans = [
        partial(pearson_correlations, rows, names),
        partial(_rank_correlations, rows, pairs),
    ]
    pearson_df, rank_corr_df = run_concurrently(rows.sparkSession, scans)
    symmetric_pairs = [
        (i, *ordered) for i, pair in enumerate(pairs) for ordered in (pair, pair[::-1])
    ]
    pairs_df = create_local_df(
        rows.sparkSession, symmetric_pairs, "pair int, column_a string, column_b string"
    )
    spearman_df = pairs_df.join(rank_corr_df, "pair").drop("pair")
    joined_df = pearson_df.join(spearman_df, ["column_a", "column_b"], "left")
    return joined_df.withColumn("spearman", coalesce(diagonal, "spearman"))


def _rank_correlations(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    values = {
        name: finite_or_null(name).cast("double") for pair in pairs for name in pair
    }
    points_df = materialize(
        rows.select(
            explode_entries(
                {"pair": i, "x": values[a], "y": values[b]}
                for i, (a, b) in enumerate(pairs)
            )
        )
        .dropna()
        .groupBy("pair", "x", "y")
        .agg(count("*").alias("frequency"))
    )
    ranks_df = _centred_ranks(points_df)
    for axis in ("x", "y"):
        axis_ranks_df = (
            ranks_df.where(col("axis") == axis)
            .drop("axis")
            .toDF("pair", axis, f"{axis}_rank")
        )
        points_df = points_df.join(axis_ranks_df, ["pair", axis])
    return points_df.groupBy("pair").agg(
        _cosine_similarity("x_rank", "y_rank").alias("spearman")
    )


def _centred_ranks(points_df: DataFrame) -> DataFrame:
    """Return each distinct value's mid-rank minus the mean rank on its axis."""
    group_keys = ["pair", "axis"]
    weight = col("frequency")
    marginals_df = (
        points_df.select(
            "pair",
            weight,
            explode_entries({"axis": name, "value": col(name)} for name in ("x", "y")),
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum(weight).alias("frequency"))
    )
    rank = (col("before") + (weight - col("total")) / 2).alias("rank")
    return materialize_lookup(
        with_running_total(marginals_df, group_keys, ["value"], "frequency").select(
            *group_keys, "value", rank
        )
    )


def _cosine_similarity(x: str, y: str) -> Column:
    def weighted_dot(a: str, b: str) -> Column:
        return F.sum(col("frequency") * col(a) * col(b))

    cosine = try_divide(
        weighted_dot(x, y), sqrt(weighted_dot(x, x)) * sqrt(weighted_dot(y, y))
    )
    return when(
        has_variation("x") & has_variation("y"),
        when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine),
    )


def trend_lines(
    rows: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group. Coefficients are null if ``x`` is constant."""
    return (
        rows.where(is_finite(x) & is_finite(y))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            when(has_variation(x), regr_slope(y, x)).alias("slope"),
            when(has_variation(x), regr_intercept(y, x)).alias("intercept"),
        )
    )


def pairwise_t_tests(
    rows: DataFrame, group_col: str, value_col: str, alpha: float = 0.05
) -> DataFrame:
    """Run a pooled-variance t-test for every pair of groups that each have at least two finite values.

    The rows are first aggregated to one summary per group. Each summary is joined only to those at earlier
    positions, so the work after the scan is proportional to the output size.
    """
    sum_of_squares = when(
        has_variation(value_col), var_pop(value_col) * count("*")
    ).otherwise(0.0)
    summaries_df = (
        rows.where(column(group_col).isNotNull() & is_finite(value_col))
        .groupBy(column(group_col).alias("name"))
        .agg(
            count("*").alias("n"),
            avg(value_col).alias("mean"),
            sum_of_squares.alias("squares"),
        )
        .where(col("n") >= 2)
    )
    indexed_df = with_row_number(summaries_df, ["name"], "position")
    summary = struct(*summaries_df.columns)
    preceding_positions = explode(sequence(lit(1), col("position") - 1)).alias(
        "position"
    )
    # Repartition before the explode: each summary is only a few bytes but expands into many pairs.
    repartitioned_df = indexed_df.where(col("position") > 1).repartition(
        get_compute_partition_count(rows.sparkSession), "position"
    )
    pairs = repartitioned_df.select(summary.alias("b"), preceding_positions)
    pairs = pairs.join(
        with_join_hint(indexed_df.select(summary.alias("a"), "position")), "position"
    )

    dof = col("a.n") + col("b.n") - 2
    pooled_variance = (col("a.squares") + col("b.squares")) / dof
    standard_error = sqrt(pooled_variance * (1 / col("a.n") + 1 / col("b.n")))
    statistic = try_divide(col("a.mean") - col("b.mean"), standard_error)
    return pairs.select(
        col("a.name").alias(f"{group_col}_a"),
        col("b.name").alias(f"{group_col}_b"),
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
        statistic.alias("t_statistic"),
        student_two_sided_p(statistic, dof).alias("p_value"),
    ).withColumn("significant", col("p_value") < alpha)


def chi_square_tests(
    rows: DataFrame, factor_cols: Sequence[str], outcome_col: str
) -> DataFrame:
    """Run Pearson's chi-square independence test of each factor against the outcome, without continuity correction.

    A factor level with total r contributes ``n / r * sum(observed^2 / outcome total) - r``. This accounts for
    its empty cells, so the full contingency table is never built.
    """
    levels = explode_entries(
        {"factor": name, "level": column(name).cast("string")} for name in factor_cols
    )
    cells_df = materialize(
        rows.select(column(outcome_col).alias("outcome"), levels)
        .where(all_not_null("outcome", "level"))
        .groupBy("factor", "level", "outcome")
        .agg(count("*").alias("observed"))
    )
    observed = col("observed")
    outcomes_df = materialize(
        cells_df.groupBy("factor", "outcome").agg(
            F.sum(observed).alias("outcome_total")
        )
    )
    totals_df = outcomes_df.groupBy("factor").agg(
        F.sum("outcome_total").alias("row_count"), count("*").alias("outcomes")
    )
    level_stats_df = (
        cells_df.join(with_join_hint(outcomes_df), ["factor", "outcome"])
        .groupBy("factor", "level")
        .agg(
            F.sum(observed).alias("level_total"),
            F.sum(observed / col("outcome_total") * observed).alias("concentration"),
        )
    )
    contribution = col("row_count") / col("level_total") * col("concentration") - col(
        "level_total"
    )
    # `totals_df` has one row per factor, so it is safe to broadcast.
    tests_df = (
        level_stats_df.join(broadcast(totals_df), "factor")
        .groupBy("factor", "row_count", "outcomes")
        .agg(F.sum(contribution).alias("statistic"), count("*").alias("levels"))
    )
    dof = (col("levels") - 1) * (col("outcomes") - 1)
    statistic = when(dof > 0, greatest("statistic", lit(0.0))).otherwise(0.0)
    p_value = when(dof > 0, chi_square_upper_p(statistic, dof)).otherwise(1.0)
    return tests_df.select(
        "factor",
        "row_count",
        statistic.alias("chi_square"),
        dof.alias("dof"),
        p_value.alias("p_value"),
    )
