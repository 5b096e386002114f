import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cityloom.operators import sampling, statistics
from cityloom.operators.profiling import sketch_numbers
from cityloom.plans import exploration
from cityloom.runtime import create_local_df
from tests.support import as_tuples, assert_same_rows, is_number, read_rows

NODES, WEIGHTS = np.polynomial.legendre.leggauss(200)


def integrate(density, start: float, end: float) -> float:
    return float(
        density((NODES + 1) * (end - start) / 2 + start) @ WEIGHTS * (end - start) / 2
    )


def student_t_p_value(statistic: float, dof: int) -> float:
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 1 - 2 * scale * integrate(
        lambda a: np.cos(a) ** (dof - 1), 0, math.atan(abs(statistic) / dof**0.5)
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    def density(x):
        return np.exp((dof / 2 - 1) * np.log(x / 2) - x / 2 - math.lgamma(dof / 2)) / 2

    return integrate(density, statistic, max(statistic, dof) + 20 * math.sqrt(dof) + 60)


def reference_ks_statistic(sample: list, population: list) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the two empirical CDFs."""
    cdfs = [
        np.searchsorted(np.sort(values), population) / len(values)
        for values in (sample, population)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_t_tests_match_reference_for_all_town_pairs(spark, data_dir):
    prices = defaultdict(list)
    for row in read_rows(data_dir, "resale_flats"):
        if row["town"] is not None and is_number(row["resale_price"]):
            prices[row["town"]].append(row["resale_price"])
    town_stats = [
        (town, len(p), np.mean(p), np.var(p) * len(p))
        for town, p in sorted(prices.items())
        if len(p) > 1
    ]
    expected = []
    for (a, n_a, mean_a, sum_sq_a), (b, n_b, mean_b, sum_sq_b) in combinations(
        town_stats, 2
    ):
        t = (mean_a - mean_b) / math.sqrt(
            (sum_sq_a + sum_sq_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)
        )
        p = student_t_p_value(t, n_a + n_b - 2)
        expected.append((a, b, n_a, n_b, t, p, p < 0.05))
    assert_same_rows(exploration.town_price_t_tests(spark, data_dir), expected)


def test_statistics_handle_zero_variance_groups(spark):
    df = create_local_df(
        spark,
        [("a", 0.1)] * 3 + [("b", 0.7)] * 3 + [("alone", 1.0)],
        "town string, price double",
    )
    assert as_tuples(statistics.pairwise_t_tests(df, "town", "price")) == [
        ("a", "b", 3, 3, None, None, None)
    ]
    assert as_tuples(
        statistics.chi_square_tests(df.filter("town = 'a'"), ["town"], "price")
    ) == [("town", 3, 0, 0, 1)]
    assert as_tuples(statistics.correlations(df.filter("town = 'a'"), ["price"])) == [
        ("price", "price", 3, None, None)
    ]


def test_chi_square_includes_empty_cells(spark, data_dir):
    resales = read_rows(data_dir, "resale_flats")
    expected = []
    for factor in ("town", "month", "street_name"):
        pairs = [
            (row[factor], row["flat_type"])
            for row in resales
            if None not in (row[factor], row["flat_type"])
        ]
        observed, (level_counts, type_counts) = Counter(pairs), map(
            Counter, zip(*pairs)
        )
        statistic = math.fsum(
            (observed[level, flat_type] - r * c / len(pairs)) ** 2
            / (r * c / len(pairs))
            for level, r in level_counts.items()
            for flat_type, c in type_counts.items()
        )
        dof = (len(level_counts) - 1) * (len(type_counts) - 1)
        expected.append(
            (factor, len(pairs), statistic, dof, chi_square_p_value(statistic, dof))
        )
    assert_same_rows(exploration.flat_type_chi_square(spark, data_dir), expected)


def test_approximate_summaries_are_within_tolerance(spark, data_dir):
    tables = {name: read_rows(data_dir, name) for name in exploration.CHARTS}
    summaries = exploration.numeric_summary_approx(spark, data_dir).collect()
    assert len(summaries) == 26
    for table, column, count, *quartiles, distinct_count in summaries:
        values = sorted(row[column] for row in tables[table] if is_number(row[column]))
        assert count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=1)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                values[math.floor((quantile - 0.001) * count) - 1]
                <= estimate
                <= values[math.ceil((quantile + 0.001) * count)]
            )


def test_sketches_stay_within_tolerance_after_compression(spark):
    df = spark.range(2_000_000).selectExpr(
        "cast(id * 7919 % 2000000 as double) as value"
    )
    summary = sketch_numbers({"numbers": df}).first()
    assert [summary.q1, summary.median, summary.q3] == pytest.approx(
        [500_000, 1_000_000, 1_500_000], abs=2000
    )
    assert summary.distinct_count == pytest.approx(2_000_000, rel=0.05)


def test_scatter_sample_is_representative(spark, sample_dir):
    sample_df = exploration.scatter_sample(spark, sample_dir)
    resales = [
        row
        for row in read_rows(sample_dir, "resale_flats")
        if all(map(is_number, map(row.get, sample_df.columns[2:])))
    ]
    sampled = sample_df.collect()
    assert (
        len(set(sampled) & {tuple(map(row.get, sample_df.columns)) for row in resales})
        == len(sampled)
        == 500
    )
    for column in ("resale_id", "floor_area_sqm", "resale_price"):
        assert (
            reference_ks_statistic(
                [row[column] for row in sampled], [row[column] for row in resales]
            )
            <= 0.12
        )


def test_sampling_is_independent_of_row_order(spark):
    df = spark.range(300).selectExpr("id", "id * 1e0 as value")
    for sampler in (
        lambda x: sampling.sample_rows(x, "id", 50),
        lambda x: sampling.bootstrap_means(x, "id", "value", 20),
    ):
        assert_same_rows(
            sampler(df.orderBy("id", ascending=False).repartition(3)), sampler(df)
        )


def test_bootstrap_samples_with_replacement(spark, data_dir):
    prices = {
        r["resale_id"]: r["resale_price"]
        for r in read_rows(data_dir, "resale_flats")
        if is_number(r["resale_price"])
    }
    draws = sorted(exploration.price_bootstrap_means(spark, data_dir).collect())
    ids = [row.resale_id for row in draws]
    values = np.array([prices[row.resale_id] for row in draws])
    means = values.reshape(1000, 10).mean(axis=1)
    expected = [
        (
            i // 10 + 1,
            i % 10 + 1,
            ids[i],
            values[i],
            means[i // 10],
            means.mean(),
            means.std(),
        )
        for i in range(10_000)
    ]
    assert_same_rows(draws, expected)
    assert (
        max(
            reference_ks_statistic(ids, list(prices)),
            reference_ks_statistic(values, list(prices.values())),
        )
        <= 0.03
    )
    assert len(set(ids)) == pytest.approx(
        len(prices) * (1 - math.exp(-10_000 / len(prices))), rel=0.02
    )
    assert means.std() == pytest.approx(
        np.std(list(prices.values())) / math.sqrt(10), rel=0.1
    )


def test_pairwise_t_tests_avoid_partition_skew_with_many_groups(spark):
    df = spark.range(4500).selectExpr(
        "string(id % 1500) AS town", "double(id) AS price"
    )
    pairs_df = statistics.pairwise_t_tests(df, "town", "price")
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500 * 1499 // 2
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
