"""Deterministic sampling. Results depend on row IDs and a seed, never on partitioning or row order."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lit, pmod, stddev_pop, xxhash64

from cityloom.operators.ordering import with_row_number
from cityloom.runtime import create_local_df

SEED = 42


def random_key(id_col: str, seed: int = SEED) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of the row ID."""
    return xxhash64(lit(seed), col(id_col))


def in_holdout(id_col: str, fraction: float, seed: int = SEED) -> Column:
    """Return a boolean column that assigns each row to the holdout set with probability ``fraction``."""
    return pmod(random_key(id_col, seed), lit(1_000_000)) < round(fraction * 1_000_000)


def sample_rows(
    df: DataFrame, id_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement. Each task emits at most that many candidates."""
    return df.orderBy(random_key(id_col, seed), id_col).limit(sample_size)


def bootstrap_means(
    df: DataFrame,
    id_col: str,
    value_col: str,
    num_samples: int = 1000,
    sample_size: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``num_samples`` resamples of ``sample_size`` rows with replacement, returning one row per draw.

    Each row includes its ``sample_mean``, and the mean and population standard deviation of all sample means.

    The row count only affects which draws repeat. Mapping each distinct draw to one row of a simple random
    sample is therefore statistically equivalent, and avoids assigning row numbers to the whole table.
    """
    row_count = df.count()
    drawn_indices = np.random.default_rng(seed).integers(
        row_count, size=num_samples * sample_size if row_count else 0
    )
    unique_indices, slots = np.unique(drawn_indices, return_inverse=True)
    draws = [
        (index // sample_size + 1, index % sample_size + 1, slot)
        for index, slot in enumerate(slots.tolist())
    ]
    sample_df = sample_rows(
        df.select(id_col, value_col), id_col, len(unique_indices), seed
    )
    indexed_df = with_row_number(
        sample_df, [random_key(id_col, seed), id_col], "slot", start=0
    )
    draws_df = (
        create_local_df(
            df.sparkSession, draws, "sample_no int, draw_no int, slot bigint"
        )
        .join(indexed_df, "slot")
        .withColumn("sample_mean", avg(value_col).over(Window.partitionBy("sample_no")))
        .drop("slot")
    )
    return draws_df.withColumns(
        {
            "mean_of_means": draws_df.select(avg("sample_mean")).scalar(),
            "std_of_means": draws_df.select(stddev_pop("sample_mean")).scalar(),
        }
    )
