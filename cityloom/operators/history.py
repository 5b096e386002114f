"""Slowly changing dimensions: version histories, as-of lookups and current-and-previous values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cityloom.operators.relational import last_per_key, with_join_hint
from cityloom.runtime import materialize


def build_scd2_history(
    df: DataFrame, key: str, date_col: str, attributes: Sequence[str], order_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a key's attributes are unchanged.

    Rows are deduplicated by key and date, keeping the highest ``order_col``, so a key's window holds at most one
    row per date. A version is valid from ``effective_from`` until ``effective_to``, which is null for the
    current version. ``previous`` is a struct of the preceding version's attributes.
    """
    deduplicated = last_per_key(
        df.select(key, date_col, order_col, *attributes), [key, date_col], order_col
    )
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*attributes)
    with_previous = deduplicated.withColumn("previous", lag(state).over(window))
    changes = with_previous.filter(~state.eqNullSafe(col("previous")))
    effective_to = lead(date_col).over(window)
    return changes.select(
        key,
        col(date_col).alias("effective_from"),
        effective_to.alias("effective_to"),
        effective_to.isNull().alias("is_current"),
        *attributes,
        "previous",
    )


def with_versions_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    attributes: Sequence[str],
    as_of_dates: Mapping[str, Column],
) -> DataFrame:
    """Add a struct of the attributes in effect at each named as-of date, or null before the first version.

    Each as-of date is an expression over ``date_col``. The distinct key-date pairs are unioned with the history
    and forward-filled, which avoids comparing each row with every version of its key.
    """
    as_of_structs = [
        struct(lit(name).alias("_moment"), expr.alias("_at"))
        for name, expr in as_of_dates.items()
    ]
    lookups = (
        df.select(key, date_col)
        .distinct()
        .select(key, date_col, inline(array(*as_of_structs)))
    )
    versions = history.select(
        key, col("effective_from").alias("_at"), struct(*attributes).alias("_state")
    )
    window = Window.partitionBy(key).orderBy("_at", asc_nulls_first("_moment"))
    forward_filled = versions.unionByName(lookups, allowMissingColumns=True).withColumn(
        "_state", last("_state", ignorenulls=True).over(window)
    )
    as_of_versions = (
        forward_filled.dropna(subset="_moment")
        .groupBy(key, date_col)
        .agg(
            *(
                F.max(when(col("_moment") == name, col("_state"))).alias(name)
                for name in as_of_dates
            )
        )
    )
    return df.join(with_join_hint(materialize(as_of_versions)), [key, date_col], "left")


def build_scd3_snapshot(
    df: DataFrame, key: str, tracked_col: str, period_col: str, order_col: str
) -> DataFrame:
    """Build an SCD Type 1 and 3 snapshot: each key's latest row, its previous value and the period of the change.

    Rows are ordered by ``period_col``, then ``order_col``. ``previous`` is the last different value of ``tracked_col``
    and ``since`` is the period of the first row after it. The raw input is only processed by aggregations.
    """
    deduplicated = materialize(
        last_per_key(df, [key, tracked_col, period_col], order_col)
    )
    sort_key = struct(period_col, order_col)
    current = materialize(last_per_key(deduplicated, [key], sort_key))
    previous_values = materialize(
        deduplicated.join(current, [key, tracked_col], "left_anti")
        .groupBy(key)
        .agg(
            max_by(tracked_col, sort_key).alias("previous"),
            F.max(sort_key).alias("_left_at"),
        )
    )
    changes = (
        deduplicated.join(previous_values, key, "left")
        .filter(col("_left_at").isNull() | (sort_key > col("_left_at")))
        .groupBy(key, "previous")
        .agg(F.min(period_col).alias("since"))
    )
    return current.drop(period_col, order_col).join(changes, key)
