"""Row numbers, running totals and ranks that avoid sorting a whole table or group in one task.

A window function sends each group to a single task. These operators range-partition the rows instead, which
splits large groups. Each partition is processed independently, then offset by the size of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cityloom.functions.columns import ColumnOrName
from cityloom.operators.relational import join_null_safe, with_join_hint
from cityloom.runtime import materialize, create_local_df


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` should have no ties."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per partition, regardless of table size.
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    )
    offsets, next_row_number = [], start
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += row_count
    offsets_df = create_local_df(
        rows.sparkSession, offsets, "_slice int, _shift bigint"
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), "_slice")
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_slice", "_shift"
    )


def with_running_total(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: str,
    **sums: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    Each expression in ``sums`` is also summed over the whole group and added as a column named after its keyword.
    """
    if not by:
        return with_running_total(
            rows.withColumn("_all", lit(0)), ["_all"], order, weight, **sums
        ).drop("_all")
    sums = {"total": col(weight), **sums}
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )

    # Prepend an offset row to each partition, holding the weight of the preceding partitions and the group totals.
    # This window processes at most one row per partition of the group.
    group_window = Window.partitionBy(*by)
    offset = F.sum("total").over(group_window.orderBy("_slice")) - col("total")
    offsets_df = subtotals_df.withColumns(
        {weight: offset, **{name: F.sum(name).over(group_window) for name in sums}}
    )
    combined_df = partitioned_df.unionByName(
        offsets_df.withColumn("_leads", lit(True)), allowMissingColumns=True
    )

    window = Window.partitionBy(*by, "_slice").orderBy(desc("_leads"), *order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sum = F.sum(weight).over(window) - col(weight)
    totals_df = combined_df.withColumns(
        {"before": prefix_sum, **{name: first(name).over(window) for name in sums}}
    )
    return totals_df.filter(col("_leads").isNull()).drop("_slice", "_leads")


def with_rank(
    rows: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending value within each group. Ties share a rank and leave a gap; nulls sort last.

    Only the distinct values are sorted. Their ranks are then joined back to the rows.
    """
    frequencies_df = rows.groupBy(*by, value_col).agg(count("*").alias("frequency"))
    cumulative_df = with_running_total(
        frequencies_df, by, [desc_nulls_last(value_col)], "frequency"
    )
    ranks_df = materialize(
        cumulative_df.select(*by, value_col, (col("before") + 1).alias(output_col))
    )
    return join_null_safe(rows, with_join_hint(ranks_df), [*by, value_col])
