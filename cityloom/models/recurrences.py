"""First-order linear recurrences over a series of any length, solved with a parallel prefix scan.

A step ``state -> decay * state + input`` is an affine map, and so is a whole block of steps. The blocks thus form a
much shorter recurrence of the same kind, whose solution gives the initial state of each block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

STEPS_PER_BLOCK = 100_000


def with_recurrence_states(steps: DataFrame, num_steps: int, decay: float) -> DataFrame:
    """Replace the ``input`` column with the ``state`` before each step, starting from 0.

    ``steps`` has ``num_steps`` rows with a zero-based ``position``. Tasks hold at most one block in memory, regardless
    of the decay rate.
    """
    block_size = STEPS_PER_BLOCK
    blocked_df = steps.withColumn("_block", expr(f"position div {block_size}"))
    if num_steps > block_size:
        decayed_input = col("input") * F.pow(
            lit(decay), block_size - 1 - col("position") % block_size
        )
        block_inputs_df = blocked_df.groupBy(col("_block").alias("position")).agg(
            F.sum(decayed_input).alias("input")
        )
        initial_states_df = with_recurrence_states(
            block_inputs_df, -(-num_steps // block_size), decay**block_size
        )
        # Add each block's initial state as an input with a null position, so it sorts before the block's steps.
        blocked_df = blocked_df.unionByName(
            initial_states_df.toDF("_block", "input"), allowMissingColumns=True
        )

    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position", null_placement="at_start")
        states = np.append(0.0, block["input"].to_numpy()[:-1])
        for stride in 2 ** np.arange(len(states).bit_length()):
            states[stride:] += decay ** int(stride) * states[:-stride]
        return block.drop_columns(["_block", "input"]).append_column("state", [states])[
            block["position"].null_count :
        ]

    return blocked_df.groupBy("_block").applyInArrow(
        solve_block, steps.drop("input").withColumn("state", lit(0.0)).schema
    )
