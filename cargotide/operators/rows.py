"""DataFrame helpers to union, explode, pad and number rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_choices(rows: DataFrame, **choices: Sequence[int | str]) -> DataFrame:
    """Repeat each row for every combination of ``choices``, which are short lists such as parameter sweep values."""
    for name, values in choices.items():
        element_type = "string" if isinstance(values[0], str) else "bigint"
        rows = rows.withColumn(
            name, F.explode(F.lit(list(values)).cast(f"array<{element_type}>"))
        )
    return rows


def pad_with_null_rows(rows: DataFrame, **groups: Sequence[int | str]) -> DataFrame:
    """Add one row of nulls per group so that aggregations also include empty groups."""
    return union_all(
        [rows, explode_choices(rows.sparkSession.range(0, 1, 1, 1).select(), **groups)]
    )


def with_seq(
    rows: DataFrame, block_id: Column, block_size: int, order_by: Sequence[str]
) -> DataFrame:
    """Add a unique ``seq`` that increases with ``block_id``, and with ``order_by`` within each block.

    Each block has its own sequence range, so tasks and micro-batches need no shared counter. A block with more
    than ``block_size`` rows fails the job.
    """
    row_num = F.row_number().over(Window.partitionBy(block_id).orderBy(*order_by))
    offset = F.when(row_num <= block_size, row_num - 1).otherwise(
        F.raise_error(f"over {block_size} rows to number")
    )
    return rows.withColumn("seq", block_id.cast("long") * block_size + offset)
