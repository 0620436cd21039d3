"""Track a topic's processed offsets, using state that grows only with the number of gaps between them.

The state stores the boundaries of contiguous offset ranges as deltas: +1 at the start of a range and -1 just past its
end. The deltas of adjacent ranges cancel out, which merges the ranges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.time import floor_to
from cargotide.operators.ordered import OrderedGroups, lead_row
from cargotide.sources.outputs import DeltaTable

# Bin size for the range join: a record is compared only with the ranges that overlap its block of offsets.
OFFSET_BLOCK_SIZE = 256


class SeenOffsets:
    """Tracks the offsets that one stage has processed in each partition of one topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._edges = DeltaTable(
            spark,
            path,
            "log_partition int, edge bigint, step bigint",
            _sum_boundary_deltas,
        )

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``records`` by partition and offset, and drop those processed by earlier micro-batches."""
        offset = F.col("log_offset")
        boundaries = OrderedGroups.regular(
            _sum_boundary_deltas(self._edges.unmerged(without=batch_id)),
            ["log_partition"],
            "edge",
        )
        # One row per partition. Clipping ranges to these bounds means only the blocks this batch spans are exploded.
        batch_bounds = records.groupBy("log_partition").agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
        seen_ranges = (
            boundaries.scan(after=lead_row("edge"))
            .rows.where("step > 0")
            .join(F.broadcast(batch_bounds), "log_partition")
            .selectExpr(
                "log_partition AS of",
                "greatest(edge, low) AS first",
                "least(after.edge - 1, high) AS last",
            )
            .where("first <= last")
        )
        blocks = seen_ranges.withColumn(
            "block",
            F.explode(
                F.sequence(
                    floor_to("first", OFFSET_BLOCK_SIZE),
                    "last",
                    F.lit(OFFSET_BLOCK_SIZE),
                )
            ),
        )
        in_block = (F.col("log_partition") == F.col("of")) & (
            floor_to(offset, OFFSET_BLOCK_SIZE) == F.col("block")
        )
        deduplicated = records.dropDuplicates(["log_partition", "log_offset"])
        return deduplicated.join(
            blocks,
            in_block & offset.between(F.col("first"), F.col("last")),
            "left_anti",
        )

    def remember(self, new_records: DataFrame, batch_id: int) -> int:
        """Mark this micro-batch's output of :meth:`unseen` as processed, and return the number of stored boundaries."""
        deltas = new_records.selectExpr(
            "log_partition",
            "stack(2, log_offset, 1, log_offset + 1, -1) AS (edge, step)",
        )
        self._edges.add(batch_id, lambda: _sum_boundary_deltas(deltas))
        return self._edges.unmerged().count()


def _sum_boundary_deltas(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy("log_partition", "edge")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )
