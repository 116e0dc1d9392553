"""A gapless zero-based row index in the order of a key, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import cut_lineage

# Bits below the partition index in monotonically_increasing_id().
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: str, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's position 0..n-1 when rows are ordered by ``order_by``.

    Rows are range-partitioned on the key (with a hash of the whole row as a
    tie-breaker, so even a key repeated in a third of the rows is split over
    several tasks) and sorted within each partition.  A row's position in its
    partition comes from ``monotonically_increasing_id`` taken after the
    sort; the offset of each partition is a running sum over the per-partition
    counts, a table with one row per partition that is broadcast back.  No
    step ever holds more than one partition in a task, unlike a global
    ``row_number()`` window, and the result does not depend on how the
    input was partitioned: equal keys are equal rows or tie-broken by content.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    # Positions and per-partition counts must come from one and the same
    # partitioning, so the sorted ranges are checkpointed once to the shared
    # folder and both are read from that copy.
    sorted_ranges = cut_lineage(
        df.withColumn("_tie", tie)
        .repartitionByRange(n, F.col(order_by), F.col("_tie"))
        .sortWithinPartitions(order_by, "_tie")
    )
    ranged = (
        sorted_ranges
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + F.col("_pos")).alias(name), *df.columns)
    )
