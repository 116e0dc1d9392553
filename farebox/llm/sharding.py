"""Sharding: documents dealt to shards of near-equal bytes, copies of a text kept together."""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.indexing import with_row_index
from farebox.session import cut_lineage


def differencing(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each size, by Karmarkar-Karp differencing.

    Every size begins as a partial partition of its own.  The two partial
    partitions with the largest spread are combined again and again, the
    fullest part of one with the emptiest of the other, until one is left.
    """
    order = count()
    heap = [(-size, next(order), [(size, i)] + [(0, None)] * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # A part's members are a tree of pairs, so combining takes no copying.
        both = [(a + b, m if n is None else n if m is None else (m, n))
                for (a, m), (b, n) in zip(one, reversed(other), strict=True)]
        both.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], next(order), both))
    found = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        left = [members]
        while left:
            member = left.pop()
            if isinstance(member, tuple):
                left += member
            elif member is not None:
                found[member] = part
    return found


def stored_bytes(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and one for the line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 16, cells: int = 4096,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) so that the shards' bytes are nearly equal.

    Copies of a text are indivisible and go to one shard.  The partitioning
    itself sees a bounded number of items at any corpus size: a text whose
    copies take more than 1/``cells`` of all bytes is an item, and the others
    share ``cells`` items by their hash.  Only copies that take more than a
    whole shard's share are divided, by document id, since no balance exists otherwise.

    Null texts count as empty.  Repeated rows stay together.  An input column
    ``shard`` is replaced.  An empty table gives an empty table.
    """
    columns = [c for c in docs.columns if c != "shard"]
    keyed = docs.select(
        F.struct(*columns).alias("row"),
        stored_bytes(F.col(text)).alias("bytes"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("copies"),
        F.xxhash64(doc_id).alias("member"),
    )
    facts = cut_lineage(keyed.select("bytes", "copies", "member"))
    total = facts.agg(F.sum("bytes")).first()[0] or 0

    grouped = facts.groupBy("copies").agg(F.sum("bytes").alias("bytes"))
    large = grouped.filter(F.col("bytes") * cells > total).collect()  # fewer than ``cells``
    pieces = {r["copies"]: -(-r["bytes"] * shards * 4 // total) for r in large if r["bytes"] * shards > total}
    spark = docs.sparkSession
    known = spark.createDataFrame([(r["copies"], pieces.get(r["copies"], 1)) for r in large], "copies long, pieces long")

    def with_item(df: DataFrame) -> DataFrame:
        alone = F.col("pieces").isNotNull()
        return df.join(F.broadcast(known), "copies", "left").withColumn(
            "item",
            F.when(alone, F.struct(F.col("copies").alias("key"), F.pmod("member", "pieces").alias("piece")))
            .otherwise(F.struct(F.pmod("copies", F.lit(cells)).alias("key"), F.lit(-1).cast("long").alias("piece"))),
        )

    items = with_item(facts).groupBy("item").agg(F.sum("bytes").alias("bytes")).orderBy("item").collect()
    parts = differencing([r["bytes"] for r in items], shards)
    dealt = spark.createDataFrame(
        [((r["item"]["key"], r["item"]["piece"]), part) for r, part in zip(items, parts, strict=True)],
        "item struct<key: long, piece: long>, shard int",
    )
    return with_item(keyed).join(F.broadcast(dealt), "item").select("row.*", "shard")


def number_in_shards(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``slot``: each row's place in its shard, gapless from 0, in an order mixed by a hash of the id.

    The rows are sorted as a whole, over all tasks, so a shard may be of any size.
    """
    order = F.struct("shard", F.xxhash64(doc_id).alias("mix"))
    placed = with_row_index(docs.withColumn("_order", order), "_order", "_place")
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(*docs.columns, (F.col("_place") - F.col("_first")).alias("slot"))
