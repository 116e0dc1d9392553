"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.indexing import with_row_index
from farebox.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, carry ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``most`` times its source;
    what is cut off there goes to the others by weight.  Every target is therefore
    the smaller of that limit and the weight times one common level, and the level
    is found by a few sums over the table of sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_row_index(sources.withColumn("_order", F.struct(F.col("source").isNull().alias("last"), "source")), "_order")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("index") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.select("source", "source_size", weight.cast("double").alias("weight")))
    limit = F.col("source_size") * most
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        capped = limit <= F.col("weight") * level if level else F.col("source_size") == 0
        row = ranked.agg(F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if not row[1] or row[2] == full:
            break
        level, full = (total * share - (row[0] or 0)) / row[1], row[2]
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def mix_copies(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
               seed: int = 7, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each row: ``row`` (the input row), ``size``, ``source_size``, ``target``, ``copies``.

    Within a source every document is expected equally often: target over
    source size.  The documents are put in order of size, the expected copies are
    summed up along that order from one random offset of the source, and a document is taken once
    for every whole number its stretch crosses.  The order spreads the sizes evenly over the sample,
    so a source misses its target by about one large document at most.

    The same rows and seed give the same mix.  Null texts have size 0; null
    sources are a source of their own; rows repeated with id and text are taken equally often.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("content"), count_words(F.col(text)).alias("size"),
    )
    key = ["source", "id", "content", "size"]
    sizes = cut_lineage(keyed.groupBy(*key).count())
    targets = cut_lineage(source_targets(sizes.select("source", (F.col("size") * F.col("count")).alias("size")), weights, share, most))
    ordered = with_row_index(
        sizes.select(*key, F.struct(F.col("source").isNull().alias("last"), "source", "size", F.xxhash64(F.lit(seed), "id").alias("mix")).alias("_order")),
        "_order", "_place",
    )
    first = ordered.groupBy("source").agg(F.min("_place").alias("_first")).withColumnRenamed("source", "_source")
    # Read from a table of its own, the small side leaves the join free to split a source that holds many rows.
    first = cut_lineage(first.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("_source", F.lit(""))), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("_place") - F.col("_first")
    taken = ordered.join(first, F.col("source").eqNullSafe(F.col("_source"))).select(
        *key, "source_size", "target",
        (F.floor(expected * (place + 1) + offset) - F.floor(expected * place + offset)).alias("copies"),
    )
    left, right = keyed.alias("k"), taken.alias("t")
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"t.{c}")) for c in key]
    return left.join(right, same).select("k.row", "k.size", "t.source_size", "t.target", "t.copies")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row as often as :func:`mix_copies` takes it, with the input's columns."""
    mixed = mix_copies(docs, **options).filter("copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
