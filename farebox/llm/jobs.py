"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.alignment import align_tokens
from farebox.llm.collocations import collocations, frequent_phrases
from farebox.llm.decontamination import benchmark_passages
from farebox.llm.mixing import mix_copies
from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.personal_data import personal_data
from farebox.llm.quality import QualityModel, score_quality, train_quality
from farebox.llm.rules import apply_rules
from farebox.llm.secrets import find_secrets
from farebox.llm.sharding import assign_shards, number_in_shards, stored_bytes
from farebox.llm.toxicity import score_toxicity, train_toxicity
from farebox.llm.warc import read_archives, write_archives
from farebox.session import cut_lineage, new_run_dir, read_table

SHARDS = 16


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, copies of a text together, with their place in the shard."""
    docs = read_table(spark, tables_dir, "documents")
    sharded = assign_shards(docs, SHARDS).select(
        "doc_id", stored_bytes(F.col("text")).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard",
    )
    return number_in_shards(sharded).withColumn("grown_shard", F.lit(None).cast("int"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the document of each group to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    mixed = mix_copies(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of benchmark items: words hit and the items that occur."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = benchmark_passages(docs, benchmark, carry=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """A quality model from the documents and the positive labels outside fold 1 of 3, which stays for tests."""
    labels = read_table(spark, tables_dir, "labels").filter(fold(3) != 1)
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    return train_quality(read_table(spark, tables_dir, "documents"), trusted)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, 0 to 1, and whether its label was held out of training."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir), carry=["doc_id"]).select("row.doc_id", "score")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, 0 to 1; labels of fold 2 of 4 are held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").filter(fold(4) != 2))
    scored = score_toxicity(docs, model, carry=["doc_id"]).select("row.doc_id", "score")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, language distances and the verdict for every document."""
    found = apply_rules(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kinds_distance", "common_distance")


def listed_spans(found: DataFrame, main: list[str]) -> DataFrame:
    """Counts of the ``main`` kinds of spans, a digest of these, and all spans as text."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "row.doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in main],
        F.sha2(listed(of(*main)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the four main kinds."""
    return listed_spans(personal_data(read_table(spark, tables_dir, "documents"), carry=["doc_id"]), ["email", "ip", "card", "phone"])


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document, with counts of the three main kinds."""
    return listed_spans(find_secrets(read_table(spark, tables_dir, "documents"), carry=["doc_id"]), ["assign", "access", "hex"])


def rank_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(cut_lineage(frequent_phrases(read_table(spark, tables_dir, "documents"))))


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual their pairs of tokens are in the corpus.

    ``tokenizers`` is the folder of both vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", carry=["doc_id"], digest=True)
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
