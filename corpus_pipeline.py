"""From raw documents to training shards: good texts, one of each near-duplicate group, no benchmark passages, mixed by source.

Each stage takes the documents that the one before has left and returns
documents with the same columns; the last adds the shard.  ``run`` writes every stage to
the shared folder and reads it again, so a lost executor costs no more than the present stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.decontamination import drop_contaminated
from farebox.llm.jobs import quality_model
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import drop_near_duplicates
from farebox.llm.quality import score_quality
from farebox.llm.sharding import assign_shards
from farebox.session import new_run_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, quality_model(spark, tables_dir)).filter("score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard that they are written to."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_clean_of_benchmark),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
