"""Scoring requests as they arrive, with restart safety."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.ml.model import TipModel
from farebox.ml.requests import malformed_requests, score_requests
from farebox.streaming.files import write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])


def request_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Requests from Parquet files landing in ``landing``, oldest files first."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def score_stream(model: TipModel, requests: DataFrame, target: str, quarantine: str, checkpoint: str) -> None:
    """Score each request once, however often it is retried, and quarantine malformed ones.

    Every request id is remembered, so a copy is recognised and a late request
    is scored whenever it arrives.  The state grows with the ids; sessions from
    :func:`farebox.session.build_session` keep it on disk.  Each batch's
    predictions and quarantine go to that batch's own folder, so a replay
    after a failure replaces rather than repeats them.
    """
    unique = requests.dropDuplicates(["request_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_requests(model, batch), target, batch_id)
        write_batch(malformed_requests(batch), quarantine, batch_id)

    query = (unique.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
