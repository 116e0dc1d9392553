"""farebox: trip-record analytics on Apache Spark.

Loads monthly trip CSV files in batches or as streams, audits and cleans them,
publishes them to a Parquet lake or catalog tables, lays them out as
partitioned and clustered tables, answers zone-lookup and daily-summary
queries, and trains, evaluates, explains, tunes and serves a linear tip
model.  Everything is expressed with DataFrames, Spark SQL, Structured
Streaming and MLlib so that Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"
