"""Column names and types of the trip records and their companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a yellow trip file, in the order the monthly files carry them.
YELLOW_CSV_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Codes stored as whole numbers; every other non-time, non-flag column is a double.
LONG_COLUMNS = frozenset({"VendorID", "PULocationID", "DOLocationID", "payment_type", "trip_type"})
STRING_COLUMNS = frozenset({"store_and_fwd_flag"})

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"


def csv_type(column: str) -> str:
    """Spark type name a trip CSV column is parsed as."""
    if column.endswith("_datetime"):
        return "timestamp_ntz"
    if column in LONG_COLUMNS:
        return "long"
    if column in STRING_COLUMNS:
        return "string"
    return "double"


def csv_schema(columns) -> T.StructType:
    """Declared schema for trip CSV columns, by the rule of :func:`csv_type`."""
    names = {"timestamp_ntz": T.TimestampNTZType(), "long": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}
    return T.StructType([T.StructField(c, names[csv_type(c)], True) for c in columns])


YELLOW_CSV_SCHEMA = csv_schema(YELLOW_CSV_COLUMNS)

ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Feature table of the tip model: seven features, the label, and the trip key.
NUMERIC_FEATURES = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORY_FEATURES = ("PULocationID", "DOLocationID", "payment_type")
LABEL = "tip_amount"
TRIP_KEY = "trip_id"
FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), True),
    T.StructField("passenger_count", T.LongType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("PULocationID", T.StringType(), True),
    T.StructField("DOLocationID", T.StringType(), True),
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("tolls_amount", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
])
