"""Explicit schemas of the tables and records; nothing is ever inferred."""

from pyspark.sql import types as T

# Ingested fix table in_gps (append log); key (id, timestamp).
FIX = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),  # recorded time, epoch seconds
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("event", T.TimestampType()),  # send time: the event time
    ]
)
FIX_COLUMNS = [f.name for f in FIX.fields]

# Contact table out_nearby (append log); key (id, nearby, timestamp).
CONTACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nearby", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),  # window end - 1 ms
        T.StructField("event", T.TimestampType()),  # emission time
    ]
)
CONTACT_COLUMNS = [f.name for f in CONTACT.fields]

# Raw topic records as a broker source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Raw trip archive, one row per text line.
TRACK_LINE = T.StructType(
    [
        T.StructField("device_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Viewers asking to follow a device from a cursor.
FOLLOW_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("viewer_id", T.LongType()),
        T.StructField("cursor", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Polyline of one segment: a list of [latitude, longitude] pairs.
POINTS = T.ArrayType(T.ArrayType(T.DoubleType()))
