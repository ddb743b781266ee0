"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these schemas so that a malformed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# One vehicle resource as the feed sends it. ``links`` and any attribute not
# listed are ignored. Text fields are variants, which keep the kind of the JSON
# value: a number sent as a label is not text.
RESOURCE = T.StructType(
    [
        T.StructField("id", T.VariantType()),
        T.StructField("type", T.VariantType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("bearing", T.DoubleType()),
                    T.StructField("current_status", T.VariantType()),
                    T.StructField("current_stop_sequence", T.IntegerType()),
                    T.StructField("label", T.VariantType()),
                    T.StructField("latitude", T.DoubleType()),
                    T.StructField("longitude", T.DoubleType()),
                    T.StructField("speed", T.DoubleType()),
                    T.StructField("updated_at", T.VariantType()),
                ]
            ),
        ),
        T.StructField(
            "relationships",
            T.StructType(
                [
                    T.StructField(
                        name,
                        T.StructType(
                            [T.StructField("data", T.StructType([T.StructField("id", T.VariantType())]))]
                        ),
                    )
                    for name in ("route", "stop", "trip")
                ]
            ),
        ),
    ]
)

# The flat position record, in the order the consumer publishes it.
POSITION_FIELDS = [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("current_stop_sequence", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("speed", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("stop", T.StringType()),
    T.StructField("trip", T.StringType()),
]
POSITION_COLUMNS = [f.name for f in POSITION_FIELDS]

# Archived position history: the flat record plus its ingest sequence number.
POSITION_LOG = T.StructType([T.StructField("seq", T.LongType())] + POSITION_FIELDS)

# The message log, with the columns of a Kafka stream source.
FEED_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_KEY = ["topic", "partition", "offset"]

# Raw capture files: a session's bytes, cut anywhere.
CAPTURE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("capture_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# Captured server-sent-event lines, one row per line.
SSE_LINES = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Count snapshots read back as text, one row per CSV line.
COUNT_SNAPSHOT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("trip", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("count", T.StringType()),
    ]
)

# A headerless position-count CSV file: positional fields.
POSITION_COUNTS_CSV = T.StructType(
    [
        T.StructField("trip", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

STATUS_COUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)

TRIP_DISTANCE = T.StructType(
    [T.StructField("trip", T.StringType()), T.StructField("total_distance_km", T.DoubleType())]
)

# Decoded positions keyed by their place in the message log.
DECODED_POSITIONS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
    + POSITION_FIELDS
)

# The streamed position history: decoded positions plus their UTC day,
# which is also the folder partition.
POSITION_HISTORY = T.StructType(DECODED_POSITIONS.fields + [T.StructField("day", T.DateType())])
