"""Column names and declared schemas of the telemetry tables.

Schemas are fixed and declared: nothing is inferred, so a stream can start
before its first file exists and a malformed message never changes a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka record schema: the seven columns a topic source delivers.
TOPIC_SCHEMA = T.StructType(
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

BRONZE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "payload",
    "mqtt_enqueued_timestamp",
    "ingress_timestamp",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("mqtt_enqueued_timestamp", T.TimestampType()),
        T.StructField("ingress_timestamp", T.TimestampType()),
    ]
)

# The location lookup the bridge attaches; readme is parsed but not kept.
LOCATION_FIELDS = [
    "ip",
    "hostname",
    "city",
    "region",
    "country",
    "loc",
    "org",
    "postal",
    "timezone",
]

CORRUPT = "_corrupt_record"

# Envelope: {"timestamp": <epoch ns>, "reading": "<JSON text>"}.  Both are read
# as strings: a JSON number or object read into a string keeps its JSON text,
# so a quoted or bare timestamp and a nested or embedded reading all decode.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("chip_id", T.StringType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temperature", T.ArrayType(T.DoubleType())),
        T.StructField("location", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LOCATION_FIELDS + ["readme"]]
    + [T.StructField(CORRUPT, T.StringType())]
)

SILVER_COLUMNS = [
    "event_timestamp",
    "chip_id",
    "altitude",
    "pressure",
    "temperature",
] + LOCATION_FIELDS

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("chip_id", T.StringType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temperature", T.ArrayType(T.DoubleType())),
    ]
    + [T.StructField(name, T.StringType()) for name in LOCATION_FIELDS]
)

LINEAGE_COLUMNS = ["partition", "offset", "ingress_timestamp"]

ANOMALY_EXTRA_COLUMNS = [
    "temp_c",
    "temp_f",
    "prev_temp_c",
    "temp_change_rate",
    "pressure_change_rate",
    "is_anomaly",
]

ANOMALY_COLUMNS = SILVER_COLUMNS + ANOMALY_EXTRA_COLUMNS

GOLD_COLUMNS = ["start", "end", "avg_c", "avg_f", "avg_altitude", "avg_pressure"]
