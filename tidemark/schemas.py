"""Schemas of the log archive and of the state tables kept beside it."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RECORDS = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestamp_type", IntegerType()),
)

BOUNDS = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("earliest_offset", LongType()),
    ("latest_offset", LongType()),
    ("observed_at", TimestampType()),
)

OFFSETS = _schema(
    ("group_id", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("next_offset", LongType()),
    ("seq", LongType()),
    ("committed_at", TimestampType()),
    ("metadata", StringType()),
)

JOURNAL = _schema(
    ("group_id", StringType()),
    ("batch_key", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("from_offset", LongType()),
    ("until_offset", LongType()),
    ("status", IntegerType()),
    ("seq", LongType()),
    ("written_at", TimestampType()),
)

MANIFEST = _schema(
    ("group_id", StringType()),
    ("batch_key", StringType()),
    ("attempt", IntegerType()),
    ("path", StringType()),
    ("file_count", IntegerType()),
    ("byte_size", LongType()),
    ("has_success", BooleanType()),
    ("written_at", TimestampType()),
)

REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_by", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("from_offset", LongType()),
    ("until_offset", LongType()),
    ("requested_at", TimestampType()),
    ("note", StringType()),
)

GROUPS = _schema(
    ("group_id", StringType()),
    ("subscribed_topics", ArrayType(StringType())),
    ("auto_offset_reset", StringType()),
    ("on_missing", StringType()),
    ("max_rate_per_partition", IntegerType()),
    ("batch_interval_ms", IntegerType()),
    ("concurrent_jobs", IntegerType()),
    ("output_path", StringType()),
    ("created_at", TimestampType()),
)

TOPICS = _schema(
    ("topic", StringType()),
    ("cleanup_policy", StringType()),
    ("retention_hours", IntegerType()),
    ("timestamp_type", StringType()),
    ("created_at", TimestampType()),
    ("description", StringType()),
)

RANGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("from_offset", LongType()),
    ("until_offset", LongType()),
)

# Keys of a record, a partition, a group partition and a journal entry.
RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]
POSITION_KEY = ["group_id", "topic", "partition"]
ENTRY_KEY = ["group_id", "batch_key", "topic", "partition", "from_offset", "until_offset"]
