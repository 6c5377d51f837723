"""Read CDC messages from Kafka or a Parquet archive of Kafka records, using a common schema."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.positions import EARLIEST
from landfall.location import Location

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp_ntz, time_type int"
)

# Extra column on archive streams: each record's source file path, relative to the archive root.
ARCHIVE_FILE = "archive_file"

# The Kafka connector's sentinel value for a partition's earliest available offset.
_KAFKA_EARLIEST = -2
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# By default, Spark silently skips new files more than a week older than the newest file seen.
_MAX_FILE_AGE = "36500d"


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema, with timestamps in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("msg_time"),
        F.col("timestampType").alias("time_type"),
    )


def format_starting_offsets(position: str, partition_counts: Mapping[str, int]) -> str:
    """Format a ledger position as the Kafka connector's ``startingOffsets`` option.

    The option must list exactly the partitions of the subscribed topics, so their partition counts
    are required. Partitions missing from the position start at their earliest offset.
    """
    if position == EARLIEST:
        return EARLIEST
    offsets = json.loads(position)
    return json.dumps(
        {
            topic: {
                p: offsets.get(topic, {}).get(str(p), _KAFKA_EARLIEST)
                for p in range(count)
            }
            for topic, count in partition_counts.items()
        }
    )


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics, starting at the earliest offsets unless resuming from a checkpoint.

    Requires Spark's Kafka connector package. ``options``, such as ``maxOffsetsPerTrigger`` or
    credentials, are passed to the connector unchanged. Large Kafka partitions are split across tasks.
    """
    if not topics:
        raise ValueError("name at least one topic to subscribe to")
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": EARLIEST,
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def read_archive_stream(
    archive: Location,
    topics: Sequence[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream archived records from a Parquet file or folder, including files added to the folder.

    Batches are limited to ``files_per_batch`` files if set, or to a size that scales with the cluster.
    """
    spark = archive.spark
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is None:
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    root = archive.parent if archive.is_file() else archive
    source = archive if root is archive else root / f"{{{archive.name}}}"
    relative_path = F.substr("_metadata.file_path", F.lit(len(root.qualified_path) + 1))
    return _filter_topics(
        reader.parquet(source.path).withColumn(ARCHIVE_FILE, relative_path), topics
    )


def read_archive(archive: Location, topics: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet file or folder of archived records as a batch DataFrame."""
    return _filter_topics(
        archive.spark.read.schema(MESSAGE_SCHEMA).parquet(archive.path), topics
    )


def _filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages
