"""Message topics backed by a Parquet directory or by Kafka (kafka://HOST:PORT[,HOST:PORT]/TOPIC).

Kafka topics require the spark-sql-kafka connector on the classpath.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.schema import MESSAGES_SCHEMA
from wearline.session import BATCH_BYTES, BATCH_ROWS, limit
from wearline.sources.folders import SharedPath

# Kafka offsets are only ordered within a partition, so the publisher sends each message's seq in a header.
# The fallback, offset * _MAX_PARTITIONS + partition, is unique across the topic and increasing per key.
_MAX_PARTITIONS = 2**16


def is_kafka(topic: str) -> bool:
    return topic.startswith("kafka://")


def build_kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Build connector options with the topic name under `topic_option`. Query parameters are passed through."""
    url = urlsplit(topic)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"Expected kafka://HOST:PORT/TOPIC, not {topic}.")
    return {
        "kafka.bootstrap.servers": url.netloc,
        topic_option: url.path.strip("/"),
    } | dict(parse_qsl(url.query))


def from_kafka_records(
    records_df: DataFrame, text_column: str = "payload"
) -> DataFrame:
    """Convert Kafka records, which must include headers, to (seq, ts, text) rows."""
    header_seq_expr = "try_cast(string(get(filter(headers, header -> header.key = 'seq'), 0).value) AS bigint)"
    seq_expr = (
        f"nvl({header_seq_expr}, `offset` * {_MAX_PARTITIONS} + `partition`) AS seq"
    )
    return records_df.selectExpr(
        seq_expr, "timestamp AS ts", f"string(value) AS {text_column}"
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by `seq` because brokers only preserve send order."""
    sorted_df = messages_df.repartition("message_key").sortWithinPartitions("seq")
    headers_expr = (
        "array(named_struct('key', 'seq', 'value', binary(string(seq)))) AS headers"
    )
    return sorted_df.selectExpr("message_key AS key", "payload AS value", headers_expr)


def read_topic(
    spark: SparkSession,
    topic: str,
    schema: str = MESSAGES_SCHEMA,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a topic as a stream. Kafka topics start from the latest offset.

    Files are read in size-limited batches unless `whole_backlog` is set. Files published together have
    no ordering guarantee, so order-sensitive consumers must read them in a single batch.
    """
    if is_kafka(topic):
        options = {"startingOffsets": "latest", "includeHeaders": True}
        options |= {
            "maxOffsetsPerTrigger": limit(spark, BATCH_ROWS)
        } | build_kafka_options(topic, "subscribe")
        field_names = StructType.fromDDL(schema).names
        if len(field_names) != 3:
            raise ValueError(
                f"A Kafka topic gives (seq, ts, text) rows, not ({schema})."
            )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load(), field_names[2]
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", limit(spark, BATCH_BYTES))
    if SharedPath(spark, topic).is_file():
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        parent, separator, filename = topic.rpartition("/")
        topic = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(topic)


def send_to_kafka(messages_df: DataFrame, topic: str) -> None:
    """Write each row's `payload` to Kafka, keyed by `message_key`."""
    to_kafka_records(messages_df).write.format("kafka").options(
        **build_kafka_options(topic, "topic")
    ).save()
