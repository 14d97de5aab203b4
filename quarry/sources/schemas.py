"""Declared schemas of the input tables.

Reading with a declared schema skips inference, keeps types stable when a
file happens to hold only NULLs in a column, and lets streaming sources start
without a sample.
"""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVIE_CATALOG = _schema(
    ("movie_id", LongType()), ("title", StringType()), ("original_title", StringType()),
    ("year", StringType()), ("rating_score", DoubleType()), ("rating_count", DoubleType()),
    ("collect_count", LongType()), ("genres", StringType()), ("directors", StringType()),
    ("countries", StringType()), ("summary", StringType()))

TEXT_LINES = _schema(
    ("line_id", LongType()), ("source", StringType()), ("line_no", IntegerType()),
    ("value", StringType()))

API_REQUESTS = _schema(
    ("request_id", StringType()), ("ts", TimestampType()), ("received_at", TimestampType()),
    ("client_ip", StringType()), ("method", StringType()), ("path", StringType()),
    ("status", IntegerType()), ("latency_ms", DoubleType()), ("bytes_sent", LongType()),
    ("pod", StringType()), ("user_agent", StringType()))

CPU_SAMPLES = _schema(
    ("instance", StringType()), ("cpu", StringType()), ("mode", StringType()),
    ("ts", TimestampType()), ("value", DoubleType()))

NODE_MEMORY_SAMPLES = _schema(
    ("metric", StringType()), ("instance", StringType()), ("ts", TimestampType()),
    ("value", DoubleType()))

CONTAINER_MEMORY_SAMPLES = _schema(
    ("namespace", StringType()), ("pod", StringType()), ("container", StringType()),
    ("instance", StringType()), ("ts", TimestampType()), ("value", DoubleType()))

DIGIT_IMAGES = _schema(
    ("image_id", LongType()), ("split", StringType()), ("label", IntegerType()),
    ("pixels", ArrayType(IntegerType())))

SCHEMAS = {
    "movie_catalog": MOVIE_CATALOG,
    "text_lines": TEXT_LINES,
    "api_requests": API_REQUESTS,
    "cpu_samples": CPU_SAMPLES,
    "node_memory_samples": NODE_MEMORY_SAMPLES,
    "worker_cpu_samples": CPU_SAMPLES,
    "container_memory_samples": CONTAINER_MEMORY_SAMPLES,
    "container_cpu_samples": CONTAINER_MEMORY_SAMPLES,
    "digit_images": DIGIT_IMAGES,
    "digit_images_full": DIGIT_IMAGES,
}
