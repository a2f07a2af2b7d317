"""Inputs: queue topics (Kafka, or a table dump of one) and export files."""
from adpair.sources.topics import (
    decode_records,
    distinct_records,
    kafka_options,
    read_kafka,
    records_from_offsets,
)

__all__ = [
    "decode_records",
    "distinct_records",
    "kafka_options",
    "read_kafka",
    "records_from_offsets",
]
