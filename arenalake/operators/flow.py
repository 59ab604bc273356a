"""Message trail: each logged message lined up with its queue-broker records
and with the loader run that landed the log row.

Every staged log row survives, once per matching broker record and run row;
missing matches stay null. The broker row's own ``etl_id`` plays no part: the
run comes from the log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions import date_parts
from arenalake.operators.joins import left_join_keyed
from arenalake.operators.staging import distinct_payload

MESSAGE_FLOW_COLUMNS = [
    "etl_id", "msg_id", "log_timestamp", "buffer_timestamp", "etl_timestamp_start",
    "etl_timestamp_end", "buffer_content_size", "etl_service", "etl_mode", "year", "month", "day",
]


def message_flow(log: DataFrame, buffer: DataFrame, runs: DataFrame) -> DataFrame:
    """The message trail from landed or staged log, broker and run rows."""
    log = distinct_payload(log, "log_meta").select(
        "etl_id", "msg_id", F.col("timestamp").alias("log_timestamp"))
    records = distinct_payload(buffer, "buffer_meta").select(
        "msg_id", F.col("timestamp").alias("buffer_timestamp"),
        F.col("serialized_value_size").alias("buffer_content_size"))
    loads = distinct_payload(runs, "etl_meta").select(
        "etl_id", F.col("timestamp_start").alias("etl_timestamp_start"),
        F.col("timestamp_end").alias("etl_timestamp_end"),
        F.col("service").alias("etl_service"), F.col("mode").alias("etl_mode"))
    trail = left_join_keyed(log, records, ["msg_id"])
    trail = left_join_keyed(trail, loads, ["etl_id"])
    return trail.select(
        "etl_id", "msg_id", "log_timestamp", "buffer_timestamp", "etl_timestamp_start",
        "etl_timestamp_end", "buffer_content_size", "etl_service", "etl_mode",
        *date_parts("log_timestamp"),
    )
