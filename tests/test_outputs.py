"""game_metrics and message_flow against their expected-result SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from arenalake.operators import flow
from arenalake.plans import reports
from tests.compare import diff_rows, duckdb_rows, read_sql

LOBBY = "etl_id string, msg_id string, timestamp timestamp_ntz, game_token string, user_token string, superhero_id bigint, superhero_attack bigint, superhero_health bigint"
GAME = "etl_id string, msg_id string, timestamp timestamp_ntz, game_token string, user_token string, action string, enemy_token string, enemy_damage bigint, enemy_health_prior bigint, enemy_health_post bigint"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_message_flow_matches_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    df = reports.message_flow_report(spark, d)
    cols, rows = duckdb_rows(read_sql(flow.__file__, "message_flow"), d, ["log_meta", "buffer_meta", "etl_meta"])
    assert df.columns == cols == flow.MESSAGE_FLOW_COLUMNS
    assert diff_rows(df.collect(), rows) == ""


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_message_flow_fan_out_and_nulls(spark):
    log = spark.createDataFrame([
        ("r1", "m1", "INFO", _t("2024-01-01T10:00:00"), "svc", "x"),
        ("r1", None, "INFO", _t("2024-01-01T10:00:00"), "svc", "service line"),
        ("r9", "m2", "INFO", None, "svc", "y"),
    ], "etl_id string, msg_id string, level string, timestamp timestamp_ntz, name string, log_message string")
    buf = spark.createDataFrame([
        ("r1", "m1", None, "[]", "k", 1, 0, 1, 100, _t("2024-01-01T10:00:01"), 0, "t", True),
        ("r2", "m1", None, "[]", "k", 2, 0, 1, 100, _t("2024-01-01T10:00:02"), 0, "t", True),
    ], "etl_id string, msg_id string, checksum string, headers string, key string, offset bigint, partition bigint, serialized_key_size bigint, serialized_value_size bigint, timestamp timestamp_ntz, timestamp_type bigint, topic string, _is_protocol boolean")
    runs = spark.createDataFrame([
        ("r1", "loader", "stream", _t("2024-01-01T10:00:00"), None),
        ("r1", "loader", "stream", _t("2024-01-01T10:00:00"), _t("2024-01-01T10:05:00")),
    ], "etl_id string, service string, mode string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz")
    rows = flow.message_flow(log, buf, runs).collect()
    assert sum(1 for r in rows if r.msg_id == "m1") == 4
    nulls = [r for r in rows if r.msg_id is None]
    assert len(nulls) == 2 and all(r.buffer_timestamp is None for r in nulls)
    m2 = [r for r in rows if r.msg_id == "m2"]
    assert len(m2) == 1 and m2[0].year is None and m2[0].etl_service is None
