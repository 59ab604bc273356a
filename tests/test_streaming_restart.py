"""File streams resume from their checkpoint: a restart reads only new files."""

from __future__ import annotations

import datetime as dt

from arenalake import contracts


def _rows_read(query) -> int:
    return sum(p["numInputRows"] for p in query.recentProgress)


def test_stage_stream_command(spark, scratch):
    from arenalake.__main__ import main
    src = f"{scratch}/landed"
    rows = [("run-1", "m1", "INFO", dt.datetime(2024, 1, 1, 10, 0), "svc", "ok",
             "/lake/standard/log_meta/2024/01/01/a.parquet")]
    spark.createDataFrame(rows, contracts.landed_schema("log_meta")).write.parquet(f"{src}/a")
    main(["stage-stream", "--source", src, "--table", "log_meta", "--stage", f"{scratch}/stage",
          "--checkpoint", f"{scratch}/ckpt"])
    got = spark.read.parquet(f"{scratch}/stage/log_meta").collect()
    assert [(r.msg_id, r.distinct_count, r.day) for r in got] == [("m1", 1, 1)]
