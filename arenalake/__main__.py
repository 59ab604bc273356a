"""Command line for the lake jobs, for use with spark-submit.

  python -m arenalake stage    --standard ROOT --stage ROOT --table T --start D --end D [--lookback N]
  python -m arenalake outputs  --stage ROOT --output ROOT [--start D --end D]
  python -m arenalake refresh  --standard ROOT --stage ROOT --output ROOT --start D --end D
  python -m arenalake bronze   --stage ROOT --table T --d0 D --d1 D --location ROOT
  python -m arenalake validate --raw ROOT --out PATH
  python -m arenalake compact  --path PATH --table T [--max-records N]
  python -m arenalake stage-stream --source ROOT --table T --stage ROOT --checkpoint PATH [--continuous]
"""

from __future__ import annotations

import argparse

from arenalake import contracts
from arenalake.operators import quality
from arenalake.plans import jobs
from arenalake.session import session
from arenalake.sources import read_raw_files


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="arenalake")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("stage")
    s.add_argument("--standard", required=True)
    s.add_argument("--stage", required=True)
    s.add_argument("--table", required=True, choices=list(contracts.TABLES))
    s.add_argument("--start", required=True)
    s.add_argument("--end", required=True)
    s.add_argument("--lookback", type=int, default=1)
    o = sub.add_parser("outputs")
    o.add_argument("--stage", required=True)
    o.add_argument("--output", required=True)
    o.add_argument("--start")
    o.add_argument("--end")
    r = sub.add_parser("refresh")
    r.add_argument("--standard", required=True)
    r.add_argument("--stage", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--start", required=True)
    r.add_argument("--end", required=True)
    b = sub.add_parser("bronze")
    b.add_argument("--stage", required=True)
    b.add_argument("--table", required=True, choices=list(contracts.TABLES))
    b.add_argument("--d0", required=True)
    b.add_argument("--d1", required=True)
    b.add_argument("--location", required=True)
    v = sub.add_parser("validate")
    v.add_argument("--raw", required=True)
    v.add_argument("--out", required=True)
    c = sub.add_parser("compact")
    c.add_argument("--path", required=True)
    c.add_argument("--table", required=True, choices=list(contracts.TABLES))
    c.add_argument("--max-records", type=int, default=1_000_000)
    st = sub.add_parser("stage-stream")
    st.add_argument("--source", required=True)
    st.add_argument("--table", required=True, choices=list(contracts.TABLES))
    st.add_argument("--stage", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--lookback", type=int, default=1)
    st.add_argument("--continuous", action="store_true")
    args = p.parse_args(argv)

    spark = session(f"arenalake-{args.command}")
    if args.command == "stage":
        lake = jobs.Lake(standard=args.standard, stage=args.stage, output="")
        jobs.stage_table(spark, lake, args.table, args.start, args.end, args.lookback)
    elif args.command == "outputs":
        jobs.build_outputs(spark, jobs.Lake(standard="", stage=args.stage, output=args.output), args.start, args.end)
    elif args.command == "refresh":
        lake = jobs.Lake(standard=args.standard, stage=args.stage, output=args.output)
        jobs.daily_refresh(spark, lake, start=args.start, end=args.end).show(1000, truncate=False)
    elif args.command == "bronze":
        lake = jobs.Lake(standard="", stage=args.stage, output="")
        jobs.publish_bronze(spark, lake, args.table, args.d0, args.d1, args.location)
    elif args.command == "validate":
        quality.validate_zone(read_raw_files(spark, args.raw)).write.mode("overwrite").parquet(args.out)
    elif args.command == "compact":
        jobs.compact_partitions(spark, args.path, contracts.staged_schema(args.table), args.max_records)
    elif args.command == "stage-stream":
        from arenalake.streaming.incremental import start_incremental_stage
        start_incremental_stage(
            spark, args.source, args.table, f"{args.stage.rstrip('/')}/{args.table}", args.checkpoint,
            lookback_days=args.lookback, available_now=not args.continuous,
        ).awaitTermination()


if __name__ == "__main__":
    main()
