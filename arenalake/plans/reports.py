"""Reports over a folder of landed tables, one ``<name>.parquet`` per table.

Each function takes a SparkSession and the folder, reads the tables it needs
with their declared schemas and returns a lazy DataFrame; nothing runs until
the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import contracts
from arenalake.functions import landing_date
from arenalake.operators import delivery, fair_play, flow, games, graph, lake_reports, logs, metrics, models, offsets, quality, staging
from arenalake.sources import read_landed_table, read_table


def game_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game metrics per lobby join over all landed lobby and turn rows."""
    return metrics.game_metrics(
        read_table(spark, tables_dir, "lib_server_lobby"),
        read_table(spark, tables_dir, "lib_server_game"),
    )


def message_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message trail over all landed log, broker and run rows."""
    return flow.message_flow(
        read_table(spark, tables_dir, "log_meta"),
        read_table(spark, tables_dir, "buffer_meta"),
        read_table(spark, tables_dir, "etl_meta"),
    )


def _staged(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return staging.stage_rows(read_table(spark, tables_dir, table), table)


def stage_buffer_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged broker records: one row per distinct payload with its copy count."""
    return _staged(spark, tables_dir, "buffer_meta")


def stage_etl_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged loader runs: one row per distinct payload with its copy count."""
    return _staged(spark, tables_dir, "etl_meta")


def stage_log_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged log lines: one row per distinct payload with its copy count."""
    return _staged(spark, tables_dir, "log_meta")


def stage_game_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged turns: one row per distinct payload with its copy count."""
    return _staged(spark, tables_dir, "lib_server_game")


def stage_lobby_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lobby joins: one row per distinct payload with its copy count."""
    return _staged(spark, tables_dir, "lib_server_lobby")


def scan_day_range_report(
    spark: SparkSession, tables_dir: str, start=None, end=None, table: str = "log_meta",
) -> DataFrame:
    """Landed rows of one table for an inclusive range of landing dates, with
    the landing date attached; by default the whole landed range."""
    landed = read_table(spark, tables_dir, table)
    if start is None or end is None:
        bounds = landed.select(landing_date(contracts.PATH_COLUMN).alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        start = start or bounds.lo
        end = end or bounds.hi
    if start is None:
        return read_landed_table(spark, tables_dir, table).where(F.lit(False)).select(
            *contracts.TABLES[table].fieldNames(), F.lit(None).cast("date").alias("landing_date"))
    rows = read_landed_table(spark, tables_dir, table, start, end)
    return rows.select(*contracts.TABLES[table].fieldNames(),
                       landing_date(contracts.PATH_COLUMN).alias("landing_date"))


def _snapshot_pair(checkpoints: DataFrame):
    """The latest snapshot time and the one before it: the default window for
    asking whether the consumer moved."""
    times = checkpoints.select("taken_at").distinct().orderBy(F.col("taken_at").desc()).limit(2).collect()
    after = times[0].taken_at if times else None
    before = times[1].taken_at if len(times) > 1 else after
    return before, after


def partitions_without_checkpoint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker topic partitions that have no stored consumer offset."""
    return offsets.partitions_without_checkpoint(
        read_table(spark, tables_dir, "buffer_meta"), read_table(spark, tables_dir, "checkpoints"))


def offset_target_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the offset the backlog must reach before ingesting."""
    return offsets.offset_target(read_table(spark, tables_dir, "checkpoints"), threshold=1000, mark="min")


def backlog_ready_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, whether every broker partition reached the offset target."""
    return offsets.backlog_ready(
        read_table(spark, tables_dir, "buffer_meta"), read_table(spark, tables_dir, "checkpoints"),
        threshold=1000, mark="min", mode="all")


def offset_progress_report(spark: SparkSession, tables_dir: str, before=None, after=None) -> DataFrame:
    """Per topic, whether any stored offset changed between two times; by
    default the two latest snapshot times."""
    ck = read_table(spark, tables_dir, "checkpoints")
    if before is None or after is None:
        before, after = _snapshot_pair(ck)
    return offsets.offset_progress(ck, before, after)


def ingest_readiness_report(
    spark: SparkSession, tables_dir: str, before=None, after=None, log_path: str | None = None,
) -> DataFrame:
    """The whole ingest trigger check per topic. With ``log_path`` the decision
    is appended there with the time it was taken."""
    ck = read_table(spark, tables_dir, "checkpoints")
    if before is None or after is None:
        before, after = _snapshot_pair(ck)
    out = offsets.ingest_readiness(read_table(spark, tables_dir, "buffer_meta"), ck, before, after)
    if log_path:
        out.withColumn("decided_at", F.localtimestamp()).write.mode("append").parquet(log_path)
    return out


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unprocessed broker records per topic partition and snapshot."""
    return offsets.consumer_lag(
        read_table(spark, tables_dir, "buffer_meta"), read_table(spark, tables_dir, "checkpoints"))


def offset_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing broker offsets per topic partition."""
    return offsets.offset_gaps(read_table(spark, tables_dir, "buffer_meta"))


def retry_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the producer sent more than once."""
    return offsets.retry_messages(read_table(spark, tables_dir, "buffer_meta"))


def lost_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged messages that never reached the broker, per day and logger."""
    return offsets.lost_messages(read_table(spark, tables_dir, "log_meta"), read_table(spark, tables_dir, "buffer_meta"))


def orphan_queue_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records whose message the application never logged."""
    return offsets.orphan_queue_records(
        read_table(spark, tables_dir, "log_meta"), read_table(spark, tables_dir, "buffer_meta"))


def topic_throughput_minute_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records and bytes per topic and minute."""
    return offsets.topic_throughput_minute(read_table(spark, tables_dir, "buffer_meta"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files").select("path", "body")


def validate_buffer_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation in the raw buffer_meta files."""
    return quality.validate_table(_raw(spark, tables_dir), "buffer_meta")


def validate_etl_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation in the raw etl_meta files."""
    return quality.validate_table(_raw(spark, tables_dir), "etl_meta")


def validate_log_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation in the raw log_meta files."""
    return quality.validate_table(_raw(spark, tables_dir), "log_meta")


def validate_game_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation in the raw lib_server_game files."""
    return quality.validate_table(_raw(spark, tables_dir), "lib_server_game")


def validate_lobby_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation in the raw lib_server_lobby files."""
    return quality.validate_table(_raw(spark, tables_dir), "lib_server_lobby")


def validate_raw_zone_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """All five tables' violations plus days with no file, as one list; with
    ``out_path`` the list is also written there as a table for review."""
    out = quality.validate_zone(_raw(spark, tables_dir))
    if out_path:
        out.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return out


def scan_raw_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lobby files as typed rows, one per object element."""
    return quality.typed_rows(_raw(spark, tables_dir), "lib_server_lobby")


def check_file_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that are not one JSON array."""
    return quality.file_shape_problems(_raw(spark, tables_dir))


def parse_timestamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timestamp text in the raw lobby and turn files, parsed or flagged."""
    return quality.timestamp_texts(_raw(spark, tables_dir), ["lib_server_game", "lib_server_lobby"])


def check_day_coverage_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Days between start and end (by default the raw zone's first and last
    day) on which a table landed no raw file."""
    return quality.missing_days(_raw(spark, tables_dir), start, end)


def _lobby_turns(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "lib_server_lobby"), read_table(spark, tables_dir, "lib_server_game")


def _landed(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in (tables or list(contracts.TABLES))}


def game_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game: players, turns, timing, damage, winners and eliminated."""
    return games.game_summary(*_lobby_turns(spark, tables_dir))


def player_daily_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and game-start date: games, turns, damage, wins and losses."""
    return games.player_daily_activity(game_metrics_report(spark, tables_dir))


def daily_active_players_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct active and new players per day."""
    return games.daily_active_players(*_lobby_turns(spark, tables_dir))


def hero_win_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, wins, losses and win rate per superhero."""
    return games.hero_win_rates(game_metrics_report(spark, tables_dir))


def hero_matchups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage dealt between each pair of superheroes."""
    return games.hero_matchups(*_lobby_turns(spark, tables_dir))


def monthly_leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 players per month by wins."""
    return games.monthly_leaderboard(player_daily_activity_report(spark, tables_dir), top=100)


def eliminations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn that took its target from positive health to zero or below."""
    return games.eliminations(read_table(spark, tables_dir, "lib_server_game"))


def turn_cadence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive turns per game."""
    return games.turn_cadence(read_table(spark, tables_dir, "lib_server_game"))


def player_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player sessions separated by 30 idle minutes."""
    return games.player_sessions(*_lobby_turns(spark, tables_dir))


def abandoned_lobbies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games joined in the lobby where no turn was ever played."""
    return games.abandoned_lobbies(*_lobby_turns(spark, tables_dir))


def games_without_lobby_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games with turns but no lobby row."""
    return games.games_without_lobby(*_lobby_turns(spark, tables_dir))


def health_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns whose health figures do not add up."""
    return games.health_anomalies(read_table(spark, tables_dir, "lib_server_game"))


def action_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mix of normalized turn actions."""
    return games.action_mix(read_table(spark, tables_dir, "lib_server_game"))


def rejoin_players_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who joined one game more than once."""
    return games.rejoin_players(read_table(spark, tables_dir, "lib_server_lobby"))


def player_lifetime_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player over all data: seen, games, wins, favourite hero, play time."""
    return games.player_lifetime_stats(read_table(spark, tables_dir, "lib_server_lobby"),
                                       game_metrics_report(spark, tables_dir))


def retention_cohorts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of players by first-active week."""
    return games.retention_cohorts(*_lobby_turns(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed after their event day, per table, event date and days late."""
    return lake_reports.late_arrivals(_landed(spark, tables_dir, lake_reports.EVENT_TABLES))


def duplicate_report_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplication per table and landing date."""
    return lake_reports.duplicate_report(_landed(spark, tables_dir))


def etl_run_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader runs with missing, unfinished, conflicting or backwards metadata."""
    return lake_reports.etl_run_anomalies(_landed(spark, tables_dir))


def loader_run_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader run: rows landed per table, files, landing dates and timing."""
    return lake_reports.loader_run_summary(_landed(spark, tables_dir))


def rerun_dates_report_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Landing dates beyond the look-back holding copies of a staged window's
    turns; by default the window is the first half of the landed range."""
    landed = read_table(spark, tables_dir, "lib_server_game")
    if start is None or end is None:
        b = landed.select(landing_date(contracts.PATH_COLUMN).alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        start = b.lo
        end = b.lo + (b.hi - b.lo) / 2
    return lake_reports.rerun_dates_report(landed, "lib_server_game", start, end, lookback_days=1)


def log_level_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per day, logger and normalized level, with the error share."""
    return logs.log_level_daily(read_table(spark, tables_dir, "log_meta"))


def error_hotspots_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 code locations most named by error stack traces per week."""
    return logs.error_hotspots(read_table(spark, tables_dir, "log_meta"), top=20)


def delivery_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: log, broker and load-end times and the delays between them."""
    return delivery.delivery_latency(read_table(spark, tables_dir, "log_meta"),
                                     read_table(spark, tables_dir, "buffer_meta"),
                                     read_table(spark, tables_dir, "etl_meta"))


def delivery_latency_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exact queue-delay percentiles and throughput."""
    return delivery.delivery_latency_daily(delivery_latency_report(spark, tables_dir))


def approx_latency_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approximate queue-delay percentiles."""
    return delivery.approx_latency_quantiles(delivery_latency_report(spark, tables_dir))


def approx_daily_active_players_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active players per day."""
    return games.approx_daily_active_players(*_lobby_turns(spark, tables_dir), rsd=0.01)


def approx_heavy_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker keys with at least 1% of keyed rows, and their main partition."""
    return games.heavy_keys(read_table(spark, tables_dir, "buffer_meta"), share=0.01)


def sample_games_by_day_report(spark: SparkSession, tables_dir: str, seed: int = 42,
                               fraction: float = 0.01) -> DataFrame:
    """A reproducible stratified sample of games per start date."""
    return games.sample_games_by_day(game_summary_report(spark, tables_dir), seed=seed, fraction=fraction)


def game_metrics_window_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                               margin_days: int = 1) -> DataFrame:
    """Game metrics of the games starting in [start, end] with full totals; by
    default the window is the first half of the lobby's landed range."""
    lobby, turns = _lobby_turns(spark, tables_dir)
    if start is None or end is None:
        b = lobby.select(landing_date(contracts.PATH_COLUMN).alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        start, end = b.lo, b.lo + (b.hi - b.lo) / 2
    rows, _ = metrics.game_metrics_window(lobby, turns, start, end, margin_days)
    return rows


def coplay_components_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of players linked by playing in the same game."""
    return graph.coplay_components(read_table(spark, tables_dir, "lib_server_lobby"))


def attack_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of players over the attacker-to-target graph."""
    return graph.attack_rank(read_table(spark, tables_dir, "lib_server_game"))


def game_concurrency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games running per hour and the peak running at once."""
    return games.game_concurrency(game_summary_report(spark, tables_dir))


def win_probability_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game row scored with the player's learned chance to win."""
    rows, _ = models.win_probability(*_lobby_turns(spark, tables_dir))
    return rows


def churn_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player scored with the learned chance of not returning within 14 days."""
    rows, _ = models.churn(*_lobby_turns(spark, tables_dir), horizon_days=14)
    return rows


def loader_delay_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader runs and hours whose delivery delays stray from their usual level."""
    latency = delivery_latency_report(spark, tables_dir).join(
        read_table(spark, tables_dir, "log_meta").where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(
            F.min(F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("etl_id"))).alias("s")).select(
            "msg_id", F.col("s.etl_id").alias("etl_id")), "msg_id")
    return models.delay_anomalies(latency, read_table(spark, tables_dir, "etl_meta"))


def log_templates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines by message template, with their first and last appearance."""
    return logs.log_templates(read_table(spark, tables_dir, "log_meta"))


def secret_teams_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who met in three games or more, and how far they spared each other."""
    return fair_play.secret_teams(*_lobby_turns(spark, tables_dir))


def bot_detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players by how automated the timing and choice of their turns look."""
    return fair_play.automation_scores(read_table(spark, tables_dir, "lib_server_game"))
