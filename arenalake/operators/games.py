"""Game and player analytics built on staged lobby and turn rows.

Inputs may be landed (with repeats) or staged; every function first reduces
them to distinct payloads. Tokens compare exactly and null tokens never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from arenalake.functions import epoch_seconds, floor_time, normalize_action
from arenalake.operators.metrics import player_game_totals
from arenalake.operators.staging import distinct_payload

IDLE_GAP_SECONDS = 30 * 60


def _lobby(lobby: DataFrame) -> DataFrame:
    return distinct_payload(lobby, "lib_server_lobby")


def _turns(turns: DataFrame) -> DataFrame:
    return distinct_payload(turns, "lib_server_game")


def game_summary(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per game with a lobby row or a turn: players, turns, start,
    end, duration, total damage, and how many lobby players won or were
    eliminated (lowest health as target above zero, or exactly zero)."""
    lobby, turns = _lobby(lobby), _turns(turns)
    lob = lobby.where(F.col("game_token").isNotNull()).groupBy("game_token").agg(
        F.count_distinct("user_token").alias("players"), F.min("timestamp").alias("start_time"))
    trn = turns.where(F.col("game_token").isNotNull()).groupBy("game_token").agg(
        F.count(F.lit(1)).alias("turns"), F.max("timestamp").alias("end_time"),
        F.sum("enemy_damage").alias("total_damage"))
    totals = player_game_totals(turns).where(F.col("player").isNotNull()).select(
        "game_token", F.col("player").alias("user_token"), "min_health")
    players = lobby.where(F.col("game_token").isNotNull() & F.col("user_token").isNotNull()).select(
        "game_token", "user_token").distinct()
    outcome = players.join(totals, ["game_token", "user_token"], "inner").groupBy("game_token").agg(
        F.count_if(F.col("min_health") > 0).alias("winners"),
        F.count_if(F.col("min_health") == 0).alias("eliminated"))
    games = lob.join(trn, "game_token", "full").join(outcome, "game_token", "left")
    return games.select(
        "game_token",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("turns", F.lit(0)).cast("bigint").alias("turns"),
        "start_time", "end_time",
        (epoch_seconds("end_time") - epoch_seconds("start_time")).alias("duration_seconds"),
        F.coalesce("total_damage", F.lit(0)).cast("bigint").alias("total_damage"),
        F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners"),
        F.coalesce("eliminated", F.lit(0)).cast("bigint").alias("eliminated"),
    )


def player_games(metrics: DataFrame) -> DataFrame:
    """Game metrics reduced to one row per (game_token, user_token) with a
    non-null player: a rejoin counts once (its measures are the game's)."""
    return metrics.where(F.col("user_token").isNotNull()).groupBy("game_token", "user_token").agg(
        F.make_date(F.max("year"), F.max("month"), F.max("day")).alias("date"),
        F.max("turns").alias("turns"), F.max("damage_dealt").alias("damage_dealt"),
        F.max("damage_received").alias("damage_received"), F.max("win").alias("win"),
        F.max("loss").alias("loss"), F.max("time_of_use_seconds").alias("seconds"))


def player_daily_activity(metrics: DataFrame) -> DataFrame:
    """Per player and game-start date: games, turns, damage, wins, losses and
    seconds played."""
    pg = player_games(metrics)
    return pg.groupBy("user_token", "date").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("turns").cast("bigint").alias("turns"),
        F.sum("damage_dealt").cast("bigint").alias("damage_dealt"),
        F.sum("damage_received").cast("bigint").alias("damage_received"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("seconds").cast("bigint").alias("seconds"))


def activity(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Player activity events: lobby joins and turns as attacker, with
    non-null token and time: user_token, timestamp, game_token."""
    lob = _lobby(lobby).select("user_token", "timestamp", "game_token")
    atk = _turns(turns).select("user_token", "timestamp", "game_token")
    return lob.unionByName(atk).where(F.col("user_token").isNotNull() & F.col("timestamp").isNotNull())


def daily_active_players(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Per date: distinct active players, and those whose first activity over
    all data falls on that date."""
    days = activity(lobby, turns).select("user_token", F.to_date("timestamp").alias("date")).distinct()
    active = days.groupBy("date").agg(F.count(F.lit(1)).alias("players"))
    first = days.groupBy("user_token").agg(F.min("date").alias("date")).groupBy("date").agg(
        F.count(F.lit(1)).alias("new_players"))
    return active.join(first, "date", "left").select(
        "date", "players", F.coalesce("new_players", F.lit(0)).alias("new_players"))


def hero_win_rates(metrics: DataFrame) -> DataFrame:
    """Per superhero: plays, wins, losses, win rate and mean damage dealt."""
    plays = metrics.where(F.col("superhero_id").isNotNull()).groupBy(
        "game_token", "user_token", "superhero_id").agg(
        F.max("win").alias("win"), F.max("loss").alias("loss"), F.max("damage_dealt").alias("dealt"))
    return plays.groupBy("superhero_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"), F.avg("dealt").cast("double").alias("avg_damage_dealt"),
    ).select("superhero_id", "plays", "wins", "losses",
             (F.col("wins") / F.col("plays")).cast("double").alias("win_rate"), "avg_damage_dealt")


def player_heroes(lobby: DataFrame) -> DataFrame:
    """Each player's hero in a game: the superhero_id of their earliest lobby
    row there (ties: smallest id; null ids ignored)."""
    lob = _lobby(lobby).where(
        F.col("superhero_id").isNotNull() & F.col("game_token").isNotNull() & F.col("user_token").isNotNull())
    first = F.min(F.struct(F.col("timestamp").isNull().alias("n"), F.col("timestamp").alias("t"),
                           F.col("superhero_id").alias("h")))
    return lob.groupBy("game_token", "user_token").agg(first.alias("s")).select(
        "game_token", "user_token", F.col("s.h").alias("hero"))


def hero_matchups(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Per (attacker hero, target hero): turns, damage and mean damage."""
    heroes = player_heroes(lobby)
    t = _turns(turns)
    atk = heroes.select("game_token", "user_token", F.col("hero").alias("attacker_hero"))
    tgt = heroes.select("game_token", F.col("user_token").alias("enemy_token"), F.col("hero").alias("target_hero"))
    pairs = t.join(atk, ["game_token", "user_token"], "inner").join(tgt, ["game_token", "enemy_token"], "inner")
    return pairs.groupBy("attacker_hero", "target_hero").agg(
        F.count(F.lit(1)).alias("turns"),
        F.coalesce(F.sum("enemy_damage"), F.lit(0)).cast("bigint").alias("damage"),
    ).select("attacker_hero", "target_hero", "turns", "damage",
             (F.col("damage") / F.col("turns")).cast("double").alias("avg_damage"))


def monthly_leaderboard(daily: DataFrame, top: int = 100) -> DataFrame:
    """Top players per month by wins, then damage dealt, then token.

    The rank filter lets Spark keep only the best rows of each task before the
    shuffle, so a month's full roster never meets in one task."""
    monthly = daily.groupBy("user_token", F.trunc("date", "month").alias("month")).agg(
        F.sum("wins").cast("bigint").alias("wins"), F.sum("games").cast("bigint").alias("games"),
        F.sum("damage_dealt").cast("bigint").alias("damage_dealt"))
    order = Window.partitionBy("month").orderBy(
        F.col("wins").desc(), F.col("damage_dealt").desc(), F.col("user_token").asc())
    return monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "month", F.col("rank").cast("int"), "user_token", "wins", "games", "damage_dealt")


def eliminations(turns: DataFrame) -> DataFrame:
    """Every turn whose hit took a target from positive health to zero or below."""
    t = _turns(turns).where(
        F.col("enemy_health_prior").isNotNull() & F.col("enemy_health_post").isNotNull()
        & F.col("timestamp").isNotNull())
    return t.where((F.col("enemy_health_prior") > 0) & (F.col("enemy_health_post") <= 0)).select(
        "game_token", "msg_id", "timestamp", F.col("user_token").alias("killer"),
        F.col("enemy_token").alias("victim"), (-F.col("enemy_health_post")).alias("overkill"))


def _ordered_gaps(events: DataFrame, key: str, ts: str = "timestamp", bucket: str = "hour") -> DataFrame:
    """Gaps between consecutive distinct times per ``key``, as rows
    (key, prev_ts, ts, gap_us).

    Times are first ordered inside (key, hour) buckets, then bucket edges are
    ordered per key, so a hot key is spread over its hours instead of one task.
    """
    ev = events.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull()).distinct() \
        .withColumn("_b", F.date_trunc(bucket, F.col(ts)))
    inner_w = Window.partitionBy(key, "_b").orderBy(ts)
    inner = ev.select(key, F.lag(ts).over(inner_w).alias("prev_ts"), ts).where(F.col("prev_ts").isNotNull())
    edges = ev.groupBy(key, "_b").agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    edge_w = Window.partitionBy(key).orderBy("_b")
    cross = edges.select(key, F.lag("last_ts").over(edge_w).alias("prev_ts"), F.col("first_ts").alias(ts)) \
        .where(F.col("prev_ts").isNotNull())
    gaps = inner.unionByName(cross)
    return gaps.withColumn("gap_us", F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col(ts)))


def turn_cadence(turns: DataFrame, long_gap_seconds: int = 30) -> DataFrame:
    """Per game with two or more distinct turn times: gap count, mean and
    longest gap in seconds, and gaps longer than ``long_gap_seconds``."""
    gaps = _ordered_gaps(_turns(turns), "game_token")
    return gaps.groupBy("game_token").agg(
        F.count(F.lit(1)).alias("gaps"),
        (F.avg("gap_us") / F.lit(1e6)).cast("double").alias("mean_gap_seconds"),
        (F.max("gap_us") / F.lit(1e6)).cast("double").alias("max_gap_seconds"),
        F.count_if(F.col("gap_us") > F.lit(long_gap_seconds * 1_000_000)).alias("long_gaps"))


def player_sessions(lobby: DataFrame, turns: DataFrame, idle_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """Each player's activity cut into sessions wherever the gap to the
    previous event exceeds ``idle_seconds``: start, end, events and games.

    Events are ordered inside (player, hour) buckets, and each bucket's first
    event looks back to the last event of the player's previous bucket, so a
    very active player is spread over their hours instead of one task. That
    table of distinct event times is materialized once; session starts are
    then carried forward by running maxima, first over buckets, then inside
    each bucket.
    """
    ev = activity(lobby, turns)
    per_time = ev.groupBy("user_token", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("game_token").alias("games")
    ).withColumn("_b", F.date_trunc("hour", F.col("timestamp")))
    in_bucket = Window.partitionBy("user_token", "_b").orderBy("timestamp")
    by_bucket = Window.partitionBy("user_token").orderBy("_b")
    edges = per_time.groupBy("user_token", "_b").agg(F.max("timestamp").alias("last_ts")).select(
        "user_token", "_b", F.lag("last_ts").over(by_bucket).alias("prev_last"))
    prev = F.coalesce(F.lag("timestamp").over(in_bucket), F.col("prev_last"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("timestamp"))
    marked = per_time.join(edges, ["user_token", "_b"]).withColumn(
        "is_start", prev.isNull() | (gap > F.lit(idle_seconds * 1_000_000))).checkpoint(eager=True)
    bucket_last = marked.groupBy("user_token", "_b").agg(
        F.max(F.when(F.col("is_start"), F.col("timestamp"))).alias("bucket_last"))
    carried = bucket_last.select(
        "user_token", "_b", F.max("bucket_last").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = marked.join(carried, ["user_token", "_b"]).withColumn("session_start", F.coalesce(
        F.max(F.when(F.col("is_start"), F.col("timestamp"))).over(running), F.col("carry")))
    sessions = tagged.groupBy("user_token", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.sum("n").cast("bigint").alias("events"))
    games = tagged.select("user_token", "session_start", F.explode("games").alias("game_token")).groupBy(
        "user_token", "session_start").agg(F.count_distinct("game_token").alias("games"))
    return sessions.join(games, ["user_token", "session_start"], "left").select(
        "user_token", "session_start", "session_end", "events",
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"))


def abandoned_lobbies(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Games with lobby rows but no turn at all: start, players and joins."""
    lob = _lobby(lobby).where(F.col("game_token").isNotNull())
    played = turns.where(F.col("game_token").isNotNull()).select("game_token").distinct()
    return lob.join(played, "game_token", "left_anti").groupBy("game_token").agg(
        F.min("timestamp").alias("start_time"), F.count_distinct("user_token").alias("players"),
        F.count(F.lit(1)).alias("joins"))


def games_without_lobby(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Games with turns but no lobby row, which game metrics drop: turns,
    first and last turn, and distinct attackers."""
    t = _turns(turns).where(F.col("game_token").isNotNull())
    joined = lobby.where(F.col("game_token").isNotNull()).select("game_token").distinct()
    return t.join(joined, "game_token", "left_anti").groupBy("game_token").agg(
        F.count(F.lit(1)).alias("turns"), F.min("timestamp").alias("first_turn"),
        F.max("timestamp").alias("last_turn"), F.count_distinct("user_token").alias("attackers"))


def health_anomalies(turns: DataFrame) -> DataFrame:
    """Turns whose health figures do not add up, one row per problem:
    'negative_health', 'mismatch' (prior minus damage, floored at 0, is not
    post) and 'null_health'."""
    t = _turns(turns)
    dmg, pre, post = F.col("enemy_damage"), F.col("enemy_health_prior"), F.col("enemy_health_post")
    mismatch = (dmg.isNotNull() & pre.isNotNull() & post.isNotNull() & (post >= 0)
                & (F.greatest(pre - dmg, F.lit(0)) != post))
    problems = F.filter(F.array(
        F.when(post < 0, F.lit("negative_health")),
        F.when(mismatch, F.lit("mismatch")),
        F.when(post.isNull(), F.lit("null_health"))), lambda p: p.isNotNull())
    return t.select("game_token", "msg_id", F.explode(problems).alias("problem"),
                    "enemy_damage", "enemy_health_prior", "enemy_health_post")


def action_mix(turns: DataFrame) -> DataFrame:
    """Per date and normalized action: turns, share of the day's turns and
    mean non-null damage."""
    t = _turns(turns).where(F.col("timestamp").isNotNull())
    per = t.groupBy(F.to_date("timestamp").alias("date"), normalize_action("action").alias("action")).agg(
        F.count(F.lit(1)).alias("turns"), F.avg("enemy_damage").cast("double").alias("mean_damage"))
    day = Window.partitionBy("date")
    return per.select("date", "action", "turns",
                      (F.col("turns") / F.sum("turns").over(day)).cast("double").alias("share"), "mean_damage")


def rejoin_players(lobby: DataFrame) -> DataFrame:
    """Players who joined the same game under two or more distinct messages."""
    lob = _lobby(lobby).where(F.col("game_token").isNotNull() & F.col("user_token").isNotNull())
    return lob.groupBy("game_token", "user_token").agg(
        F.count_distinct("msg_id").alias("joins"), F.min("timestamp").alias("first_join"),
        F.max("timestamp").alias("last_join")).where(F.col("joins") >= 2)


def player_lifetime_stats(lobby: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per player in game metrics: first and last lobby join, games, wins,
    losses, turns, damage dealt, seconds played and favourite hero (the hero
    on most of their lobby rows; ties: smallest id)."""
    pg = player_games(metrics).groupBy("user_token").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"), F.sum("turns").cast("bigint").alias("turns"),
        F.sum("damage_dealt").cast("bigint").alias("damage_dealt"), F.sum("seconds").cast("bigint").alias("seconds"))
    lob = _lobby(lobby).where(F.col("user_token").isNotNull())
    seen = lob.groupBy("user_token").agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    fav = lob.where(F.col("superhero_id").isNotNull()).groupBy("user_token", "superhero_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("user_token").agg(
        F.max(F.struct(F.col("n"), (-F.col("superhero_id")).alias("neg"))).alias("s")).select(
        "user_token", (-F.col("s.neg")).alias("favourite_hero"))
    return pg.join(seen, "user_token", "left").join(fav, "user_token", "left").select(
        "user_token", "first_seen", "last_seen", "games", "wins", "losses", "turns", "damage_dealt",
        "seconds", "favourite_hero")


def retention_cohorts(lobby: DataFrame, turns: DataFrame) -> DataFrame:
    """Weekly retention: per first-active week (Monday) and weeks after it,
    how many of the cohort were active, the cohort size and the share."""
    weeks = activity(lobby, turns).select(
        "user_token", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    cohort = weeks.groupBy("user_token").agg(F.min("week").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    active = weeks.join(cohort, "user_token").groupBy(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "cohort").select(
        "cohort", "weeks_after", "active", "size", (F.col("active") / F.col("size")).cast("double").alias("retention"))


def approx_daily_active_players(lobby: DataFrame, turns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active players per day with HyperLogLog++
    sketches merged across tasks; relative error around ``rsd``."""
    ev = activity(lobby, turns)
    return ev.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("user_token", rsd).alias("players_approx"))


def heavy_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Broker keys holding at least ``share`` of all rows with a key, with
    their row count and the partition holding most of them (ties: smallest).

    Counts come from a partially aggregated group-by, so a hot key costs one
    row per task before the shuffle; the counts are exact."""
    keyed = records.where(F.col("key").isNotNull())
    per = keyed.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per.groupBy("key").agg(
        F.sum("n").alias("records_approx"),
        F.max(F.struct(F.col("n"), (-F.col("partition")).alias("p"))).alias("s"))
    total = per.agg(F.sum("n").alias("t")).first().t or 0
    return per_key.where(F.col("records_approx") >= F.lit(total * share)).select(
        "key", F.col("records_approx").cast("bigint"), (-F.col("s.p")).alias("partition"))


def sample_games_by_day(summary: DataFrame, seed: int = 42, fraction: float = 0.01, minimum: int = 5,
                        accuracy: int = 10_000) -> DataFrame:
    """A reproducible stratified sample of games per start date: all games of
    a date with at most ``minimum`` games, else max(minimum, round(fraction *
    n)) games chosen by a seeded hash of the game token (the smallest hashes).

    The smallest hashes of a date are found without ranking the whole date:
    an approximate per-date quantile of the hash at ``fraction`` plus a
    margin (rank error at most n / ``accuracy``) cuts candidates that hold the
    k smallest whenever a date has more than ``minimum / fraction`` games, and
    only those are ranked exactly. Smaller dates, or any date whose cut came
    out short, are ranked in full, so the sample is always exact.
    """
    games = summary.where(F.col("start_time").isNotNull()).select(
        F.to_date("start_time").alias("date"), "game_token", "players", "turns", "duration_seconds",
        F.xxhash64(F.lit(seed), "game_token").alias("h"))
    n = F.count(F.lit(1))
    k = F.when(n <= minimum, n).otherwise(F.greatest(F.lit(minimum), F.round(n * F.lit(fraction)).cast("bigint")))
    share = min(1.0, fraction + 0.002 + 2.0 / accuracy)
    plan = games.groupBy("date").agg(
        k.alias("k"), F.percentile_approx("h", share, accuracy).alias("cut"), F.max("h").alias("top"))
    cands = games.join(plan, "date").where(F.col("h") <= F.col("cut"))
    counted = cands.groupBy("date").agg(F.count(F.lit(1)).alias("c"))
    short = plan.join(counted, "date", "left").where(F.coalesce("c", F.lit(0)) < F.col("k")).select("date")
    pool = cands.join(short, "date", "left_anti").drop("k", "cut", "top").unionByName(
        games.join(short, "date", "left_semi"))
    pool = pool.join(plan.select("date", "k"), "date")
    ranked = pool.withColumn("r", F.row_number().over(Window.partitionBy("date").orderBy("h", "game_token")))
    return ranked.where(F.col("r") <= F.col("k")).select("date", "game_token", "players", "turns", "duration_seconds")


def game_concurrency(summary: DataFrame) -> DataFrame:
    """Per hour with live games: games overlapping the hour and the peak
    number of games live at one instant within it (a game is live on
    [start_time, end_time]).

    Each game is listed under every hour it covers; the peak comes from a
    sweep over the starts and ends inside each hour, on top of the games
    already live when the hour begins. A long-lived game costs one row per
    hour, never a hot group.
    """
    g = summary.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))).select("start_time", "end_time")
    cover = g.select("start_time", "end_time", F.explode(F.sequence(
        floor_time("start_time", "hour"), floor_time("end_time", "hour"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    per_hour = cover.groupBy("hour").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("start_time") <= F.col("hour")).alias("base"))
    next_hour = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    starts = cover.where(F.col("start_time") > F.col("hour")).select(
        "hour", F.col("start_time").alias("t"), F.lit(1).alias("delta"), F.lit(0).alias("kind"))
    ends = cover.where(F.col("end_time") < next_hour).select(
        "hour", F.col("end_time").alias("t"), F.lit(-1).alias("delta"), F.lit(1).alias("kind"))
    sweep = Window.partitionBy("hour").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    peaks = starts.unionByName(ends).withColumn("run", F.sum("delta").over(sweep)).where(
        F.col("kind") == 0).groupBy("hour").agg(F.max("run").alias("rise"))
    return per_hour.join(peaks, "hour", "left").select(
        "hour", "games",
        F.greatest(F.col("base"), F.col("base") + F.coalesce("rise", F.lit(0))).cast("bigint").alias("peak"))
