"""Fair-play reviews: pairs of players who meet often and spare each other, and
accounts whose turns look automated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions import floor_time, normalize_action
from arenalake.operators.staging import distinct_payload
from arenalake.sinks import saved


def secret_teams(lobby: DataFrame, turns: DataFrame, meetings: int = 3) -> DataFrame:
    """Every pair of players who joined at least ``meetings`` games together: ``a, b, games``, their
    ``hits`` on each other there, the hits ``expected`` if both dealt theirs evenly over
    all players of a game, and the ``ratio`` of the two (null without expected hits).

    Pairs are looked for only in the games left when each player's largest ``meetings - 1``
    are set aside. Two players with enough games in common still share one of these, while a
    game that nearly everyone joined never lists its pairs.
    """
    members = distinct_payload(lobby, "lib_server_lobby").where("game_token is not null and user_token is not null").select(
        F.col("game_token").alias("game"), F.col("user_token").alias("player")).distinct()
    sizes = members.groupBy("game").agg(F.count("*").alias("players"))
    hits = saved(
        distinct_payload(turns, "lib_server_game").where("enemy_damage > 0 and game_token is not null and user_token is not null")
        .groupBy(F.col("game_token").alias("game"), F.col("user_token").alias("player"), F.col("enemy_token").alias("enemy"))
        .agg(F.count("*").alias("hits")))
    dealt = hits.groupBy("game", "player").agg(F.sum("hits").alias("dealt"))
    # One order of all games for every player: that of size, then of name.
    largest_last = Window.partitionBy("player").orderBy(F.desc("players"), F.desc("game"))
    joined = saved(
        members.join(sizes, "game").join(dealt, ["game", "player"], "left")
        .withColumns({"from_largest": F.row_number().over(largest_last), "dealt": F.coalesce("dealt", F.lit(0))})
        .withColumn("joined", F.count("*").over(Window.partitionBy("player"))))

    looked_at = joined.where(F.col("from_largest") >= meetings).select("game", "player", "joined")
    one, other = (looked_at.select("game", F.col("player").alias(n), F.col("joined").alias(f"{n}_joined")) for n in "ab")
    pairs = one.join(other, "game").where("a < b").select(
        "a", "b", (F.col("a_joined") <= F.col("b_joined")).alias("a_fewer")).distinct()
    # Of each pair the games of the one with fewer are looked up among those of the other.
    ordered = pairs.select("a", "b", F.when(F.col("a_fewer"), F.col("a")).otherwise(F.col("b")).alias("p"),
                           F.when(F.col("a_fewer"), F.col("b")).otherwise(F.col("a")).alias("q"))
    mine = joined.select(F.col("player").alias("p"), "game", "players", F.col("dealt").alias("p_dealt"))
    theirs = joined.select(F.col("player").alias("q"), "game", F.col("dealt").alias("q_dealt"))
    together = ordered.join(mine, "p").join(theirs, ["q", "game"])
    each = hits.where("enemy is not null and player <> enemy").groupBy(
        "game", F.least("player", "enemy").alias("a"), F.greatest("player", "enemy").alias("b")).agg(F.sum("hits").alias("hits"))
    found = together.join(each, ["game", "a", "b"], "left").groupBy("a", "b").agg(
        F.count("*").alias("games"), F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"),
        F.sum((F.col("p_dealt") + F.col("q_dealt")) / (F.col("players") - 1)).alias("expected"))
    return found.where(F.col("games") >= meetings).withColumn(
        "ratio", F.when(F.col("expected") > 0, F.col("hits") / F.col("expected")))


def automation_scores(turns: DataFrame, least_gaps: int = 20) -> DataFrame:
    """How automated each player's turns look: ``user_token, turns, gap_variation, same_gap_share,
    action_surprise, hours_of_day, score``.

    People pause for changing times, vary their actions and sleep. So an account is the more suspicious the
    less its gaps between turns vary, the more of them are equal to a tenth of a second, the better an
    action tells the next one (entropy in bits), and the more hours of the day it plays in. ``score`` (0
    to 1) is the mean share of players that it outdoes in these four. It is null for players with
    fewer than ``least_gaps`` gaps. Gaps are taken within an hour, so a player of any size is split over many tasks.
    """
    rows = distinct_payload(turns, "lib_server_game").where("user_token is not null and timestamp is not null").select(
        "user_token", "timestamp", "msg_id", normalize_action("action").alias("action"), floor_time("timestamp", "hour").alias("hour"))
    before = Window.partitionBy("user_token", "hour").orderBy("timestamp", "msg_id", "action")

    def seconds(t: str) -> Column:
        return F.unix_micros(F.col(t).cast("timestamp")) / 1e6

    steps = saved(rows.withColumns({"last": F.lag("timestamp").over(before), "previous": F.lag("action").over(before)}).select(
        "user_token", "hour", "previous", "action", (seconds("timestamp") - seconds("last")).alias("gap")))
    players = steps.groupBy("user_token").agg(
        F.count("*").alias("turns"), F.count("gap").alias("gaps"), F.try_divide(F.stddev_pop("gap"), F.avg("gap")).alias("gap_variation"),
        F.count_distinct(F.hour("hour")).alias("hours_of_day"))
    paced = steps.where("gap is not null")
    common = paced.groupBy("user_token", F.round("gap", 1).alias("gap")).count().groupBy("user_token").agg(
        (F.max("count") / F.sum("count")).alias("same_gap_share"))
    follows = paced.groupBy("user_token", "previous", "action").agg(F.count("*").alias("n"))
    known = follows.withColumn("of", F.sum("n").over(Window.partitionBy("user_token", "previous")))
    surprise = known.groupBy("user_token").agg(
        (F.sum(F.col("n") * F.log2(F.col("of") / F.col("n"))) / F.sum("n")).alias("action_surprise"))
    measured = saved(players.join(common, "user_token", "left").join(surprise, "user_token", "left"))

    signs = {"gap_variation": -1, "same_gap_share": 1, "action_surprise": -1, "hours_of_day": 1}
    shares = [i / 100 for i in range(1, 100)]
    enough = F.col("gaps") >= least_gaps
    marks = measured.where(enough).agg(*[F.percentile_approx(F.col(c) * s * 1.0, shares, 10_000).alias(c) for c, s in signs.items()]).first()

    def standing(name: str) -> Column:
        steps_ = F.array(*[F.lit(float(x)) for x in marks[name] or []]).cast("array<double>")
        value = F.col(name) * signs[name] * 1.0
        return (F.size(F.filter(steps_, lambda x: x < value)) + F.size(F.filter(steps_, lambda x: x <= value))) / (2 * len(shares))

    score = sum((standing(c) for c in signs), F.lit(0.0)) / len(signs)
    return measured.select("user_token", "turns", "gap_variation", "same_gap_share", "action_surprise", "hours_of_day",
                           F.when(enough, score).alias("score"))
