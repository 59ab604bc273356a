"""Graph reports over players: communities of co-players and a PageRank of
who gets attacked by whom. Both iterate DataFrame joins and aggregates until a
fixed point, cutting lineage with reliable checkpoints as they go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.operators.staging import distinct_payload


def coplay_components(lobby: DataFrame, max_rounds: int = 200, checkpoint_every: int = 4) -> DataFrame:
    """Connected components of players linked by sharing a game: each player
    with the smallest token of its component and the component's size.

    Labels start as each player's own token; every round a game takes the
    smallest label of its players and each player the smallest label of its
    games. A round costs two grouped aggregates over the (game, player) edges;
    rounds stop when no label shrinks.
    """
    lob = lobby.select("game_token", "user_token")
    edges = lob.where(F.col("game_token").isNotNull() & F.col("user_token").isNotNull()).distinct()
    labels = lob.where(F.col("user_token").isNotNull()).select("user_token").distinct().withColumn(
        "component", F.col("user_token"))
    for i in range(max_rounds):
        game_min = edges.join(labels, "user_token").groupBy("game_token").agg(F.min("component").alias("g"))
        offer = edges.join(game_min, "game_token").groupBy("user_token").agg(F.min("g").alias("o"))
        nxt = labels.join(offer, "user_token", "left").select(
            "user_token", F.least("component", F.coalesce("o", "component")).alias("component"))
        nxt = nxt.checkpoint(eager=True) if (i + 1) % checkpoint_every == 0 else nxt.cache()
        changed = nxt.join(labels.withColumnRenamed("component", "old"), "user_token").where(
            F.col("component") < F.col("old")).limit(1).count()
        labels.unpersist()
        labels = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user_token", "component", "size")


def attack_rank(
    turns: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 1000,
    steps_per_round: int = 10,
) -> DataFrame:
    """PageRank over the attacker-to-target graph of staged turns (edge weight
    = turns), with the rank of nodes without out-edges spread evenly. Ranks
    sum to 1.

    With uniform teleport and uniform spreading of dangling rank, the ranks
    are proportional to the solution of q = damping * P q + 1/N, which needs
    no global sum per step. ``steps_per_round`` steps are chained in one plan
    and materialized by a reliable checkpoint; iteration stops once a round
    moves no normalized rank by more than ``tolerance``.
    """
    t = distinct_payload(turns, "lib_server_game").where(
        F.col("user_token").isNotNull() & F.col("enemy_token").isNotNull()
        & (F.col("user_token") != F.col("enemy_token")))
    edges = t.groupBy(F.col("user_token").alias("src"), F.col("enemy_token").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    links = links.repartition("src").checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("user_token")).union(
        edges.select(F.col("dst").alias("user_token"))).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("user_token", F.lit(0.0).alias("rank"))

    zero = nodes.select("user_token", F.lit(0.0).alias("c"))

    def step(q: DataFrame) -> DataFrame:
        # Every node gets a zero share, so one aggregate yields all nodes' inflow.
        shares = links.join(q.select(F.col("user_token").alias("src"), "q"), "src").select(
            F.col("dst").alias("user_token"), (F.col("q") * F.col("p")).alias("c"))
        return shares.unionByName(zero).groupBy("user_token").agg(
            (F.lit(1.0 / n) + F.lit(damping) * F.sum("c")).alias("q"))

    def normalized(q: DataFrame) -> DataFrame:
        total = q.agg(F.sum("q")).first()[0]
        return q.select("user_token", (F.col("q") / F.lit(total)).alias("rank"))

    q = nodes.withColumn("q", F.lit(1.0 / n))
    prev = normalized(q).checkpoint(eager=True)
    for _ in range(max_rounds):
        for _ in range(steps_per_round):
            q = step(q)
        q = q.checkpoint(eager=True)
        cur = normalized(q).checkpoint(eager=True)
        delta = cur.join(prev.withColumnRenamed("rank", "old"), "user_token").agg(
            F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        prev = cur
        if delta is not None and delta <= tolerance:
            break
    return prev.select("user_token", F.col("rank").cast("double").alias("rank"))
