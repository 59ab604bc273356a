"""Learned reports: a player's chance to win a game, a player's chance to
churn, and loader runs or hours whose delivery delays stray from the usual
pattern. Models are trained with Spark ML (distributed aggregation over the
rows), never on the driver, and rows are split into training and held-out sets
by a hash of a stable key, so a rerun draws the same split."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.operators import games, metrics
from arenalake.operators.staging import distinct_payload

HELD_OUT_SHARE = 0.2


def _split(key: str, seed: int) -> F.Column:
    """'test' for about a fifth of the keys, chosen by a seeded hash, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000))
    return F.when(bucket < int(HELD_OUT_SHARE * 1000), F.lit("test")).otherwise(F.lit("train"))


def _fit_score(rows: DataFrame, label: str, numeric: list[str], categorical: list[str], out: str) -> tuple[DataFrame, float]:
    """Fit a logistic regression on the 'train' rows and score every row;
    returns the scored rows and the area under the ROC curve on 'test' rows."""
    filled = rows
    for c in numeric:
        filled = filled.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            f"{c}_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    stages, vec_inputs = [], []
    for c in categorical:
        filled = filled.withColumn(f"{c}_text", F.coalesce(F.col(c).cast("string"), F.lit("none")))
        stages += [StringIndexer(inputCol=f"{c}_text", outputCol=f"{c}_idx", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep")]
        vec_inputs.append(f"{c}_vec")
    vec_inputs += [f"{c}_value" for c in numeric] + [f"{c}_missing" for c in numeric]
    stages += [VectorAssembler(inputCols=vec_inputs, outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)]
    data = filled.withColumn(label, F.col(label).cast("double"))
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn(out, vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(test) \
        if test.select(label).distinct().count() == 2 else float("nan")
    return scored, auc


def win_probability(lobby: DataFrame, turns: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Each game-metrics row scored with the player's chance to win, learned
    from hero, attack, starting health and lobby size; games are split into
    training and held-out sets by game token. Returns the scored rows and the
    held-out area under the ROC curve."""
    rows = metrics.game_metrics(lobby, turns, keep=["superhero_attack", "superhero_health"])
    size = distinct_payload(lobby, "lib_server_lobby").where(F.col("game_token").isNotNull()).groupBy(
        "game_token").agg(F.count_distinct("user_token").alias("lobby_size"))
    data = rows.join(size, "game_token", "left").withColumn("split", _split("game_token", seed))
    scored, auc = _fit_score(data, "win", ["superhero_attack", "superhero_health", "lobby_size"],
                             ["superhero_id"], "win_probability")
    return scored.select("game_token", "user_token", "superhero_id", "superhero_attack", "superhero_health",
                         "lobby_size", "win", "win_probability", "split"), auc


def churn(lobby: DataFrame, turns: DataFrame, horizon_days: int = 14, seed: int = 7) -> tuple[DataFrame, float]:
    """Per player active before the cutoff (``horizon_days`` before the last
    activity in the data): features of their activity up to the cutoff, whether
    they stayed away for the next ``horizon_days`` (churned), and the learned
    chance of that; players are split by token. Returns rows and held-out AUC."""
    ev = games.activity(lobby, turns)
    last = ev.agg(F.max("timestamp")).first()[0]
    if last is None:
        raise ValueError("no activity to learn from")
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {horizon_days} DAYS")
    before = ev.where(F.col("timestamp") < cutoff)
    after = ev.where((F.col("timestamp") >= cutoff)).select("user_token").distinct().withColumn("back", F.lit(1))
    feats = before.groupBy("user_token").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("game_token").alias("games"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
        (F.timestamp_diff("HOUR", F.max("timestamp"), cutoff) / 24.0).alias("days_since_last"),
        (F.timestamp_diff("HOUR", F.min("timestamp"), cutoff) / 24.0).alias("tenure_days"))
    data = feats.join(after, "user_token", "left").withColumn(
        "churned", F.when(F.col("back").isNull(), 1).otherwise(0)).withColumn("split", _split("user_token", seed))
    numeric = ["events", "games", "active_days", "days_since_last", "tenure_days"]
    scored, auc = _fit_score(data, "churned", numeric, [], "churn_probability")
    return scored.select("user_token", *numeric, "churned", "churn_probability", "split"), auc


def delay_anomalies(latency: DataFrame, runs: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Loader runs and (service, hour) slots whose median load delay strays
    from the usual level for that service and hour of day.

    The usual level is learned per (service, hour of day) as the median of
    the run medians, with the median absolute deviation as its spread; a
    robust score |x - median| / (1.4826 * MAD) above ``threshold`` flags the
    run or slot. Medians are approximate percentiles, merged across tasks.
    """
    svc = distinct_payload(runs, "etl_meta").groupBy("etl_id").agg(F.min("service").alias("service"))
    msgs = latency.where(F.col("load_delay_ms").isNotNull() & F.col("queue_time").isNotNull())
    run_of = msgs.join(svc, "etl_id", "inner")
    per_run = run_of.groupBy("etl_id", "service").agg(
        F.percentile_approx("load_delay_ms", 0.5).alias("delay_ms"),
        F.min(F.date_trunc("hour", "queue_time")).alias("slot"))
    per_slot = run_of.groupBy("service", F.date_trunc("hour", "queue_time").alias("slot")).agg(
        F.percentile_approx("load_delay_ms", 0.5).alias("delay_ms"))
    units = per_run.select(F.lit("run").alias("level"), F.col("etl_id").alias("unit"), "service", "slot", "delay_ms") \
        .unionByName(per_slot.select(F.lit("hour").alias("level"), F.col("slot").cast("string").alias("unit"),
                                     "service", "slot", "delay_ms"))
    units = units.withColumn("hour_of_day", F.hour("slot"))
    base = units.groupBy("level", "service", "hour_of_day").agg(
        F.percentile_approx("delay_ms", 0.5).alias("baseline_ms"))
    spread = units.join(base, ["level", "service", "hour_of_day"]).groupBy("level", "service", "hour_of_day").agg(
        F.percentile_approx(F.abs(F.col("delay_ms") - F.col("baseline_ms")), 0.5).alias("mad_ms"))
    scored = units.join(base, ["level", "service", "hour_of_day"]).join(spread, ["level", "service", "hour_of_day"])
    score = F.abs(F.col("delay_ms") - F.col("baseline_ms")) / F.greatest(F.col("mad_ms") * 1.4826, F.lit(1.0))
    return scored.select("level", "unit", "service", "slot", "hour_of_day", "delay_ms", "baseline_ms", "mad_ms",
                         score.cast("double").alias("score"), (score > threshold).alias("anomalous"))
