"""Erases long-inactive players from every table, log text and raw file that names them."""

from __future__ import annotations

import datetime as dt
import string
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake import contracts, sinks
from arenalake.functions import landing_date
from arenalake.operators.joins import left_join_keyed

WORD = "[A-Za-z0-9_-]+"
ERASED = "[erased]"
TOKENS = {"lib_server_lobby": ["user_token"], "lib_server_game": ["user_token", "enemy_token"]}
TEXTS = {"log_meta": "log_message", "raw_files": "body"}


def folded(text: Column) -> Column:
    """The text with A-Z taken as a-z."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def inactive_players(lobby: DataFrame, turns: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``token`` (folded) of every player last seen before ``cutoff``, whether joining, acting or as a target."""
    seen = [rows.select(F.col(c).alias("token"), "timestamp") for rows, name in ((lobby, "lib_server_lobby"), (turns, "lib_server_game")) for c in TOKENS[name]]
    every = seen[0].union(seen[1]).union(seen[2]).where("token is not null")
    last = every.groupBy(folded(F.col("token")).alias("token")).agg(F.max("timestamp").alias("last"))
    return last.where(F.col("last") < F.lit(cutoff).cast("timestamp_ntz")).select("token")


def clear_tokens(rows: DataFrame, columns: list[str], gone: DataFrame) -> DataFrame:
    """``rows`` with null for each erased token, and ``changed``: whether there was one."""
    names, changed = rows.columns, F.lit(False)
    for c in columns:
        keys = gone.select(F.col("token").alias("erased_key"), F.lit(True).alias(f"hit_{c}"))
        rows = left_join_keyed(rows.withColumn("erased_key", folded(F.col(c))), keys, ["erased_key"]).drop("erased_key")
        changed = changed | F.coalesce(f"hit_{c}", F.lit(False))
    return rows.select(*[F.when(F.col(f"hit_{c}").isNull(), F.col(c)).alias(c) if c in columns else c for c in names], changed.alias("changed"))


def _named(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``digest, tokens``: the erased tokens among the words of each text that names any."""
    words = F.array_distinct(F.regexp_extract_all(folded(F.col(column)), F.lit(WORD), F.lit(0)))
    told = rows.select(F.sha2(column, 256).alias("digest"), F.explode(words).alias("token"))
    return told.join(gone, "token", "left_semi").groupBy("digest").agg(F.collect_set("token").alias("tokens"))


def clear_words(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` with ``[erased]`` for each word of the text ``column`` that is an erased token, and ``changed``.

    Words meet tokens in a join, so neither the tokens nor a pattern of them has to fit in one task.
    """
    words = F.regexp_extract_all(F.col(column), F.lit(WORD), F.lit(0))
    between = F.split(F.col(column), WORD, -1)
    parts = F.zip_with(F.slice(between, F.lit(1), F.size(words)), words, lambda gap, word: F.concat(
        gap, F.when(F.array_contains("tokens", folded(word)), F.lit(ERASED)).otherwise(word)))
    cleared = F.concat(F.array_join(parts, ""), F.element_at(between, -1))
    found = left_join_keyed(rows.withColumn("digest", F.sha2(column, 256)), _named(rows, column, gone), ["digest"])
    changed = F.col("tokens").isNotNull()
    return found.select(*[F.when(changed, cleared).otherwise(F.col(c)).alias(c) if c == column else c for c in rows.columns], changed.alias("changed"))


def erase_inactive_players(tables: dict[str, DataFrame], cutoff: dt.datetime, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the lobby, turn, log and raw-file tables without the players last seen before ``cutoff``.

    ``tables`` holds the four tables by name. Their cleaned copies, with all rows, go to ``out/<table>``; nothing is changed
    in place. ``out/erasures`` gets the cutoff and the number of erased players, not their tokens. A token left
    anywhere is an error. Returns ``table_name, landing_date, rows``: the rows that named an erased player.
    """
    out = out.rstrip("/")
    gone = sinks.saved(inactive_players(tables["lib_server_lobby"], tables["lib_server_game"], cutoff))
    gone.agg(F.lit(cutoff).cast("timestamp_ntz").alias("cutoff"), F.count("*").alias("players")).write.format(fmt).mode("append").save(f"{out}/erasures")

    def one(name: str) -> DataFrame:
        rows = tables[name]
        cleaned = sinks.saved(clear_tokens(rows, TOKENS[name], gone) if name in TOKENS else clear_words(rows, TEXTS[name], gone))
        cleaned.drop("changed").write.format(fmt).mode("overwrite").save(f"{out}/{name}")
        written = rows.sparkSession.read.format(fmt).schema(rows.schema).load(f"{out}/{name}")
        if name in TOKENS:
            left = clear_tokens(written, TOKENS[name], gone).where("changed")
        else:  # the mark itself may be a token
            left = _named(written, TEXTS[name], gone.where(F.col("token") != ERASED.strip("[]")))
        if not left.isEmpty():
            raise RuntimeError(f"{name} still names erased players")
        path = "path" if name == "raw_files" else contracts.PATH_COLUMN
        return cleaned.where("changed").groupBy(landing_date(path).alias("landing_date")).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "landing_date", "rows")

    with ThreadPoolExecutor(4) as pool:
        first, *others = pool.map(one, [*TOKENS, *TEXTS])
    for more in others:
        first = first.union(more)
    return first
