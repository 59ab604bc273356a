"""Application log reports: level mix per logger and day, and the code
locations that error stack traces name most often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from arenalake.functions import normalize_level
from arenalake.operators.staging import distinct_payload

# A stack-trace line naming a code location: File "<path>", line <n>, in <name>.
TRACE_LINE = r'File "([^"]+)", line ([0-9]+), in \S'


def log_level_daily(log: DataFrame) -> DataFrame:
    """Per date, logger and normalized level: lines, with the share of ERROR
    and CRITICAL lines of that date and logger."""
    rows = distinct_payload(log, "log_meta").where(F.col("timestamp").isNotNull())
    per = rows.groupBy(
        F.to_date("timestamp").alias("date"), F.coalesce("name", F.lit("unknown")).alias("logger"),
        normalize_level("level").alias("level")).agg(F.count(F.lit(1)).alias("lines"))
    pair = Window.partitionBy("date", "logger")
    errors = F.sum(F.when(F.col("level").isin("ERROR", "CRITICAL"), F.col("lines")).otherwise(0)).over(pair)
    return per.select("date", "logger", "level", "lines",
                      (errors / F.sum("lines").over(pair)).cast("double").alias("error_share"))


def error_hotspots(log: DataFrame, top: int = 20) -> DataFrame:
    """Per week (Monday), the ``top`` code locations named most often by the
    stack traces of ERROR and CRITICAL lines."""
    rows = distinct_payload(log, "log_meta").where(
        F.col("timestamp").isNotNull() & normalize_level("level").isin("ERROR", "CRITICAL"))
    lines = rows.select(F.to_date(F.date_trunc("week", "timestamp")).alias("week"),
                        F.explode(F.split("log_message", "\n")).alias("line"))
    hits = lines.where(F.col("line").rlike(TRACE_LINE)).select(
        "week", F.concat(F.regexp_extract("line", TRACE_LINE, 1), F.lit(":"),
                         F.regexp_extract("line", TRACE_LINE, 2)).alias("location"))
    counted = hits.groupBy("week", "location").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("week").orderBy(F.col("occurrences").desc(), F.col("location").asc())
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "week", "location", "occurrences", F.col("rank").cast("int"))


def log_templates(log: DataFrame) -> DataFrame:
    """Per logger and template: lines, those of level ERROR or CRITICAL, and the first and last time.

    A template is a message's first line with single spaces and a ``*`` for every word that holds
    a digit. A blank line gives the empty template; a null logger is one of its own.
    """
    words = F.filter(F.split(F.substring_index("log_message", "\n", 1), r"[ \t\r]+"), lambda w: w != "")
    template = F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "*").otherwise(w)), " ")
    return distinct_payload(log, "log_meta").where("log_message is not null").groupBy("name", template.alias("template")).agg(
        F.count("*").alias("lines"), F.count_if(normalize_level("level").isin("ERROR", "CRITICAL")).alias("errors"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
