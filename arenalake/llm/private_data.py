"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with their checks (octets, Luhn, digit counts) give the base
spans, which always stay. Beside them, loose generators propose every string
that might be one of these, overlapping as they may. Boosted trees learn from all
proposals what those that hold a base span look like (format and
surroundings); other proposals that look alike are added where their score
passes a threshold that nearly all held-out proposals with a base span pass, so a form
that the strict patterns miss is found however common it is. Everything is DataFrame
expressions: the trees become one expression over each text's proposals.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import saved

KINDS = ("email", "ip", "card", "phone")
# Written with possessive repeats and a look behind, so that long runs of letters
# or digits take linear time; what they match is the same as without.
MAIL_SIGN, DIGIT = "[A-Za-z0-9._%+-]", "[0-9]"
BASE = {
    "email": rf"(?:\G|(?<!{MAIL_SIGN})){MAIL_SIGN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?:\G|(?<!{DIGIT})){DIGIT}++\.{DIGIT}++\.{DIGIT}++\.{DIGIT}++",
    "card": rf"{DIGIT}(?:[\x20-]?{DIGIT})++",
    "phone": rf"\+{DIGIT}[\x20().0-9-]+{DIGIT}",
}
PROPOSED = {
    "mail": r"(?:\G|(?<![^\x20\x09-\x0D@]))[^\x20\x09-\x0D@]++\x20?@\x20?[^\x20\x09-\x0D@]++",
    "number": r"\(?[0-9](?:[\x20().-]{0,3}[0-9])++",
    "close": r"[0-9](?:[().-]{0,2}[0-9])++",  # numbers side by side, told apart by the space between them
}
FEATURES = ("digits", "length", "dots", "dashes", "spaces", "brackets", "letters", "luhn", "joined_left", "joined_right")


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _holds(kind: str, s: Column) -> Column:
    n = F.length(_digits(s))
    if kind == "ip":
        return F.forall(F.split(s, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", _digits(s))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place, in code points: ``array<struct<start, end, found>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + pair["gap"]
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))

    # A text without a match, by far the most common case, skips the second pass.
    return F.when(F.size(found) > 0, F.aggregate(pairs, empty, step)).otherwise(empty)


def base_spans(text: Column) -> Column:
    """The spans that the strict patterns and their checks accept, kind by kind:
    ``array<struct<start, kind (index into KINDS), end>>``, ordered by start and kind."""

    def of(i: int, kind: str) -> Column:
        sound = F.filter(_matches(text, BASE[kind]), lambda m: _holds(kind, m["found"]))
        return F.transform(sound, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)]))


def proposals(text: Column) -> Column:
    """Loosely matched strings that may be personal data, with their features."""

    def count(s: Column, signs: str) -> Column:
        return F.length(F.regexp_replace(s, f"[^{signs}]", ""))

    def described(source: str):
        def describe(m: Column) -> Column:
            s, n = m["found"], F.length(_digits(m["found"]))
            kind = F.lit(0) if source == "mail" else (
                F.when((count(s, ".") == 3) & (n <= 12), 1).when(n > 15, 2).otherwise(3))
            beside = {"joined_left": F.substring(text, m["start"], F.lit(1)), "joined_right": F.substring(text, m["end"] + 1, F.lit(1))}
            values = {
                "digits": n, "length": F.length(s), "dots": count(s, "."), "dashes": count(s, "-"), "spaces": count(s, " "),
                "brackets": count(s, "()"), "letters": count(s, "A-Za-z"),
                "luhn": F.call_function("luhn_check", _digits(s)).cast("int"),
                "joined_left": F.when(m["start"] > 0, beside["joined_left"].rlike(r"[\p{L}=_/\"]").cast("int")).otherwise(0),
                "joined_right": beside["joined_right"].rlike(r"[\p{L}=_/\"]").cast("int"),
            }
            return F.struct(m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end"),
                            *[values[f].cast("double").alias(f) for f in FEATURES])

        return describe

    mails = F.transform(_matches(text, PROPOSED["mail"]), described("mail"))
    numbers = F.transform(_matches(text, PROPOSED["number"]), described("number"))
    most = 19  # digits of a card
    several = F.exists(numbers, lambda p: p["digits"] > most)
    parts = F.when(several, F.filter(
        F.transform(_matches(text, PROPOSED["close"]), described("number")),
        lambda p: F.exists(numbers, lambda whole: (whole["digits"] > most) & (whole["start"] <= p["start"]) & (p["end"] <= whole["end"])),
    )).otherwise(F.slice(numbers, 1, 0))
    return F.concat(mails, F.filter(F.concat(numbers, parts), lambda p: p["digits"].between(7, most)))


def _meets(spans: Column, p: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))


class SpanModel:
    """Boosted trees over proposals, as an expression, with their threshold."""

    def __init__(self, trees: list[tuple[float, object]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def margin(self, p: Column) -> Column:
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(p[FEATURES[split.featureIndex()]] <= float(split.threshold()), walk(node.leftChild())).otherwise(
                walk(node.rightChild()))

        total = F.lit(0.0)
        for weight, root in self.trees:
            total = total + F.lit(weight) * walk(root)
        return total

    def accepts(self, p: Column) -> Column:
        return self.margin(p) > self.threshold


def learn(spans: DataFrame, recall: float = 0.95, least: float = 0.2) -> SpanModel | None:
    """Fit the trees on the proposals of ``spans`` (columns ``key``, ``base`` and
    ``proposed``) and set the threshold that ``recall`` of the held-out proposals with a
    base span pass, but never so low that less than about ``least`` of those alike have one.

    Every proposal counts, a fifth of them as held out. Those that look the same are
    one row with their number as its weight, so the trees pass over the kinds of
    proposals, not over the corpus. Without proposals of both sorts there is nothing to
    learn, and the result is None.
    """
    alike = saved(
        spans.where(F.size("proposed") > 0)
        .select("key", "base", F.explode("proposed").alias("p"))
        .select("p.*", _meets(F.col("base"), F.col("p")).cast("double").alias("label"),
                (F.pmod(F.xxhash64("key", "p.start", "p.end", "p.kind"), F.lit(5)) == 0).alias("held_out"))
        .groupBy(*FEATURES, "label", "held_out").agg(F.count("*").alias("n")))
    training, held_out = alike.where("not held_out"), alike.where("held_out")
    counted = training.agg(F.count("*"), F.count_distinct("label")).first()
    if counted[1] < 2:
        return None
    # Splits are looked for in a random part of more than maxBins ** 2 rows, and so here in all.
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=5, maxBins=max(32, math.isqrt(counted[0]) + 1), weightCol="n")
    fitted = trees.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training))
    model = SpanModel([(float(w), t._call_java("rootNode")) for w, t in zip(fitted.treeWeights, fitted.trees)], 0.0)
    row = F.struct(*[F.col(f) for f in FEATURES])
    limit = held_out.where("label = 1").select(model.margin(row).alias("m"), "n").agg(
        F.percentile("m", F.lit(1 - recall), F.col("n"))).first()[0]
    # The first tree's leaves hold twice the share of label 1, less one.
    floor = 2 * least - 1
    return SpanModel(model.trees, floor if limit is None else max(floor, limit - 1e-9))


def find(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The personal data of every row: ``key, base, spans``, where ``base`` are the
    strict spans and ``spans`` these and the accepted proposals that touch none of
    them, both as arrays of ``struct<start, kind, end>`` in order (code points,
    end exclusive).

    A null or empty text has no spans. Rows are handled one by one, so repeated
    rows and keys repeat their results; other columns are ignored. An empty
    table stays empty.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = saved(docs.select(F.col(key).alias("key"), base_spans(whole).alias("base"), proposals(whole).alias("proposed")))
    model = learn(rows)
    spans = F.col("base")
    if model is not None:
        added = F.transform(
            F.filter("proposed", lambda p: ~_meets(F.col("base"), p) & model.accepts(p)),
            lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
        spans = F.array_sort(F.concat("base", added))
    return rows.select(F.col("key").alias(key), "base", spans.alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
