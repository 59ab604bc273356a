import random

from arenalake.llm import language_profiles as lp

SCHEMA = "doc_id long, text string, lang string, score string, string int"


def _made_up(rng, parts, words):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def _plain_counts(text):
    kept = "".join(c.lower() if c.isalpha() else " " for c in text)
    row = f" {' '.join(kept.split())} " if kept.split() else " "
    found = {}
    for n in (1, 2, 3):
        for i in range(len(row) - n + 1):
            s = row[i: i + n]
            if s != " " and not (n == 3 and s[1] == " "):
                found[s] = found.get(s, 0) + 1
    return found


def _packed(s):
    value = 0
    for c in s:
        value = value << 21 | ord(c)
    return value


def test_string_counts_equal_brute_force(monkeypatch):
    rng = random.Random(3)
    texts = ["", "a", "  Ab-cD\n\n", "É1é ß", "日本 語 🙂x", "".join(rng.choice("abÄ .") for _ in range(500))]
    for piece in (1 << 20, 7):
        monkeypatch.setattr(lp, "_PIECE", piece)
        for text in texts:
            strings, n = lp.string_counts(lp.letters(text)[0])
            want = {_packed(s): c for s, c in _plain_counts(text).items()}
            assert dict(zip(strings.tolist(), n.tolist())) == want, (piece, text)


def test_distance_equals_plain_out_of_place_sum(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, _made_up(rng, ["ba", "do", "ri"] if i % 2 else ["ke", "lu", "mo"], 40), "xy"[i % 2], "", 0)
                                  for i in range(20)], SCHEMA)
    profiles = lp.learn(docs, size=50)
    known = lp.Profiles.of(profiles.toArrow(), 50)
    places = {(r.lang, r.string): r.place for r in profiles.collect()}
    text = "bado keke rilu 12 bado"
    counts = {_packed(s): n for s, n in _plain_counts(text).items()}
    top = sorted(counts, key=lambda s: (-counts[s], s))[:50]
    want = [sum(abs(i - places[lang, s]) if (lang, s) in places else 50 for i, s in enumerate(top)) / (50 * len(top)) for lang in "xy"]
    assert known.distances(lp.letters(text)[0]).tolist() == want


def test_held_out_accuracy_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    parts = {"one": ["ba", "do", "ri", "th"], "two": ["ke", "lu", "mo", "th"], "three": ["щи", "до", "ра"]}
    # Made up for the test: syllables of three invented languages, and odd rows.
    rows = [(i, _made_up(rng, parts[lang], rng.randrange(5, 60)), lang) for i, lang in enumerate(list(parts) * 60)]
    odd = [(900, None, "one"), (901, "", None), (902, "123 !? 4", "two"), (None, "dori bathri dodo", None), (None, "dori bathri dodo", None),
           (903, "kelumo " * 100_000, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    profiles = lp.learn(docs.where("doc_id % 4 > 0"))
    want = {i: lang for i, _, lang in rows} | {900: "und", 901: "und", 902: "und", None: "one", 903: "two"}
    first = None
    for block in (100, 1):
        monkeypatch.setattr(lp, "_BLOCK", block)
        got = lp.predict(docs, profiles)
        assert got.columns == ["doc_id", "lang_pred", "score"]
        found = sorted(map(tuple, got.collect()), key=str)
        assert len(found) == len(rows) + len(odd) and all(0 <= r[2] <= 1 for r in found)
        assert sum(want[r[0]] == r[1] for r in found) >= len(found) - 2
        assert all(want[r[0]] == r[1] for r in found if r[0] is None or r[0] >= 900)
        assert first in (None, found)
        first = found


def test_nothing_learnt_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None, "", 0)], SCHEMA)
    profiles = lp.learn(docs)
    assert [tuple(r) for r in lp.predict(docs, profiles).collect()] == [(1, "und", 0.0)]
    assert lp.predict(docs.limit(0), profiles).count() == 0
