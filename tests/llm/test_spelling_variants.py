import random
import re
from collections import Counter

import pytest

from arenalake.llm import spelling_variants as sv


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(texts, ratio=10):
    """Every two words compared, and forms followed one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [o for o in n if _near(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["".join(rng.choice("aaabcé") for _ in range(rng.randrange(7, 11))) for _ in range(60)] + ["Straßen", "aaaaaaa", "ÉTÉétés"]
    out = []
    for i, word in enumerate(words):
        out += [f"{word}, so-{word.upper() if word.isascii() else word}."] * (1 if i % 3 else 40)
        for _ in range(6):
            at = rng.randrange(len(word))
            out += [word[:at] + rng.choice(["", "b", word[at] * 2]) + word[at + 1:]] * 2
    # A chain of forms, each ten times as frequent as the last; ties; odd and long texts.
    out += ["kettleaa"] * 2 + ["kettleab"] * 20 + ["kettlebb"] * 200 + ["kettlbbb " * 2000] + ["tiedword tiedwore"] * 20 + ["tiedworf"] * 2
    return out + [None, "", "short words", "z" * 5000, "z" * 5000, "z" * 4999 + " " + "z" * 4999]


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = sv.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = sorted(map(tuple, got.collect()))
    assert found == _plain(texts)
    roots = {r[0]: r[2] for r in found}
    assert roots["kettleaa"] == "kettlbbb" and roots["tiedworf"] == "tiedword"


def test_many_rounds_of_filters_find_the_same(spark, texts):
    words = sv.saved(sv.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")))
    whole = sorted(map(tuple, sv.near_words(words).collect()))
    assert whole and sorted(map(tuple, sv.near_words(words, most_words=40).collect())) == whole


def test_filters_hold_every_word_and_few_others(spark):
    rng = random.Random(7)
    made = {"".join(rng.choice("abcdefghij") for _ in range(9)) for _ in range(6000)}
    words = spark.createDataFrame([(w,) for w in sorted(made)[::2]], "word string")
    filters = sv.fill_filters(words, sv.plan_filters({9: words.count()}, 1 << 20)[0])
    held = {}
    for word in made:
        codes = sv.np.frombuffer(word.encode(), sv.np.uint8)[None]
        held[word] = bool(filters.holds(9, sv._sums(codes)[:, -1])[0])
    inside = {r.word for r in words.collect()}
    assert all(held[w] for w in inside) and sum(held[w] for w in made - inside) < 60


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        sv.group_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
