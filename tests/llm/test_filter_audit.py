import random
import re
from itertools import permutations

from arenalake.llm import filter_audit, queries


def _failed(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = {"A"} if len(words) < 200 else set()
    out |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    out |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
    out |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    if row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows):
        out.add("E")
    return out


def _plain(rows, labels):
    """Every document sent through every order of the filters, one by one."""
    out, shapley, alone = {}, {}, {}
    for row in rows:
        part, failed = row[2] or "", _failed(row, rows)
        for order in map("".join, permutations("ABCDE")):
            inside = True
            for i, f in enumerate(order):
                cell = out.setdefault((part, order, i + 1), [0] * 5)
                if f in failed and not inside:
                    cell[2] += 1
                elif f in failed:
                    cell[1] += 1
                    cell[3] += any(k is not None and k == row[0] and q == 1 for k, q, _ in labels)
                    cell[4] += any(k is not None and k == row[0] and t == 1 for k, _, t in labels)
                    shapley[part, f] = shapley.get((part, f), 0) + 1
                    inside = False
                elif inside:
                    cell[0] += 1
        if len(failed) == 1:
            key = part, *failed
            alone[key] = alone.get(key, 0) + 1
    return sorted((p, o, s, *c[:3], alone.get((p, o[s - 1]), 0), *c[3:], shapley.get((p, o[s - 1]), 0)) for (p, o, s), c in out.items())


def test_query_equals_brute_force(spark, scratch):
    rng = random.Random(9)

    def text():
        words = [rng.choice("abcdefgh") * rng.randrange(1, 60) for _ in range(rng.choice([150, 260]))]
        said = " ".join(words[: rng.choice([5, 999])] if rng.random() < 0.3 else [w + str(i) for i, w in enumerate(words)])
        return rng.choice([said, said, said.replace("a", "A"), said + " 5 %"])

    # Made up for the test: null and empty texts, copies, repeated rows and keys, a null key, clashing columns.
    rows = [(i, text(), rng.choice(["en", "de", None])) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en") for i in range(0, 40, 3)] + [(200, None, "de"), (201, "", None), (0, rows[5][1], "en"), rows[7], rows[7]]
    rows += [(None, rows[8][1], "en"), (None, None, ""), (300, "long text " * 50_000, "fr")]
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 320, 2)] + [(3, None, 1), (3, 1, None), (None, 1, 1)]
    spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, digest string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = queries.filter_interactions(spark, scratch)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = sorted(map(tuple, got.collect()))
    assert len(found) == 4 * 600 and found == _plain(rows, labels)


def test_large_counts_stay_in_their_fields(spark):
    most = 2**62
    tested = spark.createDataFrame([("p", 0, most), ("p", 3, most - 1), ("p", 3, None), (None, 1, 5)], "part string, mask int, rows long")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.interactions(tested, "AB").collect()}
    assert got["p", "AB", 1] == (most, most - 1, 0, 0, most - 1)
    assert got["p", "AB", 2] == (most, 0, most - 1, 0, most - 1)
    assert got[None, "BA", 2] == (0, 5, 0, 5, 10)
    assert filter_audit.interactions(tested.limit(0), "AB").count() == 0
