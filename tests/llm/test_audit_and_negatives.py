"""The filter audit and hard-negative mining against plain computations, on made-up rows and the given tables."""

import re
from collections import Counter, defaultdict
from importlib import resources
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from costwatch.llm import filter_audit, hard_negatives, jobs


def test_filter_interactions_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(resources.files("costwatch.llm").joinpath("filter_interactions.sql").read_text()).fetchall()
    got = jobs.filter_interactions(spark, folder).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert Counter(map(tuple, got.collect())) == Counter(want) and len(want) % 600 == 0


def test_filter_interactions_match_a_scan_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(30_000))
    texts = [None, "", "", "a b", "a b", "A# b", long, long, "x " * 60, "W " * 60, " ".join(f"w{k}" for k in range(60)) + " |", "\x0b\x0c w"]
    rows = [(i, t, "s" if i % 3 else None, "clash", True) for i, t in enumerate(texts)] + [(None, "a b", "", "clash", True), (3, "a b", "s", "clash", True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string, repeated boolean")
    labels = spark.createDataFrame([(4, 1, 0), (4, None, 1), (7, 1, None), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    fails, marks = defaultdict(list), {4: (1, 1), 7: (1, 0)}
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        repeated = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)
        bad = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated}
        fails[source or ""].append((bad, marks.get(i, (0, 0))))
    want, total = {}, Counter()
    for part, found in fails.items():
        for order in permutations("ABCDE"):
            left = found
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[0][f]]
                left = [x for x in left if not x[0][f]]
                total[part, f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(b[f] for b, _ in found) - len(gone), sum(b[f] and sum(b.values()) == 1 for b, _ in found),
                                                    sum(m[0] for _, m in gone), sum(m[1] for _, m in gone))
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.text_filters(docs, labels).collect()}
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.text_filters(docs.limit(0), labels).isEmpty()


def test_products_over_residues_are_exact():
    rng = np.random.default_rng(2)
    for width, size in ((1, 3), (64, 300), (64, 2**20), (3000, 40)):
        a, b = rng.integers(-size, size + 1, (9, width)), rng.integers(-size, size + 1, (11, width))
        bound = int(max(np.sqrt((x.astype(float) ** 2).sum(axis=1).max()) for x in (a, b))) ** 2 * 2 + 1
        assert (hard_negatives.exact_products(a, b, hard_negatives.moduli(width, bound)) == a @ b.T).all()


@pytest.mark.parametrize("blocks", [(7, 50, 3), (2048, 8192, 256)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHORS", "ROWS", "AT_ONCE"), blocks, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(8)
    x = (np.repeat(rng.normal(size=(30, 6)), 10, axis=0) + rng.normal(size=(300, 6)) * 0.5).round(2)
    x[100:180] = x[100]  # copies tie
    label = rng.integers(0, 4, 300)
    rows = [(i, v.tolist(), int(k), "clash") for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(500, None, 1, ""), (520, [1.0, None], 1, ""), (540, [float("nan")] * 6, 1, ""), (560, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (580, [1e30] * 6, 1, ""), (600, [], 9, "")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, node string")
    got = sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()))
    units = np.floor(x * 256).astype(int)
    scores, want = units @ units.T, []
    for a in range(0, 300, 20):
        order = sorted(range(300), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if i != a and label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 30 * scores[a, p] <= 100 * scores[a, i] <= 90 * scores[a, p]]
            want += [(a, p, k, i, scores[a, p], scores[a, i]) for k, i in enumerate(near[:10], 1)]
    assert got == sorted(want)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).isEmpty()
