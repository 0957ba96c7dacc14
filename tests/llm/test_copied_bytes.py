"""Suffix arrays and the removal of copied bytes against plain scans, on made-up rows."""

from pathlib import Path

import numpy as np
import pytest

from costwatch.llm import copied_bytes
from costwatch.llm.suffixes import suffix_arrays
from costwatch.session import work_root


def test_suffix_arrays_are_in_order():
    rng = np.random.default_rng(4)
    for letters in (1, 2, 3, 9):
        strings = [np.append(rng.integers(1, letters + 1, size), 0) for size in rng.integers(0, 40, 200)]
        first = np.cumsum([0, *map(len, strings)])
        want = [a + k for a, s in zip(first, strings, strict=False) for k in sorted(range(len(s)), key=lambda k: s[k:].tolist())]
        assert suffix_arrays(np.concatenate(strings), first).tolist() == want
    assert len(suffix_arrays(np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64))) == 0


def scan(texts, window=50):
    """Bytes kept, removed and the runs removed of each text, in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[k:k + window] for k in range(len(data) - window + 1)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + window] = True
        seen.update(strings)
        out.append((bytes(b for b, g in zip(data, gone, strict=False) if not g), len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum())))
    return out


@pytest.mark.parametrize("most", [1, 100])
def test_copied_bytes_match_a_scan(spark, monkeypatch, most):
    monkeypatch.setattr(copied_bytes, "MOST", most)
    rng = np.random.default_rng(6)
    words = ["".join(map(chr, rng.integers(97, 123, size))) for size in rng.integers(1, 9, 300)] + ["中文", "ñandú"]

    def prose(n):
        return " ".join(words[k] for k in rng.integers(0, len(words), n))

    passage, other = prose(30), prose(12)[:49]
    texts = [None, "", prose(50), passage, "x" * 500, "x" * 60, "x" * 481 + "y", "short", "short", prose(20) + passage + prose(5), prose(8) + passage[30:120] + prose(9),
             passage[:60] + prose(3) + passage[40:], other, "a" + other, other + "b", "a" + other + "b", passage, "ab" * 90, "b" + "ab" * 40]
    texts += [prose(6) + passage[a:a + n] + prose(6) for a, n in zip(rng.integers(0, 90, 60).tolist(), rng.integers(40, 80, 60).tolist(), strict=True)]
    texts += [prose(20_000), prose(3)]
    texts.append(texts[-2][5000:60_000] + "end")
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, passage, "clash", 1), (3, passage, "clash", 1)], "doc_id bigint, text string, kept string, anchor int").repartition(5)
    got = copied_bytes.drop_copied_bytes(df).collect()
    assert len(got) == len(texts) + 2
    want = scan(texts)
    for r in got:
        values = (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
        assert values == (want[r.doc_id] if r.doc_id is not None else (passage.encode(), len(passage.encode()), 0, 0)), r.doc_id


@pytest.mark.parametrize("together", [1, 100_000])
def test_copies_are_found_across_units(spark, monkeypatch, together):
    monkeypatch.setattr(copied_bytes, "UNIT", 3000)
    monkeypatch.setattr(copied_bytes, "MOST_TOGETHER", together)
    rng = np.random.default_rng(8)
    passage = "".join(map(chr, rng.integers(97, 123, 90)))
    texts = ["".join(map(chr, rng.integers(97, 123, 300))) + passage[a:a + n] + str(k)
             for k, (a, n) in enumerate(zip(rng.integers(0, 40, 150).tolist(), rng.integers(20, 90, 150).tolist(), strict=True))]
    texts[100:110] = texts[:10]
    df = spark.createDataFrame([(f"{i:03}", t) for i, t in enumerate(texts)], "doc_id string, text string").repartition(4)
    got = copied_bytes.drop_copied_bytes(df).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got] == scan(texts)


def test_different_texts_around_a_shared_anchor_stay_whole(spark):
    # Short of a whole string in common, there is nothing to remove.
    rng = np.random.default_rng(9)
    shared = "".join(map(chr, rng.integers(97, 123, 45)))
    texts = ["".join(map(chr, rng.integers(65, 91, 60))) + shared + "".join(map(chr, rng.integers(65, 91, 60))) for _ in range(5)]
    got = copied_bytes.drop_copied_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(bytes(r.kept).decode(), r.n_removed) for r in got] == [(t, 0) for t in texts]


def test_disk_use_stays_near_the_size_of_the_texts(spark, tmp_path):
    rng = np.random.default_rng(10)
    words = ["".join(map(chr, rng.integers(97, 123, size))) for size in rng.integers(2, 9, 3000)]
    texts = [" ".join(words[k] for k in rng.integers(0, len(words), 400)) for _ in range(2000)]
    texts = [t + texts[k // 2][:1000] for k, t in enumerate(texts)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "texts"))

    def files():
        kept = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        held = {kept.apply(k).getPath(): kept.apply(k).length() for k in range(kept.size())}
        runs = Path(work_root(spark).removeprefix("file:")) / "runs"
        return held | {str(f): f.stat().st_size for f in runs.rglob("*") if f.is_file()}

    before = files()
    result = copied_bytes.drop_copied_bytes(spark.read.parquet(str(tmp_path / "texts")))
    result.write.format("noop").mode("overwrite").save()
    new = sum(size for name, size in files().items() if name not in before)
    assert 0 < new < 2 * sum(map(len, texts))


def test_an_empty_table_gives_an_empty_result(spark):
    assert copied_bytes.drop_copied_bytes(spark.createDataFrame([], "doc_id string, text string")).isEmpty()
