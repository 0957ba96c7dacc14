"""How filters applied one after the other interact, for every order at once.

Spark counts the documents of each part by which filters they fail: 2 x 2 x ... x 2
numbers, whatever the number of documents. Every figure of every step in every
order is a contraction of that tensor: along each filter's axis, pass, fail or all.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a contraction takes along an axis: documents that pass the filter, that fail it, or all.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def _steps(names: list[str]) -> list[tuple[str, int, int]]:
    """Every order of the filters with each of its steps, from 1, and the filter applied there."""
    return [("".join(names[k] for k in order), step, order[step - 1]) for order in permutations(range(len(names))) for step in range(1, len(names) + 1)]


def _selectors(names: list[str]) -> dict[str, np.ndarray]:
    """Per figure: for every step and filter, what to take along the filter's axis."""
    n = len(names)
    out = {k: [] for k in ("kept", "removed", "failing", "unique_fails")}
    for order in permutations(range(n)):
        for step, at in enumerate(order):
            earlier = order[:step]
            out["kept"].append([PASS if f in earlier or f == at else ALL for f in range(n)])
            out["removed"].append([FAIL if f == at else PASS if f in earlier else ALL for f in range(n)])
            out["failing"].append([FAIL if f == at else ALL for f in range(n)])
            out["unique_fails"].append([FAIL if f == at else PASS for f in range(n)])
    return {k: np.array(v, dtype=np.int64) for k, v in out.items()}


def contract(counts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Rows of parts, columns of steps: ``counts`` (parts x 2 x ... x 2) contracted by each step's selectors (steps x filters x 2)."""
    n = selectors.shape[1]
    part, step, axes = n, n + 1, range(n)
    operands = [counts, [part, *axes]]
    for k in axes:
        operands += [selectors[:, k], [step, k]]
    return np.einsum(*operands, [part, step], optimize=True)


def audit(docs: DataFrame, part: Column, fails: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, zeros included, with counts of documents.

    ``fails`` gives each filter a name of one letter and the condition under which a
    document fails it (NULL: passes); ``lost`` marks documents whose removal is
    counted by itself. After the step of an order, ``kept`` documents are left. The
    step's filter has ``removed`` these, while ``redundant`` ones fail it but were gone
    already. ``unique_fails`` fail no other filter. ``shapley`` adds up what the filter
    removes over all orders. The number of orders is a factorial: five filters have 120.

    A NULL part counts as the empty string. An empty table has no parts.
    """
    names, marks = list(fails), list(lost)
    n, cells = len(names), 2 ** len(names)
    cell = sum((F.when(fails[f], 2 ** (n - 1 - k)).otherwise(0) for k, f in enumerate(names)), F.lit(0))
    figures = {"documents": F.count(F.lit(1)), **{m: F.count_if(F.coalesce(lost[m], F.lit(False))) for m in marks}}
    counts = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), cell.alias("cell")).agg(*[c.alias(k) for k, c in figures.items()])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("cell", *figures)).alias("cells"))
    steps, select, counted = _steps(names), _selectors(names), list(figures)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = np.array([filter_at for _, _, filter_at in steps])
        orders, numbers = pa.array([order for order, _, _ in steps]), pa.array([step for _, step, _ in steps], pa.int32())
        for batch in batches:
            lists = batch["cells"]
            of, rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()
            tensors = {}
            for name in counted:
                tensor = np.zeros((len(lists), cells), dtype=np.int64)
                tensor[of, rows.field("cell").to_numpy()] = rows.field(name).to_numpy()
                tensors[name] = tensor.reshape(-1, *[2] * n)
            found = {k: contract(tensors["documents"], s) for k, s in select.items()}
            found["redundant"] = found.pop("failing") - found["removed"]
            found |= {m: contract(tensors[m], select["removed"]) for m in marks}
            total = np.stack([found["removed"][:, at == k].sum(axis=1) for k in range(n)], axis=1)
            found["shapley"] = total[:, at]
            for k, name in enumerate(batch["part"]):
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(steps)), orders, numbers, *[pa.array(found[c][k]) for c in columns]],
                                                 ["part", "filter_order", "step", *columns])

    columns = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    return parts.mapInArrow(run, ", ".join(["part string", "filter_order string", "step int", *[f"`{c}` bigint" for c in columns]]))


def repeats_earlier_text(docs: DataFrame, id_col: str, digest: str) -> DataFrame:
    """``docs`` with ``repeated``: whether a row of a smaller id has the same ``digest``. A row without an id never is, and makes none so."""
    first = docs.where(F.col(id_col).isNotNull()).groupBy(digest).agg(F.min(id_col).alias(id_col)).withColumn("is_first", F.lit(True))
    # Joining on both columns spreads the copies of a text over all tasks.
    return docs.join(first, [digest, id_col], "left").withColumn("repeated", F.col(id_col).isNotNull() & F.col("is_first").isNull()).drop("is_first")


def text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interaction of five filters on documents (doc_id, text, source), part by source, with labels (doc_id, quality, toxic).

    A: under 50 words. B: fewer than 65% of the words are distinct. C: over 5% of the characters are
    capitals A to Z. D: holds one of the signs #$%&*|. E: the same text as a document of a smaller id.
    ``good_lost`` and ``toxic_lost`` count removed documents of label quality 1 and toxic 1. A NULL text
    counts as empty. A document with several labels has each mark that one of them gives.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    measured = docs.select("doc_id", "source", F.unhex(F.md5(text)).alias("digest"), words.alias("words"), F.length(text).alias("chars"),
                           F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"), text.rlike("[#$%&*|]").alias("signs"))
    judged = measured.select("doc_id", "source", "digest", (F.size("words") < 50).alias("short"),
                             (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
                             (100 * F.col("capitals") > 5 * F.col("chars")).alias("loud"), "signs")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = repeats_earlier_text(judged, "doc_id", "digest").join(marks, "doc_id", "left")
    fails = {"A": "short", "B": "repetitive", "C": "loud", "D": "signs", "E": "repeated"}
    return audit(rows, F.col("source"), {k: F.col(c) for k, c in fails.items()}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
