"""Distributed ranks and invoice groups against direct computations."""

import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F
from costwatch.operators.ranking import rank_desc
from tests.builders import tables


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(7)
    vals = [None, None] + [D(rnd.randint(-300000, 300000)).scaleb(-2) for _ in range(300)] + [D("5.00")] * 5
    rows = [(f"P{i}", ["A", "B", None][i % 3], v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "project_id string, location string, v decimal(38,2)")
    ours = {r.project_id: r.r for r in rank_desc(df, "v", "r").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    ref = {r.project_id: r.r for r in df.select("project_id", F.rank().over(w).alias("r")).collect()}
    assert ours == ref
    ours_loc = {r.project_id: r.r for r in rank_desc(df, "v", "r", partition_by=["location"]).collect()}
    wl = Window.partitionBy("location").orderBy(F.col("v").desc_nulls_last())
    ref_loc = {r.project_id: r.r for r in df.select("project_id", F.rank().over(wl).alias("r")).collect()}
    assert ours_loc == ref_loc


def _groups_brute(rows):
    nodes = sorted(set(rows), key=repr)
    nodes = [n for n in nodes if n[1] is not None]
    parent = list(range(len(nodes)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for i, a in enumerate(nodes):
        for j, b in enumerate(nodes):
            if i < j and a[1] == b[1] and ((a[0] is not None and a[0] == b[0])
                                           or (a[2] is not None and a[2] != 0 and a[2] == b[2]
                                               and a[3] is not None and a[3] == b[3])):
                parent[find(i)] = find(j)
    comps = {}
    for i, n in enumerate(nodes):
        comps.setdefault(find(i), []).append(n)
    return sorted((c[0][1], len(c), tuple(sorted({n[0] for n in c if n[0] is not None})))
                  for c in comps.values() if len(c) > 1)
