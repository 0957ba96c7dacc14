"""Dropping boilerplate lines: lines that a large part of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.llm.store import stored


def _key(line: Column) -> Column:
    """What makes two lines the same: their text without outer blanks; NULL for a blank line."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def boilerplate(docs: DataFrame, text_col: str, site: Column, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site: ``site_lines``, the keys of lines on more than ``max_ratio`` of its pages.

    Exact copies on one site count as one page. A site has at most (mean lines
    of a page) / ``max_ratio`` such lines, so the array is small however large the site.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.array_distinct(F.array_compact(F.transform(F.split(text, "\n"), _key)))
    pages = docs.groupBy(site.alias("site"), F.unhex(F.md5(text)).alias("page")).agg(F.first(lines).alias("lines"))
    counts = pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line")) \
        .groupBy("site", "line").count()
    # The row without a line counts the pages of its site.
    totals = counts.where("line IS NULL").select(F.col("site").alias("of"), F.col("count").alias("pages"))
    often = counts.where(F.col("line").isNotNull() & (F.col("count") >= min_pages))
    return (often.join(totals, often["site"].eqNullSafe(totals["of"]))
            .where(F.col("count") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("site_lines")))


def drop_boilerplate(docs: DataFrame, *, text_col: str = "text", site: Column | None = None,
                     max_ratio: float = 0.1, min_pages: int = 2, keep_emptied: bool = False) -> DataFrame:
    """``docs`` with each text freed of lines that over ``max_ratio`` of its site's pages carry.

    ``site`` is the host of a page (default: the column ``source``); pages
    without one form a site of their own. The ratio decides on sites of every
    size; only lines on fewer than ``min_pages`` distinct pages always stay, since
    a line on a single page is not repeated. With ``keep_emptied``, a page that has
    no other lines stays whole. Blank lines stay.

    All columns pass through; ``n_lines`` and ``n_dropped`` are added and replace
    input columns of those names. A NULL text stays NULL.
    """
    site = F.col("source") if site is None else site
    bad = stored(boilerplate(docs, text_col, site, max_ratio, min_pages), "boilerplate")
    # The input stays in one column of its own, so that its names can't clash with others.
    both = docs.select(F.struct("*").alias("page"), site.alias("of_site")).join(bad, F.col("of_site").eqNullSafe(F.col("site")), "left")
    lines = F.split(F.col("page")[text_col], "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("site_lines", _key(x)), F.lit(False)))
    whole = F.col("site_lines").isNull()
    if keep_emptied:
        whole |= F.size(F.filter(kept, lambda x: F.trim(x) != "")) == 0
    marked = both.withColumn("site_kept", F.when(whole, lines).otherwise(kept))
    return marked.select(
        *[F.array_join("site_kept", "\n").alias(c) if c == text_col else F.col("page")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("site_kept"), F.lit(0)).alias("n_dropped"))
