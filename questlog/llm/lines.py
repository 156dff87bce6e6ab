"""Removal of boilerplate lines: lines that a large share of a site's pages carry.

Written with DataFrame functions only. Each page gives its distinct lines as hashes, which are
counted by site; lines above the ratio form a short list for each site (at most the mean number of
lines of its pages divided by the ratio), which then filters the lines inside each page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir

#: Listed lines that may be sent to every task, at about 8 bytes each.
BROADCAST_LINES = 500_000


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(
    pages: DataFrame, site_col: str, text_col: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Sites with boilerplate lines: (site, lines), with the hashes of the trimmed lines."""
    own = F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != "")
    lines = (
        pages.where(F.col(site_col).isNotNull())
        .select(F.col(site_col).alias("site"), F.explode(F.array_distinct(_hashes(own))).alias("line"))
        .groupBy("site", "line").agg(F.count("*").alias("pages"))
    )
    totals = pages.groupBy(F.col(site_col).alias("site")).agg(F.count("*").alias("total"))
    return (
        lines.where(F.col("pages") >= min_pages)
        .join(totals, "site")
        .where(F.col("pages") > F.col("total") * max_ratio)
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 5,
    count_col: str | None = None,
) -> DataFrame:
    """Remove lines found on more than `max_ratio` of their site's pages (and on `min_pages`).

    All columns of `pages` stay, with the text replaced; `count_col` names a further column for the
    number of removed lines (it replaces one of that name). Lines are compared without spaces at
    their ends and blank lines always stay. Rows without site and null texts stay as they are;
    repeated rows count as pages of their own.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    listed = boilerplate_lines(pages, site_col, text_col, max_ratio, min_pages).checkpoint()
    n_lines = listed.agg(F.sum(F.size("lines"))).first()[0] or 0
    if n_lines <= BROADCAST_LINES:  # otherwise pages and lists are shuffled by site
        listed = F.broadcast(listed)
    row = F.struct([F.col(f"`{c}`") for c in pages.columns]).alias("page")
    joined = pages.select(row).join(listed, F.col("page").getField(site_col) == F.col("site"), "left")
    text = F.col("page").getField(text_col)
    kept = F.filter(
        F.split(text, "\n"),
        lambda line: (F.trim(line) == "") | ~F.array_contains("lines", F.xxhash64(F.trim(line))),
    )
    joined = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    new_text = F.coalesce(F.array_join("kept", "\n"), text)
    columns = {c: F.col("page").getField(c) for c in pages.columns} | {text_col: new_text}
    if count_col:
        removed = F.size(F.split(text, "\n")) - F.size("kept")
        columns[count_col] = F.when(F.col("kept").isNull(), F.lit(0)).otherwise(removed)
    return joined.select([column.alias(name) for name, column in columns.items()])
