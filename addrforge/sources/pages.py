"""Attributes from stored web pages that show records as tables of labels and values.

The pages are a table (one row per fetched page), so reading them is a projection over array
functions: no per-page Python and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"


def cell_text(cell: Column) -> Column:
    """The text of a table cell: a line for each part between line breaks, without markup."""
    plain = lambda part: F.trim(F.regexp_replace(F.regexp_replace(part, "<[^>]*>", ""), r"(?:&nbsp;|\s)+", " "))
    return F.array_join(F.filter(F.transform(F.split(cell, r"(?i)<br\s*/?>"), plain), lambda part: part != ""), "\n")


def with_labeled_fields(pages: DataFrame, html: str = "html", out: str = "fields") -> DataFrame:
    """Add ``out``, a map from label to value for every table row of two cells. A repeated label
    keeps its last value; pages without such rows give null."""
    rows = F.regexp_extract_all(F.col(html), F.lit(TABLE_ROW), 1)
    staged = pages.withColumn("_cells", F.transform(rows, lambda row: F.regexp_extract_all(row, F.lit(CELL), 1)))
    pairs = F.transform(F.filter("_cells", lambda cells: F.size(cells) == 2), lambda cells, i: F.struct(
        cell_text(cells[0]).alias("label"), i.alias("i"), cell_text(cells[1]).alias("value")))
    staged = staged.withColumn("_pairs", F.array_sort(pairs))  # equal labels side by side, the last one last
    last = F.filter("_pairs", lambda pair, i: ~F.get("_pairs", i + 1)["label"].eqNullSafe(pair["label"]))
    entries = F.transform(last, lambda pair: F.struct(pair["label"], pair["value"]))
    return staged.withColumn(out, F.when(F.size("_pairs") > 0, F.map_from_entries(entries))).drop("_cells", "_pairs")


def first_line(text: Column) -> Column:
    """The first line of a value of several lines (the street address of an address cell)."""
    return F.get(F.split(text, "\n"), 0)
