"""Spreadsheet grids: framing, header promotion and per-file preamble values.

A grid holds one row per sheet row: ``file_name, sheet_name, sheet_index, row_no, cells``
with ``row_no`` 0-based and ``cells`` the cell texts left to right (empty cells null). Every
operation here is per ``(file_name, sheet_index)``. Per-sheet facts (header cells, last row,
preamble cells) are small tables with one row per sheet, joined back on the sheet key; AQE
broadcasts them when their measured size is small and splits skewed partitions otherwise, so
one huge workbook does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import strip

SHEET_KEY = ["file_name", "sheet_index"]


def distinct_grid(grid: DataFrame) -> DataFrame:
    """Grid rows as delivered: the workbook reader emits each sheet row exactly once, so no
    de-duplication shuffle is needed here."""
    return grid


def files_starting(grid: DataFrame, prefix: str) -> DataFrame:
    return grid.where(F.col("file_name").startswith(prefix))


def choose_sheet(grid: DataFrame, sheet_name: str | None = None, sheet_index: int | None = 0) -> DataFrame:
    """Rows of the sheet picked by name, else by 0-based position."""
    if sheet_name is not None:
        return grid.where(F.col("sheet_name") == sheet_name)
    return grid.where(F.col("sheet_index") == sheet_index)


def cell(i: int | Column) -> Column:
    """The i-th (0-based) cell, null when the row is shorter."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(F.col("cells"), idx)


def all_cells_null(cells: Column | None = None) -> Column:
    """True when no cell holds a value (an empty cell list counts as blank)."""
    return F.size(F.array_compact(F.col("cells") if cells is None else cells)) == 0


def sheet_last_row(grid: DataFrame) -> DataFrame:
    """``file_name, sheet_index, _last_row``: the largest row number per sheet."""
    return grid.groupBy(*SHEET_KEY).agg(F.max("row_no").alias("_last_row"))


def frame(grid: DataFrame, skip_header: int, skip_footer: int) -> DataFrame:
    """Drop the first ``skip_header`` and the last ``skip_footer`` rows of every sheet."""
    kept = grid.where(F.col("row_no") >= skip_header)
    if skip_footer <= 0:
        return kept
    last = sheet_last_row(grid)
    return kept.join(last, SHEET_KEY).where(F.col("row_no") <= F.col("_last_row") - skip_footer).drop("_last_row")


def header_row_cells(grid: DataFrame, header_row: int | None = None, trim: bool = True) -> DataFrame:
    """``file_name, sheet_index, _header_row, header``: the header row of each sheet.

    With ``header_row`` None the header is the first row of the (already framed) grid.
    """
    if header_row is None:
        first = grid.groupBy(*SHEET_KEY).agg(F.min("row_no").alias("_header_row"))
        head = grid.join(first, SHEET_KEY).where(F.col("row_no") == F.col("_header_row"))
    else:
        head = grid.where(F.col("row_no") == header_row).withColumn("_header_row", F.col("row_no"))
    cells = F.transform("cells", lambda c: strip(c)) if trim else F.col("cells")
    return head.select(*SHEET_KEY, "_header_row", cells.alias("header"))


def body_with_header(grid: DataFrame, header: DataFrame) -> DataFrame:
    """Rows below each sheet's header, carrying the header cells as ``header``."""
    return grid.join(header, SHEET_KEY).where(F.col("row_no") > F.col("_header_row"))


def named(name: str) -> Column:
    """Cell under the header named ``name`` (exact match), null when absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def right_of(name: str) -> Column:
    """Cell right of the header named ``name``, which may itself be unnamed."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("cells"), pos.cast("int")))


def header_found_by_marker(grid: DataFrame, marker: str = "No.") -> DataFrame:
    """``file_name, sheet_index, header_row``: first row whose first cell equals ``marker``."""
    return (
        grid.where(cell(0) == marker)
        .groupBy(*SHEET_KEY)
        .agg(F.min("row_no").alias("header_row"))
    )


def preamble_cell(grid: DataFrame, row_no: int, col: int, out: str, trim: bool = False) -> DataFrame:
    """``file_name, sheet_index, out``: one fixed cell per sheet (e.g. C8 is row 7, column 2)."""
    value = cell(col)
    if trim:
        value = strip(value)
    return grid.where(F.col("row_no") == row_no).select(*SHEET_KEY, value.alias(out))


def numeric_text(c: Column) -> Column:
    """True when trimmed text is a decimal number: optional sign, digits, optional fraction."""
    return strip(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
