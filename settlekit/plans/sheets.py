"""Jobs over spreadsheet grids: sheet choice, framing, headers and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.sql_text import strip_sql
from settlekit.functions.text import glob_to_regex, strip
from settlekit.operators.grid import (
    SHEET_KEY, all_cells_null, body_with_header, cell, choose_sheet, distinct_grid, files_starting, frame,
    header_found_by_marker, header_row_cells, numeric_text, preamble_cell,
)
from settlekit.operators.sheet_records import SheetLayout, warn_of_problems
from settlekit.sources.tables import read_table

# Header row of each statement workbook layout, by file-name prefix.
STATEMENT_HEADER_ROWS = {"ktb_stm_": 10, "bay_stm_": 0, "bbl_stm_": 5}


def grid_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_grid(read_table(spark, data_dir, "sheet_cells"))


def trimmed_headers(grid: DataFrame, header_rows: dict[str, int] | None = None) -> DataFrame:
    """One row per header cell of the statement sheets: raw text and trimmed name."""
    parts = None
    for prefix, row in (header_rows or STATEMENT_HEADER_ROWS).items():
        h = choose_sheet(files_starting(grid, prefix), sheet_index=0).where(F.col("row_no") == row)
        h = h.select("file_name", F.posexplode("cells").alias("position", "raw"))
        parts = h if parts is None else parts.unionByName(h)
    return parts.select("file_name", F.col("position").cast("int"), "raw", strip("raw").alias("name"))


def adjacent_column(grid: DataFrame, anchor: str = "Transaction Code", prefix: str = "ktb_stm_",
                    header_row: int = 10) -> DataFrame:
    """Per body row, the cell right of the anchor column; files lacking the anchor yield nothing."""
    g = choose_sheet(files_starting(grid, prefix), sheet_index=0)
    body = body_with_header(g, header_row_cells(g, header_row, trim=True))
    pos = F.array_position(F.col("header"), F.lit(anchor))
    return body.where(pos > 0).select("file_name", "row_no", F.get(F.col("cells"), pos.cast("int")).alias("value"))


def non_blank_rows(grid: DataFrame) -> DataFrame:
    """Grid rows with at least one non-null cell (white space counts as a value)."""
    return grid.where(~all_cells_null()).select("file_name", "sheet_index", "row_no", "cells")


def numbered_rows(grid: DataFrame, prefixes: tuple[str, ...] = ("thaipost_cod_", "Invoice_")) -> DataFrame:
    """Rows whose first cell is a decimal number, with that number as ``seq`` (null if over 28 digits)."""
    pick = F.lit(False)
    for p in prefixes:
        pick = pick | F.col("file_name").startswith(p)
    g = grid.where(pick & numeric_text(cell(0)))
    return g.select("file_name", "row_no", strip(cell(0)).try_cast("decimal(38,10)").alias("seq"))


def files_with_data(grid: DataFrame, sentinel: str = "NO DATA IN REPORT", header_row: int = 0) -> DataFrame:
    """Files kept after skipping those whose first data cell announces no data, with data row counts."""
    c = F.col
    data = grid.where(c("row_no") > header_row)
    per_sheet = data.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min_by(cell(0), c("row_no")).alias("first_cell"))
    flagged = per_sheet.withColumn("no_data", F.coalesce(c("first_cell").contains(sentinel), F.lit(False)))
    sheets = grid.select(*SHEET_KEY).distinct().join(flagged, SHEET_KEY, "left")
    per_file = sheets.groupBy("file_name").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.max(F.coalesce(c("no_data"), F.lit(False))).alias("_skip"))
    return per_file.where(~c("_skip")).select("file_name", "data_rows")


def file_metadata(grid: DataFrame, prefix: str = "Invoice_", row_no: int = 7, col: int = 2,
                  first_body_row: int = 13) -> DataFrame:
    """Each body row of matching files with that file's preamble cell (trimmed) as ``account``."""
    g = choose_sheet(files_starting(grid, prefix), sheet_index=0)
    meta = preamble_cell(g, row_no, col, "account", trim=True)
    return g.where(F.col("row_no") >= first_body_row).join(meta, SHEET_KEY, "left").select("file_name", "row_no", "account")


def chosen_sheet(grid: DataFrame, sheet_name: str | None = None, sheet_index: int | None = 0) -> DataFrame:
    """Rows of the chosen sheet of every workbook; one without that sheet has none."""
    return choose_sheet(grid, sheet_name, sheet_index).select("file_name", "sheet_name", "row_no", "cells")


def framed_cells(grid: DataFrame, skip_header: int = 2, skip_footer: int = 4, glob: str = "thaipost_cod_*") -> DataFrame:
    """Framed sheets as (body row, header position) pairs with the header text and cell value."""
    g = grid.where(F.col("file_name").rlike(glob_to_regex(glob)))
    framed = frame(g, skip_header, skip_footer)
    body = body_with_header(framed, header_row_cells(framed, trim=False))
    pairs = body.select("file_name", "row_no", "cells", F.posexplode("header").alias("position", "column_name"))
    return pairs.select("file_name", "row_no", F.col("position").cast("int"), "column_name",
                        F.get(F.col("cells"), F.col("position")).alias("value"))


def detected_headers(grid: DataFrame, marker: str = "No.") -> DataFrame:
    """Per sheet, the first row whose first cell is exactly ``marker`` and how many rows follow it."""
    c = F.col
    heads = header_found_by_marker(grid, marker)
    sizes = grid.join(heads, SHEET_KEY).where(c("row_no") > c("header_row")).groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("body_rows"))
    sheets = grid.select(*SHEET_KEY).distinct()
    return sheets.join(heads, SHEET_KEY, "left").join(sizes, SHEET_KEY, "left").select(
        "file_name", "sheet_index", "header_row", F.coalesce(c("body_rows"), F.lit(0)).cast("bigint").alias("body_rows"))


def positional_widths(grid: DataFrame, prefix: str = "Invoice_", first_row: int = 13, names: int = 23) -> DataFrame:
    """Body rows of positional sheets with the sheet's widest row and whether it fits the names."""
    g = choose_sheet(files_starting(grid, prefix), sheet_index=0).where(F.col("row_no") >= first_row)
    widths = g.groupBy(*SHEET_KEY).agg(F.max(F.size("cells")).cast("int").alias("width"))
    return g.join(widths, SHEET_KEY).select("file_name", "row_no", "width", (F.col("width") == names).alias("ok"))


# Jobs over a data folder.

def project_trim_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_headers(grid_of(spark, data_dir))


def project_adjacent_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    grid, anchor = grid_of(spark, data_dir), "Transaction Code"
    warn_of_problems(files_starting(grid, "ktb_stm_"), SheetLayout((anchor,), skip_header=10))
    return adjacent_column(grid, anchor)


def filter_blank_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_blank_rows(grid_of(spark, data_dir))


def filter_numeric_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_rows(grid_of(spark, data_dir))


def filter_no_data_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_with_data(grid_of(spark, data_dir))


def join_file_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_metadata(grid_of(spark, data_dir))


def scan_workbook_sheet_job(spark: SparkSession, data_dir: str, sheet_name: str | None = None, sheet_index: int = 0) -> DataFrame:
    grid = grid_of(spark, data_dir)
    warn_of_problems(grid, SheetLayout(sheet_name=sheet_name, sheet_index=sheet_index))
    return chosen_sheet(grid, sheet_name, sheet_index)


def scan_workbook_framed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return framed_cells(grid_of(spark, data_dir))


def scan_header_detect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detected_headers(grid_of(spark, data_dir))


def scan_positional_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positional_widths(grid_of(spark, data_dir))


# Reference SQL (DuckDB) stating what the grid jobs return; lists are 1-based there.

FILTER_BLANK_ROWS_SQL = """
SELECT file_name, sheet_index, row_no, cells FROM sheet_cells
WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
"""

FILTER_NUMERIC_ROWS_SQL = f"""
SELECT file_name, row_no, CAST({strip_sql('cells[1]')} AS DECIMAL(38,10)) AS seq FROM sheet_cells
WHERE (starts_with(file_name, 'thaipost_cod_') OR starts_with(file_name, 'Invoice_'))
  AND regexp_matches({strip_sql('cells[1]')}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
"""

SCAN_HEADER_DETECT_SQL = """
WITH h AS (SELECT file_name, sheet_index, min(row_no) FILTER (WHERE cells[1] = 'No.') AS header_row
           FROM sheet_cells GROUP BY ALL)
SELECT h.file_name, h.sheet_index, h.header_row,
  (SELECT count(*) FROM sheet_cells s WHERE s.file_name = h.file_name AND s.sheet_index = h.sheet_index
     AND s.row_no > h.header_row) AS body_rows
FROM h
"""

SCAN_POSITIONAL_HEADER_SQL = """
WITH g AS (SELECT * FROM sheet_cells WHERE starts_with(file_name, 'Invoice_') AND sheet_index = 0 AND row_no >= 13),
w AS (SELECT file_name, sheet_index, max(len(cells)) AS width FROM g GROUP BY ALL)
SELECT g.file_name, g.row_no, CAST(w.width AS INTEGER) AS width, w.width = 23 AS ok
FROM g JOIN w USING (file_name, sheet_index)
"""

JOIN_FILE_METADATA_SQL = f"""
WITH g AS (SELECT * FROM sheet_cells WHERE starts_with(file_name, 'Invoice_') AND sheet_index = 0),
m AS (SELECT file_name, sheet_index, {strip_sql('cells[3]')} AS account FROM g WHERE row_no = 7)
SELECT g.file_name, g.row_no, m.account FROM g LEFT JOIN m USING (file_name, sheet_index) WHERE g.row_no >= 13
"""

PROJECT_TRIM_HEADERS_SQL = f"""
WITH h AS (
  SELECT file_name, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS position, unnest(cells) AS raw
  FROM sheet_cells
  WHERE sheet_index = 0 AND ((starts_with(file_name, 'ktb_stm_') AND row_no = 10)
    OR (starts_with(file_name, 'bay_stm_') AND row_no = 0) OR (starts_with(file_name, 'bbl_stm_') AND row_no = 5)))
SELECT file_name, position, raw, {strip_sql('raw')} AS name FROM h
"""
