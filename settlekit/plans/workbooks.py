"""Checks of delivered workbooks before their rows are used: is the layout the expected one, do the totals agree?"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount
from settlekit.functions.text import strip
from settlekit.operators.grid import cell
from settlekit.plans.cod import POSTAL_AMOUNT, POSTAL_DATE, POSTAL_EMS
from settlekit.plans.parcel import INVOICE_COLUMNS, INVOICE_FIRST_ROW
from settlekit.sources.tables import read_table


class Layout(NamedTuple):
    """What the first sheet of a kind of workbook must hold."""

    header_row: int = 0
    names: tuple[str, ...] = ()
    trimmed: bool = True  # whether white space around header names is ignored
    width: int | None = None  # cells of every row from ``first_row`` on
    first_row: int = 0


LAYOUTS = {
    "thaipost_cod_": Layout(2, (POSTAL_EMS, POSTAL_AMOUNT, POSTAL_DATE), trimmed=False),
    "ktb_stm_": Layout(10, ("Date", "Transaction Code", "Amount")),
    "bay_stm_": Layout(0, ("TXNCODE", "TXN_REF", "BANKREFNO", "POSTINGDATE", "TIME", "DEBIT")),
    "bbl_stm_": Layout(5, ("Description", "Value Date", "Debit")),
    "Invoice_": Layout(width=len(INVOICE_COLUMNS), first_row=INVOICE_FIRST_ROW),
}


def by_prefix(values: dict[str, Column]) -> Column:
    """The value of the prefix that a row's file name starts with, else null."""
    return F.coalesce(*(F.when(F.col("file_name").startswith(p), v) for p, v in values.items()))


def workbook_layouts(grid: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """One row per workbook: whether its first sheet can be read, and what it lacks.

    status is the first that holds: ``unknown_layout``, ``sheet_absent``, ``columns_missing``,
    ``wrong_width`` or ``ok``. A broken workbook never stops the check of the others.
    """
    c = F.col
    first = c("sheet_index") == 0
    header_row = by_prefix({p: F.lit(x.header_row) for p, x in layouts.items()})
    wide = {p: (c("row_no") >= x.first_row) & (F.size("cells") != x.width) for p, x in layouts.items() if x.width is not None}
    facts = grid.groupBy("file_name").agg(
        F.bool_or(first).alias("there"),
        F.max(F.when(first & (c("row_no") == header_row), c("cells"))).alias("header"),
        F.bool_or(first & F.coalesce(by_prefix(wide), F.lit(False))).alias("odd_width"),
        F.array_sort(F.collect_set(F.when(~first, c("sheet_name")))).alias("skipped_sheets"))
    none = F.array().cast("array<string>")

    def missing(layout: Layout) -> Column:
        header = F.coalesce("header", none)
        found = F.transform(header, lambda x: strip(x)) if layout.trimmed else header
        return F.array_except(F.array(*map(F.lit, layout.names)).cast("array<string>"), found)

    checked = facts.withColumns({
        "layout": by_prefix({p: F.lit(p) for p in layouts}),
        "missing_columns": F.array_sort(F.coalesce(by_prefix({p: missing(x) for p, x in layouts.items()}), none))})
    status = F.when(c("layout").isNull(), "unknown_layout").when(~c("there"), "sheet_absent").when(
        F.size("missing_columns") > 0, "columns_missing").when(c("odd_width"), "wrong_width").otherwise("ok")
    return checked.select("file_name", "layout", status.alias("status"), "missing_columns", "skipped_sheets")


class StatedTotal(NamedTuple):
    """Where a kind of workbook states its total."""

    first_row: int
    label: str  # in the second cell of the total row
    amount_cell: int


STATED_TOTALS = {"thaipost_cod_": StatedTotal(3, "รวม", 2), "Invoice_": StatedTotal(INVOICE_FIRST_ROW, "Total", 5)}


def workbook_totals(grid: DataFrame, totals: dict[str, StatedTotal] = STATED_TOTALS) -> DataFrame:
    """One row per workbook that should state a total: the sum of its items held against it.

    The last row with the label counts as the total row, and items end before it. status is ``agrees``,
    ``differs``, or ``no_total``, which often means that the file was cut off.
    """
    c = F.col
    sheets = grid.where((c("sheet_index") == 0) & reduce(Column.__or__, [c("file_name").startswith(p) for p in totals]))
    rows = sheets.select(
        "file_name", "row_no", (c("row_no") >= by_prefix({p: F.lit(t.first_row) for p, t in totals.items()})).alias("counts"),
        (strip(cell(1)) == by_prefix({p: F.lit(t.label) for p, t in totals.items()})).alias("labelled"),
        by_prefix({p: cell(t.amount_cell) for p, t in totals.items()}).alias("text"))
    last = rows.groupBy("file_name").agg(F.max(F.when(c("counts") & c("labelled"), F.struct("row_no", "text"))).alias("total"))
    is_item = c("counts") & c("text").isNotNull() & (c("total").isNull() | (c("row_no") < c("total.row_no")))
    summed = rows.join(last, "file_name").groupBy("file_name").agg(
        F.count_if(is_item).alias("items"),
        F.coalesce(F.sum(F.when(is_item, clean_amount("text"))), F.lit(0)).cast("decimal(18,2)").alias("summed"),
        F.max("total").alias("total"))
    stated = summed.withColumn("stated", F.when(c("total").isNotNull(), clean_amount(c("total.text"))).cast("decimal(18,2)"))
    difference = (c("summed") - c("stated")).cast("decimal(18,2)")
    return stated.select(
        "file_name", "items", "summed", "stated", difference.alias("difference"),
        F.when(c("stated").isNull(), "no_total").when(difference == 0, "agrees").otherwise("differs").alias("status"))


def check_workbook_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook_layouts(read_table(spark, data_dir, "sheet_cells"))


def check_workbook_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook_totals(read_table(spark, data_dir, "sheet_cells"))
