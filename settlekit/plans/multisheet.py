"""Configured multi-sheet statement workbooks: one declarative spec per sheet layout.

A ``SheetSpec`` says which sheets it reads (file-name prefix and sheet name or position), how
many leading and trailing rows frame the table, which column rules must hold, whether amounts
are aggregated, and how date, service and match key are formed. The key is a template such as
``"{TXN_REF}"`` or ``"{rccservice}|{rccamount}"`` over raw or derived columns. Every spec
becomes the same grid pipeline (frame, header, blank rows, rules, aggregate or clean, date,
key), and all specs are unioned.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import AMOUNT_TYPE, clean_amount
from settlekit.functions.dates import parse_mixed_date
from settlekit.functions.filenames import clean_variant
from settlekit.functions.text import strip
from settlekit.operators.filters import MATCH_TYPES, ColumnRule
from settlekit.operators.grid import (
    all_cells_null, body_with_header, choose_sheet, files_starting, frame, header_row_cells, named,
)
from settlekit.operators.sheet_records import SheetLayout, warn_of_problems
from settlekit.plans.canonical import DEFAULT_RUN_DATE, accepted, mark
from settlekit.sources.tables import read_table

log = logging.getLogger(__name__)

AGGREGATES = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count, "median": F.median}


@dataclass(frozen=True)
class SheetSpec:
    name: str
    file_prefix: str
    service: str
    date_column: str
    amount_column: str
    key_template: str
    skip_header: int = 0
    skip_footer: int = 0
    sheet_name: str | None = None
    sheet_index: int = 0
    rules: tuple[ColumnRule, ...] = ()
    group_by: tuple[str, ...] = ()
    agg_func: str = "sum"


# Sheet layouts of the agent-banking statement workbooks.
DEFAULT_SPECS = (
    SheetSpec("BAY", "bay_stm_", "BAY", "POSTINGDATE", "DEBIT", "{TXN_REF}",
              rules=(ColumnRule("TXNCODE", "TW", "exact"),)),
    SheetSpec("KTB", "ktb_stm_", "KTB", "Date", "Amount", "{Transaction Code}|{rccamount}", skip_header=10,
              rules=(ColumnRule("Transaction Code", "BADWT", "exact"),)),
    SheetSpec("BBL", "bbl_stm_", "BBL", "Value Date", "Debit", "{rccservice}|{rccamount}", skip_header=5,
              rules=(ColumnRule("Description", "MISCELLANEOUS PAYMENT", "exact"),)),
    SheetSpec("BBL daily", "bbl_stm_", "BBL-DAILY", "Value Date", "Debit", "{rccservice}|{Description}|{rccamount}",
              skip_header=5, rules=(ColumnRule("Description", "MISCELLANEOUS PAYMENT,CASH SERVICE FEE", "isin"),),
              group_by=("Value Date", "Description")),
)


def template_column(template: str, available: dict[str, Column]) -> Column:
    """Fill ``{column}`` placeholders; a missing or null value is written as ``nan``."""
    parts = []
    for literal, fld, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if fld is not None:
            value = available.get(fld)
            parts.append(F.coalesce(value.cast("string"), F.lit("nan")) if value is not None else F.lit("nan"))
    return F.concat(*parts) if parts else F.lit("")


def _rules_condition(rules: tuple[ColumnRule, ...]) -> tuple[Column, dict[str, Column]]:
    """All rules as one condition over header-named cells; a rule on a column missing from a
    sheet's header holds trivially there; an unknown match type only trims."""
    cond, trimmed = F.lit(True), {}
    for rule in rules:
        present = F.array_contains(F.col("header"), F.lit(rule.column))
        value = named(rule.column)
        if rule.match_type not in MATCH_TYPES:
            log.warning("unknown match type %r on %r only trims", rule.match_type, rule.column)
            pred = F.lit(True)
        elif rule.match_type == "exact":
            pred = strip(value) == rule.value
        elif rule.match_type == "isin":
            pred = strip(value).isin(*[v.strip() for v in rule.value.split(",")])
        else:
            pred = value.rlike(rule.value)
        cond = cond & (~present | F.coalesce(pred, F.lit(False)))
        trimmed[rule.column] = strip(value)
    return cond, trimmed


def annotate_sheet(grid: DataFrame, spec: SheetSpec) -> DataFrame:
    c = F.col
    g = choose_sheet(files_starting(grid, spec.file_prefix), spec.sheet_name, spec.sheet_index)
    framed = frame(g, spec.skip_header, spec.skip_footer)
    body = body_with_header(framed, header_row_cells(framed, trim=True)).where(~all_cells_null())
    cond, trimmed = _rules_condition(spec.rules)
    body = body.where(cond)
    wanted = {spec.date_column, spec.amount_column, *spec.group_by}
    wanted |= {f for _, f, _, _ in string.Formatter().parse(spec.key_template) if f}
    wanted -= {"rccservice", "rccamount", "rccpkey", "source_date"}
    cols = {n: trimmed.get(n, named(n)) for n in sorted(wanted)}
    d = body.select("file_name", "row_no", *[v.alias(k) for k, v in cols.items()])
    if spec.group_by:
        agg = AGGREGATES[spec.agg_func]
        d = d.dropna(subset=list(spec.group_by)).groupBy("file_name", *spec.group_by).agg(
            agg(clean_amount(spec.amount_column)).cast(AMOUNT_TYPE).alias("rccamount"),
            *[F.first(c(f"`{k}`")).alias(k) for k in cols if k not in spec.group_by],
        ).withColumn("row_no", F.lit(None).cast("bigint"))
    else:
        d = d.withColumn("rccamount", clean_amount(c(f"`{spec.amount_column}`")))
    d = d.withColumns({"sheet": F.lit(spec.name), "rccservice": F.lit(spec.service)})
    available = {n: c(f"`{n}`") for n in cols} | {"rccservice": c("rccservice"), "rccamount": c("rccamount")}
    d = d.withColumn("rccpkey", template_column(spec.key_template, available))
    return mark(d, c(f"`{spec.date_column}`"), parse_mixed_date(c(f"`{spec.date_column}`")))


def normalize_multisheet(grid: DataFrame, specs: tuple[SheetSpec, ...] = DEFAULT_SPECS,
                         run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Canonical records of every configured sheet, with the output name each goes to."""
    cols = ["sheet", "file_name", "row_no", "rccservice", "rccpkey", "rccamount", "source_date"]
    parts = [accepted(annotate_sheet(grid, s), cols) for s in specs]
    out = reduce(DataFrame.unionByName, parts)
    day = F.date_format(F.lit(str(run_date)).cast("date"), "yyyyMMdd")
    return out.withColumn("output_name", F.concat(F.lit("bank_agent_"), clean_variant(F.col("sheet")), F.lit("_"), day))


def bank_multisheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = read_table(spark, data_dir, "sheet_cells")
    for s in DEFAULT_SPECS:
        layout = SheetLayout((s.date_column, s.amount_column), s.sheet_name, s.sheet_index, s.skip_header)
        warn_of_problems(files_starting(grid, s.file_prefix), layout)
    return normalize_multisheet(grid)

