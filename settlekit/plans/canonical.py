"""The canonical record every feed produces, and the reject bookkeeping shared by all feeds.

A feed's ``annotate`` step keeps every row that passed its filters and adds:

* ``rccservice``, ``rccpkey``, ``rccamount``, ``source_date`` (and ``rccfee`` where the feed
  has one);
* ``_reasons``: sorted reject codes, ``date_unreadable`` when the date text is null or
  unreadable and ``key_missing`` when every part of the match key is null (never, where the key holds the label);
* ``_rejected``: whether the feed rejects the row (a feed decides which reasons count);
* ``_date_text``: the date text the row was judged on.

``accepted`` and ``rejected`` split an annotated frame; together they hold every row that
passed the filters, and no row is in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Run date used when a job is not given one: the day after the business dates of the landed
# feeds. Nothing reads the clock, so reruns give the same output.
DEFAULT_RUN_DATE = "2025-05-01"

DATE_UNREADABLE = "date_unreadable"
KEY_MISSING = "key_missing"


def all_null(*parts: Column) -> Column:
    """True when every key part is null."""
    out = F.lit(True)
    for p in parts:
        out = out & p.isNull()
    return out


def reasons(date_text: Column, parsed: Column, key_missing: Column | None = None,
            extra: dict[str, Column] | None = None) -> Column:
    """Sorted reject codes for one row."""
    codes = [F.when(date_text.isNull() | parsed.isNull(), F.lit(DATE_UNREADABLE))]
    if key_missing is not None:
        codes.append(F.when(key_missing, F.lit(KEY_MISSING)))
    for code, cond in (extra or {}).items():
        codes.append(F.when(cond, F.lit(code)))
    return F.array_sort(F.array_compact(F.array(*codes)))


def mark(df: DataFrame, date_text: Column, parsed: Column, key_missing: Column | None = None,
         reject_on: tuple[str, ...] = (DATE_UNREADABLE,), extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``source_date``, ``_date_text``, ``_reasons`` and ``_rejected``.

    ``reject_on`` lists the codes that make this feed reject a row; codes in ``extra`` are
    feed-specific checks, and always reject. The date is parsed once per row: the parsed value
    and the checks are produced by a one-row generator, and filters on generator output stay
    above it instead of being pushed down with a copy of the parsing expression.
    """
    extra = extra or {}
    checks = F.struct(
        parsed.alias("source_date"),
        date_text.cast("string").alias("_date_text"),
        (key_missing if key_missing is not None else F.lit(False)).alias("_key_missing"),
        *[cond.alias(f"_x{i}") for i, cond in enumerate(extra.values())],
    )
    out = df.select("*", F.inline(F.array(checks)))
    found = [(DATE_UNREADABLE, F.col("_date_text").isNull() | F.col("source_date").isNull()),
             (KEY_MISSING, F.coalesce(F.col("_key_missing"), F.lit(False)))]
    found += [(code, F.coalesce(F.col(f"_x{i}"), F.lit(False))) for i, code in enumerate(extra)]
    out = out.withColumn("_reasons", F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in found]))))
    # Judged without the list of reasons, which most jobs never read and Spark then never builds.
    rej = F.lit(False)
    for code, cond in found:
        if code in reject_on or code in extra:
            rej = rej | cond
    return out.withColumn("_rejected", rej).drop("_key_missing", *[f"_x{i}" for i in range(len(extra))])


# How a feed returns its annotated rows with the columns it puts out.
Selection = Callable[[DataFrame, list[str]], DataFrame]


def accepted(annotated: DataFrame, columns: list[str]) -> DataFrame:
    return annotated.where(~F.col("_rejected")).select(*columns)


def with_rejects(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted and rejected rows, told apart by ``rejected``, with the reasons and the date text judged."""
    return annotated.select(
        *columns, F.col("_rejected").alias("rejected"), F.col("_reasons").alias("reasons"), F.col("_date_text").alias("raw"))


def rejected(annotated: DataFrame, source_table: str, row_col: str = "line_no") -> DataFrame:
    """Rejects in the quarantine shape: ``source_table, file_name, line_no, reasons, raw``."""
    return annotated.where(F.col("_rejected")).select(
        F.lit(source_table).alias("source_table"),
        "file_name",
        F.col(row_col).cast("bigint").alias("line_no"),
        F.col("_reasons").alias("reasons"),
        F.col("_date_text").alias("raw"),
    )
