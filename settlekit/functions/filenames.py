"""What a delivered file's name says: its batch date, its variant and the output it feeds.

Batch-date strategies (a candidate that is not a real date falls back to the run date):

- ``last8``: last non-overlapping run of 8 digits in the name without extension
- ``first8``: first run of 8 digits in the name
- ``stamp14``: the date part of a 14-digit ``yyyyMMddHHmmss`` stamp that follows ``_`` and is
  followed by ``.`` or ``_``; without a stamp, ``first8``
- ``last_token``: the last 8-digit or ``dd.mm.yy`` token of the whole path, read by the
  mixed-date reader
- ``short_token``: ``20`` plus the yyMMdd item between the last-but-two and last-but-one
  underscore
- ``run_date``: always the run date
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.dates import BUDDHIST_OFFSET, THAI_MONTHS_FULL, parse_mixed_date, thai_month
from settlekit.functions.text import col_of, file_stem

STRATEGIES = ("last8", "first8", "stamp14", "last_token", "short_token", "run_date")


def _yyyymmdd(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def candidate_date(name: Column | str, strategy: str) -> Column:
    """The date a strategy reads from a file name, or null when it finds none."""
    n = col_of(name)
    if strategy == "last8":
        return _yyyymmdd(_last(F.regexp_extract_all(file_stem(n), F.lit(r"[0-9]{8}"), 0)))
    if strategy == "first8":
        return _yyyymmdd(_first(F.regexp_extract_all(n, F.lit(r"[0-9]{8}"), 0)))
    if strategy == "stamp14":
        stamp = F.regexp_extract(n, r"_([0-9]{14})(?=[._])", 1)
        return F.when(stamp != "", _yyyymmdd(F.substring(stamp, 1, 8))).otherwise(
            candidate_date(n, "first8")
        )
    if strategy == "last_token":
        tokens = F.regexp_extract_all(file_stem(n), F.lit(r"[0-9]{8}|[0-9]{2}\.[0-9]{2}\.[0-9]{2}"), 0)
        return parse_mixed_date(_last(tokens))
    if strategy == "short_token":
        parts = F.split(n, "_")
        k = F.size(parts)
        item = F.when(k >= 4, F.try_element_at(parts, k - 1)).when(k == 3, F.try_element_at(parts, F.lit(3)))
        return F.when(item.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), item), "yyyyMMdd"))
    if strategy == "run_date":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown file-date strategy {strategy!r}; expected one of {STRATEGIES}")


def batch_date(name: Column | str, strategy: str, run_date: dt.date | str) -> Column:
    """Batch date of a file, falling back to ``run_date``."""
    return F.coalesce(candidate_date(name, strategy), F.lit(str(run_date)).cast("date"))


def source_type_name(name: Column | str) -> Column:
    """``bulky`` when the file stem contains that word (case-sensitive), else ``express``."""
    return F.when(file_stem(col_of(name)).contains("bulky"), F.lit("bulky")).otherwise(F.lit("express"))


# Stands before the period in a remittance title: "between the dates".
CYCLE_MARK = "ระหว่างวันที่"


def bill_cycle_no(title: Column | str) -> Column:
    """Remittance number: the digits after ``ครั้งที่``."""
    no = F.regexp_extract(col_of(title), r"ครั้งที่\s*([0-9]+)", 1)
    return F.when(no != "", no)


def bill_cycle(title: Column | str) -> Column:
    """Remittance period after ``ระหว่างวันที่``, Buddhist year reduced by 543.

    ``d Month - d Month yyyy`` gives ``dd/MM-dd/MM/yyyy``; failing that ``d - d Month yyyy``
    gives ``dd-dd/MM/yyyy``. Months must be full Thai month names.
    """
    months = "(" + "|".join(THAI_MONTHS_FULL) + ")"
    period = F.get(F.split(col_of(title), CYCLE_MARK), F.lit(1))
    numbers = F.regexp_extract_all(period, F.lit("([0-9]+)"))
    named = F.regexp_extract_all(period, F.lit(months))
    # The period with its numbers written as 1 and its months as M shows which form it has.
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(period, months, "M"), "[0-9]+", "1"), r"\s+", "")

    def two_digits(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    def day(i: int) -> Column:
        return two_digits(F.get(numbers, F.lit(i)).cast("int"))

    def month(i: int) -> Column:
        return two_digits(thai_month(F.get(named, F.lit(i)), abbreviations=False))

    year = (F.substring(F.get(numbers, F.lit(2)), 1, 4).cast("int") - BUDDHIST_OFFSET).cast("string")
    return F.when(form.startswith("1M-1M1"), F.concat(day(0), F.lit("/"), month(0), F.lit("-"), day(1), F.lit("/"), month(1), F.lit("/"), year)).when(
        form.startswith("1-1M1"), F.concat(day(0), F.lit("-"), day(1), F.lit("/"), month(0), F.lit("/"), year))


def clean_variant(c: Column | str) -> Column:
    """Keep only ASCII letters, digits, ``_`` and ``-`` in an output-name variant."""
    return F.regexp_replace(col_of(c), r"[^A-Za-z0-9_-]", "")


def output_name(prefix: Column | str, date_col: Column, variant: Column | None = None) -> Column:
    """``prefix[_variant]_yyyyMMdd``; a null or empty variant is left out."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    day = F.date_format(date_col, "yyyyMMdd")
    if variant is None:
        return F.concat_ws("_", p, day)
    v = clean_variant(variant)
    return F.concat_ws("_", p, F.when(v != "", v), day)
