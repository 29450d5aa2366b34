"""Mixed-format date reading, as one coalesce of JVM-side candidate parsers.

Partners send business dates in many shapes. Rules match at the start of the text only, so
trailing times and zones are ignored and a leading space fails. The first rule that yields a
real calendar date wins; an impossible date falls through to the next rule:

1. exactly 12 digits: the first 8 as yyyyMMdd
2. exactly 8 digits: yyyyMMdd
3. digits with at most one dot: an Excel serial n (integer part), n >= 1, read as
   1899-12-31 plus n days, minus one day when n > 59 (the 1900 leap-year quirk)
4. d-Mon-yyyy with '-' or '/', English month abbreviation, case-sensitive
5. Mon-d-yyyy likewise
6. a/b/yyyy or a-b-yyyy: day a and month b, or month a and day b when b > 12
7. yyyy-m-d or yyyy/m/d
8. d, a Thai month name or abbreviation, yyyy, spaces optional (no era shift)
9. d Mon yyyy with spaces
10. d.m.yy or d/m/yy as 20yy; d.m.yyyy with a four-digit year
11. d-m-yy HH:mm as 20yy

Six-digit Buddhist-era yyMMdd texts, sent by one bank, have their own reader.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import col_of

# English month abbreviations, January to December.
ENGLISH_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Thai month names, January to December.
THAI_MONTHS_FULL = [
    "มกราคม", "กุมภาพันธ์", "มีนาคม", "เมษายน", "พฤษภาคม", "มิถุนายน",
    "กรกฎาคม", "สิงหาคม", "กันยายน", "ตุลาคม", "พฤศจิกายน", "ธันวาคม",
]
# Thai month abbreviations, January to December.
THAI_MONTHS_ABBR = [
    "ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.",
    "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค.",
]

# Buddhist era = Gregorian year + 543.
BUDDHIST_OFFSET = 543
# Excel serial day zero and the largest serial that is still a real date (9999-12-31).
EXCEL_EPOCH = "1899-12-31"
EXCEL_MAX_SERIAL = 2958465


def _month_map(names: list[str]) -> Column:
    pairs = []
    for i, name in enumerate(names):
        pairs += [F.lit(name), F.lit(i % 12 + 1)]
    return F.create_map(*pairs)


def english_month(token: Column) -> Column:
    return F.try_element_at(_month_map(ENGLISH_MONTHS), token)


def thai_month(token: Column, abbreviations: bool = True) -> Column:
    names = THAI_MONTHS_FULL + (THAI_MONTHS_ABBR if abbreviations else [])
    return F.try_element_at(_month_map(names), token)


def ymd(year: Column, month: Column, day: Column) -> Column:
    """A real date from numeric parts, else null (never throws under ANSI mode)."""
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    ok = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _grp(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def _int(c: Column) -> Column:
    return F.when(c != "", c).try_cast("int")


def _three_part(c: Column, pattern: str, order: tuple[int, int, int], month_fn=None) -> Column:
    """Date from a start-anchored regex with three groups, given as (year, month, day) indexes."""
    y_i, m_i, d_i = order
    matched = c.rlike(pattern)
    year = _int(_grp(c, pattern, y_i))
    month_tok = _grp(c, pattern, m_i)
    month = month_fn(month_tok) if month_fn else _int(month_tok)
    day = _int(_grp(c, pattern, d_i))
    return F.when(matched, ymd(year, month, day))


def excel_serial_date(c: Column) -> Column:
    """Rule 3: Excel serial from digits with at most one dot."""
    pattern = r"^(?=.*[0-9])([0-9]*)(\.[0-9]*)?$"
    n = F.when(c.rlike(pattern), _int(_grp(c, pattern, 1)))
    valid = (n >= 1) & (n <= EXCEL_MAX_SERIAL)
    shift = F.when(n > 59, n - 1).otherwise(n)
    return F.when(valid, F.date_add(F.lit(EXCEL_EPOCH).cast("date"), shift))


# Marks a text a rule rewrote into canonical form (a control character partners never send).
_MARK = "\u0001"


def _rewrite(s: Column, pattern: str, template: str, fmt: str) -> Column:
    """Date from one start-anchored rule: one regex pass rewrites a match into ``fmt`` text."""
    r = F.regexp_replace(s, "(?s)" + pattern + ".*$", _MARK + template)
    return F.when(r.startswith(_MARK), F.try_to_date(F.substring(r, 2, 40), fmt))


def _alternation(names: list[str]) -> str:
    return "(" + "|".join(n.replace(".", "\\.") for n in names) + ")"


def _year_first(s: Column) -> Column:
    return _rewrite(s, r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})", "$1-$2-$3", "yyyy-M-d")


def read_by_rules(c: Column | str) -> Column:
    """The first real date the rules give for the text, trying every rule in order.

    Each rule is a single regex rewrite into ``yyyy-M-d`` (or ``yyyy-MMM-d``) followed by a
    strict ``try_to_date``; English month abbreviations sit in the regex itself, so matching
    stays case-sensitive even though Spark's month-name parsing is not.
    """
    s = col_of(c).cast("string")
    mon = _alternation(ENGLISH_MONTHS)
    thai_pattern = r"^([0-9]{1,2})\s*" + _alternation(THAI_MONTHS_FULL + THAI_MONTHS_ABBR) + r"\s*([0-9]{4})"
    thai_month_no = thai_month(F.regexp_extract(s, thai_pattern, 2))
    thai = F.when(thai_month_no.isNotNull(), ymd(_int(F.regexp_extract(s, thai_pattern, 3)), thai_month_no,
                                                 _int(F.regexp_extract(s, thai_pattern, 1))))
    d, sep = "([0-9]{1,2})", "[-/]"
    return F.coalesce(
        _rewrite(s, r"^([0-9]{8})[0-9]{4}$", "$1", "yyyyMMdd"),
        _rewrite(s, r"^([0-9]{8})$", "$1", "yyyyMMdd"),
        excel_serial_date(s),
        _rewrite(s, rf"^{d}{sep}{mon}{sep}([0-9]{{4}})", "$3-$2-$1", "yyyy-MMM-d"),
        _rewrite(s, rf"^{mon}{sep}{d}{sep}([0-9]{{4}})", "$3-$1-$2", "yyyy-MMM-d"),
        _rewrite(s, rf"^{d}{sep}{d}{sep}([0-9]{{4}})", "$3-$2-$1", "yyyy-M-d"),
        _rewrite(s, rf"^{d}{sep}([0-9]{{1,2}}){sep}([0-9]{{4}})", "$3-$1-$2", "yyyy-M-d"),
        _year_first(s),
        thai,
        _rewrite(s, rf"^{d}\s+{mon}\s+([0-9]{{4}})", "$3-$2-$1", "yyyy-MMM-d"),
        _rewrite(s, r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", "$3-$2-$1", "yyyy-M-d"),
        _rewrite(s, r"^([0-9]{1,2})[./]([0-9]{1,2})[./]([0-9]{2})(?![0-9])", "20$3-$2-$1", "yyyy-M-d"),
        _rewrite(s, rf"^{d}{sep}{d}{sep}([0-9]{{2}})\s*[0-9]{{2}}:[0-9]{{2}}", "20$3-$2-$1", "yyyy-M-d"),
    )


def parse_mixed_date(c: Column | str) -> Column:
    """The first real date any rule gives for the text, else null.

    The expression is large, so the one built for a column name is kept and reused: a column
    expression does not belong to any DataFrame, and building it again for every job would only
    repeat several hundred calls into the JVM.

    Text opening with four digits and '-' or '/' (ISO timestamps, the bulk of every feed) can
    only be read by the year-first rule: every other rule needs the text to be digits only, to
    open with a month name, or to have a separator within its first three characters. Such
    text tries that rule alone, which gives the same date and skips fourteen failing rewrites. Where
    month and day have two digits each, the first ten characters are the date and need no rewrite.
    """
    if isinstance(c, str):
        return _parse_named(c)
    return _parse(c)


@functools.lru_cache(maxsize=512)
def _parse_named(name: str) -> Column:
    return _parse(col_of(name))


def _parse(c: Column) -> Column:
    s = c.cast("string")
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(s, 1, 10).try_cast("date")).when(
        s.rlike(r"^[0-9]{4}[-/]"), _year_first(s)).otherwise(read_by_rules(s))


def parse_buddhist_yymmdd(c: Column | str) -> Column:
    """Six digits yyMMdd in the Buddhist era: year 2500 + yy - 543; must be a real date."""
    s = col_of(c).cast("string")
    ok = s.rlike(r"^[0-9]{6}$")
    year = F.lit(2500 - BUDDHIST_OFFSET) + F.substring(s, 1, 2).cast("int")
    return F.when(ok, ymd(year, F.substring(s, 3, 2).cast("int"), F.substring(s, 5, 2).cast("int")))


def to_buddhist_yymmdd(d: Column | str) -> Column:
    """Render a date as Buddhist-era yyMMdd, the inverse of ``parse_buddhist_yymmdd``."""
    dc = col_of(d)
    yy = F.pmod(F.year(dc) + BUDDHIST_OFFSET, F.lit(100))
    return F.concat(F.lpad(yy.cast("string"), 2, "0"), F.date_format(dc, "MMdd"))


def day_key(d: Column | str) -> Column:
    """yyyyMMdd text of a date, the day-grain match key."""
    return F.date_format(col_of(d), "yyyyMMdd")


def status_of(parsed: Column) -> Column:
    return F.when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("rejected"))


# Timestamp layouts read by the month-first reader, in the order tried; a bracketed part is
# optional. Ambiguous numeric dates are tried month first, then day first.
MONTH_FIRST_FORMATS = [
    "yyyy-M-d[ H:m[:s][.SSSSSSSSS]]",
    "yyyy-M-d'T'H:m[:s][.SSSSSSSSS]",
    "yyyy/M/d[ H:m[:s][.SSSSSSSSS]]",
    "M/d/yyyy[ H:m[:s][.SSSSSSSSS]]",
    "d/M/yyyy[ H:m[:s][.SSSSSSSSS]]",
    "M-d-yyyy[ H:m[:s][.SSSSSSSSS]]",
    "d-M-yyyy[ H:m[:s][.SSSSSSSSS]]",
    "d MMM yyyy[ H:m[:s]]",
    "d-MMM-yyyy[ H:m[:s]]",
    "d MMMM yyyy[ H:m[:s]]",
    "yyyyMMdd",
    "yyyyMMddHHmm",
    "yyyyMMddHHmmss",
]


def parse_month_first_timestamp(c: Column | str) -> Column:
    """Timestamp of free-form date text, reading an ambiguous ``a/b/yyyy`` month first.

    This is how a general-purpose date parser reads such text: ``01/03/2025`` is 3 January,
    while ``31/03/2025`` (first number above 12) is 31 March. Each layout in
    ``MONTH_FIRST_FORMATS`` must match the whole trimmed text; the first that does wins.
    """
    s = F.trim(col_of(c).cast("string"))
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(fmt)) for fmt in MONTH_FIRST_FORMATS])
