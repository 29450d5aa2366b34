"""Text helpers shared by every feed: Unicode-aware trimming, match keys, globs, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token written in place of a missing key part, so keys built from nulls stay comparable.
NULL_TOKEN = "nan"
KEY_SEPARATOR = "|"

# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_of(c: Column | str) -> Column:
    """Accept a column or a column name; names are quoted so dots and spaces are safe."""
    if isinstance(c, Column):
        return c
    return F.col(quote(c))


def quote(name: str) -> str:
    """Backtick-quote a column name such as ``Ref. 2`` for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included (tabs, no-break spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def join_key(*parts: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Join key parts with ``|``; a null part is written as ``null_token``."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(col_of(p).cast("string"), F.lit(null_token)) for p in parts])


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob on a base name (``*`` any run, ``?`` one character) to an anchored regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch if ch in r".^$+{}[]()|\/-" else ch)
    return "^" + "".join(out) + "$"


def base_name(path: Column | str) -> Column:
    """Last ``/`` segment of a path, URL-decoded when the path carries percent escapes."""
    p = col_of(path)
    seg = F.regexp_extract(p, r"[^/]*$", 0)
    decoded = F.try_url_decode(F.regexp_replace(seg, r"\+", "%2B"))
    return F.when(seg.contains("%"), F.coalesce(decoded, seg)).otherwise(seg)


def file_stem(name: Column | str) -> Column:
    """File name without its last extension."""
    n = col_of(name)
    return F.regexp_replace(n, r"\.[^./]*$", "")


def parent_dir(path: Column | str) -> Column:
    """Folder part of a path, without the trailing slash."""
    return F.regexp_extract(col_of(path), r"^(.*)/[^/]*$", 1)


def hidden_name(name: Column) -> Column:
    """True for names that start with ``_`` or ``.`` (temporary and hidden uploads)."""
    return name.startswith("_") | name.startswith(".")
