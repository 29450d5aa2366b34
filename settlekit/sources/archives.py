"""ZIP deliveries expanded into their data members on the executors.

Each archive is read as ``binaryFile`` and opened with the standard library inside
``mapInPandas``; encrypted (ZipCrypto) archives take a password. Members with a data
extension (``.csv``, ``.txt``, ``.xlsx``, ``.xls``, any case) become rows with their bytes; a
corrupt, empty or wrong-password archive becomes one row with an ``error``, as does a single
damaged member, instead of failing the job. Members are named by their own base name, which carries the file date.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MEMBER_SCHEMA = "archive string, member string, size bigint, content binary, error string"
DATA_EXTENSIONS = (".csv", ".txt", ".xlsx", ".xls")


def expand_archive(name: str, data: bytes, password: str | None = None,
                   extensions: tuple[str, ...] = DATA_EXTENSIONS) -> list[tuple]:
    """Rows ``(archive, member, size, content, error)`` for one archive."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile:
        return [(name, None, None, None, "corrupt archive")]
    with z:
        members = [i for i in z.infolist() if not i.is_dir()
                   and posixpath.basename(i.filename).lower().endswith(extensions)]
        if not members:
            return [(name, None, None, None, "no data members")]
        out = []
        for info in members:
            try:
                content = z.read(info, pwd=password.encode() if password else None)
            except RuntimeError as exc:
                msg = "wrong or missing password" if "password" in str(exc).lower() else str(exc)
                return [(name, None, None, None, msg)]
            except (zipfile.BadZipFile, OSError, EOFError, zlib.error) as exc:
                out.append((name, posixpath.basename(info.filename), None, None, f"corrupt member: {exc}"))
                continue
            out.append((name, posixpath.basename(info.filename), len(content), content, None))
        return out


def read_zip_members(spark: SparkSession, path: str | list[str], password: str | None = None,
                     glob: str | None = "*.zip") -> DataFrame:
    """Members of every archive under ``path``, or one error row per unreadable archive."""
    from settlekit.functions.text import base_name

    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(base_name("path").alias("archive"), "content")
    return expand_archives(files, password)


def expand_archives(files: DataFrame, password: str | None = None) -> DataFrame:
    """Expand a frame of ``archive, content`` rows into member rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                rows = expand_archive(name, bytes(content), password)
                yield pd.DataFrame(rows, columns=["archive", "member", "size", "content", "error"])

    return files.select("archive", "content").mapInPandas(run, MEMBER_SCHEMA)
