"""One delimited export too large for one machine, read by many tasks into numbered records."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK, AT = "_block", "_at"
# Lines whose quotes one task counts through. Even stretches keep tasks small, however large the blocks are that are read.
STRETCH_LINES = 100_000
# The header is looked for in so many lines first; one that spans more is found in the whole file.
HEADER_LINES = 1000


def _before(value: Column) -> Column:
    """Sum of ``value`` over the blocks before; there is one row for each block, which stands for very many lines."""
    return F.coalesce(F.sum(value).over(Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def numbered_lines(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """The lines of one file as line, numbered from 1 as line_no, and the number of lines as lines.

    The file is cut into blocks that are read side by side. Lines are counted per block, and a line's
    number is its place in the block after the lines of the blocks before. Only a line feed ends a line.
    """
    text = spark.read.option("lineSep", "\n").option("encoding", charset).text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias(BLOCK), F.monotonically_increasing_id().alias(AT))
    counts = text.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"), F.min(AT).alias("_first"))
    # One row for each block goes to the lines.
    offsets = counts.select(BLOCK, "_first", _before(F.col("_n")).alias("_lines_before"), F.sum("_n").over(Window.partitionBy()).alias("lines"))
    return text.join(F.broadcast(offsets), BLOCK).select(
        "line", (F.col("_lines_before") + F.col(AT) - F.col("_first") + 1).alias("line_no"), "lines")


def records(lines: DataFrame, quote: str = '"', stretch: int = STRETCH_LINES) -> DataFrame:
    """Records from the lines of one file: record_no from 1, start_line and text, line breaks inside quotes kept.

    A line starts a record if the number of quotes before it is even. Each ``stretch`` of lines is summed up by its
    quotes and the lines that would start a record if that number were even or odd at its beginning; so where
    the file is cut makes no difference. Only lines of records that span several are grouped.
    """
    c = F.col
    quotes = F.length("line") - F.length(F.replace("line", F.lit(quote), F.lit("")))
    inside = Window.partitionBy(BLOCK).orderBy("line_no")
    lines = lines.select("line", "line_no", F.floor(c("line_no") / stretch).alias(BLOCK))
    marked = lines.withColumn("_quotes", quotes).withColumn(
        "_even", F.coalesce(F.sum("_quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 0)
    blocks = marked.groupBy(BLOCK).agg(
        F.sum("_quotes").alias("_q"), F.count_if("_even").alias("_if_even"), F.count_if(~c("_even")).alias("_if_odd"))
    blocks = blocks.withColumn("_open", _before(c("_q")) % 2 == 1)
    blocks = blocks.select(BLOCK, "_open", _before(F.when(c("_open"), c("_if_odd")).otherwise(c("_if_even"))).alias("_records_before"))
    placed = marked.join(F.broadcast(blocks), BLOCK).withColumn("_starts", c("_even") != c("_open"))
    placed = placed.withColumn("record_no", c("_records_before") + F.sum(c("_starts").cast("long")).over(inside))
    whole = c("_starts") & (c("_quotes") % 2 == 0)
    parts = placed.where(~whole).groupBy("record_no").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    spanning = parts.select("record_no", c("_parts")[0]["line_no"].alias("start_line"), F.array_join(c("_parts")["line"], "\n").alias("text"))
    return placed.where(whole).select("record_no", c("line_no").alias("start_line"), c("line").alias("text")).unionByName(spanning)


def read_large_export(spark: SparkSession, path: str, skip_header: int = 0, skip_footer: int = 0, sep: str = ",",
                      quote: str = '"', charset: str = "UTF-8") -> DataFrame:
    """Records of one headed file as text columns, with record_no (from 1, in file order) and start_line.

    ``skip_header`` and ``skip_footer`` lines before the header and at the end are left out, whatever they
    hold. Fields keep their white space and line breaks; empty ones are null. A quote that is never closed
    makes one record of the rest of the file.
    """
    lines = numbered_lines(spark, path, charset)
    framed = lines.where((F.col("line_no") > skip_header) & (F.col("line_no") <= F.col("lines") - skip_footer))
    body = records(framed, quote)
    options = {"sep": sep, "quote": quote, "escape": quote}
    header = records(framed.where(F.col("line_no") <= skip_header + HEADER_LINES), quote).where("record_no = 1").first()
    if header is not None and header.text.count(quote) % 2:
        header = body.where("record_no = 1").first()
    if header is None:
        raise ValueError(f"{path} has no header after {skip_header} lines")
    names = next(csv.reader([header.text], delimiter=sep, quotechar=quote))
    numbered = ", ".join(f"_c{i} string" for i in range(len(names)))
    fields = F.from_csv("text", numbered, options)
    return body.where("record_no > 1").select((F.col("record_no") - 1).alias("record_no"), "start_line", fields.alias("_fields")).select(
        "record_no", "start_line", *[F.col(f"_fields._c{i}").alias(name or f"_c{i}") for i, name in enumerate(names)])
