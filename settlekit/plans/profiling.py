"""Data-quality views over the raw feeds: cleaned values, unreadable shapes, re-sent files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.amounts import clean_amount
from settlekit.functions.dates import parse_mixed_date, status_of
from settlekit.functions.filenames import candidate_date
from settlekit.functions.sql_text import amount_sql, date_sql
from settlekit.operators.classify import (
    COURIER_ALIASES, FLASH_PRODUCTS, RECONCILED_COURIERS, membership_label, recode_aliases,
)
from settlekit.operators.filters import with_columns_once
from settlekit.plans.files import FEED_DATE_STRATEGY, file_date_sql
from settlekit.sources.tables import AMOUNT_COLUMNS, DATE_COLUMNS, FEED_TABLES, distinct_lines, read_table


def _texts(spark: SparkSession, data_dir: str, columns: dict[str, list[str]]) -> DataFrame:
    """``table_name, column_name, text`` for every listed text column of every table."""
    parts = [
        read_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                               F.col(c).alias("text"))
        for t, cols in columns.items() for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_amount_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null amount text with its cleaned amount."""
    t = _texts(spark, data_dir, AMOUNT_COLUMNS).where(F.col("text").isNotNull()).select(F.col("text").alias("raw_text"))
    return t.distinct().withColumn("amount", clean_amount("raw_text"))


def distinct_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null date text with its date, or status rejected."""
    t = _texts(spark, data_dir, DATE_COLUMNS).where(F.col("text").isNotNull()).select(F.col("text").alias("raw_text"))
    parsed = parse_mixed_date("raw_text")
    return t.distinct().select("raw_text", parsed.alias("parsed_date"), status_of(parsed).alias("status"))


def text_shape(c: F.Column) -> F.Column:
    """Digits become ``9`` and letters ``a``; every other character is kept."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{Nd}", "9"), r"\p{L}", "a")


def unreadable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, column and shape, how many date texts no rule reads, with the smallest example."""
    t = _texts(spark, data_dir, DATE_COLUMNS).where(F.col("text").isNotNull() & parse_mixed_date("text").isNull())
    return t.groupBy("table_name", "column_name", text_shape(F.col("text")).alias("shape")).agg(
        F.count(F.lit(1)).alias("texts"), F.min("text").alias("example"))


def courier_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw courier and product codes fold into services, with row counts per raw value."""
    cod = distinct_lines(read_table(spark, data_dir, "cod_orders"), ["courier"]).select(
        F.lit("cod_orders").alias("table_name"), F.col("courier").alias("raw"))
    folded = recode_aliases("raw", COURIER_ALIASES)
    cod = cod.groupBy("table_name", "raw").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "service", F.when(folded.isin(*RECONCILED_COURIERS), folded))
    parcel = distinct_lines(read_table(spark, data_dir, "parcel_txns"), ["sub_product_name"]).select(
        F.lit("parcel_txns").alias("table_name"), F.col("sub_product_name").alias("raw"))
    parcel = parcel.groupBy("table_name", "raw").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "service", membership_label("raw", FLASH_PRODUCTS, "FLASH-Parcel", "POSTSABUY-Parcel"))
    cols = ["table_name", "raw", "service", "rows"]
    return cod.select(*cols).unionByName(parcel.select(*cols))


def redelivered_lines(df: DataFrame, table_name: str) -> DataFrame:
    """Files holding some line more than once, and whether every copy is identical.

    Copies are counted per ``(file_name, line_no)`` with partial aggregation, so a line sent
    many times is combined map-side instead of in one task.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    per_line = df.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(row).alias("versions"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("n").alias("copies"),
        F.max("versions").alias("_max_versions"),
    )
    return per_file.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("source_table"), "file_name", "lines", "copies",
        (F.col("_max_versions") == 1).alias("identical"))


def dedupe_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [redelivered_lines(read_table(spark, data_dir, t), t) for t in FEED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def terminal_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amount per terminal and day, ranked within the day by payment count.

    The ranking window is partitioned by day over already aggregated (terminal, day) rows,
    so its size is bounded by the number of terminals, not by payments.
    """
    d = distinct_lines(read_table(spark, data_dir, "gateway_payments"),
                       ["payment_terminal_id", "payment_gw_when", "payment_amount"])
    d = with_columns_once(d, {"day": parse_mixed_date("payment_gw_when"), "amount": clean_amount("payment_amount")})
    d = d.select("payment_terminal_id", "day", "amount").where(F.col("day").isNotNull())
    agg = d.groupBy("payment_terminal_id", "day").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    w = Window.partitionBy("day").orderBy(F.col("payments").desc())
    return agg.withColumn("rank", F.dense_rank().over(w).cast("int"))


# Business-date column each feed's normalize job reads, and the feed whose file-name date
# strategy applies to the table's files.
LINE_DATE_COLUMN = {
    "gateway_payments": ("payment_gw_when", "epay_local"),
    "wallet_settlements": ("settlement_time", "tmnwallet"),
    "qr_settlements": ("original_transaction_date", "kbank_qr"),
    "cod_orders": ("sale_date", "cod_local"),
    "parcel_txns": ("trns_date", "parcel_local"),
    "agent_orders": ("batchdate", "bank_agent_txn"),
    "scb_statement_lines": ("txn_date", "scb_statement"),
}


def late_lines(df: DataFrame, table_name: str, date_col: str, strategy: str) -> DataFrame:
    """Lines and files per number of days the line's business date lies before its file's date.

    Each delivered line counts once (re-sent copies collapse); lines whose date text or file
    name carries no readable date are left out. ``days_late`` above zero marks late lines.
    """
    d = distinct_lines(df, [date_col])
    d = with_columns_once(d, {"line_date": parse_mixed_date(date_col),
                              "file_date": candidate_date(F.col("file_name"), strategy)})
    d = d.where(F.col("line_date").isNotNull() & F.col("file_date").isNotNull())
    return d.groupBy(F.datediff("file_date", "line_date").alias("days_late")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"),
    ).select(F.lit(table_name).alias("source_table"), "days_late", "lines", "files")


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed table, how many lines arrive how many days after their business date."""
    parts = [late_lines(read_table(spark, data_dir, t), t, col, FEED_DATE_STRATEGY.get(feed, "first8"))
             for t, (col, feed) in LINE_DATE_COLUMN.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) stating what the profiling jobs return.

def _union_sql(columns: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS text FROM {t}"
                              for t, cols in columns.items() for c in cols)


CLEAN_AMOUNTS_SQL = f"""
SELECT raw_text, {amount_sql('raw_text')} AS amount
FROM (SELECT DISTINCT text AS raw_text FROM ({_union_sql(AMOUNT_COLUMNS)}) WHERE text IS NOT NULL)
"""

CLEAN_DATES_MIXED_SQL = f"""
SELECT raw_text, {date_sql('raw_text')} AS parsed_date,
  CASE WHEN {date_sql('raw_text')} IS NULL THEN 'rejected' ELSE 'ok' END AS status
FROM (SELECT DISTINCT text AS raw_text FROM ({_union_sql(DATE_COLUMNS)}) WHERE text IS NOT NULL)
"""

UNREADABLE_DATE_SHAPES_SQL = f"""
SELECT table_name, column_name,
  regexp_replace(regexp_replace(text, '\\p{{Nd}}', '9', 'g'), '\\p{{L}}', 'a', 'g') AS shape,
  count(*) AS texts, min(text) AS example
FROM ({_union_sql(DATE_COLUMNS)})
WHERE text IS NOT NULL AND {date_sql('text')} IS NULL
GROUP BY ALL
"""

COURIER_ALIAS_AUDIT_SQL = """
WITH cod AS (SELECT courier AS raw, count(*) AS rows FROM (SELECT DISTINCT * FROM cod_orders) GROUP BY ALL),
parcel AS (SELECT sub_product_name AS raw, count(*) AS rows FROM (SELECT DISTINCT * FROM parcel_txns) GROUP BY ALL)
SELECT 'cod_orders' AS table_name, raw,
  CASE WHEN raw IN ('FLSESP', 'FLEB', 'FLASH') THEN 'FLASH'
       WHEN raw IN ('KEXEASY', 'KEXFRUIT', 'KERRY', 'KEXF', 'KEX') THEN 'KEX'
       WHEN raw = 'POSTSABUY' THEN 'POSTSABUY' END AS service, rows FROM cod
UNION ALL
SELECT 'parcel_txns', raw,
  CASE WHEN raw IN ('FLSESP', 'FLE', 'FLEB', 'FLEF', 'FLES', 'FLASH', 'FLASHBULKY') THEN 'FLASH-Parcel'
       ELSE 'POSTSABUY-Parcel' END, rows FROM parcel
"""

TERMINAL_DAILY_VOLUME_SQL = f"""
WITH d AS (SELECT payment_terminal_id, {date_sql('payment_gw_when')} AS day, {amount_sql('payment_amount')} AS amount
           FROM (SELECT DISTINCT * FROM gateway_payments)),
a AS (SELECT payment_terminal_id, day, count(*) AS payments, sum(amount)::DECIMAL(18,2) AS amount
      FROM d WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY day ORDER BY payments DESC) AS INTEGER) AS rank FROM a
"""


def _dedupe_sql(table: str) -> str:
    return f"""SELECT '{table}' AS source_table, file_name, count(*) AS lines, max(n) AS copies,
  max(versions) = 1 AS identical
FROM (SELECT file_name, line_no, count(*) AS n, count(DISTINCT t) AS versions
      FROM (SELECT file_name, line_no, {table} AS t FROM {table}) GROUP BY ALL)
GROUP BY file_name HAVING max(n) > 1"""


DEDUPE_REDELIVERED_FILES_SQL = " UNION ALL ".join(_dedupe_sql(t) for t in FEED_TABLES)


LATE_LINES_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, datediff('day', line_date, file_date) AS days_late, count(*) AS lines,
  count(DISTINCT file_name) AS files
FROM (SELECT file_name, {date_sql(col)} AS line_date, {file_date_sql(FEED_DATE_STRATEGY.get(feed, 'first8'))} AS file_date
      FROM (SELECT DISTINCT file_name, line_no, {col} FROM {t}))
WHERE line_date IS NOT NULL AND file_date IS NOT NULL
GROUP BY 1, 2""" for t, (col, feed) in LINE_DATE_COLUMN.items())
