"""Landed feed tables: one parquet table per raw feed, every value column as partner text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed tables and the columns that identify one delivered line.
FEED_TABLES = (
    "gateway_payments",
    "wallet_settlements",
    "qr_settlements",
    "cod_orders",
    "parcel_txns",
    "agent_orders",
    "scb_statement_lines",
)
LINE_KEY = ["file_name", "line_no"]

# Date text columns of every raw feed table.
DATE_COLUMNS = {
    "gateway_payments": ["payment_gw_when"],
    "wallet_settlements": ["settlement_time"],
    "qr_settlements": ["original_transaction_date"],
    "cod_orders": ["sale_date"],
    "parcel_txns": ["trns_date"],
    "agent_orders": ["order_created", "batchdate"],
    "scb_statement_lines": ["txn_date"],
}
# Amount text columns of every raw feed table.
AMOUNT_COLUMNS = {
    "gateway_payments": ["payment_amount"],
    "wallet_settlements": ["amount"],
    "qr_settlements": ["amount"],
    "cod_orders": ["cod_amount"],
    "parcel_txns": ["cost_price"],
    "agent_orders": ["order_amount", "order_fee"],
    "scb_statement_lines": ["debit_amount"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivered line, optionally keeping only ``columns`` besides the line key.

    A file sent twice repeats every line identically (rows equal in file and line number are
    copies), so a whole-row ``distinct`` is the same as keeping one row per line key; it runs
    as a hash aggregate with map-side combining, so many copies of one line never meet in a
    single task. Naming the columns a job reads lets the scan and the aggregate skip the rest:
    copies agree on every column, so the projection keeps exactly one row per line.
    """
    if columns is not None:
        df = df.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return df.distinct()
