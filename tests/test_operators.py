"""Operators on small hand-built rows, including odd ones (nulls, copies, fees across files)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.operators.classify import RULE_SET_A, RULE_SET_B, RULE_SET_C, prefix_label
from settlekit.operators.filters import ColumnRule, apply_rule_chain
from settlekit.plans import bank, services

from result_rows import rows

STATEMENT = "file_name string, line_no bigint, account_number string, txn_date string, transaction_code string, " \
            "description string, debit_amount string"


def _statement(spark):
    # Made-up statement lines: file a has two fees after one withdrawal, file b starts with a fee.
    data = [
        ("a", 0, "1", "01/03/2025", "CW", "cash", "100"),
        ("a", 1, "1", "01/03/2025", "FE", "fee", "7"),
        ("a", 2, "1", "01/03/2025", "FE", "fee", "8"),
        ("a", 3, "1", "01/03/2025", "XW", "Agent Deposit", "200"),
        ("a", 4, "1", "01/03/2025", "XW", "Fee", "3"),
        ("a", 5, "1", "01/03/2025", "XW", "Deposit fee", "3"),
        ("a", 6, "1", "01/03/2025", " CW ", "cash", "300"),
        ("b", 0, "1", "01/03/2025", "FE", "fee", "9"),
        ("a", 0, "1", "01/03/2025", "CW", "cash", "100"),
    ]
    return spark.createDataFrame(data, STATEMENT)


def test_next_row_fee_stays_within_file(spark):
    got = rows(bank.next_row_fees(_statement(spark)), "file_name", "line_no", "fee")
    assert [(f, n, str(fee)) for f, n, fee in got] == [("a", 0, "7.00"), ("a", 6, "0.00")]


def test_scb_statement_fees_and_services(spark):
    out = bank.normalize_scb_statement(_statement(spark))
    got = {(r.line_no): (str(r.rccamount), str(r.rccfee), r.rccservice) for r in out.collect()}
    assert got == {0: ("100.00", "7.00", "SCBDEPOSIT"), 3: ("200.00", "10.00", "SCBDEPOSIT"),
                   5: ("3.00", "10.00", "SCBDEPOSIT"), 6: ("300.00", "0.00", "SCBDEPOSIT")}
    assert {r.rccpkey for r in out.collect()} == {"20250301"}


def test_fee_total_never_exceeds_fee_rows(spark):
    stmt = _statement(spark).distinct()
    fees = bank.next_row_fees(stmt).agg(F.sum("fee")).first()[0]
    fe_rows = stmt.where(F.trim("transaction_code") == "FE").count()
    assert fees <= 7 + 8 + 9 and fe_rows == 3


def test_keyed_fee_join_bay(spark):
    def grid_row(r, cells):
        return ("bay_stm_20250301083000_00000.xls", "Sheet1", 0, r, cells)

    header = ["TXNCODE", "TXN_REF ", "BANKREFNO", "POSTINGDATE", "TIME", "DEBIT"]
    body = [
        ["TW", "r1", "b1", "1/3/2025", "4:05:06", "100"], ["CM", "r1", "b1", "1/3/2025", "4:05:06", "10"],
        ["TW", "r2", "b2", "1/3/2025", "4:05:06", "100"], ["CM", "r2", "b9", "1/3/2025", "4:05:06", "10"],
        ["TW", "r3", "b3", "1/3/2025", "4:05:06", "100"], ["CM", "r3", "b3", "1/3/2025", "4:05:06", "10"],
        ["CM", "r3", "b3", "1/3/2025", "4:05:06", "5"],
        ["TW", "r4", None, "1/3/2025", "4:05:06", "100"], ["CM", "r4", None, "1/3/2025", "4:05:06", "10"],
    ]
    grid = [grid_row(0, header)] + [grid_row(i + 1, c) for i, c in enumerate(body)]
    other = [("bay_stm_20250302083000_00001.xls", "Sheet1", 0, 0, header),
             ("bay_stm_20250302083000_00001.xls", "Sheet1", 0, 1, ["TW", "r5", "b5", "2/3/2025", "1:02:03", "50"]),
             ("bay_stm_20250301083000_00000.xls", "Sheet1", 0, 20, ["CM", "r5", "b5", "2/3/2025", "1:02:03", "9"])]
    df = spark.createDataFrame(grid + other, "file_name string, sheet_name string, sheet_index int, row_no bigint, "
                                             "cells array<string>")
    out = bank.normalize_bay_statement(df).collect()
    fees = sorted((r.file_name[-9:-4], r.row_no, str(r.rccfee)) for r in out)
    assert fees == [("00000", 1, "10.00"), ("00000", 3, "0.00"), ("00000", 5, "10.00"), ("00000", 5, "5.00"),
                    ("00000", 8, "10.00"), ("00001", 1, "0.00")]
    keys = {r.rccpkey for r in out}
    assert keys == {"202503010405", "202503020102"}


@pytest.mark.parametrize("text,a,b,c", [
    ("SQ1", "gameonline", "unknown", "gameonline"), ("PB1", "jsk_vending", "bpos", "bpos"),
    ("1701", "jsk_vending", "pos", "pos"), ("M1", "jsk_vending", "easy", "easy"),
    ("SIAM1", "jsk_vending", "thaivan", "thaivan"), ("ACMW1", "unknown", "unknown", "unknown"),
    ("ZZ1", "jsk_vending", "unknown", "jsk_vending"), ("sq1", "jsk_vending", "unknown", "jsk_vending"),
    (" PB1", "jsk_vending", "unknown", "jsk_vending"), ("300100021", "jsk_vending", "unknown", "unknown"),
])
def test_prefix_rule_sets(spark, text, a, b, c):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(*[prefix_label("t", rs).alias(n) for n, rs in
                    (("a", RULE_SET_A), ("b", RULE_SET_B), ("c", RULE_SET_C))]).first()
    assert (r.a, r.b, r.c) == (a, b, c)


def test_rule_chain_trims_and_skips_missing_columns(spark):
    df = spark.createDataFrame([(" CW ", "x"), ("FE", None), ("IN", "y"), (None, "z")], "code string, d string")
    out = apply_rule_chain(df, [ColumnRule("code", "CW,FE", "isin"), ColumnRule("nope", "1", "exact")])
    assert rows(out) == [("CW", "x"), ("FE", None)]
    out2 = apply_rule_chain(df, [ColumnRule("d", "^[xy]$", "contains")])
    assert rows(out2, "d") == [("x",), ("y",)]


def test_unknown_service_fails_before_reading():
    with pytest.raises(ValueError):
        services.check_services(["merchant_epay", "no_such_service"])


def test_accepted_plus_rejected_is_every_filtered_row(spark, sf):
    ann = services.annotated(spark, sf, services.SERVICES["merchant_epay"][0])
    acc, rej = services.split_accepted_rejected(ann)
    assert acc.count() + rej.count() == ann.count()
    assert acc.join(rej, ["file_name", "line_no"]).count() == 0


def test_buddhist_yymmdd_law(spark):
    df = spark.createDataFrame([("f", 1, "680401"), ("f", 2, "681399"), ("f", 3, None)],
                               "file_name string, line_no bigint, thai_text string")
    got = {r.line_no: (r.parsed_date, r.status) for r in bank.buddhist_dates(df).collect()}
    assert got == {1: (dt.date(2025, 4, 1), "ok"), 2: (None, "rejected"), 3: (None, "rejected")}


def test_late_lines_counts_each_line_once(spark):
    from settlekit.plans.profiling import late_lines

    f1, f2, f3 = "epay_local_20250310_0001.csv", "epay_local_20250310_0002.csv", "epay_local_20250310_0003.csv"
    df = spark.createDataFrame([
        (f1, 1, "2025-03-10 10:00:00.000"),   # same day
        (f1, 2, "2025-03-08 09:00:00.000"),   # two days late
        (f1, 2, "2025-03-08 09:00:00.000"),   # re-sent copy of the line above
        (f2, 1, "2025-03-07"),                # three days late
        (f2, 2, None),                        # no date: left out
        (f2, 3, "junk"),                      # unreadable: left out
        (f3, 1, "2025-03-12"),                # dated after its file
        (f3, 2, "8/3/2025"),                  # day-first, two days late
        ("readme.txt", 1, "2025-03-01"),      # no date in the file name: left out
    ], "file_name string, line_no bigint, payment_gw_when string")
    got = rows(late_lines(df, "gateway_payments", "payment_gw_when", "last_token"),
               "days_late", "lines", "files")
    assert got == [(-2, 1, 1), (0, 1, 1), (2, 2, 2), (3, 1, 1)]


def test_filtered_once_per_row_column_is_not_copied_into_the_filter(spark):
    from settlekit.functions.dates import parse_mixed_date
    from settlekit.operators.filters import with_columns_once

    df = spark.createDataFrame([("2025-03-01 10:00:00.000",), ("junk",), (None,)], "t string")
    once = with_columns_once(df, {"d": parse_mixed_date("t")}).where(F.col("d").isNotNull())
    plain = df.select("t", parse_mixed_date("t").alias("d")).where(F.col("d").isNotNull())
    marker = "^([0-9]{4})[-/]([0-9]{1,2})"

    def copies(frame):
        return frame._jdf.queryExecution().optimizedPlan().toString().count(marker)

    assert copies(once) < copies(plain)
    assert rows(once, "t") == rows(plain, "t") == [("2025-03-01 10:00:00.000",)]


def test_pruned_line_dedup_keeps_one_row_per_line(spark, data_root):
    import os

    from settlekit.sources.tables import distinct_lines, read_table

    odd = os.path.join(data_root, "odd")
    df = read_table(spark, odd, "gateway_payments")
    pruned = distinct_lines(df, ["payment_terminal_id", "payment_amount"])
    whole = distinct_lines(df)
    assert pruned.count() == whole.count() == df.select("file_name", "line_no").distinct().count()
    assert pruned.columns == ["file_name", "line_no", "payment_terminal_id", "payment_amount"]
