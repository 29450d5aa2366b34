"""Vector tests for the cleaning functions: amounts, mixed dates, Buddhist dates, file names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount
from settlekit.functions.dates import parse_mixed_date, parse_buddhist_yymmdd, read_by_rules, to_buddhist_yymmdd
from settlekit.functions.filenames import bill_cycle, bill_cycle_no, candidate_date, batch_date, source_type_name
from settlekit.functions.text import strip, join_key, glob_to_regex, base_name


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


AMOUNTS = [
    ("1,234.5", "1234.50"), ("฿ 0012", "12.00"), ("-50.00", "50.00"), ("(50)", "50.00"),
    ("1.999", "1.99"), (".5", "0.50"), ("abc", "0.00"), ("1.2.3", "0.00"), ("1.234.56", "1.23"),
    ("1e-05", "105.00"), ("๑๒", "12.00"), (None, "0.00"), ("", "0.00"), ("  12  ", "12.00"),
    ("1.", "1.00"), (".", "0.00"), ("1..5", "0.00"), ("๕.๐๐", "5.00"), ("N/A", "0.00"),
]


def test_clean_amount_vectors(spark):
    df = _one_col(spark, [a for a, _ in AMOUNTS]).withColumn("a", clean_amount("v"))
    got = {r.v: f"{r.a:.2f}" for r in df.collect()}
    for raw, want in AMOUNTS:
        assert got[raw] == want, raw


DATES = [
    ("45750", dt.date(2025, 4, 3)), ("45749", dt.date(2025, 4, 2)), ("1-Apr-2025", dt.date(2025, 4, 1)),
    ("1/Apr/2025", dt.date(2025, 4, 1)), ("Apr/01/2025", dt.date(2025, 4, 1)),
    ("24 มีนาคม 2025", dt.date(2025, 3, 24)), ("24 มีนาคม 2025 22:19:54", dt.date(2025, 3, 24)),
    ("3/19/2025 19:44", dt.date(2025, 3, 19)), ("2025-04-01 19:44:33.543", dt.date(2025, 4, 1)),
    ("2025/04/01", dt.date(2025, 4, 1)), ("16.04.25", dt.date(2025, 4, 16)),
    ("202503081035", dt.date(2025, 3, 8)), ("16-04-25 15:41", dt.date(2025, 4, 16)),
    ("59", dt.date(1900, 2, 28)), ("60", dt.date(1900, 2, 28)), ("61", dt.date(1900, 3, 1)),
    ("45750.9", dt.date(2025, 4, 3)), ("0", None), ("3/4/2025", dt.date(2025, 4, 3)),
    ("24 มี.ค. 2568", dt.date(2568, 3, 24)), ("20250401", dt.date(2025, 4, 1)),
    ("16.04.2025", dt.date(2025, 4, 16)), ("29/02/2025", None), ("1 Apr 2025", dt.date(2025, 4, 1)),
    ("1-APR-2025", None), ("16-04-25", None), (" 2025-04-01", None), ("2025-13-01", None),
    ("-", None), ("n/a", None), ("01/03/2025 00:14", dt.date(2025, 3, 1)), ("", None),
    ("20251399", None), ("99999999", None),
]


def test_mixed_date_vectors(spark):
    df = _one_col(spark, [d for d, _ in DATES]).withColumn("d", parse_mixed_date("v"))
    got = {r.v: r.d for r in df.collect()}
    for raw, want in DATES:
        assert got[raw] == want, raw


def _year_first_texts():
    """Texts opening with four digits and a separator, valid or not, with odd tails."""
    import itertools
    import random

    rnd = random.Random(7)
    heads = ["2025", "0000", "9999", "1900", "2568"]
    tails = ["", "x", " 12:00", "T10:00:00Z", ".5", "-", "/", "Apr", "มีนาคม", "  ", "\n1"]
    out = []
    for head, sep in itertools.product(heads, "-/"):
        for _ in range(40):
            month = rnd.choice(["1", "01", "12", "13", "00", "7", "", "a", "123"])
            day = rnd.choice(["1", "01", "29", "31", "32", "00", "", "9", "300"])
            sep2 = rnd.choice(["-", "/", ".", " ", ""])
            out.append(f"{head}{sep}{month}{sep2}{day}{rnd.choice(tails)}")
    return sorted(set(out))


def test_year_first_shortcut_equals_every_rule(spark):
    texts = _year_first_texts()
    df = _one_col(spark, texts).select("v", parse_mixed_date("v").alias("fast"), read_by_rules("v").alias("full"))
    differ = df.where(~F.col("fast").eqNullSafe(F.col("full"))).collect()
    assert not differ, differ[:5]
    assert df.where(F.col("full").isNotNull()).count() > 0


def test_mixed_date_null_stays_null(spark):
    df = _one_col(spark, [None]).select(parse_mixed_date("v").alias("d"))
    assert df.collect()[0].d is None


def test_buddhist_dates_round_trip(spark):
    df = _one_col(spark, ["680401", "681399", "6804", None, "abcdef"]).withColumn("d", parse_buddhist_yymmdd("v"))
    got = {r.v: r.d for r in df.collect()}
    assert got["680401"] == dt.date(2025, 4, 1)
    assert got["681399"] is None and got["6804"] is None and got[None] is None and got["abcdef"] is None
    back = spark.createDataFrame([(dt.date(2025, 4, 1),), (dt.date(2024, 12, 31),)], "d date")
    out = back.select(parse_buddhist_yymmdd(to_buddhist_yymmdd("d")).alias("r"), "d").collect()
    assert all(r.r == r.d for r in out)


def test_bill_cycle_vectors(spark):
    titles = [
        "ครั้งที่ 31 ระหว่างวันที่ 31 กรกฎาคม - 4 สิงหาคม 2568",
        "ครั้งที่ 30 ระหว่างวันที่ 24 - 28 กรกฎาคม 2568",
        "Remittance",
    ]
    out = {r.v: (r.c, r.n) for r in _one_col(spark, titles).select("v", bill_cycle("v").alias("c"),
                                                                    bill_cycle_no("v").alias("n")).collect()}
    assert out[titles[0]] == ("31/07-04/08/2025", "31")
    assert out[titles[1]] == ("24-28/07/2025", "30")
    assert out["Remittance"] == (None, None)


@pytest.mark.parametrize(
    "strategy,name,want",
    [
        ("last8", "20250401_20250407_remit.xlsx", dt.date(2025, 4, 7)),
        ("last8", "remit.xlsx", None),
        ("first8", "qr_20250401_20250407.csv", dt.date(2025, 4, 1)),
        ("stamp14", "stm_9999999999_20250402083000.csv", dt.date(2025, 4, 2)),
        ("stamp14", "stm_9990001112_20250306083000_00000.csv", dt.date(2025, 3, 6)),
        ("stamp14", "thaipost_cod_20250301_00000.xls", dt.date(2025, 3, 1)),
        ("last_token", "daily-202503081035.csv", dt.date(2025, 3, 8)),
        ("last_token", "epay_local_20250303_0000.csv", dt.date(2025, 3, 3)),
        ("last_token", "statement 16.04.25.xlsb", dt.date(2025, 4, 16)),
        ("short_token", "Invoice_ACME_250901_01.xlsx", dt.date(2025, 9, 1)),
        ("short_token", "Invoice.xlsx", None),
    ],
)
def test_file_date_strategies(spark, strategy, name, want):
    got = _one_col(spark, [name]).select(candidate_date("v", strategy).alias("d")).collect()[0].d
    assert got == want


def test_file_date_falls_back_to_run_date(spark):
    got = _one_col(spark, ["remit.xlsx"]).select(batch_date("v", "last8", "2025-05-01").alias("d")).collect()[0].d
    assert got == dt.date(2025, 5, 1)


def test_text_helpers(spark):
    df = spark.createDataFrame([("  a b\t", None, "x")], "a string, b string, c string")
    r = df.select(strip("a").alias("s"), join_key("b", "c").alias("k"), strip(strip("a")).alias("s2")).collect()[0]
    assert r.s == "a b" and r.k == "nan|x" and r.s2 == r.s
    assert glob_to_regex("epay_*.csv") == r"^epay_.*\.csv$"
    names = spark.createDataFrame([("/inbox/a/report%20x.csv",), ("/inbox/a/b.csv",)], "p string")
    assert sorted(r.n for r in names.select(base_name("p").alias("n")).collect()) == ["b.csv", "report x.csv"]
    label = _one_col(spark, ["parcel_bulky_20250101.csv", "parcel_Bulky.csv"]).select(source_type_name("v").alias("t"))
    assert sorted(r.t for r in label.collect()) == ["bulky", "express"]


def test_thai_digits_in_amount_column(spark):
    df = spark.createDataFrame([("๑,๒๓๔.๕",)], "v string").select(clean_amount(F.col("v")).alias("a"))
    assert f"{df.collect()[0].a:.2f}" == "1234.50"


def test_strip_removes_all_unicode_white_space(spark):
    spaces = "".join(x for x in map(chr, range(0x10000)) if x.isspace() and not "\x1c" <= x <= "\x1f")
    texts = [f"{spaces}a{spaces}b{spaces}", spaces, "", None, "\x1c\u200bx\u180e"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", strip("t")).collect()
    assert [r[1] for r in sorted(rows)] == [f"a{spaces}b", "", "", None, texts[-1]]


def test_reasons_are_built_only_where_they_are_read(spark):
    from settlekit.plans.cod import annotate_cod_orders, normalize_cod_orders

    # Made up for the test: one readable date, one unreadable.
    lines = spark.createDataFrame([("a.csv", 1, "2025-03-01", "FLASH", "T1", "5.00"), ("a.csv", 2, "soon", "FLASH", "T2", "5.00")],
                                  "file_name string, line_no int, sale_date string, courier string, tracking_code string, cod_amount string")
    accepted = normalize_cod_orders(lines)
    assert "array_sort" not in accepted._jdf.queryExecution().optimizedPlan().toString()
    assert [r.line_no for r in accepted.collect()] == [1]
    assert sorted((r.line_no, r._rejected, r._reasons) for r in annotate_cod_orders(lines).collect()) == [
        (1, False, []), (2, True, ["date_unreadable"])]
