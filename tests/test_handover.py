"""Publishing, open items, workbook checks and current payments against hand-written rows and plain loops."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from result_rows import rows
from settlekit.plans import bank, epay, services
from settlekit.plans.workbooks import workbook_layouts, workbook_totals
from settlekit.streaming.current import current_versions, start_current_versions

D = Decimal


def written(folder):
    return {name: open(f"{folder}/{name}", encoding="utf-8").read() for name in os.listdir(folder) if not name.startswith(".")}


def slow_open_items(records):
    """Day by day: take in arrivals, match the earliest of either side, count what is left."""
    days = [r[-1] for r in records]
    day, waiting, out = min(days), {}, []
    groups = sorted({(r[0], r[3]) for r in records})
    while day <= max(days):
        counts = Counter()
        for service, key, amount, side, on in records:
            if on == day:
                waiting.setdefault((service, key, amount), {"internal": [], "external": []})[side].append(on)
                counts["arrived", service, side] += 1
        for (service, _, amount), sides in waiting.items():
            while amount is not None and sides["internal"] and sides["external"]:
                for side in sides:
                    sides[side].sort()
                    sides[side].pop(0)
                    counts["matched", service, side] += 1
        for service, side in groups:
            left = [(amount, on) for (s, _, amount), sides in waiting.items() if s == service for on in sides[side]]
            out.append((day, service, side, counts["arrived", service, side], counts["matched", service, side], len(left),
                        sum((a or D(0) for a, _ in left), D("0.00")), sum((day - on).days > 7 for _, on in left)))
        day += dt.timedelta(1)
    return sorted(out)


GRID = "file_name string, sheet_name string, sheet_index int, row_no long, cells array<string>"


def test_each_kind_of_broken_workbook(spark):
    head = ["TXNCODE", "TXN_REF", " BANKREFNO ", "POSTINGDATE", "TIME", "DEBIT"]
    grid = [
        ("bay_stm_ok.xlsx", "S", 0, 0, head), ("bay_stm_ok.xlsx", "More", 1, 0, ["x"]), ("bay_stm_ok.xlsx", "More", 1, 1, ["x"]),
        ("bay_stm_case.xlsx", "S", 0, 0, ["txncode", *head[1:4]]), ("bay_stm_late.xlsx", "S", 0, 1, head), ("bay_stm_second.xlsx", "S2", 1, 0, head),
        ("other.xlsx", "S", 0, 0, head), ("Invoice_a.xlsx", "S", 0, 13, ["x"] * 23), ("Invoice_a.xlsx", "S", 0, 2, ["x"]),
        ("Invoice_b.xlsx", "S", 0, 13, ["x"] * 23), ("Invoice_b.xlsx", "S", 0, 14, ["x"] * 22),
        ("thaipost_cod_a.xls", "S", 0, 2, ["หมายเลข EMS ", "จำนวนเงิน", "วันที่", None]), ("thaipost_cod_b.xls", "S", 0, 2, ["หมายเลข EMS", "จำนวนเงิน", "วันที่"])]
    found = {r.file_name: (r.status, r.missing_columns, r.skipped_sheets) for r in workbook_layouts(spark.createDataFrame(grid, GRID)).collect()}
    names = sorted(h.strip() for h in head)
    assert found == {
        "bay_stm_ok.xlsx": ("ok", [], ["More"]), "bay_stm_case.xlsx": ("columns_missing", ["DEBIT", "TIME", "TXNCODE"], []),
        "bay_stm_late.xlsx": ("columns_missing", names, []), "bay_stm_second.xlsx": ("sheet_absent", names, ["S2"]),
        "other.xlsx": ("unknown_layout", [], []), "Invoice_a.xlsx": ("ok", [], []), "Invoice_b.xlsx": ("wrong_width", [], []),
        "thaipost_cod_a.xls": ("ok", [], []), "thaipost_cod_b.xls": ("columns_missing", ["หมายเลข EMS "], [])}


def test_stated_totals(spark):
    def sheet(name, *body):
        return [(name, "S", 0, i + 3, list(cells)) for i, cells in enumerate(body)]

    grid = [
        *sheet("thaipost_cod_a", ("1", "x", "1,000.50"), ("2", "รวม", "5"), ("3", "y", None), ("4", " รวม ", "1005.50"), ("5", "z", "7")),
        *sheet("thaipost_cod_b", ("1", "x", "2"), ("2", "รวม", None)), *sheet("thaipost_cod_c", ("1", "x", "2"), ("2",)),
        ("thaipost_cod_d", "S", 0, 2, ["", "รวม", "9"]), ("thaipost_cod_e", "S", 1, 3, ["", "รวม", "9"]), ("ktb_stm_a", "S", 0, 3, ["", "รวม", "9"])]
    assert rows(workbook_totals(spark.createDataFrame(grid, GRID))) == [
        ("thaipost_cod_a", 2, D("1005.50"), D("1005.50"), D("0.00"), "agrees"), ("thaipost_cod_b", 1, D("2.00"), D("0.00"), D("2.00"), "differs"),
        ("thaipost_cod_c", 1, D("2.00"), None, None, "no_total"), ("thaipost_cod_d", 0, D("0.00"), None, None, "no_total")]


def test_current_payments_survive_any_order_and_a_restart(spark, tmp_dir):
    schema = "file_name string, line_no long, payment_ref string, payment_ref2 string, payment_amount string"
    lines = [("f1", 1, "P", None, "1"), ("f1", 2, "Q", "a", "1"), ("f2", 1, "P", "x", "1"), ("f3", 1, "P", None, "1"), ("f3", 9, "Q", "a", "1"),
             ("f4", 1, "R", None, "5"), ("f4", 2, "R", None, "6"), ("f0", 1, "R", None, "7")]
    landings = spark.createDataFrame([(f"/inbox/x/{f}", dt.datetime(2025, 3, d)) for f, d in (("f1", 9), ("f1", 2), ("f2", 5), ("f3", 5), ("f4", 1))],
                                     "file_path string, landed_at timestamp")
    expected = [("f3", 1, "P", None, "1", 3, True), ("f3", 9, "Q", "a", "1", 2, False), ("f4", 2, "R", None, "6", 3, True)]
    for seed in range(2):
        order = lines + lines[:3]
        random.Random(seed).shuffle(order)
        folder = f"{tmp_dir}/{seed}"
        for part in (order[:4], order[4:9], order[9:]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/lines")
            stream = spark.readStream.schema(schema).parquet(f"{folder}/lines")
            start_current_versions(stream, landings, f"{folder}/progress").awaitTermination()
        found = current_versions(spark, f"{folder}/progress")
        assert rows(found, *[f.split()[0] for f in schema.split(", ")], "versions", "changed") == expected


def test_keys_that_hold_a_label_are_never_missing(spark):
    fields = "file_name string, line_no long, payment_gw_when string, payment_origin string, payment_sof string, payment_terminal_id string, " \
             "payment_ref string, payment_gw_ref string, payment_ref1 string, payment_ref2 string, payment_amount string"
    payments = spark.createDataFrame([("epay_local_20250301_0001.csv", 1, "junk", "site-bpos", "x", None, "r", None, None, None, "1")], fields)
    assert [r["_reasons"] for r in epay.annotate_gateway_payments(payments).collect()] == [["date_unreadable"]]
    assert services.KEY_MISSING == "key_missing"


def test_only_the_first_cell_announces_a_file_without_data(spark):
    sheet = spark.createDataFrame([
        ("a_20250301.xlsx", 1, "NO DATA IN REPORT", None, None, None), ("a_20250301.xlsx", 2, "Completed", "K1", "2025-03-01", "1"),
        ("b_20250301.xlsx", 1, " Completed ", "K2", "2025-03-01", "1"), ("b_20250301.xlsx", 2, "NO DATA IN REPORT", None, None, None),
        ("b_20250301.xlsx", 3, "completed", "K3", "2025-03-01", "1")],
        "file_name string, line_no long, Status string, `Client Transaction No` string, ValueDateTime string, Amount string")
    assert rows(bank.normalize_cimb_statement(sheet), "rccpkey", "batch_date") == [("K2", dt.date(2025, 3, 1))]
