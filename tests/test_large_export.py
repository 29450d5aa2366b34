"""A large export read in small blocks equals what Python's csv module reads."""

import csv
import io
import random

import pytest

from settlekit.sources.large_export import numbered_lines, read_large_export, records


@pytest.mark.parametrize("block", [40, 300, 1 << 20])
def test_cuts_make_no_difference(spark, tmp_dir, block):
    rng = random.Random(6)
    texts = ["a", "", "é ", "two\nlines", 'says "so", twice', "\n\n", " x ", "c\rr", '"', "long " * 20]
    table = [[str(i), rng.choice(texts), rng.choice(texts)] for i in range(300)]
    body = io.StringIO()
    csv.writer(body, lineterminator="\n").writerows([["no", "first field", "second"], *table])
    with open(f"{tmp_dir}/export.csv", "w", encoding="utf-8", newline="") as file:
        file.write('title "\nmore\n' + body.getvalue() + "total, 5\n\"\nend\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = read_large_export(spark, f"{tmp_dir}/export.csv", skip_header=2, skip_footer=3)
        assert found.columns == ["record_no", "start_line", "no", "first field", "second"]
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    line, expected = 4, []
    for i, fields in enumerate(table):
        expected.append((i + 1, line, *(f or None for f in fields)))
        line += 1 + sum(f.count("\n") for f in fields)
    assert rows == expected


def test_file_without_header_fails(spark, tmp_dir):
    with open(f"{tmp_dir}/short.csv", "w", encoding="utf-8") as file:
        file.write("only\n")
    with pytest.raises(ValueError):
        read_large_export(spark, f"{tmp_dir}/short.csv", skip_header=1)


def test_even_stretches_make_no_difference(spark, tmp_dir):
    with open(f"{tmp_dir}/export.csv", "w", encoding="utf-8") as file:
        file.write("".join(f'{i},"a\nb"\n' if i % 3 else f"{i},c\n" for i in range(100)))
    lines = numbered_lines(spark, f"{tmp_dir}/export.csv")
    whole, cut = (sorted(map(tuple, records(lines, stretch=n).collect())) for n in (1000, 7))
    assert whole == cut and [r[0] for r in cut] == list(range(1, 101))


def test_header_longer_than_the_first_lines(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("settlekit.sources.large_export.HEADER_LINES", 2)
    with open(f"{tmp_dir}/export.csv", "w", encoding="utf-8") as file:
        file.write('no,"a\n\n\nname"\n1,x\n')
    assert read_large_export(spark, f"{tmp_dir}/export.csv").columns == ["record_no", "start_line", "no", "a\n\n\nname"]
