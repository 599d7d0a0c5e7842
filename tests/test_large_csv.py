"""CSV files that several tasks read together, with line breaks inside quoted fields."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from shopwright.sources.feeds import FEEDS, read_feed, scan_csv, scan_large_csv

CHANGES = FEEDS["customer_changes"]


@pytest.fixture
def small_pieces(spark):
    """Files are cut every 60 bytes, so that records and quoted fields cross the cuts."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "60")
    yield
    spark.conf.set(name, before)


def write(path, rows, end="\n", header=CHANGES.columns):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=end).writerows([header, *rows])


def values(df):
    return [tuple(r) for r in df.orderBy("line_no").collect()]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_pieces_keep_text_and_order(spark, tmp_path, small_pieces, end):
    # Made-up field texts with every character that CSV treats specially.
    rng = random.Random(7)
    texts = ["a", 'say "hi"', "two\nlines", '"\n"', "\n\n\n", "x,y", "é", 'end"', '"', " pad ", "long " * 30 + "\n" + "tail " * 20]
    rows = [(f"c{i}", rng.choice(texts), rng.choice(texts)) for i in range(60)]
    write(tmp_path / "changes.csv", rows, end)
    assert spark.read.text(str(tmp_path / "changes.csv")).rdd.getNumPartitions() > 20
    got = values(scan_large_csv(spark, str(tmp_path / "changes.csv"), CHANGES))
    assert got == [(*row, i) for i, row in enumerate(rows)]


def test_files_of_a_folder_are_independent(spark, tmp_path, small_pieces):
    folder = tmp_path / "customer_changes.csv"
    folder.mkdir()
    write(folder / "a.csv", [("1", "2024-01-01", "x\ny"), ("2", "", "")])
    write(folder / "b.csv", [])
    write(folder / "c.csv", [("3", 'quote "\n" inside', "z"), ("1", "2024-01-01", "x\ny")])
    (folder / "d.csv").write_text('customer_id,change_date,new_segment\n\n4,"",only\n5\n6,"never closed\n7,x,y')
    got = values(read_feed(spark, str(tmp_path), "customer_changes", "large_csv"))
    assert got == values(scan_csv(spark, str(folder), CHANGES, multi_line=True))
    assert [r[0] for r in got] == ["1", "2", "3", "1", "4", "5", "6"]
    assert got[0][2] == "x\ny" and got[4][1] is None


def test_other_columns_and_order_of_columns(spark, tmp_path, small_pieces):
    write(tmp_path / "t.csv", [("x\n1", "s", "9"), ("y", "t", "8")], header=["value", "new_segment", "customer_id"])
    got = scan_large_csv(spark, str(tmp_path / "t.csv"), CHANGES)
    assert got.columns == ["customer_id", "change_date", "new_segment", "line_no", "value"]
    assert values(got) == [("9", None, "s", 0, "x\n1"), ("8", None, "t", 1, "y")]
    assert got.where(F.col("line_no").isNull()).isEmpty()


def test_rows_are_numbered_without_storing_them_aside(spark, tmp_path, small_pieces):
    write(tmp_path / "changes.csv", [("1", "2024-01-01", "x\ny"), ("2", "", "")])
    plan = scan_large_csv(spark, str(tmp_path / "changes.csv"), CHANGES)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan
