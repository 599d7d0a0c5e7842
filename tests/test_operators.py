"""Order-dependent operators on a hot key, and the CSV reader."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import golden_feeds
from shopwright.functions.dates import parse_date, utc_date
from shopwright.functions.numbers import parse_decimal
from shopwright.operators.ordered import dense_key, next_in_key
from shopwright.operators.validation import FIRST, keep_first_of_key, mark_first_of_key
from shopwright.plans.model import RetailModel
from shopwright.sources.feeds import FEEDS, scan_csv


def _rows(spark):
    # One key holds most rows, so it crosses several range partitions.
    rows = [("hot", i, f"v{i}") for i in range(200)]
    rows += [(f"k{i % 7}", i, f"w{i}") for i in range(40)]
    rows += [(None, i, f"n{i}") for i in range(5)]
    return spark.createDataFrame(rows, "key string, pos int, val string")


def test_next_in_key_matches_brute_force(spark):
    df = _rows(spark)
    got = {(r.key, r.pos): r.next_val for r in next_in_key(df, "key", ["pos"], ["val"]).collect()}
    data = sorted(((r.key or "", r.key, r.pos, r.val) for r in df.collect()), key=lambda t: (t[1] is not None, t[0], t[2]))
    want = {}
    for a, b in zip(data, data[1:] + [None]):
        want[(a[1], a[2])] = b[3] if b is not None and b[1] == a[1] else None
    assert got == want


def test_first_rows_of_a_hot_key_and_of_null_keys(spark):
    keys = ["hot"] * 200 + [None] * 5 + [f"k{i % 7}" for i in range(40)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, line_no long").repartition(5)
    kept = keep_first_of_key(df, "key")
    assert sorted(r.line_no for r in kept.collect()) == [0, 200, *range(205, 212)]
    assert kept.exceptAll(mark_first_of_key(df, "key").where(FIRST).select(*kept.columns)).isEmpty()
    # Rows that cannot be the first of their key are dropped before they are moved, too.
    assert kept._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") >= 2


def test_the_fact_does_not_move_lines_to_mark_the_first_of_each_id(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as on large tables
    try:
        plan = RetailModel(golden_feeds(spark)).fct_sales._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(line_no" not in plan


def test_dense_key_is_gapless_in_order(spark):
    df = _rows(spark)
    got = sorted((r.k, r.key or "", r.pos) for r in dense_key(df, "k", ["key", "pos"], partitions=4).collect())
    assert [k for k, _, _ in got] == list(range(1, 246))
    keys = [(kk, p) for _, kk, p in got]
    nulls_first = [t for t in keys if t[0] == ""] + sorted(t for t in keys if t[0] != "")
    assert keys == nulls_first


def test_scan_csv_reads_text_in_file_order(spark, tmp_path):
    # Made-up customer lines for the test.
    text = (
        "customer_id,full_name,email,country,segment,signup_date,extra\n"
        'C1," Jean ""JP"" O\'NEIL ",jp@example.test,FRANCE,pro,03/04/2023,x\n'
        "C2,,,belgique,PRO,25/12/2023,\n"
        "007,Bond,b@example.test,UK,premium,01/01/2020,y\n"
    )
    path = tmp_path / "customers.csv"
    path.write_text(text)
    rows = scan_csv(spark, str(path), FEEDS["customers"]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [0, 1, 2]
    assert rows[0].full_name == ' Jean "JP" O\'NEIL '
    assert rows[2].customer_id == "007"
    assert rows[0].extra == "x"


def test_plain_and_padded_text_is_read_alike(spark):
    given = {
        "12.50": "12.500", " 12.50\t": "12.500", "5\n": "5.000", "5 ": "5.000", "-3": "-3.000", "+3": "3.000", "1e2": "100.000",
        "0.0005": "0.001", "12,5": None, "5 units": None, "": None, None: None, "9999999999999": None,
    }
    read = spark.createDataFrame([(v,) for v in given], "v string").select(parse_decimal("v", 12, 3)).collect()
    assert [r[0] and str(r[0]) for r in read] == list(given.values())
    dates = {
        "2024-02-29": "2024-02-29", "2024-02-29\n": "2024-02-29", " 2024-02-29 ": "2024-02-29", "0999-01-01": "0999-01-01",
        "0000-01-01": None, "2023-02-29": None, "2024-13-01": None, None: None,
    }
    read = spark.createDataFrame([(v,) for v in dates], "v string").select(parse_date("v").cast("string")).collect()
    assert [r[0] for r in read] == list(dates.values())


def test_utc_date_in_any_session_time_zone(spark):
    instants = spark.createDataFrame([(0,), (-1,), (86399,), (86400,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    name = "spark.sql.session.timeZone"
    before = spark.conf.get(name)
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set(name, zone)
            found = [r[0] for r in instants.select(utc_date("t").cast("string")).collect()]
            assert found == ["1970-01-01", "1969-12-31", "1970-01-01", "1970-01-02"]
    finally:
        spark.conf.set(name, before)
