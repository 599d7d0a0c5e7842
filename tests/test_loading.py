"""Loading laws on the hand-made shop: idempotent days, emptied days, backfill equals daily loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fixtures import ORDERS, golden_feeds
from shopwright.plans import fact, jobs, loading, reports
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path

D = dt.date


def _wh(spark):
    return jobs.open_warehouse(spark, scratch_path(spark, "test-warehouse"))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_loading_a_day_twice_keeps_one_copy(spark):
    m = RetailModel(golden_feeds(spark))
    wh = _wh(spark)
    loading.load_fact_day(m, wh, D(2024, 7, 31))
    rows = loading.load_fact_day(m, wh, D(2024, 7, 31))
    assert rows.count() == 2
    audit = wh.read("audit_runs").collect()
    assert [(a.run_ds, a.rows_loaded, a.status) for a in audit] == [(D(2024, 7, 31), 2, "success")] * 2


def test_a_day_that_became_empty_is_cleared(spark):
    wh = _wh(spark)
    loading.load_fact_day(RetailModel(golden_feeds(spark)), wh, D(2024, 10, 2))
    cancelled = [o if o[0] != "O4" else (*o[:3], "cancelled", o[4]) for o in ORDERS]
    rows = loading.load_fact_day(RetailModel(golden_feeds(spark, orders=cancelled)), wh, D(2024, 10, 2))
    assert rows.count() == 0
    last = max(wh.read("audit_runs").collect(), key=lambda a: a.logged_at)
    assert last.rows_loaded == 0


def test_backfill_equals_daily_loads(spark):
    m = RetailModel(golden_feeds(spark))
    lo, hi = m.calendar_bounds
    a, b = _wh(spark), _wh(spark)
    loading.backfill_fact(m, a, lo, D(2024, 8, 3), days_per_batch=7)
    for d in loading.day_span(lo, D(2024, 8, 3)):
        loading.load_fact_day(m, b, d)
    assert _rows(a.read("fct_sales")) == _rows(b.read("fct_sales"))
    assert _rows(a.read("fct_sales")) == _rows(m.fct_sales.where("order_date <= '2024-08-03'"))
    counts = [r.rows_loaded for r in loading.backfill_fact(m, _wh(spark), lo, hi).collect()]
    assert len(counts) == 83 and counts.count(0) == 79


def test_resume_reloads_from_the_first_unaudited_day(spark):
    m = RetailModel(golden_feeds(spark))
    wh = _wh(spark)
    lo, hi = m.calendar_bounds
    loading.backfill_fact(m, wh, lo, D(2024, 7, 20))
    # A cut-off write: the day's rows are there but its audit row is not.
    wh.replace_days(m.fact_for_day(D(2024, 7, 31)), "fct_sales", "order_date", [D(2024, 7, 31)])
    appended = loading.resume_backfill(m, wh, lo, hi)
    assert min(r.run_ds for r in appended.collect()) == D(2024, 7, 21)
    assert _rows(wh.read("fct_sales")) == _rows(m.fct_sales)
    per_day = Counter(r.run_ds for r in wh.read("audit_runs").collect())
    assert set(per_day.values()) == {1} and len(per_day) == 83


def test_changes_of_a_reload_get_their_measures_after_the_comparison(spark):
    old, new = RetailModel(golden_feeds(spark, returns=[])), RetailModel(golden_feeds(spark))
    sold = [m.sold_lines().select(*fact.SOLD_COLUMNS) for m in (old, new)]
    changes = loading.log_changes(_wh(spark), *sold, fact.sales_measures)
    whole = reports.fact_changes(old.fct_sales, new.fct_sales)
    assert _rows(changes.select(*whole.columns)) == _rows(whole)
    assert whole.count() == 4


def test_result_does_not_depend_on_partition_count(spark):
    m = RetailModel(golden_feeds(spark))
    before = _rows(m.fct_sales)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _rows(RetailModel(golden_feeds(spark)).fct_sales)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_run_transform_then_daily_run(spark, tmp_path):
    raw = tmp_path / "raw"
    for name, df in golden_feeds(spark).items():
        df.write.parquet(str(raw / f"{name}_raw.parquet"))
    wh = _wh(spark)
    counts = dict(map(tuple, jobs.run_transform(spark, str(raw), wh).collect()))
    assert counts == {"dim_customer_scd": 5, "dim_product": 2, "dim_date": 83, "rejects": 14, "audit_runs": 0}
    report = dict(map(tuple, jobs.run_warehouse(wh, D(2024, 7, 31)).collect()))
    assert report == {"dim_customer_scd": 5, "dim_product": 2, "dim_date": 83, "fct_sales": 2, "sales_monthly": 1,
                      "rejects": 14}
    quiet = dict(map(tuple, jobs.run_warehouse(wh, D(2024, 9, 1)).collect()))
    assert quiet == report


def test_extract_fails_before_writing_when_a_feed_is_missing(spark, tmp_path):
    raw = tmp_path / "raw"
    for name, df in golden_feeds(spark).items():
        if name != "returns":
            df.write.parquet(str(raw / f"{name}_raw.parquet"))
    wh = _wh(spark)
    with pytest.raises(FileNotFoundError, match="returns_raw"):
        jobs.extract_sources(spark, str(raw), wh)
    assert not wh.exists("staging/customers")


def test_gate_names_the_first_failed_check(spark):
    from shopwright.plans import quality

    m = RetailModel(golden_feeds(spark, orders=[(*o[:1], "C3", *o[2:]) if o[0] == "O4" else o for o in ORDERS]))
    with pytest.raises(quality.QualityGateError, match="customer_sk_not_null"):
        quality.enforce(quality.gate_report(m.fct_sales, m.dim_product))
    absent = quality.gate_report(None, m.dim_product).collect()
    assert [(r.check, r.violations) for r in absent][:2] == [("fact_exists", 1), ("fact_not_empty", 1)]


def test_row_counts_mark_missing_tables(spark):
    counts = dict(map(tuple, jobs.table_row_counts(_wh(spark)).collect()))
    assert set(counts) == {"dim_customer_scd", "dim_product", "dim_date", "fct_sales", "sales_monthly", "rejects"}
    assert all(v is None for v in counts.values())
