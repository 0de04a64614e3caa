"""Hand-built cases for the finance reports: aging buckets, overpayment,
months without sales and the all-months spine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from opstally.plans import finance as fin
from opstally.sources.tables import CASH_RECEIPTS, OPERATING_EXPENSES, SALES_ORDERS

AS_OF = dt.date(2024, 12, 31)


def sale(oid, d, price="100.00", units=1, terms=30):
    return (oid, d, "West", "Online", "P1", units, Decimal(price), Decimal("60.00"), terms)


def test_aging_buckets_follow_age_in_days(spark):
    ages = [-1, 0, 1, 30, 31, 60, 61]
    sales = spark.createDataFrame(
        [sale(f"o{a}", AS_OF - dt.timedelta(days=a)) for a in ages], SALES_ORDERS)
    receipts = spark.createDataFrame([], CASH_RECEIPTS)
    got = {r["days_outstanding"]: r["aging_bucket"]
           for r in fin.receivables_aging(sales, receipts, AS_OF).collect()}
    assert got == {-1: "61+ Days Past Due", 0: "61+ Days Past Due", 1: "1-30 Days Past Due",
                   30: "1-30 Days Past Due", 31: "31-60 Days Past Due",
                   60: "31-60 Days Past Due", 61: "61+ Days Past Due"}


def test_overpaid_order_is_absent_from_aging_and_negative_uncollected(spark):
    sales = spark.createDataFrame([sale("o1", dt.date(2024, 11, 5))], SALES_ORDERS)
    receipts = spark.createDataFrame(
        [("r1", "o1", dt.date(2024, 11, 20), Decimal("130.00"))], CASH_RECEIPTS)
    assert fin.receivables_aging(sales, receipts, AS_OF).count() == 0
    u = fin.uncollected_by_month(sales, receipts).first()
    assert u["sales_not_collected"] == Decimal("-30.00")


def test_point_in_time_aging_cuts_at_as_of_and_ages_from_due_date(spark):
    sales = spark.createDataFrame([sale("o1", dt.date(2024, 12, 20), terms=15),
                                   sale("o2", dt.date(2025, 1, 5))], SALES_ORDERS)
    receipts = spark.createDataFrame(
        [("r1", "o1", dt.date(2025, 1, 2), Decimal("100.00"))], CASH_RECEIPTS)
    rows = fin.receivables_aging_point_in_time(sales, receipts, AS_OF).collect()
    assert [r["order_id"] for r in rows] == ["o1"]
    assert rows[0]["due_date"] == dt.date(2025, 1, 4)
    assert rows[0]["aging_bucket"] == "Current"
    assert rows[0]["remaining_balance"] == Decimal("100.00")


def test_month_without_sales_is_absent_unless_all_months(spark):
    sales = spark.createDataFrame([sale("o1", dt.date(2024, 1, 10)),
                                   sale("o2", dt.date(2024, 3, 10), "50.00")], SALES_ORDERS)
    receipts = spark.createDataFrame(
        [("r1", "o1", dt.date(2024, 2, 1), Decimal("100.00")),
         ("r2", "o2", dt.date(2024, 5, 1), Decimal("50.00"))], CASH_RECEIPTS)
    expenses = spark.createDataFrame([], OPERATING_EXPENSES)
    cf = fin.monthly_cash_flow(sales, receipts, expenses).orderBy("month").collect()
    assert [r["month"] for r in cf] == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    assert sum(r["cash_received"] for r in cf) == 0
    mom = fin.revenue_month_over_month(sales).orderBy("sales_month").collect()
    assert mom[0]["prior_month_revenue"] is None
    assert mom[1]["prior_month_revenue"] == Decimal("100.00")
    assert mom[1]["revenue_change_pct"] == -0.5
    full = fin.monthly_cash_flow(sales, receipts, expenses, spine="all_months").orderBy("month").collect()
    assert [r["month"].month for r in full] == [1, 2, 3, 4, 5]
    assert sum(r["cash_received"] for r in full) == Decimal("150.00")
    assert full[-1]["cumulative_operating_cash_flow"] == sum(r["operating_cash_flow"] for r in full)


def test_margin_is_null_at_zero_revenue(spark):
    sales = spark.createDataFrame([sale("o1", dt.date(2024, 1, 10), units=0)], SALES_ORDERS)
    r = fin.product_performance(sales).first()
    assert r["revenue"] == Decimal("0.00") and r["gross_margin_pct"] is None


def test_collection_curve_of_a_month(spark):
    sales = spark.createDataFrame([sale("o1", dt.date(2024, 1, 31)), sale("o1", dt.date(2024, 1, 31)),
                                   sale("o2", dt.date(2024, 1, 2)), sale("o3", dt.date(2024, 5, 2), units=0)], SALES_ORDERS)
    paid = [("r1", "o1", dt.date(2024, 2, 1), "50.00"), ("r1", "o1", dt.date(2024, 2, 1), "50.00"),
            ("r2", "o2", dt.date(2023, 12, 31), "20.00"), ("r3", "o2", dt.date(2025, 1, 1), "150.00"),
            ("r4", "unknown", dt.date(2024, 1, 1), "9.00"), ("r5", "o2", dt.date(2024, 1, 9), None)]
    receipts = spark.createDataFrame([(*r, a and Decimal(a)) for *r, a in paid], CASH_RECEIPTS)
    got = [(r.order_month, r.months_after_order, float(r.cash_received), r.collected_pct)
           for r in fin.cash_collection_curve(sales, receipts).orderBy("order_month", "months_after_order").collect()]
    january = dt.date(2024, 1, 1)
    assert got == [(january, -1, 20.0, 10.0), (january, 0, 0.0, 10.0), (january, 1, 50.0, 35.0),
                   (january, 12, 150.0, 110.0), (dt.date(2024, 5, 1), 0, 0.0, None)]
