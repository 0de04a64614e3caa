"""Sales and cash: revenue, margin, cash flow, receivables and summaries.

Money stays ``decimal(18,2)`` end to end: line amounts are exact products and
sums are exact, so no float noise reaches the reports.  Every monthly report
is an aggregate to month grain first, then joins between month-grain tables
(tiny), so the facts are shuffled only once each, already pre-aggregated.
Receipts are folded to one row per ``order_id`` before they meet the orders.
Month-level running totals use a window over months; that window holds one
row per month, never a fact-sized input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _money(c):
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _month(c):
    return F.trunc(F.col(c), "MM")


def order_economics(sales: DataFrame) -> DataFrame:
    """Each sales row with revenue, cost of goods and gross profit."""
    revenue = (F.col("units") * F.col("unit_price")).cast(MONEY)
    cogs = (F.col("units") * F.col("unit_cost")).cast(MONEY)
    return (sales.withColumn("revenue", revenue).withColumn("cogs", cogs)
            .withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast(MONEY)))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    e = order_economics(sales).where(F.col("order_date").isNotNull())
    return e.groupBy(_month("order_date").alias("sales_month")).agg(_sum0("revenue").alias("revenue"))


def revenue_by_region(sales: DataFrame) -> DataFrame:
    return (order_economics(sales).groupBy("region").agg(_sum0("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last()))


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    return (order_economics(sales).groupBy("channel").agg(_sum0("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("channel").asc_nulls_last()))


def _margin(profit, revenue):
    return F.round(F.lit(100.0) * F.try_divide(F.col(profit).cast("double"),
                                               F.col(revenue).cast("double")), 2)


def product_performance(sales: DataFrame) -> DataFrame:
    a = order_economics(sales).groupBy("product").agg(
        _sum0("revenue").alias("revenue"), _sum0("cogs").alias("cogs"),
        _sum0("gross_profit").alias("gross_profit"))
    return a.select("product", "revenue", "cogs", "gross_profit",
                    _margin("gross_profit", "revenue").alias("gross_margin_pct"))


def revenue_month_over_month(sales: DataFrame) -> DataFrame:
    m = revenue_by_month(sales)
    w = Window.orderBy("sales_month")
    prior = F.lag("revenue").over(w)
    return m.select(
        "sales_month", "revenue", prior.alias("prior_month_revenue")).select(
        "sales_month", "revenue", "prior_month_revenue",
        (F.col("revenue") - F.col("prior_month_revenue")).cast(MONEY).alias("revenue_change"),
        F.round(F.try_divide((F.col("revenue") - F.col("prior_month_revenue")).cast("double"),
                             F.col("prior_month_revenue").cast("double")), 4)
        .alias("revenue_change_pct"))


def _monthly_cash(receipts: DataFrame) -> DataFrame:
    return (receipts.where(F.col("receipt_date").isNotNull())
            .groupBy(_month("receipt_date").alias("month"))
            .agg(_sum0("cash_received").alias("cash_received")))


def _monthly_expenses(expenses: DataFrame) -> DataFrame:
    return (expenses.where(F.col("expense_date").isNotNull())
            .groupBy(_month("expense_date").alias("month"))
            .agg(_sum0("amount").alias("operating_expenses")))


def _cash_flow_columns(df: DataFrame) -> DataFrame:
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ocf = (F.col("cash_received") - F.col("operating_expenses")).cast(MONEY)
    return df.select(
        "month", "revenue_booked", "cash_received", "operating_expenses",
        ocf.alias("operating_cash_flow"),
        (F.col("revenue_booked") - F.col("cash_received")).cast(MONEY)
        .alias("sales_booked_minus_cash_received"),
        F.sum(ocf).over(w).cast(MONEY).alias("cumulative_operating_cash_flow"))


def monthly_cash_flow(sales: DataFrame, receipts: DataFrame, expenses: DataFrame,
                      spine: str = "sales_months") -> DataFrame:
    """Monthly cash flow.

    ``spine='sales_months'`` keeps only months with sales (receipts and
    expenses of other months are never counted); ``spine='all_months'`` runs
    over every month from the earliest to the latest dated row of any source.
    """
    rev = revenue_by_month(sales).withColumnRenamed("sales_month", "month") \
        .withColumnRenamed("revenue", "revenue_booked")
    cash = _monthly_cash(receipts)
    exp = _monthly_expenses(expenses)
    if spine == "all_months":
        months = rev.select("month").unionByName(cash.select("month")).unionByName(exp.select("month"))
        bounds = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        spine_df = bounds.select(F.explode(F.sequence(
            "lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        base = spine_df.join(rev, "month", "left")
    else:
        base = rev
    j = base.join(cash, "month", "left").join(exp, "month", "left").select(
        "month", F.coalesce("revenue_booked", F.lit(0)).cast(MONEY).alias("revenue_booked"),
        F.coalesce("cash_received", F.lit(0)).cast(MONEY).alias("cash_received"),
        F.coalesce("operating_expenses", F.lit(0)).cast(MONEY).alias("operating_expenses"))
    return _cash_flow_columns(j)


def _order_receipts(receipts: DataFrame, as_of=None) -> DataFrame:
    r = receipts
    if as_of is not None:
        r = r.where(F.col("receipt_date") <= F.lit(as_of))
    return r.groupBy("order_id").agg(_sum0("cash_received").alias("total_collected"))


def _as_date(as_of) -> _dt.date:
    return as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))


def _bucket(age):
    return (F.when((age >= 1) & (age <= 30), F.lit("1-30 Days Past Due"))
            .when((age >= 31) & (age <= 60), F.lit("31-60 Days Past Due"))
            .otherwise(F.lit("61+ Days Past Due")))


def receivables_aging(sales: DataFrame, receipts: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Open balances aged from the order date; receipts of any date count."""
    d = _as_date(as_of)
    orders = order_economics(sales).groupBy("order_id", "order_date", "payment_terms_days").agg(
        _sum0("revenue").alias("original_order_value"))
    j = orders.join(_order_receipts(receipts), "order_id", "left").select(
        "order_id", "order_date", "original_order_value",
        F.coalesce("total_collected", F.lit(0)).cast(MONEY).alias("total_collected"))
    j = j.withColumn("remaining_balance",
                     (F.col("original_order_value") - F.col("total_collected")).cast(MONEY))
    age = F.datediff(F.lit(d), F.col("order_date"))
    return (j.where(F.col("remaining_balance") > 0).select(
        "order_id", "order_date", "original_order_value", "total_collected", "remaining_balance",
        F.lit(d).alias("as_of_date"), age.cast("int").alias("days_outstanding"),
        _bucket(age).alias("aging_bucket")))


def receivables_aging_point_in_time(sales: DataFrame, receipts: DataFrame,
                                    as_of="2024-12-31") -> DataFrame:
    """Aging as it stood on ``as_of``: later orders and receipts excluded,
    ages counted from the due date."""
    d = _as_date(as_of)
    orders = (order_economics(sales).where(F.col("order_date") <= F.lit(d))
              .groupBy("order_id", "order_date", "payment_terms_days")
              .agg(_sum0("revenue").alias("original_order_value")))
    j = orders.join(_order_receipts(receipts, d), "order_id", "left").select(
        "order_id", "order_date", F.date_add("order_date", F.col("payment_terms_days")).alias("due_date"),
        "original_order_value",
        F.coalesce("total_collected", F.lit(0)).cast(MONEY).alias("total_collected"))
    j = j.withColumn("remaining_balance",
                     (F.col("original_order_value") - F.col("total_collected")).cast(MONEY))
    age = F.datediff(F.lit(d), F.col("due_date"))
    bucket = F.when(age <= 0, F.lit("Current")).otherwise(_bucket(age))
    return j.where(F.col("remaining_balance") > 0).select(
        "order_id", "order_date", "due_date", "original_order_value", "total_collected",
        "remaining_balance", F.lit(d).alias("as_of_date"), age.cast("int").alias("days_past_due"),
        bucket.alias("aging_bucket"))


def uncollected_by_month(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per order month: revenue minus each row's order receipts (netting)."""
    e = order_economics(sales).where(F.col("order_date").isNotNull())
    j = e.join(_order_receipts(receipts), "order_id", "left")
    term = F.col("revenue") - F.coalesce(F.col("total_collected"), F.lit(0))
    return j.groupBy(_month("order_date").alias("sales_month")).agg(
        _sum0(term).alias("sales_not_collected"))


def management_summary(sales: DataFrame, receipts: DataFrame, expenses: DataFrame) -> DataFrame:
    e = order_economics(sales).where(F.col("order_date").isNotNull())
    m = e.groupBy(_month("order_date").alias("month")).agg(
        _sum0("revenue").alias("revenue"), _sum0("cogs").alias("cogs"),
        _sum0("gross_profit").alias("gross_profit"))
    cf = monthly_cash_flow(sales, receipts, expenses).select(
        "month", "cash_received", "operating_expenses", "operating_cash_flow",
        "cumulative_operating_cash_flow")
    un = uncollected_by_month(sales, receipts).withColumnRenamed("sales_month", "month")
    j = m.join(cf, "month", "left").join(un, "month", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)

    return j.select(
        "month", "revenue", "cogs", "gross_profit",
        _margin("gross_profit", "revenue").alias("gross_margin_pct"),
        z("cash_received"), z("operating_expenses"), z("operating_cash_flow"),
        z("sales_not_collected"), z("cumulative_operating_cash_flow"))


def finance_source_totals(sales: DataFrame, receipts: DataFrame, expenses: DataFrame) -> DataFrame:
    s = order_economics(sales).agg(F.count(F.lit(1)).alias("sales_orders_rows"),
                                   _sum0("revenue").alias("total_revenue"))
    r = receipts.agg(F.count(F.lit(1)).alias("cash_receipts_rows"),
                     _sum0("cash_received").alias("total_cash_received"))
    x = expenses.agg(F.count(F.lit(1)).alias("operating_expenses_rows"))
    return s.crossJoin(r).crossJoin(x).select(
        "sales_orders_rows", "cash_receipts_rows", "operating_expenses_rows", "total_revenue",
        "total_cash_received")


# Row order of each exported report: (column, direction) pairs.
REPORT_ORDER = {
    "cash_flow_summary": [("month", "asc")],
    "monthly_financial_summary": [("month", "asc")],
    "product_performance": [("gross_profit", "desc"), ("product", "asc")],
    "receivables_aging": [("days_outstanding", "desc"), ("order_date", "asc"), ("order_id", "asc")],
}


def report_order(name: str):
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in REPORT_ORDER[name]]


def finance_reports(sales: DataFrame, receipts: DataFrame, expenses: DataFrame,
                    as_of="2024-12-31") -> dict[str, DataFrame]:
    return {
        "cash_flow_summary": monthly_cash_flow(sales, receipts, expenses),
        "monthly_financial_summary": management_summary(sales, receipts, expenses),
        "product_performance": product_performance(sales),
        "receivables_aging": receivables_aging(sales, receipts, as_of),
    }


def register_finance_views(spark, sales: DataFrame, receipts: DataFrame,
                           expenses: DataFrame, as_of="2024-12-31") -> list[str]:
    """Create or replace the base tables, then the analysis views on them."""
    sales.createOrReplaceTempView("sales_orders")
    receipts.createOrReplaceTempView("cash_receipts")
    expenses.createOrReplaceTempView("operating_expenses")
    s, r, x = spark.table("sales_orders"), spark.table("cash_receipts"), spark.table("operating_expenses")
    views = {
        "revenue_by_month": revenue_by_month(s),
        "revenue_by_region": revenue_by_region(s),
        "revenue_by_channel": revenue_by_channel(s),
        "product_performance": product_performance(s),
        "revenue_month_over_month": revenue_month_over_month(s),
        "monthly_cash_flow": monthly_cash_flow(s, r, x),
        "receivables_aging": receivables_aging(s, r, as_of),
        "management_summary": management_summary(s, r, x),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def receivables_by_payment_terms(sales: DataFrame, receipts: DataFrame,
                                 as_of="2024-12-31") -> DataFrame:
    """Open balances on ``as_of`` per payment terms: orders booked by then,
    receipts received by then, overdue once past the due date."""
    d = _as_date(as_of)
    orders = (order_economics(sales).where(F.col("order_date") <= F.lit(d))
              .groupBy("order_id", "order_date", "payment_terms_days")
              .agg(_sum0("revenue").alias("value")))
    j = orders.join(_order_receipts(receipts, d), "order_id", "left").select(
        "payment_terms_days",
        (F.col("value") - F.coalesce("total_collected", F.lit(0))).cast(MONEY).alias("open"),
        F.datediff(F.lit(d), F.date_add("order_date", F.col("payment_terms_days"))).alias("late"))
    open_rows = j.where(F.col("open") > 0)
    a = open_rows.groupBy("payment_terms_days").agg(
        F.count(F.lit(1)).alias("open_orders"),
        _sum0("open").alias("open_balance"),
        _sum0(F.when(F.col("late") > 0, F.col("open"))).alias("overdue_balance"))
    return a.select(
        "payment_terms_days", "open_orders", "open_balance", "overdue_balance",
        F.round(F.lit(100.0) * F.try_divide(F.col("overdue_balance").cast("double"),
                                            F.col("open_balance").cast("double")), 2)
        .alias("overdue_share_pct"))


def cash_collection_curve(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Share of each order month's revenue collected by each later month.

    One row per order month and number of months after it with a receipt, and
    always one for the order month itself.  Orders and receipts that were sent
    twice count once; receipts without an amount or a known order are left out.
    Earlier payments have negative months; overpayment may lift the share above
    100 percent.
    """
    orders = order_economics(sales.dropDuplicates(["order_id"])).select(
        "order_id", _month("order_date").alias("order_month"), "revenue")
    booked = orders.groupBy("order_month").agg(_sum0("revenue").alias("booked_revenue"))
    paid = (receipts.where("cash_received IS NOT NULL").dropDuplicates(["receipt_id"])
            .groupBy("order_id", _month("receipt_date").alias("paid_month"))
            .agg(F.sum("cash_received").alias("cash")))
    after = F.months_between("paid_month", "order_month").cast("int")
    cells = (paid.join(orders, "order_id").groupBy("order_month", after.alias("months_after_order"))
             .agg(F.sum("cash").alias("cash")))
    first = booked.select("order_month", F.lit(0).alias("months_after_order"), F.lit(0).cast(MONEY).alias("cash"))
    curve = (cells.unionByName(first).groupBy("order_month", "months_after_order")
             .agg(_sum0("cash").alias("cash_received")).join(booked, "order_month"))
    so_far = F.sum("cash_received").over(  # at most one row per calendar month in each window
        Window.partitionBy("order_month").orderBy("months_after_order")).cast(MONEY)
    return curve.withColumn("cumulative_cash_received", so_far).select(
        "order_month", "months_after_order", "booked_revenue", "cash_received", "cumulative_cash_received",
        F.try_divide(F.lit(100.0) * F.col("cumulative_cash_received").cast("double"),
                     F.col("booked_revenue").cast("double")).alias("collected_pct"))


def monthly_expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Expenses per month and category with the category's share of the month.

    Credits lower an amount; categories are told apart as stored.
    """
    amounts = (expenses.where("expense_date IS NOT NULL")
               .groupBy(_month("expense_date").alias("month"), "expense_category").agg(_sum0("amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("month"))  # one row per category in each window
    return amounts.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("amount").cast("double"),
                                                        total.cast("double")))


# name, days by which receipts arrive later, percent by which expenses grow
CASH_SCENARIOS = [("baseline", 0, 0), ("slow_collections", 30, 0), ("higher_expenses", 0, 10), ("both", 30, 10)]


def cash_flow_scenarios(receipts: DataFrame, expenses: DataFrame, scenarios=None) -> DataFrame:
    """Monthly cash flow under each scenario, with the month in which cash runs lowest.

    ``scenarios`` lists (name, delay_days, expense_growth_pct).  Receipts are
    summed per day and expenses per month before a scenario moves or raises
    them, so the facts are read once for all scenarios.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(int(delay)).alias("delay_days"),
                                F.lit(str(growth)).cast("decimal(9,4)").alias("growth_pct"))
                       for name, delay, growth in scenarios or CASH_SCENARIOS])
    daily = (receipts.where("receipt_date IS NOT NULL").groupBy("receipt_date")
             .agg(_sum0("cash_received").alias("amount")).select("*", F.inline(listed)))
    cash = daily.groupBy("scenario", F.trunc(F.date_add("receipt_date", F.col("delay_days")), "MM").alias("month")).agg(
        _sum0("amount").alias("cash_received"))
    raised = F.round(F.col("operating_expenses") * (1 + F.col("growth_pct") / 100), 2)
    spent = (_monthly_expenses(expenses).select("*", F.inline(listed))
             .select("scenario", "month", raised.cast(MONEY).alias("operating_expenses")))
    flows = cash.unionByName(spent, allowMissingColumns=True)
    months = flows.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = (months.select("month", F.inline(listed)).select("scenario", "month")
              .unionByName(flows, allowMissingColumns=True).groupBy("scenario", "month")
              .agg(_sum0("cash_received").alias("cash_received"), _sum0("operating_expenses").alias("operating_expenses"))
              .withColumn("operating_cash_flow", _money(F.col("cash_received") - F.col("operating_expenses"))))
    every = Window.partitionBy("scenario")
    total = filled.withColumn("cumulative_operating_cash_flow",
                              _money(F.sum("operating_cash_flow").over(every.orderBy("month"))))
    lowest = F.row_number().over(every.orderBy("cumulative_operating_cash_flow", "month"))
    return total.withColumn("is_low_point", lowest == 1)
