"""Demand forecast per SKU with a back-test on the last weeks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DemandModel:
    """Smoothing for SKUs that are ordered on some days only.

    How often a SKU is ordered and how much an order takes are smoothed apart.
    Both forget exponentially: an order counts half after its half-life (days).
    The order rate reacts sooner, so a SKU that is no longer ordered fades out,
    while the mean size stays steady with few orders.
    """

    horizon_days: int = 28
    rate_half_life: float = 120.0
    size_half_life: float = 360.0

    def forecast(self, age: Column, quantity: Column, days: Column) -> Column:
        """Aggregate: units expected over the horizon.

        ``age`` is an order's age in days (null: not counted) at the end of a
        history of ``days`` days.
        """
        def weight(half_life):
            return F.when(quantity.isNotNull(), F.pow(F.lit(0.5), age / F.lit(half_life)))

        keep = 0.5 ** (1 / self.rate_half_life)
        seen_days = (1 - F.pow(F.lit(keep), days)) / F.lit(1 - keep)
        rate = F.try_divide(F.sum(weight(self.rate_half_life)), F.max(seen_days))
        size = F.try_divide(F.sum(weight(self.size_half_life) * quantity), F.sum(weight(self.size_half_life)))
        return F.greatest(F.coalesce(F.lit(float(self.horizon_days)) * rate * size, F.lit(0.0)), F.lit(0.0))


def sku_demand_forecast(orders: DataFrame, model: DemandModel = DemandModel()) -> DataFrame:
    """Ordered units per SKU expected after the last order date, and a back-test.

    The last ``horizon_days`` days are held out: ``backtest_units`` is what the
    model expected for them from earlier orders alone, ``actual_units`` what
    was ordered, and ``baseline_units`` the mean of the whole history carried
    on.  One pass over the orders, one row per SKU.
    """
    horizon = model.horizon_days
    span = orders.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    o = (orders.where(F.col("sku").isNotNull()).select("sku", "order_date", "ordered_qty")
         .crossJoin(F.broadcast(span)))
    age, quantity = F.datediff("last_day", "order_date"), F.col("ordered_qty")
    days = F.datediff("last_day", "first_day") + 1
    held_out = age < horizon
    history_days = F.greatest(days - horizon, F.lit(0))
    return o.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(held_out, quantity)), F.lit(0)).cast("long").alias("actual_units"),
        F.coalesce(F.try_divide(F.lit(float(horizon)) * F.sum(F.when(~held_out, quantity)),
                                F.max(history_days).cast("double")), F.lit(0.0)).alias("baseline_units"),
        model.forecast(F.when(~held_out, age - horizon), quantity, history_days).alias("backtest_units"),
        model.forecast(age, quantity, days).alias("forecast_units"))
