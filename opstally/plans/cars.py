"""Car model explorer: labelled rows and top sellers under maker/model filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.functions.exprs import parse_decimal_text
from opstally.operators.shaping import filter_predicate, top_k

NUMERIC_MEASURES = ["Sales_in_thousands", "Price_in_thousands", "Horsepower", "Fuel_efficiency"]


def _maker_filters(manufacturers=None, models=None) -> dict:
    return {"Manufacturer": manufacturers, "Model": models}


def labelled_car_rows(df: DataFrame, manufacturers=None, models=None,
                      abbreviations: dict | None = None) -> DataFrame:
    """Filtered rows, four measures parsed to double, maker label added.

    ``abbreviations`` maps makers to short labels; a maker that it lacks, and
    every maker without a map, keeps its full name.
    """
    rows = df.where(filter_predicate(_maker_filters(manufacturers, models)))
    cols = [parse_decimal_text(c).alias(c) if c in NUMERIC_MEASURES else F.col(f"`{c}`")
            for c in df.columns]
    rows = rows.select(*cols)
    if abbreviations:
        lookup = F.create_map(*[x for k, v in abbreviations.items() for x in (F.lit(k), F.lit(v))])
        short = F.coalesce(F.try_element_at(lookup, F.col("Manufacturer")), F.col("Manufacturer"))
    else:
        short = F.col("Manufacturer")
    rows = rows.withColumn("Manufacturer_Abbrev", short)
    return rows.withColumn("Model_Label",
                           F.concat(F.col("Manufacturer_Abbrev"), F.lit(" "), F.col("Model")))


def top_manufacturers_by_sales(df: DataFrame, manufacturers=None, models=None,
                               k: int = 5) -> DataFrame:
    rows = labelled_car_rows(df, manufacturers, models).where(F.col("Manufacturer").isNotNull())
    sums = rows.groupBy("Manufacturer").agg(
        F.coalesce(F.sum("Sales_in_thousands"), F.lit(0.0)).alias("sales"))
    return top_k(sums, [F.col("sales").desc(), F.col("Manufacturer").asc()], k)


def top_model_labels_by_sales(df: DataFrame, manufacturers=None, models=None,
                              abbreviations: dict | None = None, k: int = 10) -> DataFrame:
    rows = labelled_car_rows(df, manufacturers, models, abbreviations).where(
        F.col("Model_Label").isNotNull())
    sums = rows.groupBy("Model_Label").agg(
        F.coalesce(F.sum("Sales_in_thousands"), F.lit(0.0)).alias("sales"))
    return top_k(sums, [F.col("sales").desc(), F.col("Model_Label").asc()], k)
