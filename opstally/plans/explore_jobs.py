"""Exploration jobs over a folder of Parquet tables: ``job(spark, base_dir)``.

The defaults are the dashboard's initial state: no filters, the athlete
entries for the explorer, ``Sport`` and ``Height`` style axes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.plans import cars, explore, heart
from opstally.plans.correlations import measure_correlations
from opstally.plans.modelling import required_columns_guard
from opstally.sources.tables import Tables


def _athletes(spark, base_dir):
    return Tables(spark, base_dir).athlete_entries


def _typed_athletes(spark, base_dir):
    typed, _ = explore.load_promoted(_athletes(spark, base_dir))
    return typed


def athlete_load_promote_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.load_promoted(_athletes(spark, base_dir))[1]


def athlete_headline_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.headline_counts(_athletes(spark, base_dir))


def entries_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.counts_by(_athletes(spark, base_dir), "Year")


def top_sports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.top_counts(_athletes(spark, base_dir), "Sport", 15)


def age_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.age_histogram(_athletes(spark, base_dir))


def height_weight_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.height_weight_sample(_athletes(spark, base_dir))


def medal_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.medal_leaders(_athletes(spark, base_dir))


def medals_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.medals_by_year(_athletes(spark, base_dir))


def year_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.year_range(_athletes(spark, base_dir))


def column_roles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.column_roles(_typed_athletes(spark, base_dir))


def split_guard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.split_guard(_athletes(spark, base_dir), "Sex", "bar")


def explorer_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.explorer_histogram(_typed_athletes(spark, base_dir), "Year", "Season")


def explorer_text_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per sport and medal, those without a medal included."""
    return explore.explorer_text_histogram(_typed_athletes(spark, base_dir), "Sport", "Medal")


def explorer_top_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.explorer_top_values(_typed_athletes(spark, base_dir), "Team")


def explorer_group_measure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.explorer_group_measure(_typed_athletes(spark, base_dir), "Sport", "Age",
                                          "mean", "Sex")


def explorer_scatter_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.explorer_scatter_sample(_typed_athletes(spark, base_dir), "Year", "Age", "Sex")


def explorer_box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.explorer_box_stats(_typed_athletes(spark, base_dir), "Sport", "Age", "Sex")


def facet_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.facet_values(Tables(spark, base_dir).car_models, "Model",
                                {"Manufacturer": "All"})


def chest_pain_facet_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chest-pain codes found among the patients of sex code 1."""
    return explore.facet_values(Tables(spark, base_dir).heart_patients, "cp", {"sex": 1})


def chest_pain_facet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.chest_pain_facet(Tables(spark, base_dir).heart_patients)


def labelled_car_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cars.labelled_car_rows(Tables(spark, base_dir).car_models)


def top_manufacturers_by_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cars.top_manufacturers_by_sales(Tables(spark, base_dir).car_models)


def top_model_labels_by_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cars.top_model_labels_by_sales(Tables(spark, base_dir).car_models)


def patient_cohort_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.patient_cohort_rows(Tables(spark, base_dir).heart_patients)


def outcome_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.outcome_distribution(Tables(spark, base_dir).heart_patients)


def category_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.category_distribution(Tables(spark, base_dir).heart_patients, "cp")


def outcome_rate_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.outcome_rate_by_category(Tables(spark, base_dir).heart_patients, "cp")


def cohort_means_by_chest_pain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart.cohort_means_by_chest_pain(Tables(spark, base_dir).heart_patients)


def required_columns_guard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return required_columns_guard(Tables(spark, base_dir).car_models,
                                  ["Manufacturer", "Model"], "Sales_in_thousands")


def measure_correlations_job(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Correlations between ``columns`` of the car models, by default all that hold measures."""
    models = Tables(spark, base_dir).car_models
    descriptive = {"Manufacturer", "Model", "Vehicle_type", "Latest_Launch"}
    return measure_correlations(models, columns or [c for c in models.columns if c not in descriptive])
