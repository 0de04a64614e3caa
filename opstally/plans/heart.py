"""Heart-disease cohort explorer: labelled patient rows and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.operators.shaping import filter_predicate
from opstally.plans.explore import facet_values

# Readable labels of the coded patient columns (code -> label); ``ca`` has none.
CODE_LABELS = {
    "sex": {0: "Female", 1: "Male"},
    "cp": {0: "Typical Angina", 1: "Atypical Angina", 2: "Non-anginal Pain", 3: "Asymptomatic"},
    "fbs": {0: "Normal", 1: "High (> 120 mg/dl)"},
    "restecg": {0: "Normal", 1: "ST-T Abnormality", 2: "LV Hypertrophy"},
    "exang": {0: "No", 1: "Yes"},
    "slope": {0: "Upsloping", 1: "Flat", 2: "Downsloping"},
    "ca": {},
    "thal": {0: "Unknown", 1: "Fixed Defect", 2: "Normal", 3: "Reversible Defect"},
    "target": {0: "No Disease", 1: "Disease"},
}
LABELLED = list(CODE_LABELS)
PATIENT_COLUMNS = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
                   "oldpeak", "slope", "ca", "thal", "target"]


def label_expr(col: str, labels: dict):
    """Mapped label, else the code's integer text, else '<NA>' for null."""
    code_text = F.col(col).cast("int").cast("string")
    if labels:
        lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
        mapped = F.try_element_at(lookup, F.col(col).cast("int"))
    else:
        mapped = F.lit(None).cast("string")
    return F.coalesce(mapped, code_text, F.lit("<NA>"))


def _cohort_filter(sexes=None, cp_values=None):
    f = {}
    if sexes:
        f["sex"] = list(sexes)
    if cp_values:
        f["cp"] = list(cp_values)
    return filter_predicate(f)


def patient_cohort_rows(df: DataFrame, sexes=None, cp_values=None,
                        labels: dict | None = None) -> DataFrame:
    labels = CODE_LABELS if labels is None else labels
    rows = df.where(_cohort_filter(sexes, cp_values))
    cols = [F.col(c).cast("double" if c == "oldpeak" else "int").alias(c) for c in PATIENT_COLUMNS]
    rows = rows.select(*cols)
    return rows.select("*", *[label_expr(c, labels.get(c, {})).alias(f"{c}_label")
                              for c in LABELLED])


def outcome_distribution(df: DataFrame, sexes=None, cp_values=None) -> DataFrame:
    rows = patient_cohort_rows(df, sexes, cp_values)
    return rows.groupBy("target_label").agg(F.count("target").alias("patient_count"))


def _check_category(category: str):
    if category not in CODE_LABELS:
        raise ValueError(f"category must be one of {LABELLED}")


def category_distribution(df: DataFrame, category: str = "cp", sexes=None,
                          cp_values=None) -> DataFrame:
    _check_category(category)
    rows = patient_cohort_rows(df, sexes, cp_values)
    counted = rows.groupBy(F.col(f"{category}_label").alias("category_label")).agg(
        F.count(category).alias("patient_count"))
    total = counted.agg(F.sum("patient_count").alias("__t"))
    return counted.crossJoin(F.broadcast(total)).select(
        "category_label", "patient_count",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("patient_count"), F.col("__t").cast("double")),
                   F.lit(0.0)).alias("share_pct"))


def outcome_rate_by_category(df: DataFrame, category: str = "cp", sexes=None,
                             cp_values=None) -> DataFrame:
    _check_category(category)
    rows = patient_cohort_rows(df, sexes, cp_values)
    return rows.groupBy(F.col(f"{category}_label").alias("category_label")).agg(
        F.count("target").alias("cases"),
        (F.lit(100.0) * F.avg("target")).alias("disease_rate"))


def cohort_means_by_chest_pain(df: DataFrame, sexes=None, cp_values=None) -> DataFrame:
    rows = patient_cohort_rows(df, sexes, cp_values)
    return rows.groupBy("cp_label").agg(
        F.avg("chol").alias("avg_chol"), F.avg("trestbps").alias("avg_trestbps"),
        F.avg("thalach").alias("avg_thalach"), F.count("cp").alias("patient_count"))


def chest_pain_facet(patients: DataFrame, sexes: tuple[int, ...] = (0,)) -> DataFrame:
    """Numbered chest-pain codes among patients of the given sex codes; none means all patients."""
    codes = facet_values(patients, "cp", {"sex": list(sexes)})
    return codes.select(F.col("value").cast("int").alias("cp"), "position")
