"""Prepare a document corpus for training, stage by stage.

``STAGES`` names the stages in order.  Each takes (spark, docs, base_dir) and
returns a table; ``run`` stores every stage's result and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opstally.llm.jobs import count_words, folded_text
from opstally.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from opstally.llm.near_duplicates import near_duplicates
from opstally.llm.packing import pack_documents
from opstally.llm.repeated_passages import remove_repeated_passages
from opstally.llm.storage import stored
from opstally.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; drop null texts and those with no letter.

    Without labelled documents to learn from no language can be told, and
    ``lang`` stays as it is.
    """
    model = train_language_model(docs, usable=F.lit(True))
    if not model.families:
        return docs.where(F.col("text").rlike(r"[\p{L}\p{M}]"))
    known = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Five-word shingles, Jaccard similarity of 0.8 or more.  Of rows that repeat
    a doc_id one stays; rows without doc_id all stay.
    """
    first = near_duplicates(docs, shingle_words=5, percent=80).where("kept AND doc_id IS NOT NULL")
    kept = docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi")
    once = Window.partitionBy("doc_id").orderBy("doc_id")
    return (kept.withColumn("__copy", F.row_number().over(once)).where("__copy = 1").select(docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier text has too.

    Texts without one stay as they are; those left without a word go.
    """
    cut = remove_repeated_passages(docs, window=20, keep_layout=True).where("n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 words."""
    return pack_documents(docs, count_words("text"), F.col("source"), folded_text("text"), capacity=4096)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
