"""One job per corpus report, each a function of (spark, base_dir).

``base_dir`` holds the tables as ``<name>.parquet``.  The jobs run the
operators with production parameters over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.llm import byte_bpe
from opstally.llm.exact_duplicates import exact_duplicates
from opstally.llm.language_id import identify_languages, train_language_model
from opstally.llm.lexical_search import ranked_search
from opstally.llm.near_duplicates import near_duplicates
from opstally.llm.packing import pack_documents
from opstally.llm.repeated_passages import remove_repeated_passages
from opstally.llm.token_counts import count_tokens
from opstally.llm.vector_search import nearest_neighbours
from opstally.llm.warc import read_archives, write_archives
from opstally.session import scratch_path
from opstally.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document as repeats, with a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (remove_repeated_passages(docs, window=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def _tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of their decoding."""
    with open(_tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per document under a lower-casing word BPE vocabulary."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return count_tokens(read_table(spark, base_dir, "documents"), definition)


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = train_language_model(docs, usable=~held_out)
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def count_words(text: str) -> Column:
    """White-space separated words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def folded_text(text: str) -> Column:
    """Hash of a text without regard to case and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(text)), r"\s+", " "))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into sequences of 4096 words.

    Documents of one source are kept apart, and so are near copies: five-word
    shingles without regard to case, Jaccard similarity of 0.8 or more.
    """
    # doc_id may be missing or repeated, so the key has bits of the text too; it
    # keeps the order of doc_id, as copies are compared with the earliest first
    digest = F.xxhash64("text")
    docs = read_table(spark, base_dir, "documents").withColumn(
        "key", F.shiftleft(F.coalesce(F.col("doc_id").cast("long"), digest), 20)
        .bitwiseOR(F.shiftrightunsigned(digest, 44)))
    copies = near_duplicates(docs.select(F.col("key").alias("doc_id"), F.lower("text").alias("text")),
                             shingle_words=5, percent=80)
    clusters = copies.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("cluster"))
    sized = docs.select("key", "doc_id", "source", count_words("text").alias("n_words")).join(clusters, "key")
    return pack_documents(sized, F.col("n_words"), F.col("source"), F.col("cluster"), capacity=4096)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).drop("payload", "url")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, to find leaked answers."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its exact copies.

    Documents with an id below the mean count as those of earlier deliveries.
    """
    docs = read_table(spark, base_dir, "documents")
    mean = docs.agg(F.avg("doc_id")).first()[0]
    return exact_duplicates(docs, F.col("doc_id") < F.lit(mean))
