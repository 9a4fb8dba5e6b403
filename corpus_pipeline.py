"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on every document the one
before it kept.  Its result is written as Parquet and read again by the next
stage, so a failed run can go on from the last finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import language_mixture, packing, personal_data, repeated_passages, simhash
from quotewise.session import new_work_dir
from quotewise.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring the stored text length up to date, if there is one, and restore the order of columns."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language; fill in the language where none is stored.

    Null, empty and letterless texts have no language and go.  Equal texts get the same language.
    """
    found = language_mixture.identify_languages(docs, *language_mixture.learn_languages(docs))
    known = found.filter(F.col("lang_pred") != language_mixture.UNKNOWN).select(
        F.col("doc_id").alias("__id"), F.col("lang_pred").alias("__lang"))
    return docs.join(known, F.col("doc_id") == F.col("__id")).withColumn(
        "lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Null and empty texts are duplicates of each other, and so are equal texts.
    """
    first = simhash.near_duplicates(docs).filter("id = component").select(F.col("id").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document left without text goes.

    Null and empty texts hold no passage and stay as they are.
    """
    # The operator names columns of its own; those of the documents step aside meanwhile.
    aside = {c: f"__own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    cut = repeated_passages.remove_repeats(docs.withColumnsRenamed(aside), as_text=True)
    kept = cut.filter("n_removed = 0 or trim(kept) != ''").select(
        "doc_id", F.col("kept").alias("text"), *[F.col(own).alias(c) for c, own in aside.items()])
    return _with_text(kept, docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; null and empty texts stay as they are."""
    return _with_text(personal_data.redact(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence.

    Null and empty texts are pieces of one token, the one that ends a document.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the stored documents through all stages; returns what the last one gives."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
