"""Corpus table schemas and shared helpers for reading documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or directory expected to have at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def sanitize_text(name: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8, which Spark allows, with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, which cross-document operators cannot reference."""
    return docs.filter(col("doc_id").isNotNull())
