"""Queries that run each operator over a full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat_ws,
    crc32,
    format_string,
    isnull,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tallydock.llm.corpus import read_corpus_table
from tallydock.llm.exact_dedup import find_exact_duplicates
from tallydock.llm.packing import pack_documents
from tallydock.llm.pieces import encode_pieces
from tallydock.llm.quality import classify_quality
from tallydock.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secret_spans
from tallydock.llm.simhash import find_near_duplicates
from tallydock.llm.substring_dedup import remove_duplicate_passages
from tallydock.llm.tokenizing import tokenizer_path
from tallydock.llm.top_k import quantize_embedding, find_top_inner_products
from tallydock.llm.warc import read_archives, resolve_revisits, write_archives
from tallydock.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CRAWLED_AT = datetime(2025, 1, 1)

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
        FROM documents)
    WINDOW same AS (PARTITION BY content)"""

TOP_K_MATCHES_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
            list_inner_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
        WHERE query.vec_id % 20 = 0)
    SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 20"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
            min(page_id) OVER (PARTITION BY payload) AS first_id,
            payload_bytes >= 100 AND page_id <> first_id AS revisits
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
    SELECT page_id, payload_bytes, payload_digest,
        if(revisits, 'revisit', 'response') AS record_type,
        if(revisits, first_id, NULL) AS refers_to
    FROM payloads"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path(WORD_TOKENIZER))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-pattern match counts, pattern match digest and all secret spans."""
    findings_df = find_secret_spans(read_corpus_table(spark, data_dir, "documents"))

    def count_matches(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return findings_df.select(
        "doc_id",
        *(
            count_matches(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same corpus."""
    return classify_quality(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy by exact match after whitespace normalization."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, details={"text_sha256": _sha256})


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group (Hamming distance <= 2)."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th vector, quantized to 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(col("embedding"), 64).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_top_inner_products(queries, vectors, 20, exclude_own=True)


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch folder, then read back each record's metadata."""
    archive_dir = create_scratch_folder(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir, CRAWLED_AT)
    error_message = format_string("%s at byte %d of %s", "fault", "offset", "archive")
    validated_df = read_archives(spark, archive_dir).filter(
        assert_true(isnull("fault"), error_message).isNull()
    )
    records = validated_df.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        _sha256(col("payload")).alias("payload_digest"),
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and the amount removed."""
    return remove_duplicate_passages(read_corpus_table(spark, data_dir, "documents"))


def _sha256(content: Column) -> Column:
    return sha2(content, 256)
