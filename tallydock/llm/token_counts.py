"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch tokenizes only its own documents, runs one narrow scan of the entries table, and rewrites
the totals. The full corpus is never recounted.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallydock.llm.corpus import drop_null_ids, sanitize_text
from tallydock.llm.joins import broadcast_if_small, materialize
from tallydock.llm.tokenizing import TOKENIZER_SLICE_BYTES, text_encoder
from tallydock.llm.workers import make_text_udf
from tallydock.schemas import TableSpec
from tallydock.scratch import scratch_scope
from tallydock.sinks import Store

_GROUP_COLUMNS = {"source": "string", "lang": "string", "tokenizer_version": "string"}
_METRIC_COLUMNS = {"documents": "bigint", "tokens": "bigint"}

COUNTS_SPEC = TableSpec.of(doc_id="bigint", **_GROUP_COLUMNS, tokens="bigint")
ENTRIES_SPEC = TableSpec.of(doc_id="bigint", **_GROUP_COLUMNS, **_METRIC_COLUMNS)
TOTALS_SPEC = TableSpec.of(**_GROUP_COLUMNS, **_METRIC_COLUMNS)
BATCHES_SPEC = TableSpec.of(batch_id="string", entries="bigint")


def tokenizer_version(tokenizer_file: str | Path) -> str:
    """Return the file stem and a content hash, so an edited vocabulary is counted separately."""
    path = Path(tokenizer_file)
    return f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:8]}"


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Count the tokens in each row's full text, excluding special tokens.

    The output schema is :data:`COUNTS_SPEC`. Null or empty text has zero tokens, and invalid UTF-8
    bytes are treated as U+FFFD. All rows are counted, including duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return (
            text_encoder(tokenizer_json).encode(texts).value_lengths().cast(pa.int64())
        )

    token_count_udf = make_text_udf(
        docs.sparkSession, count_batch_tokens, "bigint", TOKENIZER_SLICE_BYTES
    )
    version = lit(tokenizer_version(tokenizer_file)).alias("tokenizer_version")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        version,
        token_count_udf(sanitize_text()).alias("tokens"),
    )


class TokenRollup:
    """Maintains token totals in ``table``, backed by signed deltas and a log of applied batches."""

    def __init__(self, store: Store, table: str):
        self._store = store
        self._totals = table
        self._entries = f"{table}_entries"
        self._batches = f"{table}_batches"
        store.create(self._totals, TOTALS_SPEC)
        store.create(self._entries, ENTRIES_SPEC)
        store.create(self._batches, BATCHES_SPEC)

    def totals(self) -> DataFrame:
        """Return a :data:`TOTALS_SPEC` row per non-empty group. Source and language may be null."""
        return self._store.read(self._totals)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. If ``batch_id`` was already applied, do nothing and return False.

        The ids in ``deleted`` are removed for all tokenizer versions; unknown ids are ignored. Each
        row of ``counts`` (:data:`COUNTS_SPEC`) then upserts its document's token count, source and
        language for that tokenizer version. Duplicate keys resolve to the row with the most tokens,
        with ties broken by the greatest source and language. Rows with a null id are dropped, null
        counts are treated as 0, other columns are ignored, and an empty batch is only logged.

        If two writers commit concurrently, one gets a ``WriteConflictError`` and can safely retry.
        """
        spark = self._store.spark
        empty_df = spark.createDataFrame([], COUNTS_SPEC.ddl).limit(0)
        with scratch_scope(), self._store.transaction() as transaction:
            if (
                not transaction.read(self._batches)
                .filter(col("batch_id") == batch_id)
                .isEmpty()
            ):
                return False
            deltas = _compute_deltas(
                transaction.read(self._entries),
                empty_df if counts is None else counts,
                empty_df if deleted is None else deleted,
            )
            if num_entries := transaction.append(self._entries, deltas):
                totals = transaction.read(self._totals).unionByName(
                    deltas.drop("doc_id")
                )
                transaction.delete(self._totals)
                transaction.append(self._totals, _aggregate_deltas(totals))
            batch_record = spark.range(1).select(
                lit(batch_id), lit(num_entries).cast("long")
            )
            transaction.append(
                self._batches, batch_record.toDF(*BATCHES_SPEC.names).coalesce(1)
            )
        return True


def _compute_deltas(
    entries: DataFrame, counts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return non-zero deltas: new counts minus existing entries of upserted or deleted documents."""
    key_columns = ["doc_id", "tokenizer_version"]
    typed_counts = counts.select(
        *(col(column.name).cast(column.type) for column in COUNTS_SPEC.columns)
    )
    upserts = materialize(
        drop_null_ids(typed_counts.fillna({"tokens": 0, "tokenizer_version": ""}))
        .groupBy(*key_columns)
        .agg(F.max(struct("tokens", "source", "lang")).alias("latest"))
        .select(*key_columns, "latest.*", lit(1).cast("long").alias("documents"))
    )
    deleted_ids = broadcast_if_small(deleted.select("doc_id"))
    upsert_keys = broadcast_if_small(upserts.select(*key_columns))
    superseded = entries.join(deleted_ids, "doc_id", "left_anti").join(
        upsert_keys, key_columns, "left_semi"
    )
    retracted = entries.join(deleted_ids, "doc_id", "left_semi").unionByName(superseded)
    reversals = retracted.withColumns({name: -col(name) for name in _METRIC_COLUMNS})
    return materialize(
        _aggregate_deltas(upserts.unionByName(reversals)).select(*ENTRIES_SPEC.names)
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    key_columns = [name for name in deltas.columns if name not in _METRIC_COLUMNS]
    sums = deltas.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return sums.filter("documents != 0 OR tokens != 0")
