"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Each task partially aggregates its own duplicates, so a group is never shuffled whole to one task.
Each text is shuffled at most once. Texts with a unique hash skip the shuffle entirely if the ids
of the duplicate candidates can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    regexp_replace,
    struct,
    unhex,
)

from tallydock.llm.corpus import drop_null_ids, text_or_empty
from tallydock.llm.joins import (
    GroupStats,
    can_broadcast,
    broadcast_if_small,
    materialize,
)

TextFunction = Callable[[Column], Column]

_CONTENT_KEY_COLUMNS = ["content_hash", "content"]
_BYTES_PER_ID = 16


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    # Skip single spaces, which are by far the most common case and need no replacement.
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def hash_128(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextFunction = single_spaced,
    content_hash: TextFunction = hash_128,
    details: Mapping[str, TextFunction] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    ``keep_id`` is the minimum id among rows with equal text. Texts are compared byte for byte after
    ``normalize``, so hash collisions do not affect the result. ``details`` maps extra column names
    to functions of the normalized text, computed in the same scan.

    Null text is treated as empty, and texts are never truncated. Repeated rows are each counted and
    returned. Rows with a null id are dropped, other columns are ignored, and empty input gives an
    empty result.
    """
    details = details or {}

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        return df.select(
            "doc_id", normalize(text_or_empty()).alias("content")
        ).withColumns(
            {
                name: function(col("content"))
                for name, function in {**details, "content_hash": content_hash}.items()
            }
        )

    docs = drop_null_ids(docs)
    hashes = materialize(normalize_and_hash(docs).drop("content"))
    hash_groups, candidate_ids = _find_duplicate_hashes(hashes)
    candidates = normalize_and_hash(_split_duplicate_candidates(docs, candidate_ids)[0])
    texts = candidates.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    text_groups = GroupStats.of(
        texts.drop("content").filter("group_size > 1"), ["content_hash"]
    )
    if (text_groups.count, text_groups.members) == (
        hash_groups.count,
        hash_groups.members,
    ):
        labeled = text_groups.attach_to(hashes, "left")
    else:
        # Some distinct texts share a hash. Resolve these collisions by joining on content.
        collisions = hash_groups.table.join(
            text_groups.table, ["content_hash", "group_size"], "left_anti"
        )
        collisions = broadcast_if_small(collisions.select("content_hash"))
        by_hash = text_groups.attach_to(
            hashes.join(collisions, "content_hash", "left_anti"), "left"
        )
        by_content = materialize(
            candidates.join(collisions, "content_hash", "left_semi")
        ).join(
            materialize(texts.join(collisions, "content_hash", "left_semi")),
            _CONTENT_KEY_COLUMNS,
        )
        labeled = by_hash.unionByName(by_content.drop("content"))
    keep_id = coalesce("keep_id", "doc_id")
    return labeled.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        *details,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextFunction = single_spaced,
    content_hash: TextFunction = hash_128,
) -> DataFrame:
    """Return one unmodified copy of each row that :func:`find_exact_duplicates` marks as kept."""
    content = normalize(text_or_empty())
    df = drop_null_ids(docs).select(
        "doc_id", content.alias("content"), struct("*").alias("row")
    )
    df = df.withColumn("content_hash", content_hash(col("content")))
    _, candidate_ids = _find_duplicate_hashes(
        materialize(df.select("doc_id", "content_hash"))
    )
    candidates, unique = _split_duplicate_candidates(df, candidate_ids)
    deduped = candidates.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        min_by("row", "doc_id").alias("row")
    )
    return unique.select("row.*").union(deduped.select("row.*"))


def _find_duplicate_hashes(hashes: DataFrame) -> tuple[GroupStats, DataFrame | None]:
    """Return the duplicate hashes and their row ids, or None for ids that cannot be broadcast."""
    hash_counts = hashes.groupBy("content_hash").agg(count("*").alias("group_size"))
    hash_groups = GroupStats.of(hash_counts.filter("group_size > 1"), ["content_hash"])
    if not can_broadcast(hashes, hash_groups.members * _BYTES_PER_ID):
        return hash_groups, None
    return hash_groups, broadcast(
        materialize(hash_groups.attach_to(hashes).select("doc_id"))
    )


def _split_duplicate_candidates(
    df: DataFrame, candidate_ids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates for byte comparison and the remaining rows.

    Without ``candidate_ids``, every row is a candidate, as filtering would need an extra shuffle.
    """
    if candidate_ids is None:
        return df, df.limit(0)
    return tuple(
        df.join(candidate_ids, "doc_id", how) for how in ("left_semi", "left_anti")
    )
