"""Passage deduplication: bucket paragraphs by MinHash band, verify candidates, and cluster them.

Identical paragraphs share one key (``form``) throughout, so a passage that appears in a third of
all documents needs no more comparisons than any other. Lines are compared only for forms that share
a bucket with a different form. Passages that do not follow line boundaries are found by aligning
the context of a match with the context of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    struct,
    when,
    xxhash64,
)

from tallydock.llm.corpus import drop_null_ids, select_doc_texts
from tallydock.llm.jaccard import find_similar_components
from tallydock.llm.joins import (
    GroupStats,
    find_hot_keys,
    is_hot_key,
    broadcast_if_small,
    spread,
    materialize,
    materialize_with_metrics,
)
from tallydock.llm.paragraphs import SimilarityConfig, split_paragraphs
from tallydock.llm.passages import Excerpt, find_copied_spans
from tallydock.llm.spans import extract_spans, concat_spans, complement_spans
from tallydock.llm.workers import map_batches, split_text_batches

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start", "end", "left", "right"]
_CONTEXT_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "left", "right"]


def find_duplicate_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 128,
) -> DataFrame:
    """Return every paragraph that is clustered with an earlier, non-overlapping paragraph.

    Each row has ``doc_id``, the document's ``text_hash``, ``start`` and exclusive ``end`` offsets in
    code points, and the ``left`` and ``right`` context bounds. The ``first`` struct holds the same
    fields for the cluster's first paragraph, ordered by id and position.
    """
    return _find_duplicate_paragraphs_and_seeds(
        _with_text_hash(docs), similarity, tile_size
    )[0]


def remove_duplicate_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 128,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, returning ``doc_id``, ``text`` and ``removed_chars``.

    The first occurrence of a passage is kept. Later occurrences of at least
    ``similarity.certain_words`` words are always detected, regardless of line boundaries. Near
    duplicates of that length are also removed, however short their lines. A near duplicate is
    compared with the first document containing each of its seeds, so it can be missed if all of its
    seeds first appeared in other passages. Each match is extended until the words differ, excluding
    a single matching word in an otherwise different line. Passages shorter than ``min_words`` are
    never removed.

    Null text is treated as empty. Duplicate rows count as one document, but each is returned. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    docs = _with_text_hash(docs)
    pairs = _build_text_pairs(
        *_find_duplicate_paragraphs_and_seeds(docs, similarity, tile_size)
    )
    spans = _find_duplicate_passages(docs, pairs, similarity).union(
        pairs.select(*_DOCUMENT_KEY_COLUMNS, inline("matched"))
    )
    # A passage consists of many overlapping paragraphs, so joining the gaps moves far less data.
    gap_spans = complement_spans(collect_list("start"), collect_list("end"))
    gaps = spans.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(gap_spans.alias("gaps"))
    docs_with_gaps = docs.join(broadcast_if_small(gaps), _DOCUMENT_KEY_COLUMNS, "left")
    return docs_with_gaps.withColumn(
        "kept", concat_spans(col("text"), col("gaps"), "")
    ).select(
        "doc_id",
        col("kept").alias("text"),
        (F.length("text") - F.length("kept")).cast("long").alias("removed_chars"),
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` so offsets from one text are not applied to another with the same id."""
    return drop_null_ids(select_doc_texts(docs)).withColumn(
        "text_hash", xxhash64("text")
    )


def _find_duplicate_paragraphs_and_seeds(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the paragraphs and the seeds that duplicate an earlier occurrence."""
    segments, metrics = materialize_with_metrics(split_paragraphs(docs, similarity))
    lines = segments.filter(col("bands").isNotNull())
    members = _find_colliding_forms(lines)
    components = find_similar_components(
        members, _extract_form_texts(docs, lines, members), similarity, tile_size
    )
    hot = find_hot_keys(segments, "form", metrics["rows"])
    is_seed = col("check").isNull()
    duplicates = _later_copies(segments.filter(~is_seed).drop("bands"), components, hot)
    return duplicates, _find_duplicate_seeds(segments.filter(is_seed), hot)


def _find_duplicate_seeds(seeds: DataFrame, hot: DataFrame) -> DataFrame:
    """Return the context of each duplicate seed and of its first occurrence (``source``).

    Regular seeds are grouped in a single shuffle. To avoid skew, hot seeds get their first
    occurrence from a broadcast join before that shuffle and are then partitioned by document.
    """
    context = struct(*_CONTEXT_COLUMNS)
    hot_sources = (
        seeds.filter(is_hot_key(hot))
        .groupBy("form")
        .agg(F.min(context).alias("source"))
    )
    salt = when(col("source").isNotNull(), col("doc_id"))
    seed_window = Window.partitionBy("form", salt).orderBy(*_CONTEXT_COLUMNS)
    return (
        seeds.join(broadcast(hot_sources), "form", "left")
        .withColumn("source", coalesce("source", first(context).over(seed_window)))
        .filter(context != col("source"))
        .select(*_CONTEXT_COLUMNS, "source")
    )


def _build_text_pairs(duplicates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Materialize one row per document and source document (``holder``) that it duplicates.

    Each row lists the ``matched`` paragraphs, so they are joined to their first occurrences once.
    """
    source = struct(*(f"first.{name}" for name in _CONTEXT_COLUMNS)).alias("source")
    bounds = F.min("source.left").alias("start"), F.max("source.right").alias("end")
    source_key = struct("source.doc_id", "source.text_hash").alias("holder")
    matches = duplicates.select(
        *_CONTEXT_COLUMNS, source, struct("start", "end").alias("span")
    )
    return materialize(
        matches.unionByName(seeds, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, source_key)
        .agg(
            F.min("left").alias("left"),
            F.max("right").alias("right"),
            struct(*bounds).alias("stretch"),
            collect_list("span").alias("matched"),
        )
    )


def _find_duplicate_passages(
    docs: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``start`` and ``end`` of passages around matches, aligning each text pair once."""
    source_spans = pairs.groupBy("holder").agg(collect_set("stretch").alias("stretch"))
    span_excerpts = arrays_zip(
        "stretch", extract_spans(col("text"), col("stretch")).alias("excerpt")
    )
    source_docs = docs.join(
        broadcast_if_small(source_spans.select("holder.*", "holder", "stretch")),
        _DOCUMENT_KEY_COLUMNS,
    )
    excerpts = materialize(
        source_docs.select("holder", inline(span_excerpts)).distinct()
    )
    is_same_doc = (col("holder") == struct(*_DOCUMENT_KEY_COLUMNS)).alias("is_own")
    comparison = struct("left", "right", "stretch", "excerpt", "matched", is_same_doc)
    sources = (
        pairs.join(excerpts, ["holder", "stretch"])
        .transform(spread, *_DOCUMENT_KEY_COLUMNS)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(comparison).alias("sources"))
    )
    target_docs = docs.join(
        broadcast_if_small(pairs.select(*_DOCUMENT_KEY_COLUMNS).distinct()),
        _DOCUMENT_KEY_COLUMNS,
        "left_semi",
    )
    output_schema = "doc_id bigint, text_hash bigint, start int, end int"
    docs_with_sources = spread(target_docs, *_DOCUMENT_KEY_COLUMNS).join(
        sources, _DOCUMENT_KEY_COLUMNS
    )
    return map_batches(
        docs_with_sources, partial(_align_text_pairs, similarity), output_schema
    )


def _align_text_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterator]:
    def align_row(row: dict) -> Iterator[tuple]:
        for pair in row["sources"]:
            left = (
                min(pair["left"], pair["stretch"]["start"])
                if pair["is_own"]
                else pair["left"]
            )
            target = Excerpt(
                row["text"][left : pair["right"]], left, similarity.shingle_words
            )
            source = (
                target if pair["is_own"] else Excerpt(pair["excerpt"], 0, target.width)
            )
            matched = [(span["start"], span["end"]) for span in pair["matched"]]
            for span in find_copied_spans(target, source, matched, similarity):
                yield row["doc_id"], row["text_hash"], *span

    for batch in split_text_batches(batches):
        yield zip(*(span for row in batch.to_pylist() for span in align_row(row)))


def _later_copies(
    paragraphs: DataFrame, components: DataFrame, hot: DataFrame
) -> DataFrame:
    """Return the positions of paragraphs located entirely after their cluster's ``first``.

    Regular forms are grouped in a single shuffle. Clusters of hot or linked forms can be arbitrarily
    large, so their first occurrence is computed by aggregation and joined back.
    """
    cluster_keys = ["form", "check"]
    is_linked = col("component").isNotNull()
    first_position = F.min(struct(*_POSITION_COLUMNS))
    is_after_first = struct(*_DOCUMENT_KEY_COLUMNS, "start") >= struct(
        "first.doc_id", "first.text_hash", col("first.end").alias("start")
    )
    forms = explode(array("node", "component")).alias("form")
    form_components = broadcast_if_small(
        components.select(forms, "component").distinct()
    )
    windowed = materialize(
        paragraphs.join(broadcast(hot), "form", "left_anti")
        .join(form_components, "form", "left")
        .withColumn("first", first_position.over(Window.partitionBy(*cluster_keys)))
        .filter(is_after_first | is_linked)
    )
    hot_or_linked = materialize(
        paragraphs.join(broadcast(hot.join(form_components, "form", "left")), "form")
        .unionByName(windowed.filter(is_linked).drop("first"))
        .withColumn("check", when(is_linked, 0).otherwise(col("check")))
        .withColumn("form", coalesce("component", "form"))
    )
    first_occurrences = hot_or_linked.groupBy(*cluster_keys).agg(
        first_position.alias("first"), count("*").alias("group_size")
    )
    joined_duplicates = (
        GroupStats.of(first_occurrences, cluster_keys)
        .attach_to(hot_or_linked)
        .filter(is_after_first)
    )
    return (
        windowed.filter(~is_linked)
        .select(*_POSITION_COLUMNS, "first")
        .union(joined_duplicates.select(*_POSITION_COLUMNS, "first"))
    )


def _find_colliding_forms(lines: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and ``form`` for buckets containing multiple distinct forms."""
    entries = lines.withColumn("bucket", explode("bands"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("group_size"),
        (F.min("form") < F.max("form")).alias("collides"),
    )
    colliding_buckets = GroupStats.of(
        buckets.filter("collides").drop("collides"), ["bucket"]
    )
    length = F.max(col("end") - col("start")).alias("length")
    return materialize(
        colliding_buckets.attach_to(entries).groupBy("bucket", "form").agg(length)
    )


def _extract_form_texts(
    docs: DataFrame, lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Extract the ``text`` of each colliding ``form`` from the first document that contains it."""
    first_positions = (
        lines.join(
            broadcast_if_small(members.select("form").distinct()), "form", "left_semi"
        )
        .groupBy("form")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("first"))
        .select("form", "first.*")
    )
    source_spans = first_positions.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_list(struct("form", "start", "end")).alias("lines")
    )
    form_texts = arrays_zip(
        "lines.form", extract_spans(col("text"), col("lines")).alias("text")
    )
    source_docs = docs.join(broadcast_if_small(source_spans), _DOCUMENT_KEY_COLUMNS)
    return materialize(source_docs.select(inline(form_texts)).distinct())
