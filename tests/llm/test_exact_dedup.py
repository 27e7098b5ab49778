"""Tests that exact deduplication compares bytes and is unaffected by hash collisions."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tallydock.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_128,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)

ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        ["a b", "a \t b", "a\nb", " a b", "A b", "a b", "c d", "c\r\nd"], start=50
    ),
    (70, LONG_TEXT.replace("\n", "  ")),
    (71, LONG_TEXT[:-1] + "!"),
    (50, "another text under a used id"),
    *((100 + i, "one of very many copies") for i in range(300)),
]
HASH_FUNCTIONS = {"sound": hash_128, "colliding": lambda content: length(content) % 3}


def expected_groups() -> list[list[tuple]]:
    by_content = defaultdict(list)
    for doc_id, text in ROWS:
        if doc_id is not None:
            by_content[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(
                (doc_id, text)
            )
    return [sorted(group, key=lambda row: row[0]) for group in by_content.values()]


def expected_decisions() -> list[tuple]:
    return [
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in expected_groups()
        for doc_id, _ in group
    ]


@pytest.mark.parametrize("kind", HASH_FUNCTIONS)
def test_keeps_lowest_id_per_duplicate_group(spark, kind):
    docs = make_documents_df(ROWS)
    assert_rows(
        find_exact_duplicates(docs, content_hash=HASH_FUNCTIONS[kind]),
        expected_decisions(),
    )
    deduped_df = drop_exact_duplicates(docs, content_hash=HASH_FUNCTIONS[kind])
    assert deduped_df.dtypes == docs.dtypes and set(
        collect_rows(deduped_df, "row", "content")
    ) == {("extra",) * 2}
    assert_rows(
        deduped_df.select("doc_id", "text"), [group[0] for group in expected_groups()]
    )


def test_finds_same_duplicates_with_broadcast_disabled(spark, many_tasks):
    decisions_df = find_exact_duplicates(make_documents_df(ROWS))
    assert_rows(decisions_df, expected_decisions())
    assert not re.search("Python|Arrow", get_physical_plan(decisions_df))


def test_dedup_shuffles_text_once_with_broadcast_disabled(spark, many_tasks, tmp_path):
    make_documents_df(ROWS[-310:]).coalesce(1).write.parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan.*text#",
                get_physical_plan(deduped_df).partition("Initial Plan")[0],
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df([])).count() == 0
    assert drop_exact_duplicates(make_documents_df([])).count() == 0
