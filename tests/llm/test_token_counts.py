"""Tests that incremental token totals match a full recount, even when a batch is replayed."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallydock.llm.token_counts import (
    COUNTS_SPEC,
    TokenRollup,
    count_tokens,
    tokenizer_version,
)
from tallydock.llm.tokenizing import tokenizer_path
from tests.building import make_df
from tests.comparison import assert_rows
from tests.failures import dying
from tests.llm.samples import make_documents_df, make_edge_case_rows


def counts(*rows: tuple):
    return make_df(COUNTS_SPEC.ddl, rows).withColumn("documents", lit("extra"))


def expected_token_counts(rows) -> list[tuple]:
    token_totals = Counter()
    doc_counts = Counter(row[1:4] for row in rows)
    for _, *group, tokens in rows:
        token_totals[tuple(group)] += tokens
    return [(*group, doc_counts[group], token_totals[group]) for group in doc_counts]


def test_counts_match_reference_tokenizer(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = make_documents_df(make_edge_case_rows()).withColumns(
        {"source": lit("web"), "lang": lit("en")}
    )
    tokenizer = Tokenizer.from_file(str(path))
    group = ("web", "en", tokenizer_version(path))
    expected = [
        (doc_id, *group, len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(count_tokens(docs, path), expected)
    assert count_tokens(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("after_commit", [False, True])
def test_commit_is_idempotent_when_retried_after_crash(folder_store, after_commit):
    rollup = TokenRollup(folder_store, "tokens")
    row = (1, "web", "en", "v1", 10)
    with dying(folder_store, after_commit=after_commit):
        rollup.commit("only", counts(row))
    assert rollup.commit("only", counts(row)) != after_commit
    assert_rows(rollup.totals(), expected_token_counts([row]))
