"""Compare queries with their DuckDB SQL equivalents on sample, edge-case and empty tables."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallydock.llm import queries
from tallydock.llm.corpus import SCHEMAS
from tallydock.llm.token_counts import count_tokens
from tallydock.llm.tokenizing import tokenizer_path
from tests.building import make_arrow_table
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, make_prose

SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.best_matches: queries.TOP_K_MATCHES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}
TEXT_QUERIES = [
    queries.packed_pieces,
    queries.secret_findings,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.encoded_pieces,
    queries.without_repeated_passages,
]
VECTORS = [
    [0.5, -0.25],
    None,
    [0.5, -0.25],
    [0.0, 0.0],
    [math.nan, 1.0],
    [None, 1.0],
    [-3.0, 0.01],
]
EDGE_CASE_TABLES = {
    "documents": [
        (n, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2, start=-5)
    ],
    "embeddings": [(10 * n, vector) for n, vector in enumerate(VECTORS * 3, start=-4)],
    "pages": [(-n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)],
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize(
    "tables", [None, EDGE_CASE_TABLES, {}], ids=["sample", "odd", "empty"]
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, tables):
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, (tables or {}).get(name, [])),
            tmp_path / f"{name}.parquet",
        )
    data_dir = sample_dir if tables is None else str(tmp_path)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", TEXT_QUERIES, ids=lambda query: query.__name__)
def test_query_handles_invalid_utf8(spark, tmp_path, query):
    # The text is deliberately corrupted, and the password is fake.
    text = lit(b"caf\xe9 password=hunter22 " + make_prose(70, seed=1).encode()).cast(
        "string"
    )
    make_documents_df([(1, ""), (2, "")]).withColumn("text", text).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {row[0] for row in collect_rows(query(spark, str(tmp_path)))} == {1, 2}


def test_invalid_utf8_byte_counts_as_replacement_character(spark):
    # The second text is deliberately corrupted.
    valid_df = make_documents_df([(1, "caf\ufffd noir")]).selectExpr(
        "*", "'web' AS source", "'fr' AS lang"
    )
    docs = valid_df.union(
        valid_df.withColumn("text", lit(b"caf\xe9 noir").cast("string"))
    )
    first, second = collect_rows(
        count_tokens(docs, tokenizer_path(queries.WORD_TOKENIZER)), "tokens"
    )
    assert first == second > (0,)
