"""Tests that each pipeline stage processes the previous stage's output. The password is fake."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallydock.llm.queries import WORD_TOKENIZER
from tallydock.llm.tokenizing import tokenizer_path
from tests.comparison import collect_rows
from tests.failures import losing_shuffle_output
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose


def test_filters_deduplicates_and_redacts_despite_shuffle_loss(spark, tmp_path):
    clean_docs = {seed: make_prose(100, seed) for seed in range(30)} | {
        30: make_prose(6000, 30)
    }
    dropped_docs = {
        40: "#$% " * 80,
        41: None,
        42: clean_docs[1].replace(" ", "  "),
        43: clean_docs[30] + " too",
    }
    docs_with_secrets = {50: f"{make_prose(90, 50)} password=hunter22"}
    rows = [
        *(clean_docs | dropped_docs | docs_with_secrets).items(),
        (2, clean_docs[2]),
        (None, make_prose(70, 60)),
    ]
    docs = make_documents_df(rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with losing_shuffle_output(spark):
        pieces = collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
        )

    actual = {}
    for doc_id, _, ids in sorted(pieces):
        actual.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_TOKENIZER)))
    expected_docs = clean_docs | {
        50: docs_with_secrets[50].replace("hunter22", "[SECRET]")
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stage_handles_edge_case_and_empty_input(spark, name, stage, rows):
    docs = make_documents_df(rows).withColumn("n_chars", lit(None).cast("long"))
    result = stage(spark, docs, "")
    assert bool(collect_rows(result)) == bool(rows)
    assert name == "packing" or result.dtypes == docs.dtypes
