"""Tests that the label model recovers accuracies unsupervised and scores match held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallydock.llm.corpus import read_corpus_table
from tallydock.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from tallydock.llm.weak_labels import LabelModel, compute_text_metrics
from tallydock.llm.words import Words
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    words,
)


def junk(seed: int) -> str:
    """Generate deliberately low-quality text."""
    tokens = words(90, seed)
    return [
        "#$ ".join(tokens),
        "!! ".join(tokens[:9] * 10).upper(),
        f"{tokens[0]} " * 90,
    ][seed % 3]


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, labels, -labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.03)
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == (labels[:, 0] > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (labels[:, 0] > 0))
        > majority_accuracy
    )


def test_text_metrics_are_independent_of_other_texts_in_batch():
    texts = ["ab ab AB #", "", "ab", make_prose(50, seed=1), " ", junk(1)]
    batch_metrics = compute_text_metrics(Words.of(pa.array(texts)))
    for i, text in enumerate(texts):
        single_metrics = compute_text_metrics(Words.of(pa.array([text])))
        assert all(
            batch_metrics[name][i] == single_metrics[name][0] for name in single_metrics
        )
    first_metrics = [
        batch_metrics[name][0] for name in ("words", "commonest_word", "symbols")
    ]
    assert first_metrics == [4, 0.75, 1 / 7]


def test_classifier_agrees_with_held_out_labels(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    labels = read_corpus_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    model = fit_quality_model(
        docs.join(labels, "doc_id", "left_anti"), training_rows=400
    )
    scored_df = classify_quality(docs, model).join(labels, "doc_id")
    keep_rates = dict(
        collect_rows(scored_df.groupBy("label").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_drops_junk_and_blank_texts_and_scores_edge_cases(spark):
    good_rows = [(100 + seed, make_prose(5 + 4 * seed, seed)) for seed in range(80)]
    rows = [
        *make_edge_case_rows(),
        *good_rows,
        *((200 + seed, junk(seed)) for seed in range(21)),
    ]
    docs = make_documents_df(rows)
    scores = collect_rows(classify_quality(docs))
    assert len(scores) == len(rows) and all(
        0 <= quality <= 1 for _, quality, _ in scores
    )
    kept_ids = {doc_id for doc_id, _, is_kept in scores if is_kept}
    assert (
        kept_ids
        >= {doc_id for doc_id, text in rows if text == LONG_TEXT}
        | dict(good_rows).keys()
    )
    assert kept_ids.isdisjoint([-3, -2, -1, 0, *range(200, 221)])
    filtered_df = drop_low_quality(docs.repartition(5))
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] in kept_ids],
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_clean_corpus_retains_all_documents(spark, count):
    assert (
        drop_low_quality(
            make_documents_df((n, make_prose(60, n)) for n in range(count))
        ).count()
        == count
    )
