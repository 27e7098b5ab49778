"""A document quality classifier trained with weak supervision.

Labelling functions vote on every document and a label model weights the votes. Its posteriors train
a linear classifier on hashed features, which can also score texts on which the functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallydock.llm.corpus import text_or_empty, select_doc_texts
from tallydock.llm.joins import materialize
from tallydock.llm.weak_labels import (
    BYTE_CLASSES,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    logistic,
    compute_text_metrics,
    apply_labelling_functions,
)
from tallydock.llm.words import Words, mix_bits
from tallydock.llm.workers import (
    map_batches,
    make_text_udf,
    split_text_batches,
    translate_bytes,
)

_METRIC_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_METRIC_WEIGHT = 0.3
_NUM_WORD_SHAPES = 8**4
_SHORT_WORDS = 20
_SAMPLING_RANGE = 2**62
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityModel:
    """A label model and the logistic regression trained on it. The last weight is the intercept."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Texts with no words score 0."""
        words = Words.of(texts)
        row_idx, feature_idx, values = _extract_features(words, len(self.weights) - 1)
        log_odds = (
            np.bincount(row_idx, values * self.weights[feature_idx], len(texts))
            + self.weights[-1]
        )
        return np.where(np.diff(words.first) > 0, logistic(log_odds), 0.0)


def fit_quality_model(
    docs: DataFrame,
    *,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    num_features: int = 1024,
    training_rows: int = 10_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on a sample.

    The driver collects one count per distinct vote pattern (at most
    ``3 ** len(labelling_functions)``) and at most ``training_rows`` vectors of size
    ``num_features``. Sampling is hash-based, so the model does not depend on partitioning or row
    order.
    """
    docs = select_doc_texts(docs)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_text_batches(batches):
            yield [
                _serialize_matrix(
                    apply_labelling_functions(
                        Words.of(batch["text"]), labelling_functions
                    )
                )
            ]

    vote_counts = (
        map_batches(docs.select("text"), compute_votes, "votes binary")
        .groupBy("votes")
        .count()
    )
    vote_counts = vote_counts.toArrow().sort_by("votes")
    counts = vote_counts["count"].to_numpy()
    label_model = LabelModel.fit(
        _deserialize_matrix(vote_counts["votes"], np.int8, len(labelling_functions)),
        counts,
    )

    def build_training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"])
            row_idx, feature_idx, values = _extract_features(words, num_features)
            vectors = np.bincount(
                row_idx * num_features + feature_idx, values, len(batch) * num_features
            )
            vectors = vectors.astype(np.float16).reshape(-1, num_features)
            posterior = label_model.posterior(
                apply_labelling_functions(words, labelling_functions)
            )
            has_words = np.diff(words.first) > 0
            yield batch["draw"].filter(has_words), _serialize_matrix(
                vectors[has_words]
            ), posterior[has_words]

    sampled_docs = docs.withColumn(
        "draw", pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    sampled_docs = sampled_docs.filter(col("draw") * int(counts.sum()) < training_rows)
    examples = map_batches(
        sampled_docs,
        build_training_examples,
        "draw double, vector binary, posterior double",
    )
    examples = materialize(examples).orderBy("draw").limit(training_rows).toArrow()
    vectors = _deserialize_matrix(examples["vector"], np.float16, num_features)
    return QualityModel(
        label_model, _fit_logistic(vectors, examples["posterior"].to_numpy())
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``quality`` (0 to 1) and a ``kept`` flag.

    If ``model`` is omitted, one is fitted on ``docs``. Null or blank text scores 0, and the
    threshold is inclusive. All rows are scored, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    scored_df = docs.select("doc_id", _score_quality(docs, model).alias("quality"))
    return scored_df.withColumn("kept", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that :func:`classify_quality` marks as ``kept``, unchanged."""
    return docs.filter(_score_quality(docs, model) >= threshold)


def _score_quality(docs: DataFrame, model: QualityModel | None) -> Column:
    model = model or fit_quality_model(docs)
    return make_text_udf(docs.sparkSession, model.score, "double")(text_or_empty())


def _extract_features(
    words: Words, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format: row indices, hashed feature indices and values.

    The features are the relative frequencies of words and word shapes, plus an indicator for each
    threshold that a text metric reaches. All are unreliable for short texts, where words are
    therefore down-weighted and the indicators get separate weights.
    """
    byte_classes = translate_bytes(words.data, BYTE_CLASSES)
    first_pos, last_pos = words.starts, words.ends - 1
    shapes = np.zeros(len(first_pos), np.uint64)
    for positions in (
        first_pos,
        np.minimum(first_pos + 1, last_pos),
        np.maximum(last_pos - 1, first_pos),
        last_pos,
    ):
        shapes = shapes * np.uint64(8) + byte_classes[positions]
    metrics = compute_text_metrics(words)
    word_counts = metrics.pop("words")
    word_weights = 1 / np.maximum(word_counts, _SHORT_WORDS)[words.owner]
    meets_threshold = np.hstack(
        [metric[:, None] >= _METRIC_THRESHOLDS for metric in metrics.values()]
    )
    indicator_rows, indicator_ids = np.nonzero(meets_threshold)
    indicator_ids = 2 * indicator_ids + (word_counts[indicator_rows] < _SHORT_WORDS)

    feature_keys = np.concatenate(
        [words.hashes, shapes, (indicator_ids + _NUM_WORD_SHAPES).astype(np.uint64)]
    )
    return (
        np.concatenate([words.owner, words.owner, indicator_rows]),
        (mix_bits(feature_keys) % np.uint64(num_features)).astype(np.int64),
        np.concatenate(
            [word_weights, word_weights, np.full(len(indicator_ids), _METRIC_WEIGHT)]
        ),
    )


def _fit_logistic(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets using Newton's method."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    weights = np.zeros(inputs.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ weights)
        gradient = (probs - targets).astype(
            np.float32
        ) @ inputs + _RIDGE_PENALTY * weights
        scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights.astype(float)


def _serialize_matrix(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def _deserialize_matrix(
    rows: pa.ChunkedArray, dtype: type, num_cols: int
) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, num_cols)
