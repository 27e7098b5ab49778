"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline, lit

from tallydock.llm.queries import secret_findings
from tallydock.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from tallydock.llm.secret_scan import (
    compute_evidence_thresholds,
    redact_secrets,
    find_secret_spans,
)
from tallydock.llm.spans import concat_spans, complement_spans
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_prose,
    words,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
HEX = "3f9a1c07be52d846a0f3c9e17b5d2840"
KEY = "".join(random.Random(0).choices(ENCODINGS["base62"], k=32))
TEXT_FRAGMENTS = [*"= :\"'\né\U0001f600", "Token", "api_key", "paſſword", "x.y"]
TEXT_FRAGMENTS += ["AKIA", "ABCD1234", HEX[:13]]


def scan_with_regex(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, regex, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_findings_are_leftmost_matches_of_each_pattern(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(200)]
    texts += [f'\U0001f600 secret = "{HEX}"', "token=abc", "token=token: abcdef"]
    texts += [f"apikey:AKIA{'Z7' * 8}", f"é {HEX} " * 20_000]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    make_documents_df(rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path))
    expected = []
    for doc_id, text in rows:
        spans = scan_with_regex(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, _, _ in RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_rows(findings.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings))


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # Both credentials are fake.
    rows = [(1, f'\U0001f600 Token = "{HEX}"'), (2, "password=short passwd:hunter22")]
    make_documents_df(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {1: "assign:2:43,hex:11:43", 2: "assign:15:30"}
    assert_rows(
        secret_findings(spark, str(tmp_path)).select("doc_id", "spans", "base_sha256"),
        [
            (n, spans, hashlib.sha256(spans.encode()).hexdigest())
            for n, spans in expected.items()
        ],
    )


def test_detects_random_tokens_but_not_long_words(spark):
    secrets = [
        token
        for encoding in (
            "hex_upper",
            "base32",
            "base36",
            "base62",
            "base64",
            "base64url",
        )
        for length in (24, 40, 90)
        for token in random_tokens(encoding, length, 20)
    ]
    long_words = [re.sub("[^a-z]", "", "".join(words(12, seed))) for seed in range(200)]
    non_secrets = [
        *(word[: 20 + len(word) % 9] for word in long_words),
        *("-" * 40, "internationalization_and_localization", "12345678901234567890123"),
        *("xyxyxyxyxyxy1xyxyxyxyxyxyX", "org/apache/spark/sql/functions", "A" * 20_000),
        *("AbstractSingletonProxyFactoryBean", "how-to-train-your-model-in-2024"),
    ]
    rows = [
        (doc_id, f"é {token}.") for doc_id, token in enumerate([*secrets, *non_secrets])
    ]
    spans = dict(collect_rows(find_secret_spans(make_documents_df(rows))))
    detected_ids = [doc_id for doc_id in range(len(secrets)) if spans[doc_id]]
    assert len(detected_ids) >= 0.95 * len(secrets)
    assert all(
        spans[n][0]["end"] - spans[n][0]["start"] == len(secrets[n])
        for n in detected_ids
    )
    assert not any(spans[doc_id] for doc_id in range(len(secrets), len(rows)))


def test_detects_keys_surrounded_by_characters_of_another_encoding(spark):
    # Both keys are fake.
    base64url_key = f"{KEY[:16]}_{KEY[16:]}"
    base64_key = f"{KEY[:16]}+{KEY[16:]}"
    path = "docs/internationalization_and_localization/how-to"
    # A prefix is also redacted if it and the key's first half look random in the other encoding.
    cases = {
        f"é https://example.com/v1/{base64url_key}/items": "é https://example.#/items",
        f"\U0001f600 sk_live_{base64_key}.": "\U0001f600 #.",
        f"a-b/c_/{base64url_key}/_{base64_key}": "a-b/c_/#/_#",
        path: path,
    }
    docs = make_documents_df(enumerate(cases))
    assert_rows(
        redact_secrets(docs, mask="#").select("doc_id", "text"),
        enumerate(cases.values()),
    )
    assert compute_evidence_thresholds(docs, 0.01).keys() == {"base64/4", "base64url/5"}


def test_p_values_match_formulas_and_are_uniform_for_random_tokens(spark):
    tokens = make_df(
        "token string", [(token,) for token in random_tokens("base64", 200, 400)]
    )
    p_values_df = tokens.select(
        "token", inline(array(run_randomness_tests(col("token"), lit("base64"))))
    )
    rows = collect_rows(p_values_df)
    for token, _, runs_p, serial_p in rows:
        ranks = np.array([ENCODINGS["base64"].index(symbol) for symbol in token])
        transitions = np.count_nonzero(np.diff(ranks < 32))
        standardized = (ranks - 31.5) / np.arange(64).std()
        scores = np.abs(
            [2 * transitions - 199, standardized[1:] @ standardized[:-1]]
        ) / math.sqrt(2 * 199)
        assert [runs_p, serial_p] == pytest.approx(
            [math.erfc(score) for score in scores], rel=0.01
        )
    assert np.quantile([row[1] for row in rows], [0.1, 0.5]) == pytest.approx(
        [0.1, 0.5], abs=0.06
    )


def test_infers_smallest_encoding(spark):
    cases = [
        ("0af3", "hex"),
        ("AB27Z", "base32"),
        ("word", "base62"),
        ("a+1", "base64"),
    ]
    cases += [("a_1", "base64url"), ("a/b-c", None)]
    tokens = make_df("token string, encoding string", cases)
    assert_rows(tokens.withColumn("encoding", infer_encoding(col("token"))), cases)


def test_threshold_is_higher_for_length_buckets_with_mostly_random_tokens(spark):
    short_tokens = ["a" * 20] * 100
    long_tokens = [*random_tokens("base62", 70, 99), "a" * 70]
    thresholds = compute_evidence_thresholds(
        make_documents_df(enumerate([*short_tokens, *long_tokens])), 0.01
    )
    assert thresholds.keys() == {"base62/4", "base62/6"}
    assert thresholds["base62/4"] < thresholds["base62/6"]


def test_redaction_masks_only_secrets(spark):
    cases = {
        f'\ufeff\U0001f600 token = "{HEX}" and {KEY}': '\ufeff\U0001f600 token = "#" and #',
        f"{HEX}\nPassword: hunter22 AKIA{'Z7' * 8}.": "#\nPassword: # #.",
        make_prose(200, seed=1): make_prose(200, seed=1),
    }
    docs = make_documents_df([*make_edge_case_rows(), *enumerate(cases, start=100)])
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*make_edge_case_rows(), *enumerate(cases.values(), 100)],
    )


def test_overlapping_spans_are_replaced_once(spark):
    unmasked_spans = complement_spans(lit([8, 1, 2]), lit([10, 6, 3]))
    replaced = concat_spans(lit("0123456789"), unmasked_spans, "#")
    assert_rows(spark.range(1).select(replaced.alias("text")), [("0#67#",)])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secret_spans(make_documents_df([])).count()
        == redact_secrets(make_documents_df([])).count()
        == 0
    )
