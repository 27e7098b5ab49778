"""Detect credentials in text using known patterns and randomness tests, entirely in Spark SQL.

Every long token is treated as a secret unless the randomness tests find it non-random. With this
many tests, some real secrets would be classified as non-random by chance. A first pass therefore
builds a histogram of p-values over the corpus, and the Benjamini-Hochberg procedure sets thresholds
that bound the fraction of random tokens among those classified as non-random. Thresholds are
stratified by encoding and length bucket, because statistical power grows with length. A second pass
applies them. Neither pass shuffles any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tallydock.functions.arrays import count_at_most
from tallydock.llm.corpus import text_or_empty, select_doc_texts
from tallydock.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from tallydock.llm.spans import (
    concat_spans,
    find_regex_matches,
    complement_spans,
    bind_once,
)

MIN_TOKEN_LENGTH = 20

_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_TOKEN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
_ENCODED_RUNS = [
    f"[A-Za-z0-9{symbols}]{{{MIN_TOKEN_LENGTH},}}" for symbols in ("+/", "_-")
]
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20
_MAX_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class SecretPattern:
    """A non-secret prefix (``lead``) followed by a ``secret`` of ``min_length`` or more characters."""

    kind: str
    lead: str
    secret: str
    min_length: int


# Password and token assignments, cloud access keys, and long hexadecimal keys.
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, "[A-Za-z0-9+/_.=-]+", 6),
    SecretPattern("access", "", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "", "[0-9a-f]{24,}", 24),
)
RANDOM_KIND = "random"


def find_secret_spans(
    docs: DataFrame, *, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of the secrets in each row's full text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    It covers the full match; the secret itself begins at ``secret_start``, after any prefix such as
    ``password=``. Spans are sorted by start, then by :data:`SECRET_PATTERNS` order. Each pattern
    yields its leftmost non-overlapping matches. A ``random`` span is a token that was not classified
    as non-random and is not covered by pattern-matched secrets. Where base64 and base64url
    characters are mixed, such as around a key in a URL path, each maximal run of either is a token.

    Null or empty text has no spans. All rows are scanned, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    docs = select_doc_texts(docs)
    thresholds = compute_evidence_thresholds(docs, false_discovery_rate)
    return docs.select("doc_id", _detect_spans(col("text"), thresholds).alias("spans"))


def redact_secrets(
    docs: DataFrame, *, mask: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret detected by :func:`find_secret_spans` with ``mask``.

    All rows, columns and non-secret prefixes are preserved. Null text stays null.
    """

    def apply_mask(spans: Column) -> Column:
        return concat_spans(
            col("text"), complement_spans(spans["secret_start"], spans["end"]), mask
        )

    thresholds = compute_evidence_thresholds(docs, false_discovery_rate)
    return docs.withColumn(
        "text", bind_once(_detect_spans(text_or_empty(), thresholds), apply_mask)
    )


def compute_evidence_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum evidence needed to classify a token as non-random, per stratum.

    Strata with no such tokens are omitted. Evidence is the p-value discretized on a negative log
    scale, which bounds the histogram size. There is at most one stratum per encoding and
    power-of-two length bucket.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    matches = docs.select(
        explode(regexp_extract_all("text", lit(_TOKEN), 0)).alias("found")
    )
    runs = matches.select(_find_encoded_runs(col("found")).alias("runs"))
    tokens = runs.select(explode("runs.found").alias("token"))
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    p_value = F.pow(10, -col("evidence") / _STEPS_PER_DECADE)
    thresholds = (
        tokens.select(inline(array(_score_token(col("token")))))
        .filter(col("stratum").isNotNull())
        .groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(stratum_window)
        )
        .filter(p_value <= col("allowed"))
        .groupBy("stratum")
        .agg(
            least(F.min("evidence"), ceil(-log10(F.max("allowed")) * _STEPS_PER_DECADE))
        )
    )
    return dict(thresholds.collect())


def _find_encoded_runs(token: Column) -> Column:
    """Return a token's base64 and base64url match spans, or one full span if it fits either."""
    runs = array_union(*(find_regex_matches(token, regex) for regex in _ENCODED_RUNS))
    full_span = struct(
        lit(0).alias("start"), length(token).alias("end"), token.alias("found")
    )
    return when(token.rlike("[+/]") & token.rlike("[_-]"), runs).otherwise(
        array(full_span)
    )


def _extract_tokens(text: Column) -> Column:
    """Return each token's ``start``, ``end`` and ``found`` text. Every token fits an encoding."""

    def locate_runs(token: Column) -> Column:
        def to_absolute_span(run: Column) -> Column:
            offsets = (
                (token["start"] + run[name]).alias(name) for name in ("start", "end")
            )
            return struct(*offsets, run["found"].alias("found"))

        return transform(_find_encoded_runs(token["found"]), to_absolute_span)

    return flatten(transform(find_regex_matches(text, _TOKEN), locate_runs))


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and ``evidence``, or null if it matches no encoding."""

    def compute_score(encoding: Column) -> Column:
        p_value = greatest(
            combined_p_value(run_randomness_tests(token, encoding)), lit(_MIN_P_VALUE)
        )
        stratum = concat_ws("/", encoding, floor(log2(length(token))))
        evidence = floor(-log10(p_value) * _STEPS_PER_DECADE)
        result = struct(stratum.alias("stratum"), evidence.alias("evidence"))
        return when(encoding.isNotNull(), result)

    return bind_once(infer_encoding(token), compute_score)


def _detect_spans(text: Column, thresholds: dict[str, int]) -> Column:
    entries = (lit(part) for entry in thresholds.items() for part in entry)
    threshold_map = create_map(*entries).cast("map<string, bigint>")

    def looks_random(score: Column) -> Column:
        is_non_random = score["evidence"] >= threshold_map[score["stratum"]]
        return score.isNotNull() & ~coalesce(is_non_random, lit(False))

    def filter_random_tokens(tokens: Column, gaps: Column) -> Column:
        def is_secret(token: Column) -> Column:
            search_key = struct(
                (token["end"] - 1).alias("start"), lit(_MAX_LENGTH).alias("end")
            )
            last_gap = element_at(gaps, count_at_most(gaps, search_key, _MAX_LENGTH))
            overlaps_gap = coalesce(last_gap["end"] > token["start"], lit(True))
            return overlaps_gap & bind_once(_score_token(token["found"]), looks_random)

        return F.filter(tokens, is_secret)

    def add_random_spans(candidates: Column) -> Column:
        known_spans = candidates["known"]
        gaps = complement_spans(known_spans["secret_start"], known_spans["end"])
        tokens = bind_once(
            gaps,
            lambda bound_gaps: filter_random_tokens(candidates["tokens"], bound_gaps),
        )
        random_spans = transform(
            tokens,
            lambda token: _build_span(
                token, token["start"], len(SECRET_PATTERNS), RANDOM_KIND
            ),
        )
        return sort_array(concat(known_spans, random_spans))

    pattern_spans = concat(
        *(
            _find_pattern_spans(text, *indexed_pattern)
            for indexed_pattern in enumerate(SECRET_PATTERNS)
        )
    )
    # Bind both in one struct, because Spark can only resolve lambdas to a limited nesting depth.
    candidates = struct(
        pattern_spans.alias("known"), _extract_tokens(text).alias("tokens")
    )
    return transform(
        bind_once(candidates, add_random_spans), lambda span: span.dropFields("order")
    )


def _find_pattern_spans(text: Column, order: int, pattern: SecretPattern) -> Column:
    regex = f"{pattern.lead}({pattern.secret})"

    def to_span(match: Column) -> Column:
        secret_length = length(regexp_extract(match["found"], regex, 1))
        return _build_span(match, match["end"] - secret_length, order, pattern.kind)

    spans = transform(find_regex_matches(text, regex), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["secret_start"] >= pattern.min_length
    )


def _build_span(match: Column, secret_start: Column, order: int, kind: str) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        secret_start.alias("secret_start"),
    )
