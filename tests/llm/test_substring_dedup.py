"""Tests that passage deduplication keeps only first occurrences and clusters match brute force."""

import random
from itertools import combinations

import pytest

from tallydock.llm import substring_dedup
from tallydock.llm.jaccard import shingle_set, find_similar_components
from tallydock.llm.paragraphs import SimilarityConfig
from tallydock.llm.passages import Excerpt, find_copied_spans
from tallydock.llm.substring_dedup import (
    remove_duplicate_passages,
    find_duplicate_paragraphs,
)
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    make_documents_df,
    expected_components,
    make_edge_case_rows,
    get_physical_plan,
    make_prose,
    words,
)


def line(word_count: int, seed: int, *edit_positions: int) -> str:
    indexed_words = enumerate(words(word_count, seed))
    return " ".join(
        f"new{i}" if i in edit_positions else word for i, word in indexed_words
    )


def test_lsh_banding_meets_target_recall_at_threshold():
    for config in (
        SimilarityConfig(),
        SimilarityConfig(threshold=0.5, recall=0.95, max_hashes=200),
    ):
        bands, rows = config.banding
        assert bands * rows <= config.max_hashes and rows > 1
        assert 1 - (1 - config.threshold**rows) ** bands >= config.recall


def test_detects_duplicate_passage_at_any_offset_in_line(spark):
    rows, length = [], SimilarityConfig().certain_words
    for i in range(60):
        passage = make_prose(length + i % 3 * 40, 1000 + i)
        for doc_id in (i, 100 + i):
            context = (line(doc_id % 70, seed) for seed in (doc_id, 500 + doc_id))
            rows.append((doc_id, f" {passage} ".join(context)))
    rows += [
        (200 + n, f"{line(60, 700 + n)}\n{line(30, seed=900)}\nend{n}")
        for n in range(5)
    ]
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            remove_duplicate_passages(make_documents_df(rows))
        )
    }
    for doc_id, text in rows:
        cleaned, removed_chars = actual[doc_id]
        if 100 <= doc_id < 200:
            assert len(cleaned.split()) <= len(
                text.split()
            ) - 35 and removed_chars == len(text) - len(cleaned)
            assert cleaned.startswith(line(doc_id % 70, doc_id))
            assert cleaned.endswith(line(doc_id % 70, 500 + doc_id))
        else:
            assert (cleaned, removed_chars) == (text, 0)


def test_fully_removes_near_duplicate_lines_including_transitive_matches(
    spark, many_tasks
):
    variants = [(), (30, 60), (30, 60, 10, 80), (5, 20, 35, 50, 65, 80)]
    texts = [
        f"\U0001f600 {n}\n{line(100, 1, *edits)}\nend {n}"
        for n, edits in enumerate(variants)
    ]
    cleaned_df = remove_duplicate_passages(make_documents_df(enumerate(texts)))
    expected = [texts[0], "\U0001f600 1\n\nend 1", "\U0001f600 2\n\nend 2", texts[3]]
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def wrap_words(text: str, width: int) -> str:
    tokens = text.split()
    return "\n".join(
        " ".join(tokens[i : i + width]) for i in range(0, len(tokens), width)
    )


def test_fully_removes_near_duplicates_across_short_lines_and_within_distinct_lines(
    spark,
):
    rows, expected = [], []
    for n in range(24):
        tokens = words(51 + n, 2000 + n)
        midpoint = len(tokens) // 2
        edit = [["new"], [], ["new", "words"]][n % 3]
        duplicate = " ".join(
            [*tokens[:midpoint], *edit, *tokens[midpoint + (n % 3 < 2) :]]
        )
        width = (7, 12, 30, 200)[n % 4]
        original = f"{line(60, n)} a {wrap_words(' '.join(tokens), width)} b {line(60, 100 + n)}"
        context = f"{line(60, 200 + n)} \U0001f600\n", f"\nd {line(60, 300 + n)}"
        if width == 200:
            context = [part.replace("\n", " ") for part in context]
        dissimilar = wrap_words(
            line(len(tokens), 2000 + n, *range(20, len(tokens), 14)), width
        )
        rows += [
            (n, original),
            (100 + n, wrap_words(duplicate, width).join(context)),
            (200 + n, dissimilar),
        ]
        expected += [(n, original), (100 + n, "".join(context)), (200 + n, dissimilar)]
    prefix = f"{wrap_words(line(60, 3000), 10)}\nbetween\n"
    rows.append((300, prefix + wrap_words(line(60, 3000, 30), 10)))
    cleaned_df = remove_duplicate_passages(make_documents_df(rows))
    assert_rows(cleaned_df.select("doc_id", "text"), [*expected, (300, prefix)])


def test_match_is_extended_until_words_differ(spark):
    rows, expected = [], {}
    for n in range(60):
        passage = line(40 + n % 15, 4000 + n)
        context = f"{line(n, 100 + n)} c ", f" d {line(30, 200 + n)}"
        rows += [(n, f"{line(30, n)} a {passage} b {line(30, 300 + n)}")]
        rows += [(100 + n, passage.join(context))]
        expected[100 + n] = "".join(context)
    changed_df = remove_duplicate_passages(make_documents_df(rows)).filter(
        "removed_chars > 0"
    )
    actual = dict(collect_rows(changed_df.select("doc_id", "text")))
    guaranteed_ids = {
        100 + n for n in range(60) if 40 + n % 15 >= SimilarityConfig().certain_words
    }
    assert actual.keys() > guaranteed_ids and actual.items() <= expected.items()


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rows = [(n, f"{line(n % 40, n)} {line(80, seed=999)} end{n}") for n in range(400)]
    cleaned_df = remove_duplicate_passages(make_documents_df(rows), tile_size=16)
    assert_rows(cleaned_df.filter("removed_chars = 0").drop("removed_chars"), rows[:1])


def test_each_duplicate_in_large_group_is_joined_to_first_occurrence_once(
    spark, monkeypatch
):
    rows = [(n, line(80, seed=999)) for n in range(200)]
    paragraphs_per_doc = find_duplicate_paragraphs(make_documents_df(rows[:2])).count()
    joined_count = spark.sparkContext.accumulator(0)
    original_later_copies = substring_dedup._later_copies

    def count_rows(batches):
        for batch in batches:
            joined_count.add(len(batch))
            yield batch

    def spy_later_copies(*dfs):
        duplicates_df = original_later_copies(*dfs)
        return duplicates_df.mapInArrow(count_rows, duplicates_df.schema)

    monkeypatch.setattr(substring_dedup, "_later_copies", spy_later_copies)
    cleaned_df = remove_duplicate_passages(make_documents_df(rows)).select(
        "doc_id", "text"
    )
    assert_rows(cleaned_df, [rows[0], *((n, "") for n, _ in rows[1:])])
    assert joined_count.value == paragraphs_per_doc * (len(rows) - 1) > 0


def test_heavily_edited_duplicate_is_not_rescanned_at_every_edit(monkeypatch):
    edits = [*range(0, 1500, 20), 1530, *range(1580, 3000, 20)]
    duplicate, source = (
        Excerpt(line(3000, 7, *positions), 0, 5) for positions in (edits, [])
    )
    compared_shingles = []
    original_shingle_set = Excerpt.shingle_set

    def spy_shingle_set(*args):
        compared_shingles.extend(shingles := original_shingle_set(*args))
        return shingles

    monkeypatch.setattr(Excerpt, "shingle_set", spy_shingle_set)
    # The two long runs plus two short ones share 120 of 150 shingles, just meeting the threshold.
    expected = [duplicate.span(start, start + 139) for start in (1441, 1461, 1481)]
    assert (
        sorted(find_copied_spans(duplicate, source, [], SimilarityConfig())) == expected
    )
    assert len(compared_shingles) < len(duplicate.words)


@pytest.mark.parametrize("hot", [[], [-(2**63)], [-(2**63), 1, 7]])
def test_seeds_match_first_occurrence_in_one_join_regardless_of_hot_keys(
    spark, many_tasks, hot
):
    forms = [-(2**63)] * 200 + [1, 1, 2, 2, 3]
    rows = [(form, n // 2, 0, n, n + 9) for n, form in enumerate(forms)]
    seeds_df = make_df(
        "form bigint, doc_id bigint, text_hash bigint, left int, right int", rows[::-1]
    )
    duplicates_df = substring_dedup._find_duplicate_seeds(
        seeds_df, make_df("form bigint", [(form,) for form in hot])
    )
    assert get_physical_plan(duplicates_df).count("Join") <= 1
    expected = [
        (n, forms.index(form)) for n, form in enumerate(forms) if forms.index(form) < n
    ]
    assert_rows(duplicates_df.selectExpr("`left`", "source.left AS source"), expected)


def test_preserves_edge_case_rows_and_keeps_one_copy_of_repetitive_text(spark):
    rows = [
        *make_edge_case_rows(),
        (50, LONG_TEXT),
        (51, "la " * 500),
        (50, "another text under a used id"),
    ]
    actual = collect_rows(remove_duplicate_passages(make_documents_df(rows)))
    unchanged_rows = [
        (n, text or "", 0)
        for n, text in [*make_edge_case_rows(), rows[-1]]
        if n is not None
    ]
    assert sorted(row for row in actual if not row[2]) == sorted(unchanged_rows)
    word_counts = {
        doc_id: len(text.split())
        for doc_id, text, removed_chars in actual
        if removed_chars
    }
    assert word_counts[50] < 15 and 35 <= word_counts[51] < 80


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df([])).count() == 0


@pytest.mark.parametrize("tile_size", [500, 6])
def test_clustering_is_exact_for_large_buckets(spark, tile_size):
    rng, texts = random.Random(4), set()
    for count in (40, 55, 70, 110):
        texts |= {
            line(count, count, *rng.sample(range(count), n % 4)) for n in range(45)
        }
    texts |= {f"{line(n % 20, n)} {line(60, seed=5)}" for n in range(40)}
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), sorted(texts)))
    shingle_sets = {form: shingle_set(text, 5) for form, text in texts.items()}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    texts_df = make_df("form bigint, text string", texts.items())
    members_df = texts_df.selectExpr("7 AS bucket", "form", "length(text) AS length")
    expected = [
        pair for pair in expected_components(texts, edges).items() if pair[0] != pair[1]
    ]
    assert_rows(
        find_similar_components(members_df, texts_df, SimilarityConfig(), tile_size),
        expected,
    )
