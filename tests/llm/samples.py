"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

_SYLLABLES = "ka lo mi ne su ta ri po ve du sha len mor é ün".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "content content_hash row group_size keep_id kept fingerprint node component spans task "
    "quality draw form start end text_hash tokens ids digest original_id token length id"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(word_count: int, seed: int) -> str:
    """Generate synthetic text with twelve words per sentence and five sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "."
        for i in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces   at both\tends \n",
    "It's İstanbul's ΟΔΟΣ, café and café: 3.14!  x  \u200by",
    "\ufeff\U0001f600 中文没有空格 \x00 ▁mark \U00020bb7",
    "ends<|endoftext|> and <s>starts</s> a|b",
    "x" * 3000,
]
LONG_TEXT = make_prose(40_000, seed=99)


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns that clash with internal names."""
    docs = make_df("doc_id bigint, text string", rows)
    return docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case and very long texts, a duplicate row and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, make_prose(80, seed=98)], start=-3)
    )
    return [*rows, rows[-1], (None, make_prose(30, seed=97))]


def expected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
