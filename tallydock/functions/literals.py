"""Literals too large to build with one ``lit`` call per element."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call and parsed once by the optimizer."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
