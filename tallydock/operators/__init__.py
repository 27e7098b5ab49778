"""Reusable ``DataFrame -> DataFrame`` transformations. None collects a group of unbounded size."""
