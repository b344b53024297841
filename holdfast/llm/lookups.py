"""Column expressions for looking up values in small sorted arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array<long> from a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<long>")


def bucket_index(boundaries: Sequence[int], value: Column) -> Column:
    """Count the ascending `boundaries` that are at most `value`, using binary search."""
    boundary_array = long_array_literal(boundaries)

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step.cast("int")
        return when(get(boundary_array, next_index - 1) <= value, next_index).otherwise(
            index
        )

    steps = long_array_literal(
        2**power for power in reversed(range(len(boundaries).bit_length()))
    )
    return aggregate(steps, lit(0), advance)
