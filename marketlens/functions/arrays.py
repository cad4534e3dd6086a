"""Search and fold operations on arrays of bounded length."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column

_SCAN_BLOCK_SIZE = 64


def complex_literal(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal from JSON, avoiding `lit`'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_below(
    sorted_values: Sequence[str | float],
    element_type: str,
    value: ColumnOrName,
    inclusive: bool = False,
) -> Column:
    """Count the `sorted_values` < `value` (<= if `inclusive`) using binary search."""
    if not sorted_values:
        return F.lit(0)
    value = as_column(value)
    sorted_array = complex_literal(list(sorted_values), f"array<{element_type}>")
    strides = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        probe = F.get(sorted_array, count + stride - 1)
        return F.when(
            probe <= value if inclusive else probe < value, count + stride
        ).otherwise(count)

    return F.aggregate(complex_literal(strides, "array<int>"), F.lit(0), advance)


def scan(
    values: ColumnOrName, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: the state after applying `step(state, element)` to each element.

    Spark arrays are immutable, so states are accumulated in small blocks. Appending to a single
    array would copy all previous states at every step.
    """
    values = as_column(values)

    def append_state(states: Column, element: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), element)))

    def append_block(blocks: Column, block_start: Column) -> Column:
        last_state = F.slice(F.element_at(blocks, -1), -1, 1)
        states = F.aggregate(
            F.slice(values, block_start, _SCAN_BLOCK_SIZE), last_state, append_state
        )
        return F.concat(blocks, F.array(F.slice(states, 2, _SCAN_BLOCK_SIZE)))

    block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
    blocks = F.aggregate(block_starts, F.array(F.array(initial)), append_block)
    return F.slice(F.flatten(blocks), 2, F.size(values))
