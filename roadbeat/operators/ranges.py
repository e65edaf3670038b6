"""Aggregate points over many overlapping ranges without a range join."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import AggFunc

_BITS_PER_LEVEL = 4
_BLOCKS_PER_PARENT = 1 << _BITS_PER_LEVEL


def aggregate_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, AggFunc],
    bits: int,
) -> DataFrame:
    """Aggregate ``measures`` over points with ``at`` from a range's ``low`` to ``high``, inclusive.

    Returns one row per distinct key, ``low`` and ``high`` that covers a point. ``bits`` is the
    maximum bit width of a position. Points are pre-aggregated into aligned blocks of 1, 16,
    256, ... positions. Each range decomposes into at most 30 blocks of each size, which are
    fetched with an equi-join, so the cost does not depend on range width.
    """
    shifts = [
        level * _BITS_PER_LEVEL for level in range(math.ceil(bits / _BITS_PER_LEVEL))
    ]
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    enclosing_blocks = array(
        *(_block(shift, shiftright("at", shift)) for shift in shifts)
    )
    blocks = points.select(*keys, inline(enclosing_blocks), *measures)
    blocks = blocks.groupBy(*keys, "_shift", "_block").agg(*agg_exprs)

    covering_blocks = concat(
        *(_maximal_blocks(shift, topmost=shift == shifts[-1]) for shift in shifts)
    )
    range_blocks = (
        ranges.select(*keys, "low", "high")
        .distinct()
        .select("*", inline(covering_blocks))
    )
    matched_blocks = null_safe_join(range_blocks, blocks, [*keys, "_shift", "_block"])
    return matched_blocks.groupBy(*keys, "low", "high").agg(*agg_exprs)


def _block(shift: int, index: Column) -> Column:
    return struct(lit(shift).alias("_shift"), index.alias("_block"))


def _covered_block_bounds(shift: int) -> tuple[Column, Column]:
    """Return the half-open index interval of this level's blocks that the range fully covers."""
    return -shiftright(-col("low"), shift), shiftright(col("high") + 1, shift)


def _maximal_blocks(shift: int, topmost: bool) -> Column:
    """Return this level's blocks that are fully covered by the range but whose parent is not."""
    start, end = _covered_block_bounds(shift)
    indices = _range_array(start, end)
    if not topmost:
        inner_start, inner_end = (
            bound * _BLOCKS_PER_PARENT
            for bound in _covered_block_bounds(shift + _BITS_PER_LEVEL)
        )
        edge_indices = concat(
            _range_array(start, inner_start), _range_array(inner_end, end)
        )
        indices = when(inner_start < inner_end, edge_indices).otherwise(indices)
    return transform(indices, lambda index: _block(shift, index))


def _range_array(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())
