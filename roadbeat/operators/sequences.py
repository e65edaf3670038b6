"""Skew-resistant window operations (lag/lead, runs, running totals) that avoid sorting a whole key.

A window partitioned by vehicle or link sends all rows of a key to one task. These operators split
each key into slices of its ordering column and process each slice independently. Only the slice
boundary rows are then shuffled to one task per key, to propagate results across slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

# Ordering values are whole seconds unless the caller specifies otherwise, so a slice is one hour.
SLICE_WIDTH = 3600

AggFunc = Callable[[str], Column]


def slice_index(order_col: Column | str, width: int = SLICE_WIDTH) -> Column:
    """Return the index of the slice that contains an ordering value."""
    return floor(try_divide(order_col, lit(width)))


def log_slice_index(value: Column | str, slices_per_log_unit: int = 256) -> Column:
    """Return a log-scale slice index for reals of unknown range; slices widen away from zero."""
    return (signum(value) * floor(log1p(F.abs(value)) * slices_per_log_unit)).cast(
        "long"
    )


def _slice_boundary_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Build a window that partitions boundary rows by key, and all other rows by key and slice."""
    return Window.partitionBy(*keys, when(~is_boundary, col("_slice")))


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    *,
    keep: Column | None = None,
    slices: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row; null for a key's first row.

    ``order_col`` must be unique within a key, and ``slices`` must be non-decreasing in it. ``keep``
    filters the result; passing it here drops most rows before the second shuffle.
    """
    return _with_neighbour(
        rows, keys, asc(order_col), columns, "previous", keep, slices, order_col
    )


def with_following(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    *,
    keep: Column | None = None,
    slices: Column | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Like :func:`with_previous`, but adds ``following``, taken from the next row.

    Set ``small_keys`` only if every key fits in one task. This skips slicing and the second
    shuffle, and allows ties in ``order_col``, which are broken by ``columns``.
    """
    if small_keys:
        sort_columns = dict.fromkeys([order_col, *columns])
        desc_window = Window.partitionBy(*keys).orderBy(*map(desc, sort_columns))
        paired = rows.withColumn("following", lag(struct(*columns)).over(desc_window))
        return paired if keep is None else paired.filter(keep)
    return _with_neighbour(
        rows, keys, desc(order_col), columns, "following", keep, slices, order_col
    )


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    sort_expr: Column,
    columns: Sequence[str],
    output_col: str,
    keep: Column | None,
    slices: Column | None,
    order_col: str,
) -> DataFrame:
    keep = lit(True) if keep is None else keep
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_expr)
    boundary_window = _slice_boundary_window(keys, col("_at_end")).orderBy(sort_expr)
    lag_expr = lag(struct(*columns))
    return (
        rows.withColumn("_slice", slice_index(order_col) if slices is None else slices)
        .withColumns(
            {
                output_col: lag_expr.over(slice_window),
                "_after": lead(order_col).over(slice_window),
            }
        )
        .withColumn("_at_end", isnull(output_col) | isnull("_after"))
        .filter(col("_at_end") | keep)
        .withColumn(output_col, coalesce(output_col, lag_expr.over(boundary_window)))
        .filter(keep)
        .drop("_slice", "_after", "_at_end")
    )


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int,
    ahead: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Add window ``columns`` whose range is bounded by ``back`` and ``ahead``, in a single shuffle.

    Rows near a slice boundary are replicated to the adjacent slice, so a window includes every row
    within the bounds. It may also include rows outside them. ``tasks`` sets the partition count.
    """
    width = max(SLICE_WIDTH, back, ahead)
    target_slices = sequence(
        slice_index(col(order_col) - ahead, width),
        slice_index(col(order_col) + back, width),
    )
    sliced = rows.withColumn("_slice", explode(target_slices))
    if tasks:
        sliced = sliced.repartition(tasks, *keys, "_slice")
    return (
        sliced.withColumns(
            dict(columns(Window.partitionBy(*keys, "_slice").orderBy(order_col)))
        )
        .filter(col("_slice") == slice_index(order_col, width))
        .drop("_slice")
    )


def with_previous_within(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    *,
    reach: int,
    tasks: int | None = None,
) -> DataFrame:
    """Like :func:`with_previous`, but cheaper because the lookback is limited to ``reach``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        is_recent = col(order_col) - lag(order_col).over(window) <= reach
        return {"previous": when(is_recent, lag(struct(*columns)).over(window))}

    return with_bounded_window(
        rows, keys, order_col, build_lag_columns, back=reach, tasks=tasks
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    slices: Column,
    output_col: str,
    amount: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per key, or the row number if ``amount`` is omitted.

    ``slices`` must be non-decreasing when rows are sorted by ``order_cols``.
    """
    amount = lit(1) if amount is None else amount
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(*order_cols)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    boundary_window = (
        _slice_boundary_window(keys, col("_closes"))
        .orderBy("_slice")
        .rowsBetween(*cumulative_frame)
    )
    slice_total = when(col("_closes"), col(output_col))
    return (
        rows.withColumn("_slice", slices)
        .withColumns(
            {
                output_col: F.sum(amount).over(
                    ordered_window.rowsBetween(*cumulative_frame)
                ),
                "_closes": lead(lit(False), default=True).over(ordered_window),
            }
        )
        .withColumn("_carried", F.sum(slice_total).over(boundary_window) - slice_total)
        .withColumn(output_col, col(output_col) + F.max("_carried").over(slice_window))
        .drop("_slice", "_closes", "_carried")
    )


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    measures: Mapping[str, AggFunc] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows within a key (gaps and islands).

    Consecutive rows share a run if their ``same`` columns match and they are at most ``max_gap``
    apart. Each run has its ``first`` and ``last`` ordering value, its row count in ``readings``,
    and each column in ``measures`` aggregated by its function: ``F.sum``, ``F.min`` or ``F.max``.
    """
    options = {"same": same, "max_gap": max_gap, "measures": measures}
    return merge_partial_runs(
        find_partial_runs(rows, keys, order_col, **options), keys, **options
    )


def find_numbered_runs(
    rows: DataFrame, key: str, order_col: str, same: str
) -> DataFrame:
    """Like :func:`runs`, but adds each run's 1-based ``number`` and the run ``following`` it.

    Partial runs are numbered within each slice. The first and last of each slice are then shuffled
    by key, to merge runs that span slices and count the runs preceding each slice.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy("first")
    boundary_window = Window.partitionBy(key, "_zone").orderBy("first")
    next_run = lead(struct(same, "first"))
    is_boundary = col("opens") | col("closes")
    continues_run = col("opens") & col(same).eqNullSafe(lag(same).over(boundary_window))
    continues_run &= lag("closes", default=False).over(boundary_window)
    slice_run_count = when(col("closes"), col("number")).otherwise(0)
    prior_partial_count = F.sum(slice_run_count).over(boundary_window) - slice_run_count
    partial_runs = (
        find_partial_runs(rows, [key], order_col, same=[same])
        .withColumns(
            {
                "number": row_number().over(slice_window),
                "following": next_run.over(slice_window),
            }
        )
        .withColumn("_zone", when(~is_boundary, col("slice")))
        .withColumns(
            {
                "_continues": continues_run,
                "following": coalesce("following", next_run.over(boundary_window)),
            }
        )
        .withColumns(
            {
                "_run": count_if(~col("_continues")).over(boundary_window),
                "_before": when(
                    is_boundary,
                    prior_partial_count - count_if("_continues").over(boundary_window),
                ),
            }
        )
    )
    merged_runs = partial_runs.groupBy(key, "_zone", "_run", same).agg(
        F.min(struct("first", "slice", "number", "_before")).alias("_head"),
        F.max(struct("last", "following")).alias("_tail"),
        F.sum("readings").alias("readings"),
    )
    run_number = col("number") + F.max("_before").over(Window.partitionBy(key, "slice"))
    flattened_runs = merged_runs.select(key, same, "_head.*", "_tail.*", "readings")
    return flattened_runs.withColumn("number", run_number).drop("slice", "_before")


def find_partial_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    measures: Mapping[str, AggFunc] | None = None,
) -> DataFrame:
    """Find the runs within each ``slice``; the first phase of :func:`runs`.

    ``opens`` and ``closes`` flag the partial runs containing the first and last row of their slice.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy("first")
    single_row_runs = rows.withColumns(
        {
            "slice": slice_index(order_col),
            "first": col(order_col),
            "last": col(order_col),
            "readings": lit(1),
        }
    ).withColumns(
        {
            "opens": lag(lit(False), default=True).over(slice_window),
            "closes": lead(lit(False), default=True).over(slice_window),
        }
    )
    agg_funcs = {**(measures or {}), "opens": F.max, "closes": F.max}
    return _merge_adjacent_runs(
        single_row_runs, [*keys, "slice"], lambda _: lit(True), same, max_gap, agg_funcs
    )


def merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    measures: Mapping[str, AggFunc] | None = None,
) -> DataFrame:
    """Merge partial runs that continue across slices; the second phase of :func:`runs`.

    If ``max_gap`` is less than the slice width, irrelevant partial runs may be filtered out first.
    """

    def is_adjacent_across_slices(window: WindowSpec) -> Column:
        return col("opens") & lag("closes").over(window)

    zoned_runs = partial_runs.withColumn(
        "_zone", when(~(col("opens") | col("closes")), col("slice"))
    )
    merged_runs = _merge_adjacent_runs(
        zoned_runs,
        [*keys, "_zone"],
        is_adjacent_across_slices,
        same,
        max_gap,
        measures or {},
    )
    return merged_runs.drop("_zone")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_keys: Sequence[str],
    is_adjacent: Callable[[WindowSpec], Column],
    same: Sequence[str],
    max_gap: int | None,
    measures: Mapping[str, AggFunc],
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("first")
    continues_run = is_adjacent(window)
    for name in same:
        continues_run &= col(name).eqNullSafe(lag(name).over(window))
    if max_gap is not None:
        continues_run &= col("first") - lag("last").over(window) <= max_gap
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_funcs = {"first": F.min, "last": F.max, "readings": F.sum, **measures}
    return (
        partial_runs.withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*partition_keys, "_run", *same)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .drop("_run")
    )
