"""Rankings and cumulative operators that avoid processing a whole group in one task.

A plain window sorts each group in a single task. The cumulative operators here split a group into
ordered blocks, run a window over one summary row per block, and then process each block
independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.sources.scratch import materialize

_BANDS_PER_LOG_UNIT = 256
_ID_BLOCK_BITS = 16


def top(rows: DataFrame, limit: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the top `limit` rows by `measure`, with ties ordered by `tie_breakers` ascending."""
    return rows.orderBy(F.desc(measure), *tie_breakers).limit(limit)


def rank_top_n(
    rows: DataFrame, limit: int, measure: str, *tie_breakers: str
) -> DataFrame:
    """Return the `top` rows with a leading 1-based `position`. The window runs after the limit."""
    position = F.row_number().over(Window.orderBy(F.desc(measure), *tie_breakers))
    return top(rows, limit, measure, *tie_breakers).select(
        position.alias("position"), "*"
    )


def largest(measure: str, *columns: str) -> Column:
    """Aggregate to a struct with `columns` from the max-`measure` row, taking the lowest on ties."""
    return F.min(
        F.when(F.col(measure).isNotNull(), F.struct(-F.col(measure), *columns))
    )


def magnitude_band(value: Column) -> Column:
    """Return a log-scale block number, non-decreasing in `value`. Each block spans about 0.4%."""
    value = value.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    overall: Mapping[str, str] | None = None,
    **values: Column,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in `values`.

    `block` must be non-decreasing along `order_by`. `rows` is read twice, so materialize it first.
    `overall` maps additional column names to the `values` entry whose group total they should hold.
    """
    rows = rows.withColumn("_block", block)
    prior_blocks = _preceding_window(keys, ["_block"], -1)
    block_sums = [F.sum(value).alias(f"_{name}") for name, value in values.items()]
    group_window = Window.partitionBy(*keys)
    offsets = (
        rows.groupBy(*keys, "_block")
        .agg(*block_sums)
        .withColumns(
            {
                alias: F.sum(f"_{name}").over(group_window)
                for alias, name in (overall or {}).items()
            }
        )
        .withColumns(
            {f"_{name}": F.sum(f"_{name}").over(prior_blocks) for name in values}
        )
    )
    block_window = _preceding_window([*keys, "_block"], order_by, 0)
    running_sums = {
        name: F.coalesce(f"_{name}", F.lit(0)) + F.sum(value).over(block_window)
        for name, value in values.items()
    }
    joined = rows.join(offsets, [*keys, "_block"]).withColumns(running_sums)
    return joined.drop("_block", *(f"_{name}" for name in values))


def with_range_partitioned_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add running sums for any ordering, using range partitions as blocks. Ties can span blocks."""
    with_row_ids = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()))
    partitioned = with_row_ids.repartitionByRange(*keys, *order_by, "_tie")
    blocks = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    summed = with_running_sums(
        blocks, keys, F.col("_range"), [*order_by, "_tie"], **values
    )
    return summed.drop("_tie", "_range")


def ranked(rows: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Prepend a 1-based `position` to all rows by descending `measure`; see `with_running_sums`."""
    block = magnitude_band(-F.col(measure))
    order_by = [F.desc(measure), *tie_breakers]
    numbered = with_running_sums(rows, [], block, order_by, position=F.lit(1))
    return numbered.select(F.col("position").cast("int"), *rows.columns)


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in `columns` within each group, ordered by the integer `order_col`."""
    rows = rows.withColumn("_block", F.shiftright(order_col, _ID_BLOCK_BITS))
    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
            f"_{name}"
        )
        for name in columns
    ]
    prior_blocks = _preceding_window(keys, ["_block"], -1)
    prior_values = (
        rows.groupBy(*keys, "_block")
        .agg(*last_values)
        .withColumns(
            {f"_{name}": _last(f"_{name}").over(prior_blocks) for name in columns}
        )
    )
    block_window = _preceding_window([*keys, "_block"], [order_col], 0)
    fill_exprs = {
        name: F.coalesce(_last(name).over(block_window), f"_{name}") for name in columns
    }
    joined = rows.join(prior_values, [*keys, "_block"]).withColumns(fill_exprs)
    return joined.drop("_block", *(f"_{name}" for name in columns))


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[Column | str], end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _last(name: str) -> Column:
    return F.last(name, ignorenulls=True)
