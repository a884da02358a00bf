"""Running totals, ranks and exact quantiles for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import lookup
from tripmart.session import GROUP_ROWS, limit


def running_totals(
    table: DataFrame | Measured,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add, for each weight `w`, `w_before` (sum over the group's preceding rows) and `w_total`.

    `order` must be unique within a group. A window sorts each group in one task, so it is used
    only for groups within the row limit. Larger groups are range-partitioned into slices, and
    only the slice subtotals are combined in a single task.
    """
    table = ensure_measured(table)
    max_rows = limit(table.df.sparkSession, GROUP_ROWS)
    if table.rows > max_rows and not by:
        return _sliced_totals(table.df, by, order, weights, table.rows // max_rows + 1)
    if table.rows > max_rows:
        group_sizes = table.df.groupBy(*by).agg(expr("count(*) AS _size"))
        large_groups, metrics = checkpoint_with_metrics(
            group_sizes.filter(f"_size > {max_rows}"), rows="sum(_size)"
        )
        if large_groups.rows:
            num_slices = metrics["rows"] // max_rows + 1
            windowed = _window_totals(
                lookup(table.df, large_groups, by, "anti"), by, order, weights
            )
            sliced = _sliced_totals(
                lookup(table.df, large_groups, by, "semi"),
                by,
                order,
                weights,
                num_slices,
            )
            return windowed.unionByName(sliced)
    return _window_totals(table.df, by, order, weights)


def add_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`."""
    counted = running_totals(df.withColumn("_row", lit(1)), by, order, ["_row"])
    return counted.select(*df.columns, expr(f"_row_before + 1 AS {output_col}"))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count `n` and the requested quantiles, linearly interpolated."""
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(expr("count(*) AS n"))
    )
    return quantiles_from_counts(value_counts, by, value_col, quantiles)


def quantiles_from_counts(
    value_counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_distinct_values: float = math.inf,
) -> DataFrame:
    """Compute `exact_quantiles` from the pre-aggregated count (`n`) of each value per group.

    Spark's built-in `percentile` keeps all of a group's distinct values in one buffer. This finds
    the target ranks with running totals instead. If the per-group bound `max_distinct_values` is
    within the per-task row limit, the counts need not be checkpointed and measured first.
    """
    fits_in_task = max_distinct_values <= limit(value_counts.sparkSession, GROUP_ROWS)
    totals = (_window_totals if fits_in_task else running_totals)(
        value_counts, by, [value_col], ["n"]
    )
    bound_exprs, interpolated = [], {}
    for name, quantile in quantiles.items():
        for bound in ("floor", "ceil"):
            rank = f"{bound}({quantile}D * (n_total - 1))"
            contains_rank = f"{rank} BETWEEN n_before AND n_before + n - 1"
            bound_exprs.append(
                expr(f"max(IF({contains_rank}, {value_col}, NULL)) AS _{bound}_{name}")
            )
        low = f"_floor_{name}"
        high = f"_ceil_{name}"
        fraction = f"({quantile}D * (n - 1) % 1)"
        interpolated[name] = expr(
            f"IF({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
        )
    return (
        totals.groupBy(*by)
        .agg(expr("sum(n) AS n"), *bound_exprs)
        .withColumns(interpolated)
        .drop(
            *[f"_{bound}_{name}" for name in quantiles for bound in ("floor", "ceil")]
        )
    )


def _window_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weights:
        totals[f"{weight}_before"] = F.sum(weight).over(running_window) - col(weight)
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return df.withColumns(totals)


def _sliced_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
    num_slices: int,
) -> DataFrame:
    # Range boundaries are nondeterministic, so checkpoint the slices before reading them twice.
    sliced = checkpoint(
        df.repartitionByRange(num_slices, *by, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*by, "_slice"]
    subtotals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(w).alias(f"_{w}") for w in weights]
    )
    offsets = _window_totals(subtotals, by, ["_slice"], [f"_{w}" for w in weights])
    local_totals = _window_totals(sliced, slice_keys, order, weights)
    return (
        lookup(local_totals, offsets, slice_keys)
        .withColumns(
            {f"{w}_before": expr(f"{w}_before + _{w}_before") for w in weights}
        )
        .withColumns({f"{w}_total": col(f"_{w}_total") for w in weights})
        .select(*local_totals.columns)
        .drop("_slice")
    )
