"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Entropy balancing finds the per-document sampling rates closest to 1 in relative entropy, subject
to each source meeting its target word count and no rate exceeding `max_copies`. The rates are
exp(tilt * size), capped at that limit, where a source's tilt is the Lagrange multiplier of its
constraint. Newton's method finds the tilts by minimising the convex dual. All per-source state
stays in DataFrames, so any number of sources is supported.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_count,
)

from tripmart.llm.frames import (
    pack_rows,
    slice_count,
    store,
    add_prefix_sum,
    hash_uniform,
    unpack_rows,
)
from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import add_row_number, running_totals

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_SOURCE_COLUMNS = ("source", "source_size", "target")
# Fractional rates are rounded up in Pareto sampling order (Rosén, 1997).
_PRIORITY = "ln(draw / (1 - draw)) - ln(rate % 1 / (1 - rate % 1))"


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = add_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight = array(*[lit(float(value)) for value in cycle])[
        (col("place") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan columns `size`, `source_size`, `target`, `rate` and `copies`.

    A budget of `scale` times the corpus size is allocated by `weights` (`source`, `weight`). Each
    target is capped at `max_copies` times its source's size, and the excess is redistributed by
    weight. `size` defaults to the word count but can be any integer column, such as a token count.

    Each document's rate is rounded up or down so that its source is within half a document of the
    target. The random draw depends only on `seed`, the ID and the size, so reruns are
    deterministic and rows that share all three are rounded together as one document. Null is
    treated as a regular source. Zero-size documents and sources without a positive weight get no
    copies.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    packed = pack_rows(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    packed = packed.withColumn("draw", hash_uniform(lit(seed), "doc_id", "size"))
    sizes = store(packed.select("source", "size", "draw"))
    histogram = store(
        sizes.df.groupBy("source", "size").agg(expr("sum(size) AS words"))
    ).df
    tilts = _solve_dual(
        histogram, _compute_targets(histogram, weights, scale, max_copies), max_copies
    )
    plan = (
        lookup(packed, _with_cutoffs(sizes, histogram, tilts, max_copies), "source")
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn("copies", expr(f"int(rate) + IF({_PRIORITY} <= cutoff, 1, 0)"))
    )
    return unpack_rows(plan, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged as many times as `plan_mix` specifies."""
    packed = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    plan = plan_mix(packed, weights, scale, max_copies, seed=seed)
    return unpack_rows(plan.select("doc", expr("explode(array_repeat(0, copies))")))


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` as its weight times a shared multiplier, up to its cap."""
    source_sizes = histogram.groupBy("source").agg(expr("sum(words) AS source_size"))
    source_weights = weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    sources, metrics = checkpoint_with_metrics(
        lookup(source_sizes, source_weights, "source").withColumn(
            "weight", expr("greatest(weight, 0)")
        ),
        words="coalesce(sum(source_size), 0)",
    )
    # Sources reach their caps in this order. Assuming too few or too many are capped
    # underestimates the multiplier, so take the maximum over all candidates.
    order = [expr("source_size / weight"), "source"]
    weighted = sources.bounding(sources.df.filter("weight > 0"))
    remaining = (
        f"{float(scale * metrics['words'])}D - {max_copies} * source_size_before"
    )
    multiplier = (
        running_totals(weighted, [], order, ["source_size", "weight"])
        .selectExpr(
            f"coalesce(max(({remaining}) / greatest(weight_total - weight_before, weight)), 0)"
        )
        .first()[0]
    )
    target = f"least({max_copies} * source_size, weight * {multiplier}D) AS target"
    return sources.df.selectExpr("source", "source_size", target)


def _sampling_rate(max_copies: int) -> Column:
    return expr(f"""CASE WHEN size = 0 OR target = 0 THEN 0
        WHEN target >= {max_copies} * source_size THEN {max_copies}
        ELSE least({max_copies}, exp(tilt * size)) END""")


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> Measured:
    """Solve for each source's `tilt` by Newton's method, with one histogram aggregation per step.

    Sources are disjoint, so the Hessian is diagonal. The rate cap makes the gradient non-smooth,
    so a step that would leave the interval bracketing the solution falls back to bisection.
    """
    lower_bound = "least(0, ln(try_divide(target, source_size))) - 1 AS low"
    state = targets.selectExpr(
        "*", "0D AS tilt", lower_bound, f"{math.log(max_copies) + 1}D AS high"
    )
    step = "tilt - try_divide(gradient, hessian)"
    for _ in range(_MAX_NEWTON_STEPS):
        state, metrics = checkpoint_with_metrics(
            lookup(histogram, state, "source")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*_SOURCE_COLUMNS, "tilt", "low", "high")
            .agg(
                expr("sum(words * rate) - target AS gradient"),
                expr(
                    f"sum(IF(rate < {max_copies}, words * rate * size, 0)) AS hessian"
                ),
            )
            .withColumn("solved", expr(f"abs(gradient) <= {_TOLERANCE} * target"))
            .withColumn("low", expr("IF(gradient < 0, tilt, low)"))
            .withColumn("high", expr("IF(gradient > 0, tilt, high)"))
            .withColumn(
                "next", expr(f"IF({step} > low AND {step} < high, {step}, NULL)")
            )
            .withColumn(
                "tilt", expr("IF(solved, tilt, coalesce(next, (low + high) / 2))")
            )
            .select(*_SOURCE_COLUMNS, "tilt", "low", "high", "solved"),
            in_loop=True,
            unsolved="count_if(NOT solved)",
        )
        if not metrics["unsolved"]:
            return state.bounding(state.df.select(*_SOURCE_COLUMNS, "tilt"))
    raise ArithmeticError(
        f"{metrics['unsolved']} sources have no rates that meet their targets"
    )


def _with_cutoffs(
    sizes: Measured, histogram: DataFrame, tilts: Measured, max_copies: int
) -> DataFrame:
    """Add `cutoff` to `tilts`: the priority up to which each source's rates are rounded up."""

    def with_rate(df: DataFrame) -> DataFrame:
        return lookup(df, tilts, "source").withColumn(
            "rate", _sampling_rate(max_copies)
        )

    shortfall_expr = expr("max(target) - sum(words * int(rate)) AS lacking")
    shortfalls = with_rate(histogram).groupBy("source").agg(shortfall_expr)
    candidates = (
        with_rate(sizes.df)
        .filter("rate % 1 > 0")
        .groupBy("source", expr(f"{_PRIORITY} AS priority"))
        .agg(expr("sum(size) AS words"))
    )
    bucket_expr = f"floor(priority * {slice_count(sizes.rows) / 4})"
    cumulative = add_prefix_sum(
        store(candidates).df, ["source"], bucket_expr, ["priority"], "words"
    )
    cutoffs = (
        lookup(cumulative, shortfalls, "source")
        .filter("before + words / 2 <= lacking")
        .groupBy("source")
        .agg(expr("max(priority) AS cutoff"))
    )
    return lookup(tilts.df, cutoffs, "source")
