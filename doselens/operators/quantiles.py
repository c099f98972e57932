"""Exact quantiles for groups of any size. Values must be finite and grouping keys must not be null.

Spark's built-in ``percentile`` collects a group's values in one buffer, so it is used only for non-skewed groups.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, join_summary, stage
from doselens.operators.groups import Groups
from doselens.operators.ordering import with_running_totals

OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SKETCH_ACCURACY = 2000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    *extra_aggs: str,
) -> DataFrame:
    """Compute ``n``, each named quantile (interpolated at ``p * (n - 1)``) and any extra aggregates per group."""
    percentile_expr = (
        f"percentile({value_col}, {_double_array_sql(levels.values())}) AS _found"
    )
    return Groups.of(df, keys).combine(
        lambda regular_df: _named(
            aggregate(regular_df, keys, "count(*) AS n", *extra_aggs, percentile_expr),
            levels,
        ),
        lambda skewed_df: _compute_bracketed_quantiles(
            skewed_df, keys, value_col, levels, extra_aggs
        ),
    )


def with_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Add the group's row count ``n`` and named quantiles to every row."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    percentile_expr = f"percentile({value_col}, {_double_array_sql(levels.values())}) {over_clause} AS _found"
    return Groups.of(df, keys).combine(
        lambda regular_df: _named(
            regular_df.selectExpr("*", f"count(*) {over_clause} AS n", percentile_expr),
            levels,
        ),
        lambda skewed_df: join_summary(
            skewed_df,
            _compute_bracketed_quantiles(skewed_df, keys, value_col, levels, ()),
            keys,
        ),
    )


def _named(df: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (_found)",
        *(f"_found[{i}] AS {name}" for i, name in enumerate(levels)),
    )


def _compute_bracketed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    extra_aggs: Sequence[str],
) -> DataFrame:
    """Compute exact quantiles in two scans, shuffling only the values near them.

    A sketch with bounded rank error brackets each quantile. Values outside the brackets are clamped
    up to the next bracket's lower bound, which preserves the target ranks and collapses them to a few
    counts before the shuffle. Groups too small to benefit from the error bound are not clamped.
    """
    margin = 4 / _SKETCH_ACCURACY
    bracket_levels = [
        min(max(level + offset, 0), 1)
        for level in levels.values()
        for offset in (-margin, margin)
    ]
    sketch_expr = f"approx_percentile({value_col}, {_double_array_sql(bracket_levels)}, {_SKETCH_ACCURACY}) AS _edges"
    brackets = aggregate(
        df, keys, "count(*) AS n", f"max({value_col}) AS _top", sketch_expr
    )
    clamp_exprs = ", ".join(
        f"CASE WHEN {value_col} <= _edges[{lower_idx + 1}] THEN greatest({value_col}, _edges[{lower_idx}]) END"
        for lower_idx in range(0, len(bracket_levels), 2)
    )
    clamped = join_summary(df.select(*keys, value_col), brackets, keys).withColumn(
        "_value",
        F.expr(f"if(n < {_SKETCH_ACCURACY}, {value_col}, least({clamp_exprs}, _top))"),
    )
    counts = stage(aggregate(clamped, [*keys, "_value"], "count(*) AS _rows"))
    ranked = with_running_totals(Groups.of(counts, keys), ["_value"], {"rows": "_rows"})
    quantiles = aggregate(
        ranked,
        keys,
        "max(total_rows) AS n",
        *(
            f"{_interpolated_quantile_sql(level)} AS {name}"
            for name, level in levels.items()
        ),
    )
    return (
        quantiles.join(aggregate(df, keys, *extra_aggs), list(keys))
        if extra_aggs
        else quantiles
    )


def _interpolated_quantile_sql(level: float) -> str:
    """Build the SQL aggregate that interpolates one quantile from a group's cumulative value counts."""
    lower, upper = (
        f"min(_value) FILTER (WHERE cum_rows > {round_fn}({level}D * (total_rows - 1)))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"({level}D * (max(total_rows) - 1) % 1)"
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"
