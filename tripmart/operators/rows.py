"""Row-level reshaping and cleaning. None of these transformations cause a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit

from tripmart.functions.text import trimmed_or_null


def conform_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Select `columns`, renaming those listed in `renames`."""
    return df.selectExpr(
        *[f"{column} AS {renames.get(column, column)}" for column in columns]
    )


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given string columns and replace empty strings with null."""
    return df.withColumns({column: trimmed_or_null(column) for column in columns})


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any of the columns. Unlike `dropna`, this keeps NaN."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def sentinel_keys(df: DataFrame, keys: Mapping[str, str], sentinel: str) -> DataFrame:
    """Add each key as a copy of its nullable source column, replacing null with `sentinel`."""
    return df.withColumns(
        {key: ifnull(source, lit(sentinel)) for key, source in keys.items()}
    )


def stack(df: DataFrame, keep: Sequence[str], **columns: Sequence[str]) -> DataFrame:
    """Unpivot each row in a single scan: output row i takes every column's i-th SQL expression.

    Unlike with Spark's built-in `stack`, unused columns are still pruned from the scan.
    """
    (last_index,) = {len(exprs) - 1 for exprs in columns.values()}

    def build_case_expr(exprs: Sequence[str]) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {sql}" for index, sql in enumerate(exprs[:last_index])
        )
        return (
            f"CASE _nth {cases} ELSE {exprs[last_index]} END"
            if last_index
            else exprs[0]
        )

    exploded = df.selectExpr("*", f"explode(sequence(0, {last_index})) AS _nth")
    return exploded.selectExpr(
        *keep, *[f"{build_case_expr(columns[name])} AS {name}" for name in columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
