"""Helpers for building columns from rules and measures defined as SQL strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def aliased_exprs(expressions: Mapping[str, str]) -> list[Column]:
    """Return one column per SQL expression, aliased to its key."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return aliased_exprs({column: f"sum({column})" for column in columns})


def first_match(rules: Mapping[str, str]) -> Column:
    """Return the label of the first matching SQL condition, or null if none match."""
    cases = " ".join(
        f"WHEN {rule} THEN {literal(label)}" for label, rule in rules.items()
    )
    return expr(f"CASE {cases} END")
