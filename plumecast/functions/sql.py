"""Helpers for composing Spark SQL expressions.

Most jobs repeat an expression for 13 channels or 18 features. As a SQL string each one costs a single call into
the JVM, whereas the equivalent chain of ``Column`` methods costs dozens.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so it can safely contain dots, brackets and spaces."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Build a double literal from a finite value without losing precision."""
    return f"{float(value)!r}D"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{string(name)}, {value}' for name, value in fields.items())})"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true, treating null as false."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1L, 0L)" for condition in conditions) or "0L")
        + ")"
    )


def bitmask(conditions: Iterable[str]) -> str:
    """Pack up to 63 conditions into a bitmask, with the first in the least significant bit."""
    bits = (
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    return "(" + (" + ".join(bits) or "0L") + ")"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving input order."""
    return f"array_compact({array(f'if({condition}, {string(name)}, NULL)' for name, condition in conditions.items())})"


def let(body: str, /, **bindings: str) -> str:
    """Bind named subexpressions. Each is evaluated once, even inside a lambda, and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    aliased = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    if aliased.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *aliased.values())
    return rows.selectExpr(
        *({name: quoted(name) for name in rows.columns} | aliased).values()
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*map(quoted, keys)).agg(*aliased_columns(**aggregates))


def explode_records(
    rows: DataFrame, keep_columns: Sequence[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per record. A record maps new column names to expressions."""
    return rows.selectExpr(
        *map(quoted, keep_columns), f"inline({array(map(struct, records))})"
    )
