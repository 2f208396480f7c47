"""Helpers for unpivoting columns into a long-format table of ``variable`` and ``value``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from plumecast.functions.numeric import finite
from plumecast.functions.sql import array, with_columns, quoted, string


def finite_values(columns: Iterable[str]) -> dict[str, str]:
    """Map each column to a SQL expression that casts it to double and replaces NaN and infinity with null."""
    return {column: finite(f"double({quoted(column)})") for column in columns}


def floating_point_columns(rows: DataFrame) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def melt(
    rows: DataFrame, id_cols: Sequence[str], variables: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per input row and variable. ``variable`` is an index, which groups faster than a name."""
    return rows.selectExpr(
        *map(quoted, id_cols),
        f"posexplode({array(variables.values())}) AS (variable, value)",
    )


def decode_variable_names(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the index in ``variable`` with its name."""
    return with_columns(rows, variable=f"{array(map(string, names))}[variable]")
