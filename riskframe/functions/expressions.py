"""Spark SQL expression builders.

Feature tables have hundreds of columns. Building a plan from one SQL string per column is several
times faster than chaining ``Column`` operators, each of which is a call into the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, to_json
from pyspark.sql.types import ArrayType, DataType

_LOSSLESS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def number(value: float | None) -> str:
    """Format a SQL double literal at full precision."""
    if value is None:
        return "DOUBLE(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def text(value: str) -> str:
    """Format a SQL string literal, escaped so that Spark reads the value verbatim with no variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from expressions of the same type."""
    return f"array({', '.join(expressions)})"


def double_array(columns: Iterable[str]) -> str:
    """Build an array of doubles from numeric or boolean columns."""
    return f"CAST({array_of(f'DOUBLE({quoted(name)})' for name in columns)} AS array<double>)"


def choose_by_index(expressions: Iterable[str], index: str = "column_index") -> str:
    """Select an expression by 0-based index. All expressions must have the same type."""
    return f"{array_of(expressions)}[{index}]"


def exact_product(left: str, right: str) -> str:
    """Multiply two row counts without overflow or rounding."""
    return f"CAST({left} AS decimal(19)) * CAST({right} AS decimal(18))"


def finite_or_null(expression: str) -> str:
    """Replace NaN and infinite values of a floating-point expression with null."""
    return f"IF(abs({expression}) < DOUBLE('inf'), {expression}, NULL)"


def finite_number(name: str) -> str:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite_or_null(f"DOUBLE({quoted(name)})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def share(numerator: str, denominator: str) -> str:
    """Divide, returning 0 on a null operand or division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{output name: SQL}`` to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def as_json(struct: Column) -> Column:
    """Serialize a struct with any field types to JSON that :func:`struct_array` can parse losslessly."""
    return to_json(struct, _LOSSLESS_JSON)


def struct_array(serialized: Iterable[str], struct_type: DataType) -> Column:
    """Build a constant array column from structs serialized by :func:`as_json`."""
    return from_json(
        lit(f"[{','.join(serialized)}]"), ArrayType(struct_type), _LOSSLESS_JSON
    )
