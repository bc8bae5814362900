"""Helpers for building Spark SQL expressions. Missing values are always represented as null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def indicator(condition: str) -> str:
    """Return an expression that is 1 when ``condition`` is true and 0 when it is false or null."""
    return f"if({condition}, 1, 0)"


def replace_zero_with_one(divisor: str) -> str:
    """Replace a zero ``divisor`` with 1, preserving nulls."""
    return f"if({divisor} = 0, 1, {divisor})"


def clip_min_one(divisor: str) -> str:
    """Clip ``divisor`` to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return f"if({divisor} < 1, 1, {divisor})"


def parse_decimal(string_expr: str) -> str:
    """Parse an ASCII decimal string as a double, yielding null if it is invalid or not finite."""
    number = finite(f"try_cast({string_expr} AS double)")
    return f"if({string_expr} RLIKE r'{DECIMAL_PATTERN}', {number}, NULL)"


def parse_integer(string_expr: str, data_type: str = "bigint") -> str:
    """Parse optionally signed ASCII digits as an integer, yielding null on invalid input or overflow."""
    return f"if({string_expr} RLIKE r'{INTEGER_PATTERN}', try_cast({string_expr} AS {data_type}), NULL)"


def lowest_first(number: str) -> str:
    """Build an ascending sort key that puts small values first and nulls last."""
    return f"coalesce(double({number}), double('inf'))"


def highest_first(number: str) -> str:
    """Build an ascending sort key that puts large values first and nulls last."""
    return lowest_first(f"0D - ({number})")


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-expression mapping to a list of aliased columns."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
