"""Missing-value checks, and helpers for binning values and expanding structs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, floor, greatest, inline, least, lit

from beamsift.schema import SENTINEL

# Spark orders NaN above infinity, so the first comparison excludes both.
_IS_MEASURED = f"abs({{0}}) < double('inf') AND {{0}} != double('{SENTINEL}')"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def combine_column_exprs(
    columns: Sequence[str], template: str, operator: str
) -> Column:
    """Substitute each column for ``{0}`` in a SQL template and join the results with ``operator``.

    Parsing one SQL string is much faster than making several Column calls for each of 29 columns.
    """
    return expr(
        f" {operator} ".join(
            f"({template.format(_quote_identifier(name))})" for name in columns
        )
    )


def _any_equal(columns: Sequence[str], template: str, value: float) -> Column:
    """Return whether the SQL ``template`` evaluates to ``value`` for any column. Never null.

    One IN list generates far less code than a predicate per column, so the JVM compiles it sooner.
    """
    in_list = ", ".join(template.format(_quote_identifier(name)) for name in columns)
    return expr(f"(double('{value}') IN ({in_list})) <=> true")


def any_sentinel(columns: Sequence[str], sentinel: float = SENTINEL) -> Column:
    """Return whether any column exactly equals the sentinel. Never null."""
    return _any_equal(columns, "{0}", sentinel)


def any_missing(columns: Sequence[str]) -> Column:
    """Return whether any column is null or NaN. Never null."""
    return combine_column_exprs(columns, "{0} IS NULL OR isnan({0})", "OR")


def any_infinite(columns: Sequence[str]) -> Column:
    """Return whether any column is positive or negative infinity. Never null."""
    return _any_equal(columns, "abs({0})", math.inf)


def is_valid_measurement(column: str) -> Column:
    """Return whether the value is a valid measurement: not null, NaN, infinite or the sentinel."""
    return combine_column_exprs([column], "{0} IS NOT NULL AND " + _IS_MEASURED, "AND")


def valid_measurement_or(column: str, otherwise: float | None = None) -> Column:
    """Return the column's value if it is a valid measurement, else ``otherwise``."""
    fallback = "NULL" if otherwise is None else f"double('{otherwise}')"
    return expr(
        f"if({_IS_MEASURED}, {{0}}, {fallback})".format(_quote_identifier(column))
    )


def count_invalid_measurements(columns: Sequence[str]) -> Column:
    """Count the columns in each row that do not contain a valid measurement."""
    return combine_column_exprs(columns, f"if({_IS_MEASURED}, 0L, 1L)", "+")


def bin_number(value: Column, bins_per_unit: int, min_bin: int, max_bin: int) -> Column:
    """Return the bin index for bins of width ``1 / bins_per_unit``; outer bins are open-ended."""
    return floor(greatest(least(value * bins_per_unit, lit(max_bin)), lit(min_bin)))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into top-level columns, evaluating it once per row.

    With a plain projection, Catalyst would inline the struct expression into every downstream
    filter on one of its fields. It cannot push those filters through a generator.
    """
    return inline(array(struct_col))
