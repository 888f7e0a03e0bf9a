"""Column expressions that validate rows before they are stored."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    when,
)

from shelfscope.schema import (
    INT32_COLUMNS,
    INT32_RANGE,
    RATING_RANGE,
    REVIEW_FIELDS,
    STAGED_PRODUCTS,
    TEXT_LIMITS,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. The result is never null."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def columns_with_limits(columns: Iterable[str]) -> list[str]:
    """Return the columns that have a length or numeric range limit."""
    return [name for name in columns if name in TEXT_LIMITS or name in INT32_COLUMNS]


def width(name: str) -> Column:
    """Return the value checked against a column's limit: string length or the number itself."""
    return expr(f"bigint(length({name}))" if name in TEXT_LIMITS else f"bigint({name})")


def too_wide(name: str) -> Column:
    """Check whether the value exceeds the store column's length or range; null for null input."""
    lower_bound, upper_bound = (
        (0, TEXT_LIMITS[name]) if name in TEXT_LIMITS else INT32_RANGE
    )
    return ~width(name).between(lower_bound, upper_bound)


def any_exceeds_limit(columns: Iterable[str]) -> Column:
    return any_of(map(too_wide, columns_with_limits(columns)))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(map(isnull, columns))


def bad_rating() -> Column:
    """Check whether ``rating`` is outside ``RATING_RANGE``; null for null input."""
    return ~col("rating").between(*RATING_RANGE)


def product_rejection_reason() -> Column:
    """Return a staged product's rejection reason, or null. Does not depend on store contents."""
    return first_matching_condition(
        {
            "missing_value": any_null(STAGED_PRODUCTS.required),
            "too_wide": any_exceeds_limit(STAGED_PRODUCTS.columns),
        }
    )


def review_rejection_reason(product_exists: Column) -> Column:
    """Return a staged review's rejection reason, or null if it is valid."""
    return first_matching_condition(
        {
            "missing_value": any_null(REVIEW_FIELDS),
            "bad_rating": bad_rating(),
            "too_wide": any_exceeds_limit(REVIEW_FIELDS),
            "unknown_product": ~product_exists,
        }
    )
