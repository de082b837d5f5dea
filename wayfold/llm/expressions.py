"""Column expression helpers shared by the operators that run without Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of any length, sent to the JVM as one string that Catalyst folds."""
    return from_json(lit(str(list(values))), "array<bigint>")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full range of longs."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))
