"""Numeric expressions that represent missing values as null, never NaN or infinity."""

from collections.abc import Iterable

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Null gives null; NaN gives false because Spark orders it above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, null)"


def as_double_array(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(values)}) as array<double>)"


def relative_change(new: str, old: str) -> str:
    """Return ``(new - old) / old``, or null if ``old`` is 0."""
    return f"try_divide(double({new}) - {old}, {old})"


def parse_decimal(text: str) -> str:
    """Parse a decimal string with optional sign and exponent. Non-numeric strings such as ``NaN`` give null."""
    return f"if({text} rlike r'{_DECIMAL_PATTERN}', try_cast({text} as double), null)"


def parse_digits(text: str) -> str:
    return f"if({text} rlike r'{_DIGITS_PATTERN}', try_cast({text} as int), null)"


def population_std(value: str) -> str:
    """Return the population standard deviation, exactly 0 for constant input however partial aggregates merge."""
    return f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"


def correlation(left: str, right: str) -> str:
    """Return the Pearson correlation as an aggregate, or null if either input is constant."""
    return f"try_divide(covar_pop({left}, {right}), {population_std(left)} * {population_std(right)})"
