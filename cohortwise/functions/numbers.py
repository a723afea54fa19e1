"""SQL expressions for parsing, clipping and rounding numbers."""

from pyspark.sql.types import DataType, IntegralType, NumericType

from cohortwise.functions.sql import case_when, text, string_array_literal

# A numeric string: ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Compare certainties at this many decimal places, so that floating-point error does not break ties.
COMPARISON_PLACES = 9

_TYPES_BY_WIDTH = ("empty", "integer", "double", "string")
_SHORT_INTEGER = r"\A-?[0-9]{1,18}\z"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is infinite or NaN."""
    # A value modulo infinity is either itself or NaN, so ``value`` is evaluated only once.
    return f"nanvl(({value}) % double('inf'), NULL)"


def parse_number(typed: str) -> str:
    """Parse a string as a finite double, or return null. A plain cast would also accept ``3d`` and ``inf``."""
    value = finite_or_null(f"try_cast({typed} AS DOUBLE)")
    return f"if({typed} RLIKE {text(NUMBER_PATTERN)}, {value}, NULL)"


def lossless_type(typed: str) -> str:
    """Aggregate strings to the narrowest type that fits them all: 'empty', 'integer' (64-bit), 'double' or 'string'."""
    # A failed cast throws and catches an exception, which is slow, so only cast strings that look numeric.
    cases = [
        (f"isnull({typed})", "0"),
        (f"{typed} RLIKE {text(_SHORT_INTEGER)}", "1"),
        (f"isnull({parse_number(typed)})", "3"),
        (f"{typed} RLIKE '[.eE]'", "2"),
        (f"isnull(try_cast({typed} AS BIGINT))", "2"),
    ]
    return f"get({string_array_literal(_TYPES_BY_WIDTH)}, coalesce(max({case_when(cases, '1')}), 0))"


def to_finite_double(column: str, data_type: DataType) -> str:
    """Convert a column of any type to a finite double, or null if that is not possible."""
    if isinstance(data_type, IntegralType):
        return f"double({column})"
    if isinstance(data_type, NumericType):
        return finite_or_null(f"double({column})")
    return parse_number(f"string({column})")


def clip_unit(value: str) -> str:
    """Clip ``value`` to [0, 1]. Null becomes 0."""
    return f"least(greatest({value}, 0D), 1D)"


def round_even(value: str, decimals: int) -> str:
    """Round half to even by scaling, rounding and scaling back, all in double precision."""
    return f"(rint(({value}) * 1e{decimals}D) / 1e{decimals}D)"


def round_for_comparison(value: str) -> str:
    """Round ``value`` for sorting and equality checks."""
    return round_even(value, COMPARISON_PLACES)


def format_fixed_point(value: str, decimals: int) -> str:
    """Format ``value`` as a string with exactly ``decimals`` decimal places."""
    return f"string(try_cast({round_even(value, decimals)} AS DECIMAL(38, {decimals})))"
