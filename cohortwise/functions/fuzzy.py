"""Fuzzy sets and logical operators as SQL expressions over membership degrees in [0, 1]."""

import math
from dataclasses import dataclass
from functools import reduce

from cohortwise.functions.numbers import clip_unit
from cohortwise.functions.sql import double, case_when


def fuzzy_and(*degrees: str) -> str:
    return f"least({', '.join(degrees)})" if len(degrees) > 1 else degrees[0]


def fuzzy_or(*degrees: str) -> str:
    return f"greatest({', '.join(degrees)})" if len(degrees) > 1 else degrees[0]


def fuzzy_not(degree: str) -> str:
    return f"(1D - {degree})"


def probabilistic_union(*degrees: str) -> str:
    """Return the probabilistic OR of a small number of independent degrees."""
    return reduce(lambda a, b: f"({a} + {b} - {a} * {b})", degrees) if degrees else "0D"


def union_aggregate(degree: str) -> str:
    """Aggregate the rows of a group with ``probabilistic_union``.

    Computing it as a product of complements lets partial aggregates be merged in any order. The
    maximum is a lower bound for degrees so small that their complement rounds to 1.
    """
    return f"greatest(max({degree}), 1D - {_product_aggregate(fuzzy_not(degree))})"


def _product_aggregate(factor: str) -> str:
    return f"if(min({factor}) = 0, 0D, exp(sum(ln({factor}))))"


def left_shoulder(x: str, a: float, b: float) -> str:
    """Return a membership degree that is 1 up to ``a`` and falls linearly to 0 at ``b``."""
    if _is_slope(a, b):
        return clip_unit(_falling_edge(x, a, b))
    return case_when(
        [(f"{x} <= {double(a)}", "1D"), (f"{x} >= {double(b)}", "0D")],
        _falling_edge(x, a, b),
    )


def right_shoulder(x: str, a: float, b: float) -> str:
    """Return a membership degree that is 0 up to ``a`` and rises linearly to 1 at ``b``."""
    if _is_slope(a, b):
        return clip_unit(_rising_edge(x, a, b))
    return case_when(
        [(f"{x} <= {double(a)}", "0D"), (f"{x} >= {double(b)}", "1D")],
        _rising_edge(x, a, b),
    )


def triangle(x: str, a: float, b: float, c: float) -> str:
    """Return a membership degree that is 0 outside the open interval (``a``, ``c``) and peaks at 1 at ``b``."""
    if _is_slope(a, b) and _is_slope(b, c):
        return fuzzy_or(fuzzy_and(_rising_edge(x, a, b), _falling_edge(x, b, c)), "0D")
    is_outside = f"{x} <= {double(a)} OR {x} >= {double(c)}"
    return case_when(
        [(is_outside, "0D"), (f"{x} <= {double(b)}", _rising_edge(x, a, b))],
        _falling_edge(x, b, c),
    )


def _is_slope(start: float, end: float) -> bool:
    """Check that the interval has a positive, finite width, so the clipped line is also valid outside it."""
    return 0 < end - start < math.inf


def _rising_edge(x: str, start: float, end: float) -> str:
    return f"({x} - {double(start)}) / {double(end - start)}"


def _falling_edge(x: str, start: float, end: float) -> str:
    return f"({double(end)} - {x}) / {double(end - start)}"


# Maps each shape name to its membership function and number of breakpoints.
SHAPES = {
    "left": (left_shoulder, 2),
    "triangle": (triangle, 3),
    "right": (right_shoulder, 2),
}


@dataclass(frozen=True)
class FuzzySet:
    """A named membership function over one input."""

    name: str
    input_name: str
    shape: str
    a: float
    b: float
    c: float | None = None

    @property
    def breakpoints(self) -> tuple[float | None, ...]:
        return (self.a, self.b, self.c)[: SHAPES[self.shape][1]]

    def is_well_defined(self) -> bool:
        """Check that the shape is supported and all its required breakpoints are set and finite."""
        return self.shape in SHAPES and all(
            point is not None and math.isfinite(point) for point in self.breakpoints
        )

    def degree(self, value: str) -> str:
        """Return the membership degree of the SQL expression ``value``, which must not be null."""
        return SHAPES[self.shape][0](value, *self.breakpoints)
