"""Arithmetic on low-dimensional vectors stored as one column per coordinate.

Sums are unrolled term by term. Unlike higher-order array functions, the resulting expressions support
whole-stage code generation.
"""

from collections.abc import Iterable, Sequence

from shoptrail.functions.numbers import double_literal


def point(coordinates: Iterable[float]) -> list[str]:
    """Convert coordinates to a vector of SQL double literals."""
    return [double_literal(value) for value in coordinates]


def difference(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Compute ``left - right`` element-wise."""
    return [f"({a} - {b})" for a, b in zip(left, right, strict=True)]


def dot(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the dot product."""
    return (
        "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)) + ")"
    )


def length(vector: Sequence[str]) -> str:
    """Compute the Euclidean (L2) norm."""
    return f"sqrt({dot(vector, vector)})"


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the squared Euclidean distance."""
    diff = difference(left, right)
    return dot(diff, diff)


def cosine(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the cosine similarity of two unit or zero vectors, clamped to [-1, 1]."""
    return f"greatest(-1D, least(1D, {dot(left, right)}))"
