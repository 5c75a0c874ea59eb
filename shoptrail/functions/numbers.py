"""Sums, ratios and rounding that are deterministic regardless of partitioning.

Amounts are summed in fixed-point units of 0.0001, called *ticks*. A price with up to four decimals is an integer
number of ticks, and doubles add integers exactly up to 2**53. That gives decimal-exact sums at the speed of
doubles. Higher-precision prices and larger totals are still summed, with ordinary floating-point error.
Tick counts are stored divided by 2**14, which preserves the mantissa and prevents any finite amount from overflowing.
"""

import math

_STORED_PER_TICK = f"{2.0**-14}D"
_STORED_PER_UNIT = f"{1e4 * 2.0**-14}D"

# Doubles at or above this magnitude have no fractional part to round.
_INTEGER_THRESHOLD = f"{2.0**52}D"


def double_literal(value: float) -> str:
    """Format a Python number as a full-precision SQL double literal."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_half_even(value: str, places: int) -> str:
    """Round the value to ``places`` decimals using half-even rounding."""
    return f"IF(abs({value}) < {_INTEGER_THRESHOLD}, rint(({value}) * 1e{places}) / 1e{places}, {value})"


def round_price(price: str, places: int) -> str:
    """Round a price's decimal representation half to even. Most prices need no rounding and skip the slow ``bround``."""
    return f"IF({round_half_even(price, places)} = {price}, {price}, bround({price}, {places}))"


def round_ratio(numerator: str, denominator: str, places: int) -> str:
    """Round a ratio of integers. Scaling before dividing keeps rounding ties exact."""
    return f"(rint(({numerator}) * 1e{places} / ({denominator})) / 1e{places})"


def ticks(amount: str) -> str:
    """Convert an amount to ticks."""
    rounded = f"rint({amount} * 1e4)"
    return f"IF({rounded} / 1e4 = {amount}, {rounded} * {_STORED_PER_TICK}, {amount} * {_STORED_PER_UNIT})"


def from_ticks(count: str, places: int | None = None) -> str:
    """Convert ``count`` ticks to an amount, optionally rounding half to even to ``places`` decimals."""
    amount = f"(({count}) / {_STORED_PER_UNIT})"
    if places is None:
        return amount
    return f"IF(abs({amount}) < {_INTEGER_THRESHOLD}, rint(({count}) / ({_STORED_PER_UNIT} / 1e{places})) / 1e{places}, {amount})"


def exact_sum(amount: str) -> str:
    """Build an aggregate expression for the fixed-point sum of the amounts."""
    return from_ticks(f"sum({ticks(amount)})")


def exact_mean(amount: str) -> str:
    """Build an aggregate expression for the mean of the non-null amounts."""
    return f"try_divide(sum({ticks(amount)}), count({amount}) * {_STORED_PER_UNIT})"


def entropy_bits(count: str) -> str:
    """Build an aggregate expression for Shannon entropy from one frequency count per row, ignoring nulls."""
    entropy = f"log2(sum({count})) - sum({count} * log2({count})) / sum({count})"
    return f"IF(count({count}) > 1, {entropy}, 0D)"
