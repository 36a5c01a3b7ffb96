"""Exact money arithmetic: decimals inside, doubles at the output.

Amounts are taken at their two-place decimal value. Sums stay exact; means and
ratios are rounded half-up (ties away from zero) from the exact quotient, using
integer arithmetic, so no intermediate rounding can move a result by a cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import parse_price, price_parts

MONEY = "decimal(28,2)"


def money(amount: Column) -> Column:
    """A stored amount at its two-place decimal value (null when it does not fit)."""
    return amount.try_cast(MONEY)


def line_total(price: Column, quantity: Column) -> Column:
    """Price text times quantity, exact, rounded half-up to 2 places, as a double.

    Prices with more than 26 digits before the point are multiplied as doubles, whose spacing
    there is far above a cent.
    """
    whole, fraction = price_parts(price)
    count = quantity.cast("decimal(10,0)")
    exact = (whole * count + F.round(fraction * count, 2)).cast("double")
    return F.coalesce(exact, parse_price(price) * quantity)


def jitter_factor(key: Column, seed: int = 0, low: float = 0.2, high: float = 2.0) -> Column:
    """A factor in [low, high) spread evenly, fixed by the key and the seed."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return F.lit(low) + F.lit(high - low) * (bits.cast("double") / F.lit(float(1 << 53)))


def jitter_price(list_price: Column, key: Column, seed: int = 0) -> Column:
    """List price times the key's factor, rounded to 2 places; null when the price is."""
    return F.round(list_price * jitter_factor(key, seed), 2)


def _units(value: Column, scale: int) -> Column:
    """An exact decimal scaled to an integer count of 10^-scale units."""
    return (value * F.lit(10**scale)).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den rounded half-up to `places` decimals, exactly, as a double.

    num and den are exact values with at most num_scale / den_scale decimals. The
    result is null when either is null or den is zero.
    """
    shift = max(num_scale, den_scale)
    n = _units(num, shift)
    d = _units(den, shift)
    x = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    quotient = (x - F.pmod(x, y)) / y
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(10**places)).cast(f"decimal(38,{places})").cast("double")
    return F.when(d != 0, result)


def mean_half_up(total: Column, count: Column, places: int = 2, scale: int = 2) -> Column:
    """Exact mean of values summing to `total` over `count` rows, half-up to `places`."""
    return F.when(count > 0, ratio_half_up(total, count, places, num_scale=scale))


def round_money(total: Column) -> Column:
    """An exact two-place sum as a double."""
    return F.round(total, 2).cast("double")
