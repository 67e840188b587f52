"""Black-Scholes prices and implied volatility as column expressions.

Interest and dividends are left out. ``deviation`` is the volatility times the
square root of the time to expiry in years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.0

# Hart's rational approximation of the normal distribution's upper tail, as
# published by West (2005): numerator and denominator, highest power first.
TAIL_NUMERATOR = [
    0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
TAIL_DENOMINATOR = [
    0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]
# From this many deviations on the tail keeps its value, about 1e-12.
TAIL_END = 7.0
SQRT_TWO_PI = 2.5066282746310002

# Steps of the root search; seven give any price back to 12 digits of the spot.
STEPS = 7
TINY = 1e-300


def _polynomial(x: Column, factors: list[float]) -> Column:
    return reduce(lambda total, factor: total * x + F.lit(factor), factors[1:], F.lit(factors[0]))


def bound(value: Column, body) -> Column:
    """``body`` over ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def normal_density(x: Column) -> Column:
    return F.exp(-x * x / 2) / F.lit(SQRT_TWO_PI)


def normal_below(x: Column) -> Column:
    """Probability that a standard normal variable is below ``x``."""

    def below(x: Column) -> Column:
        size = F.least(F.abs(x), F.lit(TAIL_END))
        tail = F.exp(-size * size / 2) * _polynomial(size, TAIL_NUMERATOR) / _polynomial(size, TAIL_DENOMINATOR)
        return F.when(x > 0, 1 - tail).otherwise(tail)

    return bound(x, below)


def years(start: Column, end: Column) -> Column:
    """Calendar days between two dates as a share of a year."""
    return F.datediff(end, start) / F.lit(DAYS_PER_YEAR)


def _solve(distance: Column, price: Column) -> Column:
    """Deviation at which an option out of the money has ``price``.

    ``distance`` is the absolute logarithm of spot over strike, and ``price`` is
    in units of the square root of their product. Prices bend where the
    deviation squared is twice the distance. Below that point the search follows
    the inverse logarithm of the price, above it the logarithm of what is left
    to the highest possible price. Both bend one way only, so Newton's steps come
    down from a start above the root and never pass it."""
    highest = F.exp(-distance / 2)

    def value(deviation: Column) -> Column:
        ahead = normal_below(-distance / deviation + deviation / 2)
        return highest * ahead - normal_below(-distance / deviation - deviation / 2) / highest

    def slope(deviation: Column) -> Column:
        return F.greatest(highest * normal_density(-distance / deviation + deviation / 2), F.lit(TINY))

    bend = F.greatest(F.sqrt(2 * distance), F.lit(0.01))
    left = highest - price
    # A normal tail is less than half its density's exponential, which gives a start above the root.
    reach = F.sqrt(2 * F.log(F.greatest((highest + 1 / highest) / (2 * left), F.lit(1.0))))
    above = F.greatest(reach + F.sqrt(reach * reach + 2 * distance), bend)

    def search(low: Column) -> Column:
        def step(deviation: Column, _: Column) -> Column:
            def move(now: Column) -> Column:
                size, room = F.log(F.greatest(now, F.lit(TINY))), F.greatest(highest - now, F.lit(TINY))
                down = now * size * (1 - size / F.log(price))
                up = room * F.log(room / left)
                return F.greatest(deviation + F.when(low, down).otherwise(up) / slope(deviation), deviation / 8)

            return bound(value(deviation), move)

        return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.when(low, bend).otherwise(above), step)

    return bound(price < value(bend), search)


def implied_volatility(side: str, price: Column, spot: Column, strike: Column, time: Column) -> Column:
    """Volatility at which the ``side`` ('call' or 'put') option has ``price``.

    Null if an input is null, if spot, strike or time is not above 0, or if no
    volatility gives the price: a call is worth less than the spot, a put less
    than the strike, and both more than what exercise pays at once."""
    exercise = F.greatest(spot - strike if side == "call" else strike - spot, F.lit(0.0))
    unit = F.sqrt(spot * strike)
    # Less its exercise value, an option in the money is worth the opposite one out of the money.
    rest = price - exercise
    solvable = (spot > 0) & (strike > 0) & (time > 0) & (rest > 0) & (rest < F.least(spot, strike))
    return F.when(solvable, _solve(F.abs(F.log(spot / strike)), rest / unit) / F.sqrt(time))


def vanna(volatility: Column, spot: Column, strike: Column, time: Column) -> Column:
    """How delta changes with volatility, alike for calls and puts. Null if an
    input is null or if volatility, strike or time is not above 0."""
    deviation = volatility * F.sqrt(time)
    ahead = (F.log(spot / strike) + deviation * deviation / 2) / deviation
    return F.when((volatility > 0) & (strike > 0) & (time > 0), -normal_density(ahead) * (ahead - deviation) / volatility)
