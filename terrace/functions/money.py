"""Exact decimal quotients, sums and means of amounts stored as doubles.

Plain double arithmetic rounds 2.01 / 2 to 1.00 and makes sums depend on row order. This module
interprets a double as its printed decimal value and rounds results half-up to cents once, at the end.
Decimal arithmetic is slow, so it is used only for rows that need it. NaN and infinities follow
floating-point semantics, as do values so large that adjacent doubles differ by whole units.
"""

from __future__ import annotations

# Six-digit groups of the sum state: 10^12 down to 10^-6, then the residual down to 10^-24.
_HIGH_DIGIT_GROUPS = ("trillions", "millions", "units", "micros")
_LOW_DIGIT_GROUPS = ("picos", "attos", "yoctos")

# Below this limit, a quotient in half cents fits in a BIGINT. Above it, doubles are eight units apart.
_MAX_QUOTIENT = "4e16"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` rounded half-up to cents, or null for a zero denominator.

    Uses double division unless the result is too close to a half cent to round reliably. In that case it
    falls back to decimals, provided that both operands are below 10^17 and have at most 18 decimal places.
    """
    dividend = f"CAST({numerator} AS DOUBLE)"
    divisor = f"CAST({denominator} AS DOUBLE)"
    decimal_dividend, decimal_divisor = (
        f"try_cast({operand} AS DECIMAL(35, 18))" for operand in (dividend, divisor)
    )
    quotient = f"try_divide({dividend}, {divisor})"
    cents = f"({quotient} * 100)"
    return f"""CASE
        WHEN (abs({quotient}) < {_MAX_QUOTIENT}) IS NOT TRUE THEN {quotient}
        WHEN 0.5D - abs({cents} - rint({cents})) > 1e-14 * abs({cents}) THEN rint({cents}) / 100
        WHEN CAST({decimal_dividend} AS DOUBLE) = {dividend} AND CAST({decimal_divisor} AS DOUBLE) = {divisor}
            THEN {_decimal_quotient(decimal_dividend, decimal_divisor)}
        ELSE round({quotient}, 2) END"""


def build_sum_state(amount: str) -> str:
    """Aggregate amounts into a sum state: a count ``n`` and an unrounded sum that can be stored and merged.

    Each amount is split into six-digit groups, covering 18 digits before the decimal point and 24 after it.
    Each group is summed as a BIGINT, which is as fast as summing doubles and supports 9 * 10^12 rows without
    overflow. The ``wild`` field sums NaN, infinities and amounts of magnitude 10^18 or more.
    """
    value = f"CAST({amount} AS DOUBLE)"
    use_fast_path = f"(abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value})"
    rounded = f"try_cast({value} AS DECIMAL(24, 6))"
    micros = f"IF({use_fast_path}, bigint(rint({value} * 1e6)), bigint({rounded} % 1000000000000BD * 1000000BD))"
    trillions = f"IF(abs({value}) < 1e9, 0, {rounded} DIV 1000000000000BD)"
    # A double has at most 17 significant digits, so one that overflows these casts has no residual.
    residual = f"CAST(try_cast({value} AS DECIMAL(36, 24)) - try_cast({value} AS DECIMAL(18, 6)) AS DECIMAL(24, 24))"
    yoctos = f"IF({use_fast_path}, 0, bigint(CAST({residual} * 1000000000000BD AS DECIMAL(18, 12)) * 1000000000000BD))"
    groups = [trillions]
    for digits in (micros, yoctos):
        groups += (
            f"{digits} DIV 1000000000000",
            f"{digits} DIV 1000000 % 1000000",
            f"{digits} % 1000000",
        )
    sums = ", ".join(
        f"'{name}', zeroifnull(sum({group}))"
        for name, group in zip((*_HIGH_DIGIT_GROUPS, *_LOW_DIGIT_GROUPS), groups)
    )
    return f"named_struct('n', count({value}), {sums}, 'wild', sum(IF(abs({value}) >= 1e18, {value}, NULL)))"


def merge_sum_states(states: str) -> str:
    """Merge partial sum states into a single state."""
    sums = ", ".join(
        f"'{name}', sum({states}.{name})"
        for name in ("n", *_HIGH_DIGIT_GROUPS, *_LOW_DIGIT_GROUPS, "wild")
    )
    return f"named_struct({sums})"


def total(state: str) -> str:
    """Return the state's sum using double arithmetic, or null if the state is empty."""
    groups = (
        f"{state}.{name} * 1e{12 - 6 * index}"
        for index, name in enumerate((*_HIGH_DIGIT_GROUPS, *_LOW_DIGIT_GROUPS))
    )
    return f"IF({state}.n > 0, {' + '.join(groups)} + coalesce({state}.wild, 0), NULL)"


def mean(state: str) -> str:
    """Return the state's mean using double arithmetic, or null if the state is empty."""
    return f"try_divide({total(state)}, {state}.n)"


def rounded_total(state: str) -> str:
    """Return the state's exact sum, rounded half-up to cents."""
    return f"IF({state}.n > 0, double(round({_decimal_sum(state)}, 2)) + coalesce({state}.wild, 0), NULL)"


def rounded_mean(state: str) -> str:
    """Return the state's exact mean, rounded half-up to cents."""
    count = f"{state}.n"
    fits_decimal = f"coalesce({state}.wild, 0) = 0 AND abs({state}.trillions) * 1e12 < {_MAX_QUOTIENT} * {count}"
    return f"IF({fits_decimal}, {_decimal_quotient(_decimal_sum(state), count)}, {mean(state)})"


def _decimal_sum(state: str) -> str:
    """Return the sum to six decimal places plus a sticky digit for any remainder, enough to round exactly to cents."""
    trillions, millions, units, micros, picos, attos, yoctos = (
        f"{state}.{name}" for name in (*_HIGH_DIGIT_GROUPS, *_LOW_DIGIT_GROUPS)
    )
    integer_part = f"CAST(({trillions} * 1000000BD + {millions}) * 1000000BD + {units} AS DECIMAL(30, 0))"
    residual = f"(({picos} * 1000000BD + {attos}) * 1000000BD + {yoctos})"
    residual_micros = (
        f"{residual} DIV {10**18}BD + int(sign({residual} % {10**18}BD)) * 0.5"
    )
    return f"({integer_part} + CAST(({micros} + {residual_micros}) * 0.000001 AS DECIMAL(21, 7)))"


def _decimal_quotient(numerator: str, denominator: str) -> str:
    # Integer division into half cents is exact, whereas decimal "/" would add an intermediate rounding step.
    return f"double(round(({numerator} DIV ({denominator} * 0.005)) * 0.005, 2))"
