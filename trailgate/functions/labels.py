"""One-decimal text labels of the published movement measures.

The public copy shows duration, distance and speed as text with one decimal. The stored value is
a 32-bit float. Its label is made the way the publishing database made it: the float, taken
exactly as a double, is first rounded to six significant digits (ties to even), and that decimal
is then rounded to one place after the point (ties away from zero) and written in plain notation.
So 0.35 gives '0.4' (not the '0.3' a direct rounding of the binary value would give) and 12345.25
gives '12345.2'.

All of this is done with Spark decimals, JVM-side: a double is cast to a decimal through its
shortest decimal spelling, which for a widened float is its exact value to the digits that matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes (powers of ten) handled exactly with decimals; below the lowest the label is 0.0.
_LOWEST_EXPONENT = -2
_HIGHEST_EXPONENT = 16


def one_decimal_label(value: str | Column) -> Column:
    """Label text of a float or double column; NULL for NULL, NaN or infinity."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    magnitude = F.when(finite, F.abs(v)).otherwise(F.lit(1.0))
    exponent = F.floor(F.log10(F.greatest(magnitude, F.lit(1e-300))))
    exact = v.try_cast("decimal(38,20)")
    six_digits = F.lit(None).cast("decimal(38,7)")
    for e in range(_HIGHEST_EXPONENT, _LOWEST_EXPONENT - 1, -1):
        six_digits = F.when(exponent == e, F.bround(exact, 5 - e).cast("decimal(38,7)")).otherwise(
            six_digits
        )
    small = F.lit(0).cast("decimal(38,7)")
    rounded = (
        F.when(magnitude < 10.0**_LOWEST_EXPONENT, small)
        .otherwise(six_digits)
    )
    plain = F.round(rounded, 1).cast("decimal(38,1)").cast("string")
    huge = _huge_label(v)
    return F.when(
        finite,
        F.when(magnitude >= 10.0 ** (_HIGHEST_EXPONENT + 1), huge).otherwise(plain),
    )


def _huge_label(v: Column) -> Column:
    """Label of a value of 1e17 or more: six significant digits, then zeros, then '.0'.

    At these magnitudes a float is an integer far from any decimal tie, so rounding the shortest
    digits half-up is exact.
    """
    sci = F.format_string("%.5e", v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(sci, r"^-?([0-9]\.[0-9]{5})e", 1), r"\.", "")
    exponent = F.regexp_extract(sci, r"e\+?(-?[0-9]+)$", 1).cast("int")
    zeros = F.repeat(F.lit("0"), exponent - 5)
    return F.concat(sign, digits, zeros, F.lit(".0"))
