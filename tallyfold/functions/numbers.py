"""Number parsing and formatting."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a Java floating-point literal with optional surrounding whitespace, identically in Java and Python.
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]++\.?[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
NUMERIC_TEXT = (
    rf"[\x00-\x20]*+(?:([+-]?{_DECIMAL})|([+-]?{_HEXADECIMAL}))[dDfF]?[\x00-\x20]*+"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse ``text`` (e.g. `` 7 ``, ``007``, ``7d``, ``0x1p3``) as a finite double, or return null."""
    return F.when(
        text.rlike(rf"^{NUMERIC_TEXT}\z"), finite_or_null(text.try_cast("double"))
    )


def double_text(number: Column) -> Column:
    """Format a double using its shortest round-trip representation: ``7.0``, ``2.5E7``, ``5.0E-4``.

    Before Java 19 a cast prints extra digits (2e23 as ``1.9999999999999998E23``), which would make
    dimension values depend on the JVM. The Jackson formatter bundled with Spark does not, but it is called via
    reflection, so it is only used for long strings and subnormal values, where a shorter form may exist.
    """
    formatter = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    cast_text = number.cast("string")
    needs_formatter = (F.length(cast_text) > 15) | (
        (number != 0) & (F.abs(number) < sys.float_info.min)
    )
    return F.when(
        needs_formatter,
        F.java_method(formatter, F.lit("toString"), number, F.lit(True)),
    ).otherwise(cast_text)
