"""Column expressions that turn loosely typed wire values into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1


def numeric_text(raw: Column) -> Column:
    """The raw value trimmed of spaces when it is a plain decimal number, else null."""
    trimmed = F.btrim(raw, F.lit(" "))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed)


def is_numeric(raw: Column) -> Column:
    return numeric_text(raw).isNotNull()


def coerce_double(raw: Column) -> Column:
    """A finite double from the raw text, or 0.0 for absent, junk or non-finite values."""
    parsed = numeric_text(raw).try_cast("double")
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(finite, parsed).otherwise(F.lit(0.0))


def coerce_count(raw: Column) -> Column:
    """A count truncated toward zero, or 0 for absent, junk, non-finite or out-of-range values.

    The text goes through an exact decimal so that large integers keep every digit; only the
    final step truncates.
    """
    text = numeric_text(raw)
    exact = text.try_cast("decimal(38,18)")
    truncated = F.when(exact.isNotNull(), exact.try_cast("long"))
    # Values beyond decimal(38,18) are outside the bigint range; they are 0 as well.
    return F.coalesce(truncated, F.lit(0).cast("long"))


def sign_extend_24(word: Column) -> Column:
    """Read an unsigned 24-bit word as a two's-complement value."""
    return F.when(word >= F.lit(1 << 23), word - F.lit(1 << 24)).otherwise(word)
