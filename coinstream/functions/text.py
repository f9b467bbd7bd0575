"""Display text for money, counts and weights, and clean-up of chat text and command payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "$"
CURRENCY_SUFFIX = " COP"


def money_text(value: Column) -> Column:
    """Whole pesos as '$1,500 COP'; negative amounts keep their sign after the '$'."""
    return F.concat(F.lit(CURRENCY_PREFIX), F.format_number(value, 0), F.lit(CURRENCY_SUFFIX))


def count_text(count: Column) -> Column:
    """A count with commas between thousands."""
    return F.format_number(count, 0)


def two_decimals_text(x: Column) -> Column:
    """Exactly two decimals, no thousands separator, rounded half-even on the double's exact value."""
    return F.call_function("format_number", x, F.lit("0.00"))


def round_to_hundredths(x: Column) -> Column:
    """The double nearest to x rounded to two decimals as written into snapshots."""
    return two_decimals_text(x).cast("double")


# Symbols in assistant answers that speech synthesis reads badly, and their spoken replacements.
# Five become words. Where a symbol has an emoji form, the variation selector U+FE0F belongs to it.
SPEECH_REPLACEMENTS = [
    ("❌", "Error:"),
    ("✅", "Éxito:"),
    ("💡", "Idea:"),
    ("⚠️", "Advertencia:"),
    ("📍", "Posición:"),
]
# Eight symbols are dropped altogether.
SPEECH_REMOVALS = [
    "📊",
    "🪙",
    "⚖️",
    "🔧",
    "🚗",
    "💰",
    "🚀",
    "⚙️",
]


def speech_text(text: Column) -> Column:
    """Replace the five symbols with words and remove the eight others; nothing else changes."""
    out = text
    for symbol, word in SPEECH_REPLACEMENTS:
        out = F.replace(out, F.lit(symbol), F.lit(word))
    for symbol in SPEECH_REMOVALS:
        out = F.replace(out, F.lit(symbol), F.lit(""))
    return out


# Unicode white space at either end of a command payload: ASCII spaces, tabs and line ends, the
# information separators, next-line, no-break spaces and the other Unicode separators.
SPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip_unicode_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")
