"""Column expressions for reading and printing numbers the JVM way.

Connection records, value files and member lines carry numbers as text.  A
field counts as a number when, after stripping characters up to U+0020 from
both ends, it is a finite decimal in Java's ``Double.parseDouble`` syntax:
optional sign, digits with an optional fraction (``1.``, ``.5``), an optional
exponent and an optional ``d``/``f`` suffix.  Empty text, ``NaN``, ``Infinity``,
hexadecimal floats, non-ASCII digits and comma decimals are not numbers.

Spark's own string-to-double cast is more lenient (it takes ``inf``, ``NaN``
and hex floats); :func:`parse_number` narrows it to exactly the decimal
grammar of :data:`NUMBER_PATTERN`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: every code point up to U+0020.
_PAD = r"[\x00-\x20]*"
# Decimal grammar accepted by Double.parseDouble (without NaN/Infinity/hex).
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Whole-field pattern; group 1 is the number without padding or suffix.
NUMBER_PATTERN = "^" + _PAD + "(" + _DECIMAL + ")[fFdD]?" + _PAD + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Parse text as a finite JVM decimal; null when it is not a number.

    ``1e3`` gives 1000.0, ``7d`` gives 7.0, ``-0`` gives -0.0, and a value that
    overflows to infinity (``1e400``) is rejected like ``Infinity`` itself.

    Spark's cast to double is ``Double.parseDouble`` (with the same trimming
    of characters up to U+0020) plus the words ``inf`` and ``nan``.  Of the
    texts it accepts, every one outside :data:`NUMBER_PATTERN` is either
    non-finite (NaN and infinity spellings) or a hexadecimal float, which
    always contains an ``x``.  So a finite cast of a text without ``x`` is
    exactly a number, with no regular expression on the hot path.
    """
    t = _col(text)
    d = t.try_cast("double")
    ok = (F.abs(d) < F.lit(float("inf"))) & ~t.contains("x") & ~t.contains("X")
    return F.when(ok, d)


def is_number(text: Column | str) -> Column:
    """True when the text is a finite JVM decimal (see :func:`parse_number`)."""
    return parse_number(text).isNotNull()


def round_half_up(x: Column | str) -> Column:
    """Round to the nearest long with exact halves going toward +infinity.

    This is ``Math.round`` for doubles: 2.5 -> 3, -2.5 -> -2, -2.6 -> -3 and
    0.49999999999999994 -> 0.  ``round`` and ``bround`` round halves away
    from zero or to even, and ``floor(x + 0.5)`` is wrong for the largest
    double below one half, so the fraction is compared instead.
    """
    x = _col(x)
    fl = F.floor(x)
    return (fl + F.when(x - fl >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))).cast("long")


def jvm_double_text(x: Column | str) -> Column:
    """Print a double the way the JVM does (``Double.toString``).

    Shortest round-trip digits with at least one fractional digit (``181.0``),
    and ``d.dddEn`` for magnitudes of at least 1e7 or below 1e-3 (``1.0E7``).
    Spark's cast to string follows ``Double.toString``; JDK 17 can print more
    digits than needed from 1e16 on, so there the first of 1 to 17 digits that
    reads back as the same double is used.
    """
    x = _col(x)

    def scientific(digits: int) -> Column:
        text = F.format_string(f"%.{digits - 1}e", x)
        mantissa = F.substring_index(text, "e", 1) if digits > 1 else F.concat(F.substring_index(text, "e", 1), F.lit(".0"))
        exponent = F.substring_index(text, "e", -1).cast("int").cast("string")
        return F.when(text.try_cast("double") == x, F.concat(mantissa, F.lit("E"), exponent))

    large = (F.abs(x) >= F.lit(1e16)) & (F.abs(x) < F.lit(float("inf")))
    return F.when(large, F.coalesce(*[scientific(digits) for digits in range(1, 18)])).otherwise(x.cast("string"))
