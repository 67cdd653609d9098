"""Column expressions that turn raw text exports into typed values.

Every function here builds a JVM-side Catalyst expression, so parsing stays
inside whole-stage code generation and behaves the same whether or not the
session runs with ANSI casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id written as text: optional sign, digits, optional fraction that
# is dropped.  Surrounding ASCII white space is allowed.
_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# A double written as text: decimal with optional exponent, or one of the
# special words.  Spark's own cast also takes Java suffixes such as "4.5d",
# which a text export never means, so the text is checked first.
_DOUBLE_TEXT = (
    r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:infinity|inf|nan))$"
)

# Leading or trailing Unicode white space (the White_Space property), such as
# tabs, newlines, no-break and ideographic spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_id(c: str | Column) -> Column:
    """Text id to a 32-bit int; null when it is not a number or out of range.

    ``' 20 '``, ``'20'`` and ``'20.0'`` all give 20; ``'2.9'`` gives 2;
    ``'abc'``, ``'tt0012'``, ``'1e3'`` and ``'3000000000'`` give null.
    """
    return _integral(_col(c), "int")


def parse_long(c: str | Column) -> Column:
    """Text integer (same grammar as ids) to a 64-bit long; null otherwise."""
    return _integral(_col(c), "long")


def _canonical(text: Column, value: Column) -> Column:
    """True when ``text`` is exactly how Spark prints ``value``.

    Such text always satisfies the grammar of the regular-expression parse
    and gives the same value, so the regular expression is only run on the
    rare non-canonical rows (padding, leading zeros, ``'20.0'``)."""
    return value.cast("string") == text


def _integral(text: Column, type_name: str) -> Column:
    direct = text.try_cast(type_name)
    return F.when(_canonical(text, direct), direct).otherwise(
        F.regexp_extract(text, _INT_TEXT, 1).try_cast(type_name)
    )


def parse_double(c: str | Column) -> Column:
    """Trimmed text to a double, accepting sign, fraction, exponent, Infinity
    and NaN; anything else (``'4,5'``, ``'four'``, ``''``) gives null."""
    raw = _col(c)
    direct = raw.try_cast("double")
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(_canonical(raw, direct), direct).otherwise(
        F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))
    )


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def text_key(c: str | Column) -> Column:
    """Normalized form of a title or query: outer white space removed, then
    lower-cased.  Inner spaces stay."""
    return F.lower(strip_space(c))
