"""Column expressions for reading and recoding tutoring-log values.

Every function returns a `Column` built from Spark's built-in functions, so the
work stays inside whole-stage code generation; nothing here calls Python per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwise.config import NULL_TOKENS

# A decimal number as the export writes it: digits, optionally a point and digits.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"
# A whole non-negative integer.
INTEGER_TEXT = r"^[0-9]+$"
# Event time text: a date, a space and a time of day to the second or millisecond.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True where the value is null or an export null token."""
    c = col(c)
    return c.isNull() | c.isin(list(tokens))


def present(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    c = col(c)
    return c.isNotNull() & ~c.isin(list(tokens))


def null_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null where it is an export null token."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def not_equal_keep_null(c: str | Column, value: str) -> Column:
    """`c != value` that keeps nulls, as a row filter over text does in pandas."""
    return ~col(c).eqNullSafe(F.lit(value))


def not_in_keep_null(c: str | Column, values: tuple[str, ...] | list[str]) -> Column:
    c = col(c)
    return c.isNull() | ~c.isin(list(values))


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, in code point order."""
    digits = [chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(d)) for d in digits)


def ascii_digits(c: str | Column) -> Column:
    """Rewrite decimal digits of any script as ASCII digits ('１５' -> '15')."""
    src, dst = _decimal_digit_map()
    return F.translate(col(c), src, dst)


def starts_with_digit(c: str | Column) -> Column:
    """True where the first character is a decimal digit of any script."""
    return col(c).rlike(r"^\p{Nd}")


def decimal_value(c: str | Column) -> Column:
    """Read a decimal number written with digits of any script; null if unreadable."""
    text = F.trim(ascii_digits(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def duration_seconds(c: str | Column) -> Column:
    """Read a duration as it is written; null when the text is not a decimal number."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def duration_decimal(c: str | Column, scale: int = 15) -> Column:
    """Read a duration as an exact decimal so running sums do not depend on order.

    Null when the text is not a decimal number or does not fit the decimal type.
    """
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal(38,{scale})"))


def split_timestamp(c: str | Column) -> tuple[Column, Column]:
    """Date token (before the first space) and time token (to the next space or the end)."""
    parts = F.split(col(c), " ", 3)
    has_space = F.instr(col(c), " ") > 0
    return F.when(has_space, F.get(parts, 0)), F.when(has_space, F.get(parts, 1))


def truncate_time(c: str | Column) -> Column:
    """Remove the last ':' field: '10:05:59.123' -> '10:05', '10:05:59:123' -> '10:05:59'."""
    return F.regexp_replace(col(c), r":[^:]*$", "")


def _digits_only(c: Column) -> Column:
    """True for a non-empty text of ASCII digits (checked without a regular expression)."""
    return (F.length(c) > 0) & (F.translate(c, "0123456789", "") == "")


def parse_date(c: str | Column) -> Column:
    """A YYYY-MM-DD token as a date; null when it is not a valid calendar date."""
    c = col(c)
    shaped = (
        (F.length(c) == 10)
        & (F.substr(c, F.lit(5), F.lit(1)) == "-")
        & (F.substr(c, F.lit(8), F.lit(1)) == "-")
        & _digits_only(F.translate(c, "-", ""))
    )
    return F.when(shaped, F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def parse_time(c: str | Column) -> Column:
    """An H:M or H:M:S token as zero-padded 'HH:MM:SS' text (seconds '00' for H:M).

    Each field has one or two digits; text order of the result equals time
    order. Null when the token is not a time of day.
    """
    c = col(c)
    parts = F.split(c, ":")
    n = F.size(parts)
    h, m = F.get(parts, 0), F.get(parts, 1)
    sec = F.when(n == 3, F.get(parts, 2)).otherwise(F.lit("0"))

    def field(x: Column, top: int) -> Column:
        return F.coalesce((F.length(x) <= 2) & _digits_only(x) & (x.try_cast("int") <= top), F.lit(False))

    ok = ((n == 2) | (n == 3)) & field(h, 23) & field(m, 59) & field(sec, 59)
    return F.when(ok, F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(sec, 2, "0")))


def text_after_marker(c: str | Column, marker: str) -> Column:
    """Text after the first occurrence of `marker`; null when it does not occur."""
    c = col(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(marker))))


def step_number(c: str | Column, marker: str = "Box") -> tuple[Column, Column]:
    """Step number after the first `marker` ('dorminComboBox12' -> 12) and a validity flag.

    The flag is false where the selection is present but the text after the marker
    is not all decimal digits (or the marker is absent).
    """
    c = col(c)
    rest = ascii_digits(text_after_marker(c, marker))
    value = F.when(rest.rlike(INTEGER_TEXT), rest.try_cast("int"))
    valid = c.isNull() | value.isNotNull()
    return value, valid


def encode_label(c: str | Column, correct: str = "CORRECT", incorrect: str = "INCORRECT") -> Column:
    """1 for the correct label, 0 for the incorrect one, null otherwise."""
    c = col(c)
    return F.when(c == correct, F.lit(1)).when(c == incorrect, F.lit(0))


def decode_label(c: str | Column, correct: str = "CORRECT", incorrect: str = "INCORRECT") -> Column:
    c = col(c)
    return F.when(c == 1, F.lit(correct)).when(c == 0, F.lit(incorrect))


def classify_step(delta: str | Column) -> Column:
    """Kind of move a change in step number represents."""
    d = col(delta)
    return (
        F.when(d.isNull(), "First")
        .when(d == 0, "Same")
        .when(d == 1, "Next")
        .when(d > 1, "Skip Ahead")
        .otherwise("Skip Back")
    )


def recode_values(c: str | Column, mapping: tuple[tuple[str, str], ...] | dict[str, str]) -> Column:
    """Replace whole values (exact text); other values pass unchanged."""
    c = col(c)
    items = mapping.items() if isinstance(mapping, dict) else mapping
    out = None
    for old, new in items:
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def hash_bucket(key: str | Column, seed: str, buckets: int = 100) -> Column:
    """Reproducible bucket of a key: first 8 hex digits of md5('<seed>:<key>') modulo `buckets`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key)))
    return (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long") % buckets).cast("int")


def checked(value: Column, valid: Column, message: str, shown: Column, on_invalid: str) -> Column:
    """`value`, and where `valid` is false either stop the job or give null."""
    if on_invalid == "null":
        return F.when(valid, value)
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    bad = F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(shown.cast("string"), F.lit("<null>"))))
    return F.when(valid, value).otherwise(bad)
