"""Scalar column expressions used by the operators."""

from stepwise.functions.scalars import (
    ascii_digits,
    checked,
    classify_step,
    decimal_value,
    decode_label,
    duration_decimal,
    duration_seconds,
    encode_label,
    hash_bucket,
    missing,
    not_equal_keep_null,
    not_in_keep_null,
    null_tokens,
    parse_date,
    parse_time,
    present,
    recode_values,
    split_timestamp,
    starts_with_digit,
    step_number,
    text_after_marker,
    truncate_time,
)
__all__ = [name for name in dir() if not name.startswith("_")]
