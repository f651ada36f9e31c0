"""Projections: dropping, renaming, selecting and reordering columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stepwise.config import NULL_TOKENS


class MissingColumnsError(ValueError):
    """Raised when a step names columns the table does not have."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail before planning when any named column is absent (exact, case-sensitive)."""
    have = set(df.columns)
    absent = [n for n in dict.fromkeys(names) if n not in have]
    if absent:
        raise MissingColumnsError(f"table lacks required columns: {absent}")


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop the listed columns; a name listed twice is dropped once, an unknown name is an error."""
    names = list(dict.fromkeys(names))
    if strict:
        require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Rename columns; when a target name already exists it must be dropped first."""
    if strict:
        require_columns(df, mapping.keys())
    clash = [new for old, new in mapping.items() if new in df.columns and new not in mapping]
    if clash:
        raise ValueError(f"rename targets already exist: {clash}")
    return df.withColumnsRenamed(dict(mapping))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    names = list(names)
    require_columns(df, names)
    return df.select(*[F.col(f"`{n}`") for n in names])


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Make `name` the last column, keeping the others in their order."""
    require_columns(df, [name])
    others = [c for c in df.columns if c != name]
    return df.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{name}`"))


def nullify_tokens(
    df: DataFrame, names: Iterable[str] | None = None, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Turn export null tokens into nulls in the given (default: all string) columns."""
    if names is None:
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    targets = set(names)
    return df.select(
        *[
            F.when(~F.col(f"`{c}`").isin(list(tokens)), F.col(f"`{c}`")).alias(c)
            if c in targets
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
