"""Reading and writing transaction-log exports.

The export is a header CSV whose header repeats some names (`Action`, `Input`,
`Selection`) and leaves two blank. Cleaning lists name those columns the way a
spreadsheet-style reader does: the k-th repeat becomes `name.k` and a blank header
at position p becomes `Unnamed: p`. The CSV reader here applies the same rule,
then maps headers to the table's column names.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stepwise.config import NULL_TOKENS
from stepwise.operators.columns import MissingColumnsError, nullify_tokens


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet table (a file or a folder)."""
    return spark.read.parquet(path)


def repair_header_names(headers: Iterable[str]) -> list[str]:
    """Name repeated and blank headers: the k-th repeat of `h` is `h.k`, a blank at p is `Unnamed: p`."""
    seen: dict[str, int] = {}
    out = []
    for position, header in enumerate(headers):
        if header == "":
            out.append(f"Unnamed: {position}")
            continue
        k = seen.get(header, 0)
        out.append(header if k == 0 else f"{header}.{k}")
        seen[header] = k + 1
    return out


def repair_headers(headers: DataFrame, position: str = "position", header: str = "export_header") -> DataFrame:
    """One row per position with the header and its repaired name (see `repair_header_names`).

    `headers` holds one row per header position (repeated rows of a position count once).
    The window groups by header text, which has as many rows as the export has columns.
    """
    per_position = headers.groupBy(position).agg(F.min(header).alias("header"))
    k = F.row_number().over(Window.partitionBy("header").orderBy(position)) - 1
    repaired = (
        F.when(F.col("header") == "", F.concat(F.lit("Unnamed: "), F.col(position).cast("string")))
        .when(k > 0, F.concat(F.col("header"), F.lit("."), k.cast("string")))
        .otherwise(F.col("header"))
    )
    return per_position.select(F.col(position).cast("int").alias("position"), "header", repaired.alias("repaired"))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header fields of a CSV export (the first line of its first file)."""
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    return next(csv.reader([first[0]]))


def read_export_csv(
    spark: SparkSession,
    path: str,
    header_to_column: Mapping[str, str],
    required: Iterable[str] | None = None,
    bigint_columns: Iterable[str] = ("export_row",),
    tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a header CSV export as text, with repaired headers mapped to column names.

    `header_to_column` maps repaired header names (`Action.1`, `Unnamed: 51`) to the
    column names to give them. Every column is read as text, null tokens become
    null, and `bigint_columns` are then cast. Values keep their outer spaces.
    `multi_line` must be set when quoted values contain line breaks; it stops a
    file from being split across tasks.
    """
    repaired = repair_header_names(read_header(spark, path))
    required = list(required) if required is not None else list(header_to_column)
    absent = [h for h in required if h not in repaired]
    if absent:
        raise MissingColumnsError(f"export lacks required headers: {absent}")
    raw_schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(repaired))])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    picked = [
        F.col(f"_c{i}").alias(header_to_column[h]) for i, h in enumerate(repaired) if h in header_to_column
    ]
    df = nullify_tokens(raw.select(*picked), tokens=tokens)
    casts = set(bigint_columns)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in casts else F.col(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of gzipped header CSV files whose values read back unchanged (outer spaces, quotes, commas)."""
    (
        df.write.option("header", True)
        .option("compression", "gzip")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV folder written by `write_csv` with the given schema, or all columns as text.

    The writer leaves nulls as empty fields and quotes empty texts (`""`); reading
    with a null marker that never occurs keeps the two apart.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return (
        reader.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_with_row_id(df: DataFrame, path: str, row_id: str = "src_row") -> None:
    """Write a table with each row's original export position as the first column."""
    others = [c for c in df.columns if c != row_id]
    write_csv(df.select(row_id, *others), path)


def combine_exports(exports: list[DataFrame]) -> DataFrame:
    """Stack exports by column name; columns one export lacks are filled with null."""
    if not exports:
        raise ValueError("no exports to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)


def header_mapping(policy: DataFrame) -> dict[str, str]:
    """Repaired export header -> column name, from a policy table (column_name, export_header, position).

    The policy is metadata with one row per export column (repeated rows count
    once), so it is collected to plan the read.
    """
    rows = policy.select("position", "export_header", "column_name").distinct().orderBy("position").collect()
    by_position: dict[int, tuple[str, str]] = {}
    for position, header, name in rows:
        by_position.setdefault(int(position), (header, name))
    positions = sorted(by_position)
    if positions != list(range(len(positions))):
        raise ValueError(f"policy positions are not 0..n-1: {positions}")
    repaired = repair_header_names([by_position[p][0] for p in positions])
    return {r: by_position[p][1] for r, p in zip(repaired, positions)}
