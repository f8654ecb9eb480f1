"""CSV landing files and JSON-lines result folders, read back with declared types."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.session import partitions_for
from cartlens.sources.tables import SCHEMAS, TABLE_NAMES, bind_schema

# Timestamps in landing files: ISO 8601 with microseconds and zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Columns whose text may hold line breaks.
FREE_TEXT = frozenset({"product_name", "aisle", "department"})

# Marker the reader gives a quoted empty field ("") so that it stays an empty
# string, while an unquoted empty field reads as NULL. NUL never occurs in text.
_EMPTY_MARK = "\u0000"

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header: fields quoted where needed, doubled inner
    quotes, an empty field for NULL, an empty quoted field for an empty string, and
    white space kept as it is."""
    df.write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).csv(path)


def header_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers among the CSV files at ``path``, each with the files that have it.

    Costs one pass over the text. Only the first line of each file is brought back.
    """
    lines = (spark.read.text(path).where("_metadata.file_block_start = 0")
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at")))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect():
        found.setdefault(tuple(next(csv.reader([row.header]))), []).append(row.file)
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool | None = None, same_header: bool = False) -> DataFrame:
    """Read CSV files with a header and bind the declared types by header name.

    Columns are read as text and cast by name, file by file, so each file may order its
    columns freely and carry extra ones; these are NULL for files without them. A file
    that lacks a declared column raises an error. Files without any line have no rows.
    Without a ``schema`` the types are inferred, and all files need the same header.
    Both ways cost an extra pass over the files, unless ``same_header`` says that all
    files have one header: then the first line of the first file is enough, and Spark
    fails on a file that differs while it reads. ``multi_line`` allows quoted line breaks
    inside text, at the price of reading each file in one task; by default it is on
    only for tables with free text, so the others are split across tasks.
    """
    if schema is None:
        return (spark.read.options(**_CSV_TEXT_OPTIONS)
                .option("multiLine", "true" if multi_line else "false")
                .option("enforceSchema", "false")
                .option("inferSchema", "true").csv(path))
    if multi_line is None:
        multi_line = not FREE_TEXT.isdisjoint(schema.fieldNames())
    reader = (spark.read.options(**_CSV_TEXT_OPTIONS)
              .option("multiLine", "true" if multi_line else "false")
              .option("emptyValue", _EMPTY_MARK))
    if same_header:
        reader = reader.option("enforceSchema", "false")
        layouts = {tuple(spark.read.options(**_CSV_TEXT_OPTIONS).csv(path).columns): []}
    else:
        layouts = header_layouts(spark, path)
    tables = []
    for header, held_by in layouts.items():
        raw = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)
        if len(layouts) > 1:
            raw = raw.where(F.col("_metadata.file_path").isin(held_by))  # skips the other files
        typed = raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in header])
        for f in schema.fields:
            if isinstance(f.dataType, T.TimestampType) and f.name in header:
                typed = typed.withColumn(f.name, F.to_timestamp(f.name, CSV_TIMESTAMP_FORMAT))
        tables.append(bind_schema(typed, schema))
    if not tables:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def load_csv_tables(spark: SparkSession, folder: str,
                    names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The shop tables from ``<folder>/<name>.csv`` (a file or a folder of parts)."""
    return {name: read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]) for name in names}


def write_json_result(df: DataFrame, path: str) -> None:
    """Write one named result as JSON lines, replacing an earlier run's folder."""
    df.write.mode("overwrite").json(path)


def read_json_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def compare_multisets(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """``(rows of a, rows of b, rows present more often on one side than the other)``.

    One aggregation over the union of both sides, tagged +1 and -1 and grouped by
    every column (NULLs group together), so the comparison costs one shuffle. Equal rows
    seldom meet before it, so they are combined after it.
    """
    cols = a.columns
    parts = partitions_for(a.sparkSession, 2 * a.count())
    tagged = (a.select(*cols, F.lit(1).alias("_side"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_side"))).repartition(parts, *cols))
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_side") == 1).alias("_na"), F.count_if(F.col("_side") == -1).alias("_nb"))
    row = per_row.agg(F.sum("_na"), F.sum("_nb"), F.sum(F.abs(F.col("_na") - F.col("_nb")))).first()
    return int(row[0] or 0), int(row[1] or 0), int(row[2] or 0)


def multiset_difference_count(a: DataFrame, b: DataFrame) -> int:
    """Rows present more often on one side than on the other (NULLs compare equal)."""
    return compare_multisets(a, b)[2]
