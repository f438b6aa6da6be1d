"""Raw extract files: JSON arrays, JSON objects keyed by name, CSV exports.

Readers take an explicit schema, so no job pays for schema inference and
dirty fields arrive as strings for the loaders to coerce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for null in exports. U+FFFF is no character, so no text is equal to it.
NULL_MARK = "\uffff"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARK,
}


def read_json_records(spark: SparkSession, path: str | Sequence[str], schema: StructType) -> DataFrame:
    """A JSON array of records (or one lone object) per file, one row per record."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_keyed_json(spark: SparkSession, path: str | Sequence[str], value_schema: StructType,
                    key_column: str = "lookup_name") -> DataFrame:
    """A JSON object ``{name: record}`` per file to one row per entry, the name kept as a column."""
    text = spark.read.text(path, wholetext=True)
    entries = F.from_json(F.col("value"), f"map<string, {value_schema.simpleString()}>")
    return (text.select(F.explode(entries).alias(key_column, "record"))
            .select(key_column, *[F.col(f"record.{f.name}").alias(f.name) for f in value_schema.fields]))


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """One or several CSV parts with a header; quoted fields may hold newlines."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = 10000) -> None:
    """CSV parts with a header and at most ``rows_per_file`` rows each.

    Every string is quoted, quotes are doubled, leading and trailing spaces
    are kept, an empty string is written as ``""`` and a null as ``NULL_MARK``, so
    that '' and null stay apart when the files are read back.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("quoteAll", "true")
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.option("emptyValue", '""').csv(path)


def write_json_export(df: DataFrame, path: str, rows_per_file: int = 10000) -> None:
    """JSON lines parts of at most ``rows_per_file`` rows each."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).json(path)
