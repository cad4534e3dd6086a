"""Read CSV exports, matching columns by header name."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.functions.columns import evaluate_once
from marketlens.sources.formats import CSV_DIALECT
from marketlens.sources.records import read_lines, assemble_records

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_STRICT_CSV_OPTIONS = {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": False}


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing columns required by the table schema."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using `schema`.

    Columns may appear in any order, and columns not in the schema are dropped. Without a schema,
    all columns are strings. Only empty fields become null. Malformed records and mismatched
    headers fail the read instead of producing incorrect values.

    With `multi_line`, quoted fields may contain line breaks. Files are scanned eagerly for these,
    and files that contain any are shuffled to reassemble their records. Files are split across
    tasks in both modes.
    """
    file_schema = _layout(spark, path, schema)
    if multi_line:
        header_checks = (
            F.col("text").contains(_clean_header_name(name))
            for name in file_schema.names
        )
        records = assemble_records(
            read_lines(spark, path), reduce(and_, header_checks, F.lit(True))
        )
        return _select_schema_columns(_parse_records(records, file_schema), schema)
    return _select_schema_columns(
        spark.read.csv(path, file_schema, **_STRICT_CSV_OPTIONS), schema
    )


def _parse_records(records: DataFrame, file_schema: StructType) -> DataFrame:
    text = F.col("text")
    text = F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", "")).otherwise(
        text
    )
    header = ",".join(map(_clean_header_name, file_schema.names))
    matches_header = F.translate(text, f'{BYTE_ORDER_MARK}"', "") == header
    is_data = (
        F.when(~F.col("is_first"), F.trim(text) != "")
        .when(matches_header, False)
        .otherwise(F.raise_error(f"a file does not begin with the header {header}"))
    )
    parsed = evaluate_once(F.from_csv(text, file_schema.toDDL(), _STRICT_CSV_OPTIONS))
    return records.filter(is_data).select(parsed.alias("row")).select("row.*")


def _layout(spark: SparkSession, path: str, schema: StructType | None) -> StructType:
    """Return a schema with the file's column order and raw header names, and the declared types."""
    header = spark.read.csv(path, **CSV_DIALECT).columns
    types = {field.name: field.dataType for field in schema or ()}
    if missing := [
        name for name in types if name not in map(_clean_header_name, header)
    ]:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")
    return StructType(
        [
            StructField(name, types.get(_clean_header_name(name), StringType()))
            for name in header
        ]
    )


def _select_schema_columns(df: DataFrame, schema: StructType | None) -> DataFrame:
    renamed = df.toDF(*map(_clean_header_name, df.columns))
    return renamed.select(schema.names) if schema else renamed


def _clean_header_name(header_name: str) -> str:
    return header_name.removeprefix(BYTE_ORDER_MARK).strip('"')
