"""Read and write reports as Parquet or CSV. Writing to the same path replaces the previous report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitboard.operators.ranking import DAY
from hitboard.sinks.replacing import replacing

FORMATS = ("parquet", "csv")

# RFC 4180: quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Spark reads a quoted empty string as null unless nullValue is set to something else. Empty fields are
# null regardless. The sentinel uses Unicode noncharacters, which should not occur in real data.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff\ufffe"}


def write_report(report: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the report as Parquet partitioned by day, or as CSV files whose names follow its sort order."""
    _validate_format(file_format)
    with replacing(report.sparkSession, path) as staging_path:
        if file_format == "parquet":
            report.write.partitionBy(DAY).parquet(staging_path)
        else:
            report.write.options(**_CSV_OPTIONS).csv(staging_path)


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a saved report. The explicit schema keeps ``day`` a string, preserving leading zeros."""
    _validate_format(file_format)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = _CSV_READ_OPTIONS if file_format == "csv" else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .format(file_format)
        .load(path)
        .select(*schema.names)
    )


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"a report's format is one of {FORMATS}, not {file_format!r}")
