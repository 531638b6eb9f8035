"""Tables from headed delimited text, and a tab-separated copy of one.

A field may be quoted; a quoted one may hold the delimiter, line breaks and doubled quotes.  Since
a line break can stand inside a row, one task reads a file from end to end: large tables should
come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from courtside.operators.quality import column_profile


def _typed(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    # An empty text can't be told from a missing one, quoted or not.
    value = F.when(value != "", value)
    if isinstance(field.dataType, TimestampType):
        # Without a zone it is UTC, whatever the session's zone is.
        value = F.when(value.rlike(r"(Z|[+-]\d\d:?\d\d)$"), value).otherwise(F.concat(value, F.lit("Z")))
    return value.cast(field.dataType).alias(field.name)


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",", schema: StructType | None = None) -> DataFrame:
    """Rows of all text files at ``path``, each of which begins with the same header line.

    ``schema`` picks columns by their name in the header and gives their types; a column that isn't
    there, a value that doesn't fit, or a file with another header stops the load.  Without a schema, all columns are
    read and their types are guessed, which takes one more pass.  Empty fields are NULL, other text stays as it is.
    """
    options = {"header": True, "sep": delimiter, "quote": '"', "escape": '"', "multiLine": True, "enforceSchema": False}
    reader = spark.read.options(**options)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    names = reader.csv(path).columns
    text = StructType([StructField(name, StringType()) for name in names])
    return reader.option("mode", "FAILFAST").schema(text).csv(path).select(*map(_typed, schema.fields))


def import_delimited(
    spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType], folder: str, delimiter: str = ","
) -> DataFrame:
    """Load text files into Parquet tables and report every column loaded.

    ``paths`` and ``schemas`` have the location of each table's text and its columns.  A table is written to
    ``<folder>/<name>.parquet``, so that ``folder`` serves as the data folder of every query;
    earlier output is replaced.  Returns ``table_name``, ``column_name``, ``data_type``,
    ``row_count`` and ``null_count``, from the tables as written.
    """
    report = None
    for name, path in paths.items():
        target = f"{folder}/{name}.parquet"
        read_delimited(spark, path, delimiter, schemas[name]).write.mode("overwrite").parquet(target)
        stored = spark.read.schema(schemas[name]).parquet(target)
        columns = column_profile(stored).withColumn(
            "data_type", F.when(F.col("data_type") == "timestamp_ltz", "timestamp").otherwise(F.col("data_type"))
        )
        rows = stored.agg(F.count(F.lit(1)).alias("row_count"))
        # The right side is a single row.
        part = columns.select(F.lit(name).alias("table_name"), "column_name", "data_type", "null_count").join(F.broadcast(rows))
        part = part.select("table_name", "column_name", "data_type", "row_count", "null_count")
        report = part if report is None else report.unionByName(part)
    return report


def write_delimited(df: DataFrame, path: str, delimiter: str = ",", missing: str = "") -> str:
    """Write a table as headed delimited text that ``read_delimited`` reads back, one file per partition.

    NULL and empty text become ``missing``; time stamps are in UTC, to the microsecond.
    """
    options = {
        "header": True, "sep": delimiter, "quote": '"', "escape": '"', "nullValue": missing, "emptyValue": missing,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC",
    }
    df.write.mode("overwrite").options(**options).csv(path)
    return path
