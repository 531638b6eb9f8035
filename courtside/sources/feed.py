"""Raw comma-separated match feed: split, type and quarantine lines.

Feed lines arrive as rows ``(file_name, line_no, line)``.  Parsing is a
single projection of built-in string functions, so it runs inside generated
code on every executor with no Python involved:

* surrounding spaces, tabs and carriage returns are stripped;
* line 1 of each file is its header, and lines empty after stripping are skipped;
* fields split at commas outside double quotes, and the quotes around a field
  are dropped (lines without a quote take a plain split on commas);
* a line with other than 49 fields is quarantined with a reason;
* an empty field or ``NA`` is NULL, and a field that is not a valid number of
  its column's type is NULL (``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import MATCH_FIELDS

STRIP = r"^[ \t\r]+|[ \t\r]+$"
# A comma followed by an even number of double quotes up to the end of the line.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
FIELD_COUNT = len(MATCH_FIELDS)
MISSING_TOKENS = ("", "NA")

HEADER = "header"
EMPTY = "empty"
PARSED = "parsed"
QUARANTINED = "quarantined"


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def split_lines(lines: DataFrame) -> DataFrame:
    """Classify each feed line and split it into fields.

    Adds ``content`` (stripped line), ``fields`` (array of strings, quotes
    dropped), ``field_count`` and ``outcome``: header, empty, parsed or
    quarantined.
    """
    content = F.regexp_replace("line", STRIP, "")
    raw_fields = F.when(
        F.col("content").contains('"'), F.split("content", SPLIT_OUTSIDE_QUOTES, -1)
    ).otherwise(F.split("content", ",", -1))
    outcome = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("content") == "", F.lit(EMPTY))
        .when(F.col("field_count") != FIELD_COUNT, F.lit(QUARANTINED))
        .otherwise(F.lit(PARSED))
    )
    return (
        lines.withColumn("content", content)
        .withColumn("fields", F.transform(raw_fields, _unquote))
        .withColumn("field_count", F.size("fields"))
        .withColumn("outcome", outcome)
    )


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _typed_value(fields: Column, index: int, kind: str) -> Column:
    raw = F.get(fields, index)
    value = F.when(~raw.isin(*MISSING_TOKENS), raw)
    # A cast alone would also read "12d" and "NaN" as numbers.
    return value if kind == "string" else F.when(value.rlike(NUMBER), value).try_cast(kind)


def typed_field(fields: Column, index: int, name: str, kind: str) -> Column:
    """Field ``index`` (0-based) as the column's type; missing tokens and bad numbers are NULL."""
    return _typed_value(fields, index, kind).alias(name)


def typed_columns(fields: Column | None = None) -> list[Column]:
    """The 49 match columns typed from a field array by position (missing positions are NULL)."""
    fields = F.col("fields") if fields is None else fields
    return [typed_field(fields, i, name, kind) for i, (name, kind) in enumerate(MATCH_FIELDS)]


def feed_rows(split: DataFrame) -> DataFrame:
    """Typed match rows of the well-formed data lines, keyed by file name and line number."""
    return split.where(F.col("outcome") == PARSED).select("file_name", "line_no", *typed_columns())


def feed_quarantine(split: DataFrame) -> DataFrame:
    """Data lines that do not have 49 fields, with the raw line and the reason."""
    return split.where(F.col("outcome") == QUARANTINED).select(
        "file_name",
        "line_no",
        "line",
        _quarantine_reason().alias("reason"),
    )


def _quarantine_reason() -> Column:
    return F.format_string("expected %d fields, found %d", F.lit(FIELD_COUNT), F.col("field_count"))


def parse_feed(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines in one pass and write typed rows and quarantine as Parquet.

    Both outputs go to one dataset partitioned by ``outcome`` (one scan of
    the input, one write).  Returns the typed rows and the quarantine, read
    back from what was written.
    """
    split = split_lines(lines).where(F.col("outcome").isin(PARSED, QUARANTINED))
    parsed = F.col("outcome") == PARSED
    fields = F.col("fields")
    # One projection gives both kinds of row: typed columns for parsed lines,
    # the raw line and the reason for quarantined ones.
    typed = split.select(
        "outcome",
        "file_name",
        "line_no",
        *[F.when(parsed, _typed_value(fields, i, kind)).alias(name) for i, (name, kind) in enumerate(MATCH_FIELDS)],
        F.when(~parsed, F.col("line")).alias("line"),
        F.when(~parsed, _quarantine_reason()).alias("reason"),
    )
    typed.write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(typed.schema).parquet(out)
    rows = stored.where(F.col("outcome") == PARSED).select("file_name", "line_no", *[n for n, _ in MATCH_FIELDS])
    quarantine = stored.where(F.col("outcome") == QUARANTINED).select("file_name", "line_no", "line", "reason")
    return rows, quarantine


def cleaned_text(split: DataFrame, marker: str = "NA") -> DataFrame:
    """Non-header, non-empty lines as tab-separated text, empty fields marked, field count kept."""
    marked = F.transform("fields", lambda f: F.when(f == "", F.lit(marker)).otherwise(f))
    return split.where(F.col("outcome").isin(PARSED, QUARANTINED)).select(
        "file_name", "line_no", "fields", F.array_join(marked, "\t").alias("value")
    )


def header_text(split: DataFrame) -> DataFrame:
    """The feed header as one tab-separated line (taken from the first file's line 1)."""
    return (
        split.where(F.col("outcome") == HEADER)
        .orderBy("file_name")
        .limit(1)
        .select(F.array_join("fields", "\t").alias("value"))
    )


def complete_rows(cleaned: DataFrame, marker: str = "NA") -> DataFrame:
    """Cleaned rows whose tournament date (field 6) and winner name (field 11) are present."""
    date = F.get("fields", 5)
    name = F.get("fields", 10)
    ok = date.isNotNull() & ~date.isin("", marker) & name.isNotNull() & ~name.isin("", marker)
    return cleaned.where(ok)


FEED_ROWS_SQL = """
WITH s AS (
  SELECT file_name, line_no,
         regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS content
  FROM match_lines),
f AS (
  SELECT file_name, line_no,
         list_transform(
           string_split(array_to_string(list_transform(string_split(content, '"'),
               lambda seg, i: CASE WHEN i % 2 = 1 THEN replace(seg, ',', chr(1)) ELSE seg END), '"'), chr(1)),
           lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fields
  FROM s WHERE line_no <> 1 AND content <> '')
SELECT file_name, line_no, {columns}
FROM f WHERE len(fields) = 49
"""


def _sql_column(i: int, name: str, kind: str) -> str:
    raw = f"CASE WHEN fields[{i + 1}] NOT IN ('', 'NA') THEN fields[{i + 1}] END"
    if kind == "string":
        return f"{raw} AS {name}"
    if kind == "double":
        return f"TRY_CAST({raw} AS DOUBLE) AS {name}"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[kind]
    return (
        f"CASE WHEN regexp_matches(trim({raw}), '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST(trim({raw}) AS {sql_type}) END AS {name}"
    )


MATCH_LINES_PARSE_SQL = FEED_ROWS_SQL.format(
    columns=", ".join(_sql_column(i, n, k) for i, (n, k) in enumerate(MATCH_FIELDS))
)
