"""Parsing raw CSV export files stored one text line per row (``export_lines``).

A file is the set of rows sharing ``file_name``; line 0 is its header and names the
columns in that file's own order. Each other line is one record: comma-separated fields,
where a field in double quotes may hold commas and ``""`` stands for one quote. Missing
trailing fields are null, extra fields are dropped, and fields equal to a null token (the
empty field included) are null; other values are kept exactly, outer spaces included.

Everything is native Spark: fields are cut with one regular expression per line, and the
header reaches its data lines through a join on ``file_name`` (one header row per file).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.text import null_if_token, strip
from tidyspark.sources.tables import CATALOG_COLUMNS, CLIENT_COLUMNS, SALES_COLUMNS, read_table

# One field after its comma: either a quoted field (followed by a comma or the end of the
# line) or any run of non-comma characters. Possessive, so that long fields need no stack.
FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
FILES_AT_ONCE = 1_000_000  # headers in one broadcast, about 100 bytes each
KIND = r"([^/]+)_[0-9]+\.csv$"

EXPECTED_COLUMNS = {
    "clients": CLIENT_COLUMNS,
    "sales": SALES_COLUMNS,
    "catalog_fr": CATALOG_COLUMNS,
    "catalog_us": CATALOG_COLUMNS,
}


def fields_of(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, in order. A comma in front gives the first
    field one too, so that an empty first field counts."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def kind_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, KIND, 1)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"kind": kind_of(F.col("file_name")),
                              "fields": fields_of(F.col("line"))})


def headers(parsed: DataFrame) -> DataFrame:
    """One row per file: file_name, kind and the header names stripped and lower-cased."""
    names = F.transform(F.col("fields"), lambda f: F.lower(strip(unquote(f))))
    return parsed.filter(F.col("line_no") == 0).select("file_name", "kind", names.alias("header"))


def records(lines: DataFrame, kind: str | list[str]) -> DataFrame:
    """Data lines of files of ``kind`` whose header names exactly the expected columns,
    as text columns named by the header (file_name, line_no, kind, then the columns).

    Each line's fields are unquoted once (one array expression); the position of every
    expected column is computed once per file on the header row, so each column is a
    single array lookup. Headers are broadcast, at most about ``FILES_AT_ONCE`` at a time, so
    data lines are never shuffled and a large file is no hot key.
    """
    kinds = [kind] if isinstance(kind, str) else kind
    expected = EXPECTED_COLUMNS[kinds[0]]
    parsed = with_fields(lines.filter(kind_of(F.col("file_name")).isin(kinds)))
    expected_sorted = F.array_sort(F.array(*[F.lit(c) for c in expected]))
    heads = (headers(parsed)
             .filter(F.array_sort(F.col("header")) == expected_sorted)
             .select("file_name", *[F.array_position("header", F.lit(c)).cast("int").alias(f"_pos_{c}")
                                    for c in expected]))
    data = (parsed.filter(F.col("line_no") > 0)
            .select("file_name", "line_no", "kind",
                    F.transform("fields", lambda f: null_if_token(unquote(f))).alias("values")))
    files = lines.filter((F.col("line_no") == 0) & kind_of(F.col("file_name")).isin(kinds)).count()
    parts = max(1, math.ceil(files / FILES_AT_ONCE))
    part = F.pmod(F.xxhash64("file_name"), F.lit(parts))
    joined = reduce(DataFrame.unionByName, [
        data.filter(part == i).join(F.broadcast(heads.filter(part == i)), "file_name") for i in range(parts)])
    return joined.select("file_name", "line_no", "kind",
                         *[F.try_element_at("values", F.col(f"_pos_{c}")).alias(c) for c in expected])


def inventory(lines: DataFrame) -> DataFrame:
    """Per file: kind, header, data lines and lines with fewer or more fields than the
    header. Field counts are first reduced per (file, field count), so the join to the
    headers only sees a handful of rows per file."""
    parsed = with_fields(lines)
    counts = (parsed.filter(F.col("line_no") > 0)
              .groupBy("file_name", F.size("fields").alias("n_fields"))
              .agg(F.count(F.lit(1)).alias("n")))
    heads = headers(parsed)
    joined = heads.join(counts, "file_name", "left")
    width = F.size("header")
    return joined.groupBy("file_name", "kind", "header").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum(F.when(F.col("n_fields") < width, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("short_lines"),
        F.coalesce(F.sum(F.when(F.col("n_fields") > width, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("long_lines"),
    )


def read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "export_lines", raw=True)
