"""Reading headed CSV files as raw text tables.

Every column is read as text (no type inference), column names are stripped and
lower-cased, null tokens become null, and ``_seq`` records file order: files by path,
then splits by offset, then rows within a split.

A quoted field may hold line breaks. A file with such fields can't be cut into parts for
several tasks, as a part may begin inside quotes. So the lines of the files are looked
through first, and only files where a record goes on in the next line are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.sources.tables import nullify_tokens

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# A line that is one whole record: fields with nothing but a comma or the line's end after
# their closing quote, or fields that don't begin with a quote.
WHOLE_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|$)|(?!")[^,]*+)'
WHOLE_RECORD = f"^{WHOLE_FIELD}(?:,{WHOLE_FIELD})*+$"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; two columns may not end up with one name."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def files_with_broken_lines(lines: DataFrame) -> list[str]:
    """The files in which some line isn't a whole record."""
    broken = lines.filter(~F.col("value").rlike(WHOLE_RECORD)).select(F.col("_metadata.file_path").alias("file"))
    return [row.file for row in broken.distinct().collect()]


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV file(s) at ``path`` as text columns with ``_seq`` (file order).

    All files have the columns of the first one. Rows are the same as those of a reader that goes
    through each file from its start: fields in quotes keep their line breaks, doubled quotes are
    one quote, and empty lines are skipped.
    """
    by_line = spark.read.options(**CSV_OPTIONS)
    whole = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    header = whole.csv(path)
    names = normalize_headers(header).columns
    file = F.col("_metadata.file_path")
    seq = F.struct(file.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"))

    def table(raw: DataFrame) -> DataFrame:
        return raw.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(header.columns, names)], seq.alias("_seq"))

    # Filters on the file path choose the files to open, so each is read one way only.
    broken = files_with_broken_lines(spark.read.text(path))
    rows = table(by_line.schema(header.schema).csv(path).filter(~file.isin(broken)))
    if broken:
        rows = rows.unionByName(table(whole.schema(header.schema).csv(path).filter(file.isin(broken))))
    return nullify_tokens(rows, names)
