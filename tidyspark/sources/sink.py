"""Writing job outputs.

Outputs are replaced in full on every run (``overwrite``), so a second run over the same
input leaves identical outputs. Parquet is the default; CSV is written with settings that
read back to the same values (header even when empty, outer spaces kept, doubled quotes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",  # values may hold line breaks
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace ``path`` with the rows of ``df``."""
    if fmt == "csv":
        nested = (StructType, ArrayType, MapType)
        df = df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested)
                         else F.col(f.name) for f in df.schema.fields])
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a written output with the schema it was written with (nested columns of a
    CSV output are parsed back from their JSON text)."""
    if fmt == "csv":
        nested = (StructType, ArrayType, MapType)
        text_schema = StructType([f if not isinstance(f.dataType, nested) else
                                  StructField(f.name, StringType())
                                  for f in schema.fields])
        df = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(path)
        return df.select(*[F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, nested)
                           else F.col(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, which it replaces."""
    write_table(df, path)
    return read_output(df.sparkSession, path, df.schema)


def write_split(df: DataFrame, path: str, flag: str = "_missing",
                partition_name: str = "incomplete") -> DataFrame:
    """Write ``df`` as Parquet partitioned by its boolean column ``flag`` and return the
    written table with the columns of ``df`` in their order.

    Jobs write their parsed rows once this way and derive every output from the written
    table: the raw input is scanned and parsed once however many outputs follow, lineage
    is cut at a durable table, and a filter on ``flag`` reads only its own partition.
    """
    staged = df.withColumnRenamed(flag, partition_name)
    staged.write.mode("overwrite").partitionBy(partition_name).parquet(path)
    back = df.sparkSession.read.schema(staged.schema).parquet(path)
    return back.withColumnRenamed(partition_name, flag).select(*df.columns)
