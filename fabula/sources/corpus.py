"""Reading and writing corpus tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Field values that mean "missing" in CSV exports, matched exactly.
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>"]

PARQUET_SUFFIXES = (".parquet", ".pq")


def require_columns(df: DataFrame, cols) -> DataFrame:
    """Fail with a KeyError listing missing columns, sorted; checks the schema only."""
    missing = sorted(set(cols) - set(df.columns))
    if missing:
        raise KeyError(f"missing columns: {missing}")
    return df


def read_corpus(spark: SparkSession, path: str, text_col: str, label_col: str) -> DataFrame:
    """Read a Parquet corpus chosen by suffix (.parquet or .pq, any case) and check its columns."""
    if not path.rstrip("/").lower().endswith(PARQUET_SUFFIXES):
        raise ValueError(f"unsupported corpus file suffix: {path}")
    return require_columns(spark.read.parquet(path), [text_col, label_col])


def null_markers(df: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Turn string fields that are empty or a missing-value marker into nulls."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.isin(markers), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_corpus_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV export with quoted newlines, doubled quotes and missing markers.

    Every field is read as text first so markers can be nulled before typed
    columns are parsed; the declared schema then gives the column types, so
    no inference pass over the data is needed.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw_schema = StructType.fromDDL(", ".join(f"`{f.name}` string" for f in schema.fields))
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("quote", '"')
           .option("nullValue", None).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(raw_schema).csv(path))
    raw = null_markers(raw)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Headed CSV with standard quoting; nulls as empty fields and empty strings quoted.

    A file whose fields hold line breaks can't be split when it is read, so
    each file gets ``rows_per_file`` rows at most.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("quoteAll", False).option("emptyValue", '""').option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a result table as Parquet, optionally partitioned."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write a result table as Parquet, optionally partitioned, and return it as read back, so it is computed once."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON document as a single-line text file through Spark's writer."""
    spark.createDataFrame([(json.dumps(obj, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
