"""Readers and writers for landed tables and exported results.

Landed tables are Parquet files named ``<table>.parquet`` in one folder. Readers always pass
the declared schema, so a drifted file fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.sources import schemas


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table by name, with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schemas.LANDED[name]).parquet(path)


class Landed:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_landed(self.spark, self.folder, name)
        raise AttributeError(name)


#: Keeps every character of a text: white space, quotes, backslashes, commas and line breaks.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def tidy_header(name: str) -> str:
    """A column name as in the declared schemas: '% Change' is pct_change, 'Last Sale' last_sale."""
    return "_".join(name.replace("%", " pct ").split()).lower()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header row, which may name them in any order.

    Headers are matched after ``tidy_header``. Other columns of the files are left out, and those that
    they lack are NULL. An empty field is NULL; all other text stays as it is, so 'NA' is a string. A
    field that doesn't fit its declared type is an error.
    """
    header = [tidy_header(c) for c in spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns]
    declared = {f.name: f for f in schema.fields}
    found = StructType([declared.get(name, StructField(f"{name}_{k}", StringType())) for k, name in enumerate(header)])
    rows = spark.read.schema(found).options(**CSV_OPTIONS, multiLine=True, nullValue="", mode="FAILFAST").csv(path)
    return rows.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_csv(df: DataFrame, path: str) -> None:
    """Writes a result table as CSV files with a header row, replacing the folder. ``read_csv`` gives
    all text back unchanged, only empty text as NULL."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll=True).csv(path)


JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, path: str) -> None:
    """Writes result rows as JSON records: ISO-8601 instants in UTC, dates as yyyy-MM-dd,
    NULL fields written as JSON null, Unicode kept as is."""
    (df.write.mode("overwrite")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", False)
     .json(path))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads JSON records written by ``export_json`` with a declared schema."""
    return (spark.read.schema(schema)
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .json(path))
