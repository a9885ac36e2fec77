"""Where jobs keep their tables: snapshots, run-partitioned histories and stage tables.

A ``TableStore`` is a folder on shared storage. Four write disciplines cover every table:

- ``replace_snapshot``: the whole table is replaced in one overwrite (universe, attributes,
  ratings, holders, outcomes).
- ``append_run``, ``append_part``: rows of each model run or load go to a partition of their own
  with dynamic partition overwrite, so a retried one replaces its own rows and never doubles them.
- ``replace_months``: a repair rewrites only the months that hold a changed row.
- ``save_stage``: a job hands a table to the next step; reading it back also cuts lineage.

``session_store`` places a fresh store under the cluster's ``spark.checkpoint.dir`` (read from
the session); only when that is unset does it fall back to the SQL warehouse folder and make
that the checkpoint folder too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN_KEY = "run_key"
PART_KEY = "load_part"
MONTH_KEY = "bar_month"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def session_store(spark: SparkSession, job: str) -> "TableStore":
    """A new, empty store for one run of a job, under the shared checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/marketlens/{job}-{uuid.uuid4().hex}")


def run_key(c: str) -> F.Column:
    """Partition value of a run stamp, to the microsecond, e.g. run-20220701013000000000."""
    return F.date_format(F.col(c), "'run-'yyyyMMddHHmmssSSSSSS")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The table's rows in the declared columns; an empty frame if it was never written."""
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise
        return df.select(*schema.fieldNames())

    def replace_snapshot(self, df: DataFrame, name: str) -> DataFrame:
        """Replaces the whole table and returns it as read back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name, df.schema)

    def append_run(self, df: DataFrame, name: str, run_col: str) -> None:
        """Adds the rows of model runs; rows of a run already present are replaced (dynamic
        overwrite of the run's own partition)."""
        self._replace_partitions(df.withColumn(RUN_KEY, run_key(run_col)), name, RUN_KEY)

    def append_part(self, df: DataFrame, name: str, part: str) -> None:
        """Adds the rows of one load under the name ``part``. The same load written again replaces
        its rows, so a retried or half-written load ends complete and nothing is doubled."""
        self._replace_partitions(df.withColumn(PART_KEY, F.lit(part)), name, PART_KEY)

    def read_part(self, name: str, part: str, schema: StructType) -> DataFrame:
        """The rows of one load, from its own partition."""
        return self.read(f"{name}/{PART_KEY}={part}", schema)

    def replace_months(self, df: DataFrame, name: str, date: str = "date") -> None:
        """Writes rows to their months' partitions. Each month in ``df`` replaces what the table had for
        it; other months aren't touched."""
        self._replace_partitions(df.withColumn(MONTH_KEY, F.date_format(date, "yyyy-MM")), name, MONTH_KEY)

    def _replace_partitions(self, df: DataFrame, name: str, key: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key).parquet(self.path(name)))

    def save_stage(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a stage table and returns it read back from storage."""
        return self.replace_snapshot(df, f"stage/{name}")
