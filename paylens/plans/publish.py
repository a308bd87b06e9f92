"""Publishing reports: CSV folders, a store of queryable tables, and a run marker.

Each report is written once as Parquet into the store and registered as a
table under its name; its CSV folder is then written from the stored copy,
so the joins behind a report run once and both outputs hold the same rows.
Existing outputs are replaced with Spark's overwrite mode. A small state
dataset, written last, marks a completed publication.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.text import plain_decimal

log = logging.getLogger(__name__)

STATE_FOLDER = "_publish_state"
STATE_COMPLETE = "complete"
STATE_IN_PROGRESS = "in_progress"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list ``path`` (a file or a non-empty folder)."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


# ------------------------------------------------------------------ CSV

def to_csv_text(df: DataFrame) -> DataFrame:
    """Render floating-point columns as plain decimal text (no exponent)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_decimal(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the folder ``path`` with ``df`` as UTF-8 CSV with a header row.

    Inner quotes are doubled, spaces are kept and NULL is an empty field.
    ``single_file`` coalesces to one partition; use it only for reports
    whose size does not grow with the input.
    """
    out = to_csv_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder back by header name and cast to ``schema``.

    An unquoted empty field reads as NULL and a quoted empty field as an
    empty string, mirroring how ``write_csv`` writes them.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0001").option("emptyValue", "")
           .option("multiLine", "true").option("lineSep", "\n")
           .option("inferSchema", "false").option("enforceSchema", "false").csv(path))
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ table store

class ReportStore:
    """Queryable report tables kept as Parquet folders below ``root``.

    ``write`` replaces a table's data (also data left by an earlier session)
    and registers it in the session catalog under its name; ``table`` finds a
    stored table, registering it again in a new session.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _register(self, name: str, schema: T.StructType | None = None) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        if schema is None:
            self.spark.catalog.createTable(name, path=self.location(name), source="parquet")
        else:
            self.spark.catalog.createTable(name, path=self.location(name), source="parquet",
                                           schema=schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.location(name))
        self._register(name, df.schema)
        return self.spark.table(name)

    def read(self, name: str) -> DataFrame | None:
        """A stored table read from its folder, leaving the catalog as it is."""
        if not path_exists(self.spark, self.location(name)):
            return None
        return self.spark.read.parquet(self.location(name))

    def table(self, name: str) -> DataFrame | None:
        if not path_exists(self.spark, self.location(name)):
            return None
        self._register(name)
        return self.spark.table(name)


# ------------------------------------------------------------------ run marker

def read_state(spark: SparkSession, output_dir: str) -> str | None:
    path = f"{output_dir.rstrip('/')}/{STATE_FOLDER}"
    if not path_exists(spark, path):
        return None
    row = spark.read.json(path).select("status").first()
    return row["status"] if row else None


def write_state(spark: SparkSession, output_dir: str, status: str, run_id: str) -> None:
    """Replace the run-state dataset; 'complete' is written only after every output."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    df = spark.createDataFrame([(status, run_id, stamp)], "status string, run_id string, written_at string")
    df.coalesce(1).write.mode("overwrite").json(f"{output_dir.rstrip('/')}/{STATE_FOLDER}")


def new_run_id() -> str:
    return uuid.uuid4().hex


def record_missing_store(name: str) -> None:
    log.warning("no stored table named %s; returning no rows", name)
