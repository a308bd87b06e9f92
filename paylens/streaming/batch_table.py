"""A table that a stream extends batch by batch, and whose small files are merged while others read it.

Every batch has a folder of its own and a mark written after it. A compaction
copies the rows of the batches since the last one into few large files and is
marked in the same way. Readers take the compacted parts and the batches after
them, so rows without a mark are never read, and a write that was stopped can
be done again. Nothing that a reader may still use is changed or removed:
``replaced`` names the folders that can go once no earlier read is left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paylens.functions.money import exact
from paylens.plans.publish import path_exists
from paylens.streaming.jobs import start_query

# Rows of one compacted file at most, on average.
ROWS_PER_FILE = 5_000_000


class BatchTable:
    """Rows of ``schema`` below ``root``, for one stream, one compaction at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _mark(self, path: str, last: int) -> None:
        self.spark.range(last, last + 1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{path}")

    def _finished(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/finished/{batch_id}")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch; batches are numbered without gaps. One that was added before is left as it is."""
        if not self._finished(batch_id):
            batch.write.mode("overwrite").parquet(f"{self.root}/batches/{batch_id}")
            self._mark(f"finished/{batch_id}", batch_id)

    def write_stream(self, rows: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Add the batches of a stream."""
        return start_query(rows.writeStream.foreachBatch(self.append), checkpoint, available_now)

    def _parts(self) -> list[tuple[int, int]]:
        """First and last batch of every compacted part."""
        if not path_exists(self.spark, f"{self.root}/compacted"):
            return []
        marks = self.spark.read.schema("id long, first long").parquet(f"{self.root}/compacted")
        return sorted((mark["first"], mark["id"]) for mark in marks.collect())

    def _end(self, start: int) -> int:
        """The number after the last finished batch, looked for from ``start`` in steps that double, then halve."""
        step = 1
        while self._finished(start + step - 1):
            start, step = start + step, step * 2
        while step > 1:
            step //= 2
            if self._finished(start + step - 1):
                start += step
        return start

    def folders(self) -> list[str]:
        """The folders that hold the table now. They stay readable, whatever is written later."""
        parts = self._parts()
        start = parts[-1][1] + 1 if parts else 0
        return ([f"{self.root}/parts/{first}-{last}" for first, last in parts]
                + [f"{self.root}/batches/{i}" for i in range(start, self._end(start))])

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """The table as it is now, or the rows of some of its ``folders``."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of the batches added since the last compaction."""
        parts = self._parts()
        first = parts[-1][1] + 1 if parts else 0
        end = self._end(first)
        if end - first < 2:
            return
        rows = self.read([f"{self.root}/batches/{i}" for i in range(first, end)])
        files = max(1, math.ceil(rows.count() / rows_per_file))
        rows.coalesce(files).write.mode("overwrite").parquet(f"{self.root}/parts/{first}-{end - 1}")
        self._mark(f"compacted/first={first}", end - 1)

    def replaced(self) -> list[str]:
        """Folders of batches that compacted parts have replaced."""
        return [f"{self.root}/batches/{i}" for first, last in self._parts() for i in range(first, last + 1)]


def reads_around_compaction(table: BatchTable) -> DataFrame:
    """Compact a table of payments and show what reads before, during and after it find, and in how many files.

    The read 'during' takes half of its folders before the new files take over and the others after that.
    """
    def found(phase: str, folders: list[str]) -> tuple:
        rows = table.read(folders)
        if folders:
            rows = rows.select("payment_value", F.col("_metadata.file_path").alias("file"))
        else:
            rows = rows.select("payment_value", F.lit(None).alias("file"))
        per_file = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("payment_value"))).alias("brl"))
        return phase, *per_file.agg(F.sum("n"), F.sum("brl"), F.count("file")).first()

    at_start = table.folders()
    half = len(at_start) // 2
    reads = [found("before", at_start), found("during", at_start[:half])]
    table.compact()
    reads += [found("during", at_start[half:]), found("after", table.folders())]
    totals = table.spark.createDataFrame(reads, "phase string, payments long, brl decimal(38,10), files long")
    return totals.groupBy("phase").agg(
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("brl").cast("double"), F.lit(0.0)).alias("revenue_brl"), F.sum("files").alias("files"))
