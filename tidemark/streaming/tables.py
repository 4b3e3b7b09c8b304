"""Keyed tables that streams keep up to date at a cost that follows each micro-batch.

A micro-batch adds a *run* of rows, one per key, in a folder of its own number,
and nothing stored is changed in place. Now and then the last runs are merged
into one: eight runs of one micro-batch into one run of eight, eight of those
into one of 64, and so on. A table of a thousand micro-batches is thus read from
some twenty runs, and each row is written again once per tenfold of them.

A job may stop at any point. Runs of earlier micro-batches stay whole, and the
one that was cut off writes the same folders again.

Larger runs are cut into buckets by a hash of the key, so that looking up a few
keys reads a few buckets, however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import remove_folder

MERGED_RUNS = 8
BUCKET_ROWS = 1_000_000
MOST_BUCKETS = 4096         # a power of two, as is every number of buckets
_PLACE = "level INT, last BIGINT, buckets INT, bucket INT"


def runs_of(first: int, end: int) -> list[tuple[int, int]]:
    """The fewest runs that hold micro-batches ``first`` to ``end - 1``, as level and last micro-batch."""
    runs = []
    while first < end:
        size = 1
        while first % (size * MERGED_RUNS) == 0 and first + size * MERGED_RUNS <= end:
            size *= MERGED_RUNS
        first += size
        runs.append((_level(size), first - 1))
    return runs


def _level(size: int) -> int:
    return 0 if size == 1 else 1 + _level(size // MERGED_RUNS)


def last_complete(spark: SparkSession, folder: str) -> int:
    """The last micro-batch whose run below ``folder`` was written to its end, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(f"{folder}/level=0")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return -1
    runs = [status.getPath() for status in files.listStatus(root)]
    return max((int(run.getName().split("=")[1]) for run in runs if files.exists(path(run, "_SUCCESS"))), default=-1)


class KeyedTable:
    """A stored table with one row per ``keys``.

    ``schema`` is its DDL, and ``merged`` reduces several rows of a key, oldest
    run or not, to one of the same columns; merging in steps must give the same.
    Rows are looked up by the first key.
    """

    def __init__(self, folder: str, schema: str, keys: Sequence[str], merged: Callable[[DataFrame], DataFrame]):
        self.folder, self.schema, self.key, self.merged = folder, schema, keys[0], merged
        self._own: set[str] = set()         # runs written by this object, which alone it may remove
        self._replaced: list[str] = []

    def _path(self, level: int, last: int) -> str:
        return f"{self.folder}/level={level}/last={last}"

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, level: int, last: int) -> None:
        rows = rows.persist()
        buckets = 1
        while buckets * BUCKET_ROWS < rows.count() and buckets < MOST_BUCKETS:
            buckets *= 2
        placed = rows.withColumns({"buckets": F.lit(buckets), "bucket": self._bucket(buckets)})
        (placed.repartition("bucket") if buckets > 1 else placed.coalesce(1)).write.mode("overwrite").partitionBy(
            "buckets", "bucket").parquet(self._path(level, last))
        rows.unpersist()
        self._own.add(self._path(level, last))

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]], wanted: DataFrame | None = None) -> DataFrame:
        none = spark.createDataFrame([], self.schema)
        if not runs:
            return none
        rows = spark.read.schema(f"{self.schema}, {_PLACE}").option("basePath", self.folder).parquet(
            *(self._path(*run) for run in runs))
        if wanted is not None:
            places = {row[0] for row in wanted.select(self._bucket(MOST_BUCKETS)).distinct().collect()}
            pruned, buckets = ["buckets = 1"], 2
            while buckets <= MOST_BUCKETS:
                own = {place % buckets for place in places}
                if own:
                    pruned.append(f"(buckets = {buckets} AND bucket IN ({', '.join(map(str, own))}))")
                buckets *= 2
            rows = rows.where(" OR ".join(pruned)).join(wanted.select(self.key).distinct(), self.key, "left_semi")
        return rows.select(*none.columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch, one per key. Running it again replaces what it wrote."""
        spark = rows.sparkSession
        for path in self._replaced:         # by runs of an earlier micro-batch, which has ended
            remove_folder(spark, path)
        self._replaced = []
        rows = rows.select(*spark.createDataFrame([], self.schema).columns).persist()
        level, size = 1, MERGED_RUNS
        while (batch_id + 1) % size == 0:
            runs = runs_of(batch_id + 1 - size, batch_id)
            self._write(self.merged(self._read(spark, runs).unionByName(rows)), level, batch_id)
            self._replaced += {self._path(*run) for run in runs} & self._own - set(self._replaced)
            level, size = level + 1, size * MERGED_RUNS
        self._write(rows, 0, batch_id)      # last: it marks the others as complete
        rows.unpersist()

    def find(self, wanted: DataFrame, end: int) -> DataFrame:
        """The rows whose first key is among those of ``wanted``, as of the micro-batches before ``end``."""
        return self.merged(self._read(wanted.sparkSession, runs_of(0, end), wanted))

    def current(self, spark: SparkSession) -> DataFrame:
        """All rows after the last complete micro-batch; none before the first."""
        return self.merged(self._read(spark, runs_of(0, last_complete(spark, self.folder) + 1)))
