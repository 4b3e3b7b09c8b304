"""Running stream jobs and the sinks they write.

Every job keeps progress and state in a checkpoint folder, so a stopped job
resumes from its last committed micro-batch.  Appends use the file sink
(exactly once through its commit log).  Other jobs use ``foreachBatch`` and write
each micro-batch to folders of its own, so one that runs again after a failure
replaces its own output and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas


def log_source(spark: SparkSession, path: str, table: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of one log, with the log's declared schema.

    ``path`` may be a folder, a file pattern, or a stored table written as
    one file (its name is turned into a pattern, as file streams need one).
    """
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schemas.LOGS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whichever store Spark finds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_output(spark: SparkSession, path: str, schema, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """What a stream has written, with its known schema; no rows as long as nothing has arrived."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)


def run(writer, *, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream writer; with ``available_now`` process all input, then stop."""
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_files(df: DataFrame, out: str, checkpoint: str, *, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), available_now: bool = True,
                 options: dict | None = None) -> StreamingQuery:
    """Append rows to a folder with the exactly-once file sink."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("path", out)
    return run(writer, available_now=available_now)
