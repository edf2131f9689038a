"""Streams whose batches are kept as partitions of a Parquet table.

Every micro-batch writes its own rows to the partition of its id and reads
nothing else. A batch that runs again after a failure overwrites its partition
with the same rows, so none are lost or counted twice. Which landing of a file
or series is current is found when the table is read, so batches may come in
any order and a landing may be spread over several.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch, replacing those of an earlier attempt."""
    writer = rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``base_dir``: its folder when the
    table is a folder of files, else the data folder filtered to the file."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.  The
    checkpoint records the files done, so the next run goes on from there."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def collect_landings(
    spark: SparkSession, base_dir: str, name: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the copy of table ``name`` under ``root`` up to date with all files landed; returns all its rows."""
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema
    path = f"{root}/{name}"
    write_batch(spark.createDataFrame([], schema), path, -1)  # so that the table exists before any file has landed
    source = table_stream(spark, base_dir, name, schema, files_per_batch)
    run_available(source, lambda batch, batch_id: write_batch(batch, path, batch_id), f"{root}/_checkpoint")
    return read_batches(spark, path, schema)
