"""Sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def log_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
               schema=None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive.

    The table is ``<name>.parquet``, a file or a folder of part files, plus any
    ``<name>-<part>.parquet`` that land later. The schema is fixed from what is present at
    start unless given.
    """
    paths = f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    if schema is None:
        schema = spark.read.parquet(paths).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(paths)


def to_files(df: DataFrame, output: str, checkpoint: str, mode: str = "append",
             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink; its commit log makes each batch exactly-once."""
    writer = (df.writeStream.outputMode(mode).format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_time(column: str) -> F.Column:
    """The instant of a wall-clock ``timestamp_ntz`` read as UTC, whatever the session zone.

    Watermarks need zoned timestamps. Reading the wall clock as UTC keeps windows aligned
    to wall-clock hours in any session time zone; ``wall_clock`` turns window bounds back.
    """
    local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(column))
    return local.cast("timestamp")


def wall_clock(instant: F.Column) -> F.Column:
    """The UTC wall clock of a zoned timestamp, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))
