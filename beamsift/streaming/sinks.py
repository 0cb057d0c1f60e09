"""Exactly-once sinks shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from beamsift.sources import files
from beamsift.sources.tables import overwrite_partitions, create_small_dataframe
from beamsift.streaming.ledger import BatchLog, cached

BATCH_ID = "batch_id"

Transform = Callable[[DataFrame], DataFrame]


def sink_table_path(location: str) -> str:
    """Return the path of the Parquet sink table under ``location``."""
    return files.join(location, "table")


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and its sink table under ``location``."""

    spark: SparkSession
    writer: DataStreamWriter
    location: str
    schema: StructType

    @classmethod
    def appending(cls, stream_df: DataFrame, location: str) -> "StreamJob":
        """Create a job that appends to Parquet. The sink's metadata log hides uncommitted files."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", sink_table_path(location)
        )
        return cls(stream_df.sparkSession, writer, location, stream_df.schema)

    @classmethod
    def per_batch(
        cls,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        location: str,
        schema: StructType,
    ) -> "StreamJob":
        """Create a ``foreachBatch`` job. A restart may replay the last batch to ``write_batch``."""
        return cls(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(write_batch),
            location,
            schema,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``'1 minute'``, or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = files.join(self.location, "checkpoint")
        return (
            self.writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint)
            .start()
        )

    def table(self) -> DataFrame:
        """Read the sink table, or return an empty DataFrame if nothing has been written."""
        path = sink_table_path(self.location)
        if not files.list_names(self.spark, path):
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the sink table."""
        self.start().awaitTermination()
        return self.table()


def append_batch(df: DataFrame, batch_id: int, location: str) -> None:
    """Append a batch to the sink table idempotently by overwriting its ``batch_id`` partition."""
    overwrite_partitions(
        df.withColumn(BATCH_ID, lit(batch_id)), sink_table_path(location), BATCH_ID
    )


class DailyRollup:
    """An incrementally updated aggregate table, partitioned by the date column ``day``.

    ``summarise`` aggregates a batch into partial sums by day and ``keys``, which are logged and
    merged during compaction. ``combine`` recomputes the affected days from their partial sums, so
    only those partitions are read and overwritten. Both writes are idempotent. No state is held in
    memory, so late rows are counted regardless of their delay.
    """

    def __init__(
        self,
        summarise: Transform,
        combine: Transform,
        day: str,
        keys: Sequence[str],
        location: str,
    ):
        self._summarise = summarise
        self._combine = combine
        self._day = day
        self._keys = keys
        self._table = sink_table_path(location)
        self._partials = BatchLog(
            files.join(location, "partials"), [day], self._added_up
        )

    def schema_for(self, df: DataFrame) -> StructType:
        """Return the output schema for the given input DataFrame."""
        return self._combine(self._summarise(df)).schema

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the aggregate table."""
        with cached(self._summarise(batch_df)) as partials_df:
            self._partials.compact(partials_df, batch_id)
            days = [
                day for (day,) in partials_df.select(self._day).distinct().collect()
            ]
            if not days:
                return
            previous_df = self._partials.earlier(partials_df, batch_id).filter(
                col(self._day).isin(days)
            )
            totals_df = self._combine(partials_df.unionByName(previous_df))
            overwrite_partitions(
                totals_df.repartition(len(days), self._day), self._table, self._day
            )
            self._partials.record(partials_df, batch_id)

    def _added_up(self, partials_df: DataFrame) -> DataFrame:
        sum_cols = partials_df.drop(self._day, *self._keys).columns
        return partials_df.groupBy(self._day, *self._keys).agg(
            *(F.sum(c).alias(c) for c in sum_cols)
        )
