"""Parse and clean CSV lines as they land. These streams are stateless apart from their offsets."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.operators.cleaning import clean
from beamsift.sources import files
from beamsift.sources.event_files import number_lines, parse_lines, stream_text
from beamsift.streaming.sinks import StreamJob, append_batch


def ingest_line_stream(lines: DataFrame, location: str) -> StreamJob:
    """Parse, clean and append events from a streaming landing table."""
    return StreamJob.appending(clean(parse_lines(lines)), location)


def ingest_landing_folder(spark: SparkSession, folder: str, location: str) -> StreamJob:
    """Parse, clean and append events from headerless CSV files arriving in a folder."""
    root = files.get_base_folder(spark, folder)

    def parse_and_clean(text_df: DataFrame) -> DataFrame:
        return clean(parse_lines(number_lines(text_df, root)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(parse_and_clean(batch_df), batch_id, location)

    stream = stream_text(spark, folder)
    return StreamJob.per_batch(
        stream, write_batch, location, parse_and_clean(stream).schema
    )
