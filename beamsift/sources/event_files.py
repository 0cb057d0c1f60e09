"""Read and write headerless CSV event files.

``read_events`` reads only the values. Jobs that need lineage load the data as *lines*
(``line_id``, ``file_name``, ``line_no``, ``line_text``), either from the files or from a landing
table with those columns, and parse them with the same schema.

``file_name`` is the path relative to the landing ``root``. For files outside the root, or when no
root is given, it is the full path, so files with the same base name never collide.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from beamsift.functions.values import expand_struct
from beamsift.schema import EVENT_COLUMNS, LINE_ID, event_schema
from beamsift.sources import files
from beamsift.sources.tables import (
    BYTES_PER_TRIGGER,
    file_stream_reader,
    read_with_schema,
    create_small_dataframe,
)

LINE_FORMATS = ("csv", "table")
LINEAGE_COLUMNS = (LINE_ID, "file_name", "line_no")

# Java regexes for numeric fields. In Java, \d and \s match ASCII only.
INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = (
    r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?+Infinity)"
)

_BAD_FIELD_PATTERN = rf"(\A|,)(?!\s*+{NUMBER_PATTERN}\s*+(?:,|\z))[^,]++"
_NON_NUMERIC_CHAR_PATTERN = r"[^0-9eE.,+-]"
_PARSER_OPTIONS = {"mode": "PERMISSIVE", "quote": ""}


def is_blank(text: Column) -> Column:
    """Check whether a line or field is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def is_well_formed(text: Column, n_fields: int = len(EVENT_COLUMNS)) -> Column:
    """Check whether a line has exactly ``n_fields`` fields, each empty or numeric."""
    field_pattern = rf"\s*+{NUMBER_PATTERN}?+\s*+"
    return text.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}\z")


def parse_line(text: Column, schema: StructType | None = None) -> Column:
    """Parse a CSV line into a struct of doubles, matching fields to the schema by position.

    Malformed or missing fields become null without affecting the others; extra fields are ignored.
    Spark's parser also accepts forms such as ``1d`` or ``-NaN``, so malformed fields are blanked
    first on the few lines that contain anything but digits, signs and separators.
    """
    schema = schema or event_schema()
    truncated = substring_index(text, ",", len(schema))
    sanitized = regexp_replace(
        regexp_replace(truncated, _BAD_FIELD_PATTERN, "$1"), r"\s++", ""
    )
    csv_text = when(text.rlike(_NON_NUMERIC_CHAR_PATTERN), sanitized).otherwise(
        truncated
    )
    return from_csv(csv_text, schema.toDDL(), _PARSER_OPTIONS)


def parse_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse non-blank lines into typed events with ``LINEAGE_COLUMNS``, without cleaning them."""
    text = col("line_text")
    non_blank_lines = lines.filter(~is_blank(text))
    return non_blank_lines.select(
        *LINEAGE_COLUMNS, expand_struct(parse_line(text, schema))
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def _file_name(spark: SparkSession, root: str | None) -> Column:
    # The path is a URI, so escape plus signs to keep url_decode from turning them into spaces.
    encoded = replace("file_path", lit("+"), lit("%2B"))
    name = regexp_replace(url_decode(encoded), r"\A([^:/]+):///", "$1:/")
    if root is not None:
        prefix = files.join(files.qualify_path(spark, root), "")
        relative_path = substr(name, lit(len(prefix) + 1))
        name = when(name.startswith(prefix), relative_path).otherwise(name)
    return name.alias("file_name")


def file_names(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Return the ``file_name`` of every file at ``path``, including empty files."""
    paths = create_small_dataframe(
        spark, zip(spark.read.text(path).inputFiles()), "file_path string"
    )
    return paths.select(_file_name(spark, root))


def number_lines(text_df: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``file_name``, ``line_no`` and ``line_id`` to rows taken directly from a text scan.

    A large file is split across many tasks. Cumulative line counts per block convert a position
    within a block into a line number, so no task has to read a whole file. ``line_id`` is a 64-bit
    hash of the file name and line number, so it is stable regardless of which other files are
    loaded or how the scan is split.
    """
    block_keys = ["file_path", "block_start"]
    indexed_df = text_df.withColumn("place", monotonically_increasing_id())
    block_stats = indexed_df.groupBy(*block_keys).agg(
        count("*").alias("n_lines"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    block_offsets = block_stats.select(
        *block_keys,
        _file_name(text_df.sparkSession, root),
        (cumulative_lines - col("last")).alias("shift"),
    )
    line_no = col("place") + col("shift")
    return indexed_df.join(block_offsets, block_keys).select(
        xxhash64("file_name", line_no).alias(LINE_ID),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def read_lines(
    spark: SparkSession, path: str, line_format: str = "csv", root: str | None = None
) -> DataFrame:
    """Read lines from the CSV files (``'csv'``) or landing table (``'table'``) at ``path``."""
    if line_format == "csv":
        return number_lines(_with_file_metadata(spark.read.text(path)), root)
    if line_format == "table":
        return read_with_schema(spark, path, "collision_lines")
    raise ValueError(f"line_format must be one of {LINE_FORMATS}, not {line_format!r}")


def read_events(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = False,
) -> DataFrame:
    """Read CSV files with ``parse_line``, skipping blank lines and, optionally, header rows."""
    text = col("line_text")
    if header:
        lines = read_lines(spark, path).filter(col("line_no") > 1)
    else:
        lines = spark.read.text(path).withColumnRenamed("value", "line_text")
    return lines.filter(~is_blank(text)).select(expand_struct(parse_line(text, schema)))


def stream_text(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream text from files as they land in a folder. Pass each batch through ``number_lines``."""
    return _with_file_metadata(
        file_stream_reader(spark, bytes_per_trigger).text(folder)
    )


def write_events(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write label and measurements as headerless CSV that round-trips through ``read_events``."""
    events.select(*EVENT_COLUMNS).write.mode(mode).csv(path)
