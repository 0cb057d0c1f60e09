"""Shared test helpers for building synthetic tables and comparing results."""

import json
import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beamsift.schema import EVENT_COLUMNS, MEASUREMENTS
from beamsift.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def event(event_id: int, label: float | None = 1.0, **values) -> dict:
    """Build an event row whose measurements default to 1.0 unless overridden in ``values``."""
    return {
        "event_id": event_id,
        "label": label,
        **dict.fromkeys(MEASUREMENTS, 1.0),
        **values,
    }


def make_separable_events(count: int, seed: int = 1, first_id: int = 1) -> list[dict]:
    """Generate events with random measurements, labelled by thresholding ``f25`` plus noise."""
    rng = np.random.default_rng(seed)
    events = []
    for event_id in range(first_id, first_id + count):
        values = dict(
            zip(MEASUREMENTS, rng.uniform(0, 2, 28).round(3).tolist(), strict=True)
        )
        events.append(
            event(event_id, float(values["f25"] + rng.normal(0, 0.3) > 1), **values)
        )
    return events


def csv_line(row: Mapping) -> str:
    fields = ("" if row[name] is None else str(row[name]) for name in EVENT_COLUMNS)
    return ",".join(fields).replace("nan", "NaN")


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight on a day when US daylight saving time starts."""
    return datetime(2025, 3, 9) + timedelta(hours=hours)


def split_digest(event_id: int) -> str:
    return md5(f"{event_id}:split42".encode()).hexdigest()


def in_train(event_id: int) -> bool:
    return split_digest(event_id) < "cccccd"


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a standard table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def append_parquet_file(base_dir, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a standard table in ``base_dir``."""
    path = table_path(str(base_dir), table)
    os.makedirs(path, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), f"{path}/part-{len(os.listdir(path))}.parquet"
    )


def run_sql(query: str, base_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``base_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(str(base_dir), table)
            if os.path.exists(path):
                connection.register(f"{table}_rows", pq.read_table(path))
                connection.execute(f"CREATE TABLE {table} AS FROM {table}_rows")
        return pa.table(connection.sql(query))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _rows(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, with float tolerance and null distinct from NaN."""
    actual, expected = _rows(actual), _rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, base_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, base_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)


def pairwise_wins(labels, scores) -> np.ndarray:
    """Compare all signal/background pairs: 1 if signal scores higher, 0.5 for a tie, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signal = scores[labels == 1, None]
    background = scores[None, labels == 0]
    return (signal > background) + (signal == background) / 2


def pairwise_auc(labels, scores) -> float:
    """Compute the exact AUC by averaging over all signal/background pairs."""
    return float(pairwise_wins(labels, scores).mean())


def read_csv_lines(output_dir) -> list[str]:
    """Read the lines of every CSV part file in a Spark output directory."""
    part_files = sorted(Path(output_dir).glob("*.csv"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_rows(spark: SparkSession, scratch: Path) -> Iterator[list[int]]:
    """Yield a list of shuffle records written per stage, filled from the block's event log on exit."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    counts = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for entry in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if entry["Event"] == "SparkListenerStageCompleted":
            metrics = {
                acc["Name"]: acc["Value"] for acc in entry["Stage Info"]["Accumulables"]
            }
            counts.append(
                metrics.get("internal.metrics.shuffle.write.recordsWritten", 0)
            )
