"""A versioned, copy-on-write Parquet table of events, range-partitioned by id.

Each version is a manifest of data files. A change rewrites the files for the affected id ranges
and reuses the rest, so versions share their unchanged files.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from beamsift.operators.joins import KeyRange, compute_key_ranges
from beamsift.schema import EVENT_ID
from beamsift.sources import files
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.versions import VersionStore

# Target rows per file, and therefore roughly the minimum that a change rewrites.
FILE_ROWS = 2**19

_MANIFEST = "manifest.json"
_RETIRED = "_RETIRED"
MAX_CHANGED_RANGES = 2**16


class DataFile(NamedTuple):
    """A Parquet file's path, min and max id, row count and patch number (0 for base files)."""

    path: str
    low: int
    high: int
    n_rows: int
    patch: int = 0


class Manifest(NamedTuple):
    """The data files and commit metadata of a table version."""

    files: list[DataFile]
    notes: dict

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Read the manifest from a version's folder."""
        content = json.loads(files.read_text(spark, files.join(folder, _MANIFEST)))
        return cls([DataFile(*entry) for entry in content["files"]], content["notes"])

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest to a version's folder."""
        files.write_text(
            spark, files.join(folder, _MANIFEST), json.dumps(self._asdict())
        )


@dataclass
class PendingChange:
    """An uncommitted version. Callers ``replace`` the ``touched`` rows, sorted into ``partitions``."""

    folder: str
    touched: DataFrame
    untouched: DataFrame | None
    partitions: int
    stamps: dict[str, Column] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    written: list[DataFile] | None = None

    def replace(self, df: DataFrame, **counts: Column) -> DataFrame:
        """Write ``df``, including any extra columns, in place of the touched rows and read it back.

        The ``stamps`` are written as metadata columns. The ``counts`` are aggregated over the
        written rows and saved in ``notes``.
        """
        path = files.join(self.folder, "events")
        df.withColumns(self.stamps).write.parquet(path)
        written_df = df.sparkSession.read.schema(df.schema).parquet(path)
        self.written, totals = _build_manifest(written_df, **counts)
        self.notes |= totals
        return written_df


class RangePartitionedTable:
    """A versioned, single-writer table stored under ``location``.

    Version 0 is the Parquet table at ``origin``, whose files are referenced in place and never
    modified. A version is visible only once committed, so a failure leaves earlier ones intact.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, origin: str | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._origin = origin
        self._versions = VersionStore(spark, location)
        self._made_here: set[str] = set()

    def latest(self) -> int:
        """Return the latest version number."""
        return self._versions.latest() or 0

    def numbers(self) -> list[int]:
        """Return all committed version numbers, including retired ones, oldest first."""
        return self._versions.complete()

    def manifest(self, version: int) -> Manifest:
        """Return a version's manifest."""
        if version == 0:
            return _build_manifest(self.read(0))
        return Manifest.read(self._spark, self._versions.path(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        version = self.latest() if version is None else version
        if self._is_retired(version) or (version == 0 and self._origin is None):
            raise FileNotFoundError(
                f"no version {version} at {self._versions.location}"
            )
        if version == 0:
            return self._spark.read.schema(self._schema).parquet(self._origin)
        return self._scan(self.manifest(version).files)

    @contextmanager
    def change(self, ids: DataFrame) -> Iterator[PendingChange]:
        """Yield a pending change for the files whose ranges overlap ``ids``, then commit it."""
        key_ranges = compute_key_ranges(ids, EVENT_ID, MAX_CHANGED_RANGES)
        touched, untouched = [], []
        for file in self.manifest(self.latest()).files:
            (touched if overlaps(file, key_ranges) else untouched).append(file)
        n_partitions = math.ceil(
            sum(part.n_rows for part in [*touched, *key_ranges]) / FILE_ROWS
        )
        with self._versions.new() as folder:
            change = PendingChange(
                folder, self._scan(touched), self._scan(untouched), max(n_partitions, 1)
            )
            yield change
            Manifest(untouched + change.written, change.notes).write(
                self._spark, folder
            )
        self._made_here.update(file.path for file in change.written)

    def retire(self, keep: int) -> list[str]:
        """Retire all but the latest ``keep`` versions and clean up unreferenced data files.

        Only files written by this instance are deleted. The paths of files written by earlier
        runs are returned for external cleanup. Files at ``origin`` are never deleted.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        active_versions = [
            version for version in self.numbers() if not self._is_retired(version)
        ]
        referenced_paths = self._paths(active_versions[-keep:])
        table_prefix = files.join(
            files.qualify_path(self._spark, self._versions.location), ""
        )
        unreferenced_paths = self._paths(active_versions[:-keep]) - referenced_paths
        deletable_paths = {
            path for path in unreferenced_paths if path.startswith(table_prefix)
        }
        for version in active_versions[:-keep]:
            files.create_marker(
                self._spark, files.join(self._versions.path(version), _RETIRED)
            )
        for path in deletable_paths & self._made_here:
            files.remove(self._spark, path)
        return sorted(deletable_paths - self._made_here)

    def _is_retired(self, version: int) -> bool:
        return files.is_file(
            self._spark, files.join(self._versions.path(version), _RETIRED)
        )

    def _paths(self, versions: Iterable[int]) -> set[str]:
        return {
            file.path for version in versions for file in self.manifest(version).files
        }

    def _scan(self, data_files: Sequence[DataFile]) -> DataFrame:
        if not data_files:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(file.path for file in data_files)
        )


def overlaps(file: DataFile, ranges: Sequence[KeyRange]) -> bool:
    """Check whether the file's id range overlaps any of ``ranges``, which must be ascending."""
    index = bisect_left(ranges, file.low, key=lambda key_range: key_range.high)
    return index < len(ranges) and ranges[index].low <= file.high


def _build_manifest(parquet_df: DataFrame, **counts: Column) -> Manifest:
    """Build a manifest of a Parquet table's non-empty files, summing each count across them."""
    extent = struct(F.min(EVENT_ID), F.max(EVENT_ID), F.count("*")).alias("extent")
    count_exprs = (count.alias(name) for name, count in counts.items())
    file_stats = sorted(
        parquet_df.groupBy("_metadata.file_path").agg(extent, *count_exprs).collect()
    )
    paths = (unquote(row.file_path).replace(":///", ":/", 1) for row in file_stats)
    data_files = [
        DataFile(path, *row.extent) for path, row in zip(paths, file_stats, strict=True)
    ]
    return Manifest(
        data_files, {name: sum(row[name] for row in file_stats) for name in counts}
    )
