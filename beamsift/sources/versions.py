"""Versioned outputs with atomic commits, so readers never see a partial write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beamsift.sources import files

_COMPLETE = "_COMPLETE"
_VERSION = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class VersionStore:
    """A single-writer folder of numbered versions (``v000001``, ...) of one output.

    A version is committed by its marker file, which is written last. If a job fails midway, the
    previous version therefore remains current. Nothing is overwritten or deleted.
    """

    spark: SparkSession
    location: str

    def path(self, version: int) -> str:
        """Return the folder of a version."""
        return files.join(self.location, f"v{version:06d}")

    def latest(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return next(
            filter(self._is_complete, sorted(self._numbers(), reverse=True)), None
        )

    def complete(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return [*filter(self._is_complete, sorted(self._numbers()))]

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no complete output at {self.location}")
        return self.path(version)

    @contextmanager
    def new(self, version: int | None = None) -> Iterator[str]:
        """Yield the folder for a new version, and commit it if the block exits without an error."""
        folder = self.path(version or max(self._numbers(), default=0) + 1)
        yield folder
        files.create_marker(self.spark, files.join(folder, _COMPLETE))

    def _is_complete(self, version: int) -> bool:
        return files.is_file(self.spark, files.join(self.path(version), _COMPLETE))

    def _numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, files.list_names(self.spark, self.location))
        return [int(match[1]) for match in matches if match]


def store_table(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as a new Parquet version at ``location`` and read it back."""
    with VersionStore(df.sparkSession, location).new() as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
