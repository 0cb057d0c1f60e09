"""Cross-batch streaming state, stored as Parquet alongside the stream's output.

Duplicates and labels must be handled however late they arrive, so no watermark could evict rows
from a state store: it would grow to hold every event. Instead, each batch writes a sorted segment,
and older segments are compacted. A later batch reads only its own key ranges, which lets Parquet
statistics skip files, and filters out other keys before any shuffle. Batches are ordinary
DataFrames, so a burst of duplicates of one event is deduplicated on the map side.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from beamsift.operators.joins import BROADCAST_ROWS, compute_key_ranges
from beamsift.schema import EVENT_ID
from beamsift.sources import files

# Number of segments at one level that are compacted into a single segment at the next level.
MERGE_FAN_IN = 4

_SEGMENT = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")
_COMPLETE = "_COMPLETE"
_MAX_PUSHED_RANGES = 32


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class _Segment(NamedTuple):
    first_batch: int
    last_batch: int
    folder: str


class BatchLog:
    """A log of micro-batch rows, stored in segments sorted by the columns in ``order``.

    A log of n batches has at most about ``MERGE_FAN_IN * log n`` segments and rewrites each row
    ``log n`` times. The optional ``condense`` function reduces rows during compaction. Compacted
    segments are deleted only if this instance wrote them; the few left from before a restart
    remain in storage but are not read.
    """

    def __init__(
        self,
        path: str,
        order: Sequence[str],
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._path = path
        self._order = order
        self._condense = condense
        self._made_here: set[str] = set()

    def earlier(self, template_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows of all batches before ``batch_id``, using the schema of ``template_df``."""
        return self._read(
            template_df, self._segments(template_df.sparkSession, batch_id)
        )

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows. If the batch is replayed, only one of its segments is read."""
        self._write(df, batch_id, batch_id)

    def compact(self, template_df: DataFrame, batch_id: int) -> None:
        """Merge the segments due for compaction. Call this before the batch reads any of them."""
        span = 1
        while batch_id and batch_id % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        segments = (
            self._segments(template_df.sparkSession, batch_id) if span > 1 else []
        )
        to_merge = [
            segment for segment in segments if segment.first_batch >= batch_id - span
        ]
        if len(to_merge) > 1:
            df = self._read(template_df, to_merge)
            merged_df = self._condense(df) if self._condense else df
            self._write(merged_df, batch_id - span, batch_id - 1)
            for folder in self._made_here & {segment.folder for segment in to_merge}:
                files.remove(template_df.sparkSession, folder)
                self._made_here.remove(folder)

    def _segments(self, spark: SparkSession, before: int) -> list[_Segment]:
        """Return the fewest complete segments that cover each earlier batch exactly once."""
        matches = filter(
            None, map(_SEGMENT.fullmatch, files.list_names(spark, self._path))
        )
        candidates = [
            _Segment(int(m[1]), int(m[2]), files.join(self._path, m[0]))
            for m in matches
        ]
        selected, next_batch = [], 0
        candidates.sort(key=lambda s: (s.first_batch, -s.last_batch, s.folder))
        for segment in candidates:
            is_eligible = (
                next_batch <= segment.first_batch and segment.last_batch < before
            )
            if is_eligible and files.is_file(
                spark, files.join(segment.folder, _COMPLETE)
            ):
                selected.append(segment)
                next_batch = segment.last_batch + 1
        return selected

    def _read(self, template_df: DataFrame, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return template_df.limit(0)
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            *(s.folder for s in segments)
        )

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        folder = files.join(
            self._path, f"{first_batch}-{last_batch}-{uuid.uuid4().hex}"
        )
        df.orderBy(*self._order).write.parquet(folder)
        files.create_marker(df.sparkSession, files.join(folder, _COMPLETE))
        self._made_here.add(folder)


class EventStateStore(BatchLog):
    """A stream's accepted rows, sorted by event. Duplicates share a ``key`` and an event ID."""

    def __init__(self, path: str, key: str = EVENT_ID):
        super().__init__(path, [EVENT_ID, key])
        self._key = key

    def matching(
        self,
        template_df: DataFrame,
        batch_id: int,
        probe_df: DataFrame,
        join_key: str = EVENT_ID,
    ) -> DataFrame:
        """Return earlier rows for the events in ``probe_df`` that match it on ``join_key``.

        If the probe is small enough to broadcast, no unmatched stored rows are shuffled.
        Otherwise, only rows within the probe's event ID ranges are shuffled.
        """
        ranges = (
            compute_key_ranges(probe_df, EVENT_ID, _MAX_PUSHED_RANGES)
            if batch_id
            else []
        )
        if not ranges:
            return template_df.limit(0)
        in_range = " OR ".join(
            f"{EVENT_ID} BETWEEN {low}L AND {high}L" for low, high, _ in ranges
        )
        keys_df = probe_df.select(join_key)
        if sum(key_range.n_rows for key_range in ranges) <= BROADCAST_ROWS:
            keys_df = broadcast(keys_df)
        stored_df = self.earlier(template_df, batch_id).filter(in_range)
        return stored_df.join(keys_df, join_key, "semi").select(*template_df.columns)

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int, *state_columns: str
    ) -> Iterator[DataFrame]:
        """Deduplicate the batch by key and yield the rows whose key is not in an earlier batch.

        Their key, event ID and ``state_columns`` are recorded for later batches.
        """
        template_df = batch_df.select(
            *dict.fromkeys([self._key, EVENT_ID, *state_columns])
        )
        self.compact(template_df, batch_id)
        with cached(batch_df.dropDuplicates([self._key])) as deduplicated_df:
            seen_df = self.matching(template_df, batch_id, deduplicated_df, self._key)
            with cached(deduplicated_df.join(seen_df, self._key, "anti")) as new_df:
                self.record(new_df.select(*template_df.columns), batch_id)
                yield new_df
