"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and store one bit per language in each slot, so a few lookups and a bitwise AND give the mask of
all languages that contain an n-gram. The predicted language is the one with the highest hit rate
over the text's n-grams, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc

from beamsift.llm import arrays
from beamsift.llm.arrays import Batches, RaggedArray, lengths_to_offsets
from beamsift.sources.workspace import materialize_as_parquet

UNDETERMINED = "und"
_COUNT_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class FilterSettings:
    """Settings for n-gram selection and Bloom filter size.

    An n-gram is characteristic of a language if its relative frequency is at least
    ``1 / capacity`` and no other language uses it more than ``max_contrast`` times as often. The
    first condition bounds the filter's load; the second excludes text quoted from other languages.
    Each filter takes ``2**slot_bits`` bits, so ``max_languages`` bounds the broadcast size.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    capacity: int = 200_000
    max_contrast: float = 4.0
    slot_bits: int = 20
    hashes: int = 3
    max_languages: int = 512

    def __post_init__(self):
        if self.slot_bits < 3 or not 0 < self.hashes * self.slot_bits <= 64:
            raise ValueError(
                "a filter needs 8 slots, and all its hashes come from 64 bits"
            )

    def ngrams(self, texts: pa.Array) -> list[RaggedArray]:
        """Return n-grams of each order, after lowercasing and collapsing non-letters to a space."""
        codes, bounds = arrays.code_points(texts, lower=True)
        letter_lookup = np.strings.isalpha(
            np.arange(codes.max() + 1, dtype=np.uint32).view("U1")
        )
        is_letter = letter_lookup.take(codes)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[bounds[:-1]] = True
        lengths = RaggedArray(keep_mask, bounds).sums(np.int64)
        # A text without letters collapses to its leading space, so drop that too.
        keep_mask[bounds[:-1][lengths == 1]] = False
        lengths[lengths == 1] = 0
        normalized = RaggedArray(
            np.where(is_letter, codes, ord(" "))[keep_mask], lengths_to_offsets(lengths)
        )
        return [arrays.ngrams(normalized, order) for order in self.orders]

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot indices of the n-grams, one array per hash function."""
        for i in range(self.hashes):
            yield (ngrams.view(np.int64) >> i * self.slot_bits) & (
                2**self.slot_bits - 1
            )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with ``languages[i]`` in bit ``i % 8`` of ``masks[i // 8, slot]``."""

    settings: FilterSettings
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its corrected n-gram hit rate.

        Ties go to the language with the most training text. The result is ``und`` with a score
        of 0 if the text is null or has no letters, or if no languages were trained.
        """
        broadcast_masks = SparkSession.active().sparkContext.broadcast(self.masks)
        settings = self.settings
        fp_rates = self.false_positive_rates[:, None]
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_chunk(texts: pa.Array) -> pa.Array:
            hits, totals = _count_hits(
                settings, broadcast_masks.value, len(fp_rates), texts
            )
            hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            )
            hit_rates = np.vstack([hit_rates, np.where(totals == 0, np.inf, -np.inf)])
            scores = np.where(totals == 0, 0.0, hit_rates.max(axis=0).clip(0, 1))
            columns = [labels.take(hit_rates.argmax(axis=0)), scores]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = arrays.chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([predict_chunk(chunk["text"]) for chunk in chunks])

        return arrow_udf(predict_batch, "lang_pred string, score double")(text)


def train_language_filters(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Build a Bloom filter for each ``lang`` from the n-gram counts of its ``text`` values.

    Rows with a null in either column, or without letters, are ignored. Rows are not deduplicated.
    """
    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, settings), "lang string, ngram long, n long"
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked_totals = totals.orderBy(desc("total"), "lang").take(
        settings.max_languages + 1
    )
    if len(ranked_totals) > settings.max_languages:
        raise ValueError(
            f"more than max_languages = {settings.max_languages} languages"
        )

    rate = col("n") / col("total")
    rates = counts.join(broadcast(totals), "lang").filter(rate * settings.capacity >= 1)
    rates = rates.withColumn("top_rate", F.max(rate).over(Window.partitionBy("ngram")))
    selected_ngrams = rates.filter(rate * settings.max_contrast >= col("top_rate"))

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**settings.slot_bits, bool)
        for slots in settings.slots(ngrams["ngram"].to_numpy()):
            bits[slots] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    # Group size is bounded because at most ``capacity`` n-grams are selected per language.
    grouped = selected_ngrams.select("lang", "ngram").groupBy("lang")
    filters = dict(
        grouped.applyInArrow(build_filter, "lang string, bits binary").collect()
    )
    languages = tuple(row.lang for row in ranked_totals)
    masks = np.zeros((-(-len(languages) // 8), 2**settings.slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for i, language in enumerate(languages):
        if language in filters:
            bits = np.unpackbits(np.frombuffer(filters[language], np.uint8))
            masks[i // 8] |= bits << i % 8
            fill_ratios[i] = bits.mean()
    return LanguageFilters(settings, languages, masks, fill_ratios**settings.hashes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using only ``text``.

    Every row is scored independently and retained regardless of id. Empty input returns no rows.
    """
    scored = docs.drop("lang_pred", "score").withColumn(
        "lang_pred", filters.identify("text")
    )
    return scored.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _count_ngrams(
    settings: FilterSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def count_per_chunk() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in arrays.chunks(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    hashes = np.concatenate(
                        [grams.values for grams in settings.ngrams(chunk["text"])]
                    )
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "ngram", "n"])

    for block in arrays.blocks(count_per_chunk(), _COUNT_BLOCK_BYTES):
        grouped = pa.table(block).group_by(["lang", "ngram"], use_threads=False)
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _count_hits(
    settings: FilterSettings, masks: np.ndarray, n_languages: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter hit counts per language and text, and the total n-grams per text."""
    hits = np.zeros((n_languages, len(texts)), np.int64)
    totals = np.zeros(len(texts), np.int64)
    for ngrams in settings.ngrams(texts):
        totals += ngrams.lengths
        slots = list(settings.slots(ngrams.values))
        for plane, offset in zip(masks, range(0, n_languages, 8)):
            hit_masks = np.bitwise_and.reduce(
                [plane.take(indices) for indices in slots]
            )
            for bit in range(min(8, n_languages - offset)):
                hits[offset + bit] += RaggedArray(
                    hit_masks >> bit & 1, ngrams.bounds
                ).sums(np.uint32)
    return hits, totals
