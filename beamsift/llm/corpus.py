"""Shared helpers for reading, tokenising, deduplicating and sampling corpus tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    size,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from beamsift.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenize(text: Column | str) -> Column:
    """Split text into words, preserving order. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"{SPACE_PATTERN}+"), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, as a long."""
    return size(tokenize(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return transform(array(value), body)[0]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", greatest: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop null ids and keep one row per id: the one ranked highest by the ``greatest`` columns.

    Ties are broken by comparing the full rows as JSON. The id column is checked for duplicates
    first, so full rows are never shuffled when the key is already unique.
    """
    valid_df = df.filter(col(key).isNotNull()).withColumn(key, col(key).cast("long"))
    if valid_df.groupBy(key).count().filter("count > 1").count() == 0:
        return valid_df
    sort_columns = [desc(f"row.{name}") for name in greatest]
    dedup_window = Window.partitionBy(key).orderBy(*sort_columns, to_json("row"))
    nested_df = valid_df.select(key, struct("*").alias("row"))
    ranked_df = nested_df.withColumn("rank", row_number().over(dedup_window))
    return ranked_df.filter("rank = 1").select("row.*")


def sample_by_id(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows by ``doc_id``. Meant for narrow rows."""
    uniform_hash = pmod(xxhash64("doc_id", lit(seed)), lit(2**53)) / 2**53
    # Pre-filtering keeps the final top-k small regardless of the number of input partitions.
    oversample_fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < oversample_fraction)
        .distinct()
        .orderBy(uniform_hash, "doc_id")
        .limit(limit)
    )


def sample_texts(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for a deterministic sample of up to ``limit`` documents."""
    sampled_ids = sample_by_id(docs.select("doc_id"), limit, seed)
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
