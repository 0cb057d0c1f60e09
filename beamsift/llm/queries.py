"""Queries that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from beamsift.llm import language_id, mixing, quality_classifier, secret_scan
from beamsift.llm.corpus import read_corpus_table, tokenize
from beamsift.llm.near_dedup import near_duplicate_classes
from beamsift.llm.neighbours import nearest_neighbours
from beamsift.llm.packing import pack_documents
from beamsift.llm.quality_rules import apply_quality_rules
from beamsift.llm.substring_dedup import remove_repeated_words
from beamsift.llm.suffix_dedup import remove_repeated_bytes


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def _in_fold(fold: int, folds: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's counts and remaining-text hash."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign chunks to sequences of up to 2,048 words and four sources, with no duplicates."""
    return pack_documents(_read_documents(spark, data_dir, "source"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages across documents; return counts and remaining-text hashes."""
    deduped = remove_repeated_words(_read_documents(spark, data_dir), min_words=50)
    digest = sha2(concat_ws(" ", tokenize("text")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the standard quality rules."""
    return apply_quality_rules(_read_documents(spark, data_dir)).drop("rejected_by")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the standard curriculum."""
    usage = mixing.standard_mix(_read_documents(spark, data_dir, "source")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_quality_model(docs, labels)
    scored = quality_classifier.classify_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a hash of those spans, and all spans."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_token_model(secret_scan.weakly_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles at a similarity threshold of 0.8."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters with a quarter of the corpus held out and classify every document."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _in_fold(2, 4)
    filters = language_id.train_language_filters(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, filters)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
