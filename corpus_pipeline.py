"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the directory of the standard
tables. All stages except the last return the ``documents`` schema. See each operator for how it
handles malformed rows. Extra columns are dropped.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from beamsift.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from beamsift.llm.mixing import standard_mix
from beamsift.llm.near_dedup import drop_near_duplicates
from beamsift.llm.packing import pack_documents
from beamsift.llm.quality_classifier import classify_quality, train_quality_model
from beamsift.llm.secret_scan import (
    redact_secrets,
    train_token_model,
    weakly_labelled_samples,
)
from beamsift.session import build_session
from beamsift.sources.workspace import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        classify_quality(docs, model).filter("predicted = 1").select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changed."""
    docs = docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))
    redacted = redact_secrets(docs, train_token_model(weakly_labelled_samples(docs)))
    length_changed = length("text") != col("length_before")
    n_chars = when(length_changed, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with the standard curriculum, one row per sample in training order."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return standard_mix(docs).arrange(docs).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all samples into sequences in training order, with no duplicate text in a sequence."""
    return pack_documents(docs, keep_order=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the documents and labels tables")
    parser.add_argument("output", help="a new location for the packed sequences")
    args = parser.parse_args()
    run(build_session("beamsift corpus pipeline"), args.tables).write.parquet(
        args.output
    )
