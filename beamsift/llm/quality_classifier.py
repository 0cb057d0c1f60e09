"""A fastText-style quality classifier over learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into one embedding table. A document is
represented by the mean of its embeddings, with each n-gram type weighted equally, and a softmax
layer maps that mean to class probabilities. Repeat occurrences of a bigram within a document hash
to one shared bucket, since mean pooling could not otherwise distinguish a text from many
repetitions of it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from beamsift.llm import arrays
from beamsift.llm.arrays import RaggedArray
from beamsift.llm.corpus import sample_by_id
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize_as_parquet

# The embeddings, the output layer and the bias.
_Weights = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Training uses a deterministic sample of untruncated labelled documents, limited to
    ``max_examples`` documents and ``max_bytes`` of text in total. The training task needs about
    ten times that many bytes of memory.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (3, 4)
    epochs: int = 8
    learning_rate: float = 0.2
    max_examples: int = 4000
    max_bytes: int = 12 * 2**20
    seed: int = 0

    def features(self, texts: pa.Array) -> list[RaggedArray]:
        """Return each text's embedding bucket indices, as one ragged array per n-gram type."""
        words = arrays.hash_words(arrays.column_to_bytes(texts))
        bigrams = arrays.ngrams(words, 2)
        doc_bigram_keys = bigrams.values + arrays.hash_uint64(
            bigrams.owners().view(np.uint64)
        )
        order = np.argsort(doc_bigram_keys)
        bigrams.values[
            order[1:][doc_bigram_keys[order[1:]] == doc_bigram_keys[order[:-1]]]
        ] = 0
        characters = arrays.code_points(texts)
        feature_groups = [
            words,
            bigrams,
            *(arrays.ngrams(characters, n) for n in self.character_ngrams),
        ]
        shift = np.uint64(64 - self.bucket_bits)
        return [
            RaggedArray((group.values >> shift).view(np.int64), group.bounds)
            for group in feature_groups
        ]


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier: n-gram embeddings and the softmax layer's weights and bias."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the full text's probability of label 1. Null or empty text uses only the bias."""
        # Mean pooling and the output layer are both linear, so embeddings can be projected first.
        # Only two values per bucket are then broadcast, regardless of corpus size.
        projected = np.ascontiguousarray((self.embeddings @ self.output).T)
        broadcast_weights = SparkSession.active().sparkContext.broadcast(projected)
        settings, bias = self.settings, self.bias

        def score_chunk(texts: pa.Array) -> np.ndarray:
            def mean_pool(weights: np.ndarray, group: RaggedArray) -> np.ndarray:
                sums = RaggedArray(weights.take(group.values), group.bounds).sums(
                    np.float64
                )
                return sums / np.maximum(group.lengths, 1)

            means = [
                [mean_pool(row, group) for row in broadcast_weights.value]
                for group in settings.features(texts)
            ]
            return _softmax(np.mean(means, axis=0).T + bias)[:, 1]

        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = arrays.chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(score_chunk(chunk["text"]) for chunk in chunks)])
            )

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a score filter.
        return arrow_udf(score_texts, "double").asNondeterministic()(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on ``training_sample`` with stochastic gradient descent, in a single executor task.

    Features come from the text alone, and only the weights are collected to the driver. Training
    is deterministic across task retries. With no examples, the model scores every text 0.5.
    """

    def fit(sample: pa.Table) -> pa.Table:
        weights = _fit(sample.sort_by("doc_id"), settings)
        return pa.table({"weights": [[param.tobytes() for param in weights]]})

    weights = _initial_weights(settings, np.random.default_rng(settings.seed))
    grouped_sample = training_sample(docs, labels, settings).groupBy()
    for row in grouped_sample.applyInArrow(fit, "weights array<binary>").collect():
        for param, fitted_bytes in zip(weights, row.weights):
            param[:] = np.frombuffer(fitted_bytes, param.dtype).reshape(param.shape)
    return QualityModel(settings, *weights)


def training_sample(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Sample documents that have a ``quality`` label, within the limits in ``settings``.

    Returns ``doc_id``, ``label`` and the full ``text``. Labels other than 0 and 1, and labels
    without a document, are ignored. Duplicate ids keep the minimum label and the maximum text.
    """
    valid_labels_df = labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels_df = sample_by_id(
        materialize_as_parquet(doc_labels_df), settings.max_examples, settings.seed
    )
    sample_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = materialize_as_parquet(
        sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    doc_sizes = sample_df.select(
        xxhash64("doc_id"), "doc_id", octet_length("text")
    ).collect()
    remaining_bytes = settings.max_bytes
    selected_ids = []
    for _, doc_id, size in sorted(doc_sizes):
        if (size or 0) <= remaining_bytes:
            remaining_bytes -= size or 0
            selected_ids.append([doc_id])
    selected_ids = broadcast(
        create_small_dataframe(docs.sparkSession, selected_ids, "doc_id long")
    )
    return sample_df.join(selected_ids, "doc_id")


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Every row is scored independently and kept, regardless of its id. Empty input returns an empty
    result.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _ngram_bags(
    sample: pa.Table, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's distinct bucket indices and their mean-pooling weights."""
    # Use two large buffers: unlike many small arrays, they are released to the OS after training.
    capacity = (len(settings.character_ngrams) + 1) * sample.nbytes
    bucket_buffer = np.empty(capacity, np.int32)
    weight_buffer = np.empty(capacity, np.float32)
    doc_slice = slice(0, 0)
    for chunk in arrays.chunks(sample.to_batches()):
        for feature_groups in zip(
            *(group.rows() for group in settings.features(chunk["text"]))
        ):
            lengths = np.array([len(group) for group in feature_groups])
            pooling_weights = np.repeat(
                1 / (len(feature_groups) * np.maximum(lengths, 1)), lengths
            )
            buckets, inverse = np.unique(
                np.concatenate(feature_groups).astype(np.int32), return_inverse=True
            )
            doc_slice = slice(doc_slice.stop, doc_slice.stop + len(buckets))
            bucket_buffer[doc_slice], weight_buffer[doc_slice] = buckets, np.bincount(
                inverse, pooling_weights
            )
            yield bucket_buffer[doc_slice], weight_buffer[doc_slice]


def _initial_weights(
    settings: ClassifierSettings, rng: np.random.Generator
) -> _Weights:
    embedding_dim = settings.dimensions
    embeddings = np.zeros((1 << settings.bucket_bits, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    return embeddings, output, np.zeros(2, np.float32)


def _fit(sample: pa.Table, settings: ClassifierSettings) -> _Weights:
    rng = np.random.default_rng(settings.seed)
    embeddings, output, bias = _initial_weights(settings, rng)
    # View each row as a single item, which NumPy scatters much faster than rows of a matrix.
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()

    bags = list(_ngram_bags(sample, settings))
    labels = sample["label"].to_pylist()
    training_order = [
        index for _ in range(settings.epochs) for index in rng.permutation(len(bags))
    ]
    for step, index in enumerate(training_order):
        learning_rate = settings.learning_rate * (1 - step / len(training_order))
        buckets, pooling_weights = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = pooling_weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[labels[index]] -= 1
        # Normalize the step so that the mean embedding's update is independent of the bag size.
        step_size = learning_rate / max(float(pooling_weights @ pooling_weights), 1e-9)
        vectors -= pooling_weights[:, None] @ (step_size * (output @ error))[None, :]
        row_view[buckets] = vectors.view(row_view.dtype).ravel()
        output -= learning_rate * np.outer(hidden, error)
        bias -= learning_rate * error
    return embeddings, output, bias
