"""Synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beamsift.sources.tables import create_small_dataframe, table_path
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ta ko mi ru sen ha yo ki na to shi ma".split(),
    "bb": "sch ung ber keit ach ver tz ein lich pf ö ge".split(),
    "cc": "ло ва ни сто пре ка ды же ско ра ть ми".split(),
}

# Column names that the operators also use internally.
_CLASHING_COLUMNS = (
    "key count rank row size start end score predicted secrets words lines first weight epoch "
    "position shard cluster kept lang_pred places tokens n_words width"
).split()

EDGE_CASE_TEXTS = {
    -7: None,
    -3: "",
    2**40: " \t\n\x0b\x0c\r ",
    2**40 + 1: "\0",
    2**40 + 2: "é\xa0😀",
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with 12 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[pos : pos + 12]) for pos in range(0, n_words, 12))


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``{id: text}`` or ``(id, text[, lang[, source]])`` rows."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    padded_rows = [(*(*row, None, None)[:4], len(row[1] or "")) for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in _CLASHING_COLUMNS})


def make_dirty_documents(spark: SparkSession, texts: Mapping) -> DataFrame:
    """Build documents with clashing column names, a duplicate row, a duplicate id and a null id."""
    doc_id, text = max(texts.items(), key=lambda item: len(item[1] or "") % 1000)
    rows = [*texts.items(), (doc_id, text), (doc_id, text[:-1]), (None, text)]
    return with_clashing_columns(documents(spark, rows))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(table_path(data_dir(scale), table)).to_pylist()
