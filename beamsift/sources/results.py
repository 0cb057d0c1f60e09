"""The results CSV: one row per model by descending AUC, with header ``Model,AUC[,Tag][,Gap]``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from beamsift.sources import files

# Use RFC 4180 quoting without trimming so that names and tags round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_HEADERS = {"model_name": "Model", "auc": "AUC", "tag": "Tag", "gap": "Gap"}


def write_results(results: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``model_name``, ``auc`` and, if present, ``tag`` and ``gap``."""
    columns = [
        col(name).alias(header)
        for name, header in _CSV_HEADERS.items()
        if name in results.columns
    ]
    sorted_df = results.select(*columns).orderBy(desc_nulls_last("AUC"), "Model")
    sorted_df.write.csv(
        files.ensure_safe_to_overwrite(results.sparkSession, path),
        mode="overwrite",
        **_CSV_OPTIONS
    )


def read_results(spark: SparkSession, path: str, tagged: bool = True) -> DataFrame:
    """Read a results file with an explicit schema. Empty tags are read as null."""
    schema = "Model string, AUC double" + (", Tag string" if tagged else "")
    raw_df = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
    renamed_df = raw_df.withColumnsRenamed(
        {header: name for name, header in _CSV_HEADERS.items()}
    )
    return renamed_df.fillna("", ["model_name"])
