"""Data quality reports on raw input and the effects of cleaning. Each is one map-side aggregate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    split,
    struct,
    try_divide,
    when,
)

from beamsift.functions.scores import is_valid_label, is_signal
from beamsift.functions.splits import is_train
from beamsift.functions.values import any_missing, any_sentinel, expand_struct
from beamsift.operators.cleaning import fill_constant, is_physical, fill_zero
from beamsift.schema import DERIVED, EVENT_COLUMNS, EVENT_ID, LABEL
from beamsift.sources.event_files import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_blank,
    is_well_formed,
    parse_line,
)
from beamsift.sources.tables import create_small_dataframe

LINE_STATUSES = ("blank", "malformed", "sentinel", "loaded")


def stage_counts(events: DataFrame, key: str = EVENT_ID) -> DataFrame:
    """Count the rows, signal rows and columns at each preparation stage in a single scan."""
    outcome = (
        when(any_sentinel(EVENT_COLUMNS), "dropped")
        .when(~(is_valid_label() & is_physical()), "unusable")
        .when(is_train(key), "train")
        .otherwise("test")
    )
    n_raw_cols = len(EVENT_COLUMNS)
    n_total_cols = len(EVENT_COLUMNS) + len(DERIVED)
    stages = {
        "loaded": (n_raw_cols, ["dropped", "unusable", "train", "test"]),
        "cleaned": (n_raw_cols, ["unusable", "train", "test"]),
        "usable": (n_total_cols, ["train", "test"]),
        "train": (n_total_cols, ["train"]),
        "test": (n_total_cols, ["test"]),
    }
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            count_if(col("fate").isin(outcomes)).alias("n_rows"),
            count_if(col("fate").isin(outcomes) & is_signal()).alias("n_signal"),
            lit(n_cols).cast("long").alias("n_columns"),
        )
        for stage, (n_cols, outcomes) in stages.items()
    ]
    totals = (
        fill_zero(events)
        .select(LABEL, outcome.alias("fate"))
        .agg(array(*stage_structs).alias("rows"))
    )
    return totals.select(inline("rows"))


def run_quality(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the events per run that standard cleaning drops, fills or relabels as background.

    The result includes runs with no events, runs missing from ``runs`` and a null ``run_id``.
    """
    flags = events.select(
        "run_id",
        LABEL,
        (~any_sentinel(EVENT_COLUMNS)).alias("kept"),
        any_missing(EVENT_COLUMNS).alias("filled"),
    )
    is_retained = col("kept")
    count_exprs = {
        "n_events": count("*"),
        "n_dropped": count_if(~is_retained),
        "n_filled": count_if(is_retained & col("filled")),
        "n_unlabelled": count_if(is_retained & any_missing([LABEL])),
    }
    per_run = flags.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        try_divide(count_if(is_retained & is_signal()), count_if(is_retained)).alias(
            "signal_share"
        ),
    )
    return (
        runs.select("run_id", "campaign")
        .join(per_run, "run_id", "full")
        .fillna(0, list(count_exprs))
    )


def infer_field_types(
    lines: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Count each CSV column's values by type and infer the narrowest type that fits them all.

    Blank lines and headers are skipped. ``n_text`` counts values that a cast to double would lose.
    """
    text = col("line_text")
    is_header = text.rlike(rf"\A\s*+\Q{columns[0]}\E\s*+(?:,|\z)")
    padded = split(concat(text, lit("," * len(columns))), ",", len(columns) + 1)
    fields = lines.filter(~is_blank(text) & ~is_header).select(
        posexplode(F.slice(padded, 1, len(columns))).alias("position", "field")
    )
    field = col("field")
    field_type = (
        when(field.rlike(rf"\A\s*+{INTEGER_PATTERN}\s*+\z"), "n_integer")
        .when(field.rlike(rf"\A\s*+{NUMBER_PATTERN}\s*+\z"), "n_decimal")
        .when(is_blank(field), "n_empty")
        .otherwise("n_text")
    )
    count_cols = ["n_integer", "n_decimal", "n_empty", "n_text"]
    counts = (
        fields.select("position", field_type.alias("kind"))
        .groupBy("position")
        .agg(*(count_if(col("kind") == name).alias(name) for name in count_cols))
    )
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "integer")
        .otherwise("string")
    )
    names = create_small_dataframe(
        lines.sparkSession, enumerate(columns), "position int, column_name string"
    )
    report = names.join(counts, "position", "left").fillna(0, count_cols)
    return report.select(
        "column_name", *count_cols, inferred_type.alias("inferred_type")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed values (0 if missing) and its first match in ``LINE_STATUSES``."""
    text = col("line_text")
    status = (
        when(is_blank(text), "blank")
        .when(~is_well_formed(text), "malformed")
        .when(any_sentinel(EVENT_COLUMNS), "sentinel")
        .otherwise("loaded")
    )
    parsed = lines.select("*", expand_struct(parse_line(text)))
    return fill_constant(parsed.withColumn("status", status))


def summarise_files(classified_lines: DataFrame) -> DataFrame:
    """Count the total lines, lines per status and loaded signal lines in each file."""
    status = col("status")
    return classified_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(status == name).alias(f"n_{name}") for name in LINE_STATUSES),
        count_if((status == "loaded") & is_signal()).alias("n_signal"),
    )
