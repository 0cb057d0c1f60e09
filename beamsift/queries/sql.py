"""DuckDB SQL fragments shared by the query modules."""

from collections.abc import Iterable

from beamsift.schema import EVENT_COLUMNS, FEATURES, MEASUREMENTS


def format_per_column(
    template: str, columns: Iterable[str] = EVENT_COLUMNS, separator: str = ", "
) -> str:
    """Format and join the template per column; ``{c}`` is its name, ``{n}`` its 1-based index."""
    return separator.join(
        template.format(c=name, n=n) for n, name in enumerate(columns, start=1)
    )


def is_measured(expr: str) -> str:
    """Build a predicate that excludes null, NaN, infinite and sentinel values."""
    return f"(isfinite({expr}) AND {expr} <> -999)"


def unpivot(table: str, columns: Iterable[str], id_cols: str) -> str:
    """Unpivot columns into rows of ``id_cols``, ``feature``, index ``n`` and value ``v``."""
    structs = format_per_column(
        "struct_pack(feature := '{c}', n := {n}, v := {c}::DOUBLE)", columns
    )
    return f"(SELECT {id_cols}, unnest([{structs}], recursive := true) FROM {table})"


def names(columns: Iterable[str]) -> str:
    """Build a VALUES table of column names (``feature``) and their 1-based indices (``n``)."""
    rows = format_per_column("('{c}', {n})", columns)
    return f"(VALUES {rows}) AS names (feature, n)"


def std(expr: str) -> str:
    """Build a sample standard deviation expression that is exactly 0 for constant input."""
    is_constant = f"count({expr}) > 1 AND min({expr}) = max({expr})"
    return f"(CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({expr}) END)"


def correlation(a: str, b: str) -> str:
    """Build a Pearson correlation expression that is null if either input is constant."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def auc(table: str, by: str, score: str = "score") -> str:
    """Build a subquery for class counts and AUC per group, using the Mann-Whitney rank sum."""
    return f"""(
        SELECT {by}, count(*) FILTER (label = 1) AS n_signal,
            count(*) FILTER (label = 0) AS n_background,
            (sum(midrank) FILTER (label = 1) - n_signal * (n_signal + 1) / 2)
                / nullif(n_signal * n_background, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS midrank
            FROM {table})
        GROUP BY {by})"""


def fill_zeros(table: str, columns: Iterable[str] = EVENT_COLUMNS) -> str:
    """Build a subquery that fills nulls and NaNs in the given columns with 0."""
    fill_exprs = format_per_column(
        "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}", columns
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {table})"


def has_sentinel(columns: Iterable[str] = EVENT_COLUMNS) -> str:
    """Build a predicate that is true if any of the columns equals the sentinel."""
    return f"({format_per_column('{c} IS NOT DISTINCT FROM -999', columns, ' OR ')})"


def has_missing(columns: Iterable[str] = EVENT_COLUMNS) -> str:
    """Build a predicate that is true if any of the columns is null or NaN."""
    return f"({format_per_column('{c} IS NULL OR isnan({c})', columns, ' OR ')})"


def scaled_vectors(table: str, id_cols: str) -> str:
    """Build a query for feature vectors standardised with the archive's training set statistics."""
    return f"""
        SELECT {id_cols}, list(coalesce((v - mean) / nullif(std, 0), 0) ORDER BY n) AS scaled_features
        FROM {unpivot(table, FEATURES, id_cols)}
        LEFT JOIN (
            SELECT n, avg(v) AS mean, {std("v")} AS std
            FROM {unpivot(USABLE, FEATURES, "event_id")} WHERE {IS_TRAIN} GROUP BY n) USING (n)
        GROUP BY {id_cols}"""


VALUE_COLUMNS = format_per_column("{c}")
IS_TRAIN = "(md5(event_id || ':split42') < 'cccccd')"
SPLIT_NAME = f"CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split_name"

DERIVED = """sqrt(f0 * f0 + 0.105::DOUBLE * 0.105::DOUBLE) AS lepton_energy,
    f5 + f9 + f13 + f17 + f21 AS ht,
    coalesce(try(sqrt(2 * f0 * f3 * (1 - cos(f2 - f4)))), 'NaN'::DOUBLE) AS mt_lep_met,
    (f8 > 0.5)::INT + (f12 > 0.5)::INT + (f16 > 0.5)::INT + (f20 > 0.5)::INT AS n_bjets"""

IS_SCORABLE = f"({format_per_column(is_measured('{c}'), MEASUREMENTS, ' AND ')} AND f0 >= 0 AND f3 >= 0)"
CLEANED = (
    f"(SELECT *, {DERIVED} FROM {fill_zeros('collisions')} WHERE NOT {has_sentinel()})"
)
USABLE = (
    f"(SELECT *, {SPLIT_NAME} FROM {CLEANED} WHERE label IN (0, 1) AND {IS_SCORABLE})"
)
FEED = "(SELECT DISTINCT * FROM collision_feed)"

SPACE = r"[ \t\n\v\f\r]*"
NUMBER = (
    rf"{SPACE}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity){SPACE}"
)
IS_BLANK = f"(line_text IS NULL OR regexp_full_match(line_text, '{SPACE}'))"
_FIELD_VALUE = (
    f"try_cast(regexp_extract(fields[{{n}}], '^{NUMBER}$', 1) AS DOUBLE) AS {{c}}"
)
PARSED = f"""(
    SELECT *, {format_per_column(_FIELD_VALUE)}
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM collision_lines))"""

_VALID_SCORES = (
    "(SELECT *, probability[2] AS score FROM predictions WHERE score BETWEEN 0 AND 1)"
)
SCORED = f"(SELECT * FROM {_VALID_SCORES} WHERE label IN (0, 1))"
DISTINCT_SCORES = (
    f"(SELECT DISTINCT event_id, model_name, label, score FROM {_VALID_SCORES})"
)

CUTS = f"""(
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER passing AS tp,
        count(*) FILTER (label = 0) OVER passing AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model_name) AS signal_total,
        count(*) FILTER (label = 0) OVER (PARTITION BY model_name) AS background_total
    FROM {SCORED}
    WINDOW passing AS (PARTITION BY model_name ORDER BY score DESC))"""
