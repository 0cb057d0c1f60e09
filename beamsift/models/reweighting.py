"""Importance weights that match the archive's distribution to the feed's, via a domain classifier.

The classifier's odds of "feed" are proportional to the feed-to-archive density ratio.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, greatest, least, lit, log

from beamsift.models.concurrency import fit_throttled
from beamsift.models.datasets import arrange
from beamsift.models.scoring import with_score
from beamsift.schema import (
    EVENT_ID,
    JET_PTS,
    LABEL,
    LEPTON_PT,
    MASSES,
    MEASUREMENTS,
    MET,
    VECTOR,
)

# Clip log density ratios to this magnitude so that no outlier dominates the total weight.
MAX_LOG_RATIO = 3.0

# L2 penalty on the standardised coefficients, in events. Its effect shrinks as the tables grow.
PRIOR_EVENTS = 10.0

_MAGNITUDES = (LEPTON_PT, MET, *JET_PTS, *MASSES)
_MAX_INPUT = 20.0


def _shape_terms() -> Column:
    """Build a vector of the clipped measurements, plus the log and squared log of each magnitude.

    These features capture changes in the scale or width of a momentum or mass spectrum.
    """
    clipped = {
        name: expr(f"greatest(least({name}, {_MAX_INPUT}), -{_MAX_INPUT})")
        for name in MEASUREMENTS
    }
    log_terms = [log(F.abs(clipped[name]) + 0.1) for name in _MAGNITUDES]
    return array_to_vector(
        array(*clipped.values(), *log_terms, *(x * x for x in log_terms))
    )


def density_ratio_weights(archive_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return ``event_id``, ``label`` and a positive ``weight`` (mean 1) per cleaned archive event.

    The classifier is fitted on all events in both tables and ignores their labels. If either table
    is empty, there is no shift to correct and every weight is 1.
    """
    archive_features_df = archive_df.select(
        EVENT_ID, LABEL, _shape_terms().alias(VECTOR)
    )
    n_archive = archive_df.count()
    n_feed = feed_df.count()
    if not (n_archive and n_feed):
        return archive_df.select(EVENT_ID, LABEL, lit(1.0).alias("weight"))

    feed_features_df = feed_df.select(
        EVENT_ID, lit(1.0).alias(LABEL), _shape_terms().alias(VECTOR)
    )
    train_df = archive_features_df.withColumn(LABEL, lit(0.0)).unionByName(
        feed_features_df
    )
    classifier = LogisticRegression(
        regParam=PRIOR_EVENTS / (n_archive + n_feed), maxIter=200
    )
    model = fit_throttled(classifier, arrange(train_df, EVENT_ID, n_archive + n_feed))

    log_ratio = col("log_odds") - log(lit(n_feed / n_archive))
    ratio = exp(greatest(least(log_ratio, lit(MAX_LOG_RATIO)), lit(-MAX_LOG_RATIO)))
    scored_df = with_score(archive_features_df, model, "log_odds", raw=True)
    mean_ratio = scored_df.agg(avg(ratio)).first()[0]
    return scored_df.select(EVENT_ID, LABEL, (ratio / mean_ratio).alias("weight"))
