"""Impute economic counts that were suppressed at the source or lost during loading.

The ratio of people to business units depends mainly on the industry, then on the industry-area
pair. The model treats these as additive effects on the log ratio. Each effect is a median, for
robustness to loads with swapped counts, and is shrunk toward zero when its sample is small.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    percentile_approx,
)

from tallydock.schemas import CODE_COLUMNS, LAST_YEAR, RECORD_ID
from tallydock.scratch import materialize_lookup

log = logging.getLogger(__name__)

_EFFECT_LEVELS = (["anzsic_code"], list(CODE_COLUMNS))
_PRIOR_ROWS = 1
_MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class RatioModel:
    """The overall median ratio, plus one lookup table per level mapping codes to an ``effect``."""

    median_ratio: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_count``. Null or unseen codes get an effect of zero."""
        baseline = col("geographic_count") * (self.median_ratio or 1.0)
        predictions_df = df.withColumn("predicted_count", baseline)
        for effects_df in self.effects:
            factor = exp(coalesce("effect", lit(0.0)))
            predictions_df = (
                predictions_df.join(
                    effects_df, effects_df.drop("effect").columns, "left"
                )
                .withColumn("predicted_count", col("predicted_count") * factor)
                .drop("effect")
            )
        return predictions_df


@dataclass(frozen=True)
class ImputationResult:
    """Estimates, plus median log errors on the held-out year (None if it has no known counts)."""

    estimates: DataFrame
    model_error: float | None
    baseline_error: float | None


def fit_ratio_model(training_df: DataFrame) -> RatioModel:
    """Fit the effect levels sequentially, each on the residuals of the previous levels."""
    economic_count = col("economic_count")
    model = RatioModel(
        training_df.agg(_median(economic_count / col("geographic_count"))).first()[0]
        or 0.0
    )
    residual = F.log(greatest(economic_count, lit(0.5)) / col("predicted_count"))
    effect = _median(residual) * count("*") / (count("*") + _PRIOR_ROWS)
    for group_cols in _EFFECT_LEVELS:
        fitted_df = model.predict(training_df.dropna(subset=group_cols))
        effects_df = materialize_lookup(
            fitted_df.groupBy(*group_cols).agg(effect.alias("effect"))
        )
        model = RatioModel(model.median_ratio, (*model.effects, effects_df))
    return model


def impute_economic_count(
    raw_df: DataFrame, held_out_year: int = LAST_YEAR
) -> ImputationResult:
    """Train on the years before ``held_out_year``, then predict that year and all missing counts.

    The model is evaluated against a baseline of unit count times the overall median ratio.
    """
    economic_count = col("economic_count")
    year = col("observation_year")
    valid_df = raw_df.filter(col("geographic_count") > 0)
    model = fit_ratio_model(
        valid_df.filter((year < held_out_year) & (economic_count >= 0))
    )
    estimates_df = model.predict(
        valid_df.filter(economic_count.isNull() | (year == held_out_year))
    )

    def median_log_error(prediction: Column) -> Column:
        return _median(F.abs(log1p(prediction) - log1p(economic_count)))

    baseline = col("geographic_count") * model.median_ratio
    labeled_df = estimates_df.filter(economic_count >= 0)
    errors = labeled_df.agg(
        median_log_error(col("predicted_count")), median_log_error(baseline)
    ).first()
    log.info("median log error on %d: model %s, baseline %s", held_out_year, *errors)
    return ImputationResult(
        estimates_df.select(RECORD_ID, economic_count, "predicted_count"), *errors
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
