"""Predict the time to close for new requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, greatest, lit, log1p

from requestlake.functions.dates import day_of, days_to_close
from requestlake.functions.text import normalize_text
from requestlake.models.effects import AdditiveModel
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize

# Fit the department first so that unseen request types fall back to their department's baseline.
_TERMS = [("owner_department",), ("sr_type",), ("ward",), ("origin",)]


def predict_days_to_close(silver: DataFrame, since: date) -> DataFrame:
    """Predict days to close for requests created on or after `since`, training on earlier ones.

    Uses only features available at creation time. Durations are long-tailed with multiplicative
    effects, so the model is fitted on a log scale and predicts a typical duration, not the mean.
    """
    requests = materialize(
        silver.select(
            KEY,
            "owner_department",
            normalize_text("sr_type").alias("sr_type"),
            "ward",
            "origin",
            (day_of("created_date") >= since).alias("is_new"),
            days_to_close().alias("days"),
        )
    )
    model = AdditiveModel.fit(
        requests.filter("NOT is_new AND days >= 0"), log1p("days"), _TERMS
    )
    predictions = model.predict(requests.filter("is_new"), "log_days")
    predicted_days = F.round(greatest(expm1("log_days"), lit(0.0)), 4)
    return predictions.select(KEY, predicted_days.alias("predicted_days"))
