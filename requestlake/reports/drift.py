"""Detection of drift in value distributions, which null and duplicate checks don't catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
)

from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by
from requestlake.operators.versions import latest_per_key
from requestlake.schema import KEY, LABEL_FIELDS, fields_through
from requestlake.storage.scratch import materialize

_BATCH_FIELD_KEYS = ["extract_date", "field"]


def batch_value_drift(
    archive: DataFrame, fields: Sequence[str] = LABEL_FIELDS, baseline_days: int = 28
) -> DataFrame:
    """Compare each daily batch's value distributions with those of the preceding `baseline_days`.

    Each batch is deduplicated to the latest row per request. `drift` is the total variation distance
    from the baseline (the share of rows that would have to change to match it), or null without one.
    `new_values` counts values found only in the batch, and `lost_values` those only in the baseline.
    """
    required_columns = max(map(fields_through, fields), key=len)
    records = filter_non_null(archive, [KEY]).select(*required_columns, "extract_date")
    values = latest_per_key(records, [KEY, "extract_date"]).unpivot(
        "extract_date", list(fields), "field", "value"
    )
    counts = materialize(count_by(values, *_BATCH_FIELD_KEYS, "value", name="n"))

    # Explode aggregated counts, not raw records, across the days whose baseline includes them.
    exploded = counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
    shifted_counts = exploded.withColumn(
        "extract_date", date_add("extract_date", "age")
    )
    sum_exprs = expr("sum(if(age = 0, n, 0))"), expr("sum(if(age = 0, 0, n))")
    value_counts = shifted_counts.groupBy(*_BATCH_FIELD_KEYS, "value").agg(
        sum_exprs[0].alias("now"), sum_exprs[1].alias("then")
    )
    totals = shifted_counts.groupBy(*_BATCH_FIELD_KEYS).agg(
        sum_exprs[0].alias("records"), sum_exprs[1].alias("baseline_records")
    )
    # The totals are small enough to broadcast, with only one row per day and field.
    joined = value_counts.join(
        broadcast(totals.filter("records > 0")), _BATCH_FIELD_KEYS
    )
    batch_count = col("now")
    baseline_count = col("then")
    l1_distance = F.sum(
        F.abs(
            batch_count / col("records")
            - try_divide(baseline_count, col("baseline_records"))
        )
    )
    return joined.groupBy(*totals.columns).agg(
        when(l1_distance > 2, 1.0).otherwise(l1_distance / 2).alias("drift"),
        count_if(baseline_count == 0).alias("new_values"),
        count_if(batch_count == 0).alias("lost_values"),
    )
