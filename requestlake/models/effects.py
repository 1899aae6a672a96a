"""An additive model over categorical features, fitted with aggregations.

A prediction is the global mean plus one effect per term, where a term is a feature or a feature
interaction. Each effect is the mean residual after the preceding terms, shrunk towards zero for
rare levels. Levels unseen in training contribute zero, and null is treated as its own level.
Unlike one-hot encoding, this never collects the distinct values in a single process.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize

Term = tuple[str, ...]

# Shrinkage strength: the number of zero-effect pseudo-observations added to each level.
_PRIOR_EXAMPLES = 2


@dataclass(frozen=True)
class AdditiveModel:
    mean: float
    effects: dict[Term, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, label: Column, terms: Sequence[Term]) -> Self:
        """Aggregate `train_df` by feature combination in one pass, then fit on the aggregates."""
        feature_cols = sorted({name for term in terms for name in term})
        group_stats = materialize(
            train_df.groupBy(*feature_cols).agg(
                count("*").alias("n"), F.sum(label).alias("total")
            )
        )
        model = cls(
            group_stats.selectExpr("coalesce(sum(total) / sum(n), 0.0D)").first()[0], {}
        )
        for term in terms:
            by_level = model.predict(group_stats, "fitted").groupBy(
                _level(term).alias("level")
            )
            effect = expr(
                f"sum(total - n * fitted) / (sum(n) + {_PRIOR_EXAMPLES}) AS effect"
            )
            model = cls(
                model.mean, {**model.effects, term: materialize(by_level.agg(effect))}
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as `output_col`."""
        predictions = df.withColumn(output_col, lit(self.mean))
        for term, effects in self.effects.items():
            joined = skew_join(
                predictions.withColumn("level", _level(term)),
                effects,
                ["level"],
                "left",
            )
            predictions = joined.select(
                *df.columns, expr(f"{output_col} + nvl(effect, 0) AS {output_col}")
            )
        return predictions


def _level(term: Term) -> Column:
    # A struct is a null-safe join key: unlike bare columns, it matches when its fields are null.
    return struct(*term)
