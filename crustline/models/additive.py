"""Additive model with one learned effect per categorical factor, such as hour or runner."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from crustline.operators.joins import skew_join
from crustline.sources.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus a lookup table of per-level effects for each integer factor column."""

    intercept: float | None
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, intercept: float | None, estimators: Mapping[str, Column]
    ) -> "AdditiveModel":
        """Fit the factors sequentially, each on the residuals of the previous ones.

        Each estimator is an aggregate expression over the rows of one factor level. It can
        reference the ``score`` of the factors fitted so far.
        """
        model = cls(intercept, {})
        for factor, estimator in estimators.items():
            effects = model.score(df).groupBy(factor).agg(estimator.alias("effect"))
            model = cls(
                intercept, {**model.effects, factor: materialize(effects, "effects")}
            )
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Null is its own level, and unseen levels contribute zero."""
        df = df.withColumn("score", lit(self.intercept).cast("double"))
        for factor, effects in self.effects.items():
            df = skew_join(df, effects, factor, "left", match_nulls=True)
            df = df.withColumn("score", col("score") + zeroifnull("effect")).drop(
                "effect"
            )
        return df
