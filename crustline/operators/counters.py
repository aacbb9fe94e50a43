"""Incrementally update stored counts without a full recount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit


def apply_count_deltas(
    stored_df: DataFrame, deltas_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated counts for only the keys in ``deltas_df``, summing its non-key columns."""
    count_columns = [name for name in deltas_df.columns if name not in key]
    return (
        deltas_df.withColumn("touched", lit(True))
        .unionByName(stored_df.select(*deltas_df.columns, lit(False).alias("touched")))
        .groupBy(*key)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            bool_or("touched").alias("touched")
        )
        .filter("touched")
        .drop("touched")
    )
