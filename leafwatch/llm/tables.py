"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leafwatch.session import snapshot_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps neither repeat the work behind ``df`` nor depend on any executor.
    """
    return snapshot_table(df.sparkSession, df, name)
