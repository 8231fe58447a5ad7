"""Address labels: the current label of each address."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

UNLABELLED = "unlabelled"


def current_labels(labels: DataFrame, chain: str | None = "bsc") -> DataFrame:
    """``address_key, label``: each address's newest label (ties: alphabetically first).

    ``address_key`` is the lower-cased address, so hex addresses match in any
    case.  Pass ``chain=None`` to use rows of every chain.
    """
    rows = labels if chain is None else labels.where(F.col("chain") == chain)
    newest = F.min(F.struct(F.negative(F.unix_micros("labelled_at")).alias("age"), F.col("label"))).alias("pick")
    return rows.groupBy(F.lower("address").alias("address_key")).agg(newest).select("address_key", "pick.label")


def attach_label(df: DataFrame, labels: DataFrame, address_col: str, alias: str) -> DataFrame:
    """Add ``alias``: the current label of text address ``address_col``, or 'unlabelled'."""
    keyed = labels.select(F.col("address_key").alias(f"{alias}_key"), F.col("label").alias(alias))
    joined = df.join(keyed, F.lower(F.col(address_col)) == F.col(f"{alias}_key"), "left").drop(f"{alias}_key")
    return joined.withColumn(alias, F.coalesce(F.col(alias), F.lit(UNLABELLED)))
