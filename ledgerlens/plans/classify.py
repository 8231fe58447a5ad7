"""Telling users, bots and exchange wallets apart from their transfer behaviour.

Features are per-address aggregates of all token transfers (each event
once), computed as grouped aggregates on the executors; a random forest from
Spark ML is trained on addresses whose current label is user, bot or
exchange, with a seeded 20% of them held out for evaluation, and then labels
every other address seen in the transfers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import utc_day
from ledgerlens.operators.labels import current_labels
from ledgerlens.operators.ledger import ZERO_ADDRESS, unique_events
from ledgerlens.sources import Tables

# The behavioural classes the model learns; other labels are not training targets.
CLASSES = ["user", "bot", "exchange"]
HOLDOUT_SHARE = 0.2
SEED = 7

FEATURES = [
    "sent", "received", "log_sent", "log_received", "send_share", "out_partners", "in_partners",
    "partner_ratio", "active_days", "events_per_day", "contracts", "log_mean_out", "log_mean_in",
    "log_max_value", "hour_spread", "mean_gap_hours", "span_days", "round_share", "self_share",
    "minute_start_share", "log_value_sd", "trailing_zeros",
]


def distinct_counts(legs: DataFrame) -> DataFrame:
    """Per address: distinct partners of each direction, active days and token contracts.

    Each value is one small row, and repeats are folded before the shuffle, so an
    address costs as much as it has distinct values, and most have a handful.
    """
    names = ["out_partners", "in_partners", "active_days", "contracts"]
    partner = F.xxhash64("partner")
    values = F.array(
        F.struct(F.when(F.col("out") == 1, 0).otherwise(1).alias("kind"), partner.alias("value")),
        F.struct(F.lit(2).alias("kind"), F.unix_date(utc_day("evt_block_time")).cast("long").alias("value")),
        F.struct(F.lit(3).alias("kind"), F.xxhash64("contract_address").alias("value")),
    )
    seen = legs.select("address", F.inline(values)).distinct()
    return seen.groupBy("address").agg(*[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(names)])


def address_features(transfers: DataFrame) -> DataFrame:
    """One row per address (``0x`` lower-case hex) with behavioural features."""
    events = unique_events(transfers)
    value = F.col("value").cast("double")
    ends = F.array(
        F.struct(F.lit(1).alias("out"), F.col("from").alias("address"), F.col("to").alias("partner")),
        F.struct(F.lit(0).alias("out"), F.col("to").alias("address"), F.col("from").alias("partner")),
    )
    text = F.col("value").cast("string")
    zeros = (F.length(text) - F.length(F.regexp_replace(text, "0+$", ""))).alias("zeros")
    legs = events.select("contract_address", "evt_block_time", value.alias("v"), zeros, F.inline(ends)).where(
        F.col("address") != F.lit(ZERO_ADDRESS))
    sending = F.col("out") == 1
    hours = F.unix_micros("evt_block_time").cast("double") / F.lit(3.6e9)
    base = legs.groupBy("address").agg(
        F.sum("out").alias("sent"),
        F.sum(F.lit(1) - F.col("out")).alias("received"),
        F.avg(F.when(F.col("out") == 1, F.log1p("v"))).alias("log_mean_out"),
        F.avg(F.when(F.col("out") == 0, F.log1p("v"))).alias("log_mean_in"),
        F.max(F.log1p("v")).alias("log_max_value"),
        F.stddev_pop(F.hour("evt_block_time")).alias("hour_spread"),
        (F.max(hours) - F.min(hours)).alias("span_hours"),
        F.avg((F.pmod(F.col("v"), F.lit(1e18)) == 0).cast("double")).alias("round_share"),
        F.avg((F.col("address") == F.col("partner")).cast("double")).alias("self_share"),
        # scheduled senders fire at the top of a minute
        F.avg(F.when(sending, (F.second("evt_block_time") < 3).cast("double"))).alias("minute_start_share"),
        F.stddev_pop(F.when(sending, F.log10(F.col("v") + F.lit(1.0)))).alias("log_value_sd"),
        F.avg(F.when(sending, F.col("zeros"))).alias("trailing_zeros"),
    )
    n = F.col("sent") + F.col("received")
    feats = base.join(distinct_counts(legs), "address").select(
        F.lower(F.concat(F.lit("0x"), F.hex("address"))).alias("address"),
        "sent", "received", F.log1p("sent").alias("log_sent"), F.log1p("received").alias("log_received"),
        (F.col("sent") / n).alias("send_share"), "out_partners", "in_partners",
        ((F.col("out_partners") + F.col("in_partners")) / n).alias("partner_ratio"), "active_days",
        (n / F.col("active_days")).alias("events_per_day"), "contracts", "log_mean_out", "log_mean_in",
        "log_max_value", "hour_spread",
        # the mean gap between consecutive events is the span over the number of gaps
        F.try_divide(F.col("span_hours"), n - F.lit(1)).alias("mean_gap_hours"),
        (F.col("span_hours") / F.lit(24.0)).alias("span_days"), "round_share", "self_share",
        "minute_start_share", "log_value_sd", "trailing_zeros",
    )
    return feats.fillna(0.0, subset=FEATURES)


@dataclass
class Evaluation:
    accuracy: float
    recall: dict[str, float]
    evaluated: int


def training_labels(labels: DataFrame) -> DataFrame:
    return current_labels(labels, chain="bsc").where(F.col("label").isin(*CLASSES)).select(
        F.col("address_key").alias("address"), "label")


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeded split by a hash of the address, so it is stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64(F.lit(SEED), "address"), F.lit(1000)) / F.lit(1000.0)
    tagged = labelled.withColumn("_u", bucket)
    return tagged.where(F.col("_u") >= HOLDOUT_SHARE).drop("_u"), tagged.where(F.col("_u") < HOLDOUT_SHARE).drop("_u")


def train(train_rows: DataFrame) -> PipelineModel:
    """A forest in which every class weighs the same, however few labels it has."""
    counts = {r["label"]: r["count"] for r in train_rows.groupBy("label").count().collect()}
    weights = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, sum(counts.values()) / len(counts) / n)])
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", weightCol="weight", numTrees=60, maxDepth=8,
                                    featureSubsetStrategy="onethird", seed=SEED)
    return Pipeline(stages=[indexer, assembler, forest]).fit(train_rows.withColumn("weight", weights[F.col("label")]))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    classes = model.stages[0].labels
    scored = model.transform(rows)
    names = F.array(*[F.lit(c) for c in classes])
    return scored.select(
        "address", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("score"), *[c for c in rows.columns if c == "label"])


def evaluate(model: PipelineModel, holdout: DataFrame, min_sent: int = 5) -> Evaluation:
    rows = predict(model, holdout.where(F.col("sent") >= min_sent))
    stats = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum((F.col("label") == F.col("predicted")).cast("int")).alias("hit")).collect()
    total = sum(r["n"] for r in stats)
    hits = sum(r["hit"] for r in stats)
    return Evaluation(hits / total if total else float("nan"), {r["label"]: r["hit"] / r["n"] for r in stats}, total)


def classify(transfers: DataFrame, labels: DataFrame) -> tuple[DataFrame, Evaluation]:
    """(predictions for unlabelled addresses, evaluation on the held-out labelled ones)."""
    feats = address_features(transfers).checkpoint(eager=True)
    known = training_labels(labels)
    labelled = feats.join(known, "address")
    train_rows, holdout = split(labelled)
    model = train(train_rows)
    unlabelled = feats.join(known, "address", "left_anti")
    out = predict(model, unlabelled).select("address", F.col("predicted").alias("label"), "score")
    return out, evaluate(model, holdout)


def address_kind_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted kind (user, bot or exchange) and score of every unlabelled BSC address."""
    t = Tables(spark, tables_dir)
    predictions, _ = classify(t.transfers, t.labels)
    return predictions
