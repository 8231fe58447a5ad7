"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns a DataFrame; all but the last return the columns of
``documents``.  Between stages the documents are written as Parquet, so every
stage starts from a stored table and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import decontaminate, linededup, packing, simhash, toxicity
from ledgerlens.llm.common import read_table, stored, unused
from ledgerlens.llm.tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, restored from disguised spelling, stays below the threshold."""
    score = toxicity.toxicity(docs, toxicity.training_labels(spark, sf_dir))
    return docs.where(score < toxicity.TOXIC)


def delete_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that were nothing else go."""
    before = unused(docs, "before")
    cut = linededup.delete_shared_lines(docs.withColumn(before, F.length("text")))
    emptied = F.coalesce((F.col(before) > 0) & (F.trim("text") == ""), F.lit(False))
    kept = cut.where(~emptied).drop(before)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents in fixed windows, sources mixed in proportion."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_shared_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
