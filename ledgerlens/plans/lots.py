"""How long tokens stay with an address before it sends them on, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import hex_address, utc_day
from ledgerlens.operators.ledger import ZERO_ADDRESS, contract_transfers, earliest_events
from ledgerlens.operators.running import running
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import stable_token

ORDER = ["evt_block_time", "evt_index", "evt_tx_hash"]
AMOUNT = "decimal(38,0)"
DAY_MICROS = 86_400e6


def queue_positions(events: DataFrame) -> DataFrame:
    """``address, received, start, end`` and the event, for each receipt and each sending of an address.

    All tokens that an address ever received stand in one line.  A receipt covers
    its piece of the line and a sending the next piece not yet sent.  What was
    sent without being there is left out for good: it is the most by which the
    sum of all sendings ever exceeded that of all receipts so far.
    """
    zero = F.lit(ZERO_ADDRESS)
    side = lambda column, received: F.struct(F.col(column).alias("address"), F.lit(received).alias("received"))
    legs = events.select(*ORDER, "value", F.inline(F.array(side("to", True), side("from", False)))).where(F.col("address") != zero)
    legs = legs.withColumn("day", utc_day("evt_block_time"))
    got, sent = (F.when(F.col("received") == r, F.col("value")).otherwise(F.lit(0)).cast(AMOUNT) for r in (True, False))
    summed = running(legs, ["address"], "day", ORDER, {"all_received": got, "all_sent": sent})
    lack = F.when(~F.col("received"), F.col("all_sent") - F.col("all_received"))
    lacking = running(summed, ["address"], "day", ORDER, {"lacked": lack}, "max", before=True)
    none = F.lit(0).cast(AMOUNT)
    lacked = F.greatest("lacked", none)
    start = F.when(F.col("received"), F.col("all_received") - F.col("value")).otherwise(F.col("all_sent") - F.col("value") - lacked)
    end = F.when(F.col("received"), F.col("all_received")).otherwise(F.col("all_sent") - F.greatest(lacked, lack))
    return lacking.select("address", "received", *ORDER, "value", start.cast(AMOUNT).alias("start"), end.cast(AMOUNT).alias("end"))


def holding_times(events: DataFrame) -> DataFrame:
    """Each event not sent by the zero address, with how much of it the sender had and how long.

    ``events`` have positive values and no self-transfers.  A receipt and a
    sending share tokens from the later of their starts on, so it is enough to
    look at each start for the last receipt and the last sending before it.
    """
    checkpoint_dir(events.sparkSession)
    line = queue_positions(events).checkpoint()
    piece = F.struct("end", F.col("evt_block_time").alias("at"), *ORDER[1:])
    # Parts of the line as they lie in the partitions, so that a busy address has many.
    ranged = line.where("end > start").repartitionByRange("address", "start", "received").select(
        "address", "start", "received", piece.alias("piece"), F.spark_partition_id().alias("part")).checkpoint()
    met = running(ranged, ["address"], "part", ["start", "received"], {
        "lot": F.when(F.col("received"), F.col("piece")), "sending": F.when(~F.col("received"), F.col("piece"))}, "last")
    amount = F.least("lot.end", "sending.end") - F.col("start")
    days = (F.unix_micros("sending.at") - F.unix_micros("lot.at")) / DAY_MICROS
    shared = met.where("lot is not null and sending is not null").select(
        "sending.evt_tx_hash", "sending.evt_index", amount.cast("double").alias("amount"), days.alias("days")).where("amount > 0")
    times = shared.groupBy("evt_tx_hash", "evt_index").agg(
        (F.sum(F.col("amount") * F.col("days")) / F.sum("amount")).alias("mean_held_days"), F.max("days").alias("longest_held_days"))
    return line.where("not received").join(times, ["evt_tx_hash", "evt_index"], "left").select(
        hex_address("evt_tx_hash").alias("tx_hash"), "evt_index", hex_address("address").alias("address"),
        F.col("evt_block_time").alias("sent_at"), F.col("value").alias("sent"), (F.col("end") - F.col("start")).cast(AMOUNT).alias("matched"),
        "mean_held_days", "longest_held_days")


def token_holding_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stable tokens stay with a BSC address before it sends them on."""
    t = Tables(spark, tables_dir)
    events = earliest_events(contract_transfers(t.transfers, stable_token(t.registry).contract))
    return holding_times(events.where((F.col("value") > 0) & (F.col("from") != F.col("to"))))
