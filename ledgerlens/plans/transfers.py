"""BSC transfer reports: issuance, activity, address spans, large transfers, sizes, flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.columns import hex_address, utc_day, utc_month
from ledgerlens.operators.labels import attach_label, current_labels
from ledgerlens.operators.ledger import ZERO_ADDRESS, contract_transfers, unique_events
from ledgerlens.operators.sketches import approximate_quantiles, exact_quantiles
from ledgerlens.plans import sql
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import bsc_contracts, stable_token


def _zero() -> Column:
    return F.lit(ZERO_ADDRESS)


def _scale(contracts: list[tuple[bytes, int | None]]) -> Column:
    """Divisor of each contract's raw amounts: 10^decimals, or 1 when decimals are unknown."""
    expr = F.lit(1.0)
    for contract, decimals in contracts:
        expr = F.when(F.col("contract_address") == F.lit(contract), F.lit(float(10 ** (decimals or 0)))).otherwise(expr)
    return expr


def _token_events(t: Tables, roles: tuple[str, ...] = ("stable", "staked")) -> tuple[DataFrame, list]:
    contracts = bsc_contracts(t.registry, roles)
    return unique_events(contract_transfers(t.transfers, [c for c, _ in contracts])), contracts


def mint_burn(events: DataFrame, contracts: list[tuple[bytes, int | None]]) -> DataFrame:
    """Per (contract, day) with a mint or burn: counts, scaled amounts and net issuance."""
    is_mint, is_burn = F.col("from") == _zero(), F.col("to") == _zero()
    scale = _scale(contracts)
    agg = (
        events.where(is_mint | is_burn)
        .groupBy("contract_address", utc_day("evt_block_time").alias("day"))
        .agg(
            F.count(F.when(is_mint, 1)).alias("mints"),
            F.count(F.when(is_burn, 1)).alias("burns"),
            F.sum(F.when(is_mint, F.col("value")).otherwise(F.lit(0))).alias("minted_raw"),
            F.sum(F.when(is_burn, F.col("value")).otherwise(F.lit(0))).alias("burned_raw"),
        )
    )
    minted = F.col("minted_raw").cast("double") / scale
    burned = F.col("burned_raw").cast("double") / scale
    return agg.select(hex_address("contract_address").alias("contract_address"), "day", "mints", "burns",
                      minted.alias("minted"), burned.alias("burned"), (minted - burned).alias("net_issuance"))


def daily_mint_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens issued and destroyed per day on BSC for the stable and staked contracts."""
    events, contracts = _token_events(Tables(spark, tables_dir))
    return mint_burn(events, contracts)


def _sided_legs(events: DataFrame) -> DataFrame:
    """One row per event end: ``side`` is 'from' or 'to'."""
    ends = F.array(
        F.struct(F.lit("from").alias("side"), F.col("from").alias("address")),
        F.struct(F.lit("to").alias("side"), F.col("to").alias("address")),
    )
    return events.select("contract_address", "evt_block_time", "value", F.inline(ends))


def transfer_activity(events: DataFrame) -> DataFrame:
    """Per (contract, day): events, raw volume and distinct senders, receivers and addresses.

    Distinct counts are two-level aggregates - first per (contract, day,
    address), then per (contract, day) - so hot addresses are folded before
    the second shuffle and no row is replicated per distinct column.
    """
    per_address = (
        _sided_legs(events)
        .groupBy("contract_address", utc_day("evt_block_time").alias("day"), "address")
        .agg(
            F.max((F.col("side") == "from").cast("int")).alias("sent"),
            F.max((F.col("side") == "to").cast("int")).alias("received"),
            F.count(F.when(F.col("side") == "to", 1)).alias("events"),
            F.sum(F.when(F.col("side") == "to", F.col("value"))).alias("volume"),
        )
    )
    real = F.col("address") != _zero()
    return per_address.groupBy("contract_address", "day").agg(
        F.sum("events").alias("transfers"),
        F.sum("volume").alias("volume"),
        F.count(F.when(real & (F.col("sent") == 1), 1)).alias("senders"),
        F.count(F.when(real & (F.col("received") == 1), 1)).alias("receivers"),
        F.count(F.when(real, 1)).alias("active_addresses"),
    ).select(hex_address("contract_address").alias("contract_address"), "day", "transfers",
             F.col("volume").cast("decimal(38,0)").alias("volume"), "senders", "receivers", "active_addresses")


def daily_transfer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfer counts, raw volume and distinct active addresses per contract."""
    events, _ = _token_events(Tables(spark, tables_dir))
    return transfer_activity(events)


def activity_spans(events: DataFrame) -> DataFrame:
    """Per (contract, address): first/last seen, active days, sends and receipts."""
    daily = (
        _sided_legs(events)
        .groupBy("contract_address", "address", utc_day("evt_block_time").alias("day"))
        .agg(
            F.min("evt_block_time").alias("first_seen"),
            F.max("evt_block_time").alias("last_seen"),
            F.count(F.when(F.col("side") == "from", 1)).alias("sent"),
            F.count(F.when(F.col("side") == "to", 1)).alias("received"),
            F.sum(F.when(F.col("side") == "from", F.col("value")).otherwise(F.lit(0))).alias("sent_value"),
            F.sum(F.when(F.col("side") == "to", F.col("value")).otherwise(F.lit(0))).alias("received_value"),
        )
    )
    return daily.groupBy("contract_address", "address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum("sent_value").cast("decimal(38,0)").alias("sent_value"),
        F.sum("received_value").cast("decimal(38,0)").alias("received_value"),
    ).select(hex_address("contract_address").alias("contract_address"), hex_address("address").alias("address"),
             "first_seen", "last_seen", "active_days", "sent", "received", "sent_value", "received_value")


def address_activity_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime activity summary of every BSC address per stable or staked contract."""
    events, _ = _token_events(Tables(spark, tables_dir))
    return activity_spans(events)


def monthly_largest(events: DataFrame, decimals: int, n: int = 20) -> DataFrame:
    """The ``n`` largest events of each UTC month.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per month in each
    task before the shuffle, so a busy month never lands whole in one task.
    """
    w = Window.partitionBy("month").orderBy(F.desc("value"), "evt_tx_hash", "evt_index")
    ranked = events.withColumn("month", utc_month("evt_block_time")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "month", F.col("rank").cast("int").alias("rank"), hex_address("evt_tx_hash").alias("tx_hash"), "evt_index",
        "evt_block_time", hex_address("from").alias("from_address"), hex_address("to").alias("to_address"),
        (F.col("value").cast("double") / F.lit(float(10 ** decimals))).alias("tokens"),
    )


def _stable_events(t: Tables) -> tuple[DataFrame, int]:
    tok = stable_token(t.registry)
    return unique_events(contract_transfers(t.transfers, tok.contract)), tok.decimals or 0


def whale_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest stable-token transfers of each month on BSC."""
    events, decimals = _stable_events(Tables(spark, tables_dir))
    return monthly_largest(events, decimals)


def transfer_sizes(events: DataFrame, decimals: int) -> DataFrame:
    return events.select(utc_day("evt_block_time").alias("day"),
                         (F.col("value").cast("double") / F.lit(float(10 ** decimals))).alias("size"))


def daily_transfer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily median, 90th percentile and maximum of stable-token transfer sizes."""
    events, decimals = _stable_events(Tables(spark, tables_dir))
    sizes = transfer_sizes(events, decimals)
    q = exact_quantiles(sizes, ["day"], "size", {"p50": 0.5, "p90": 0.9})
    top = sizes.groupBy("day").agg(F.max("size").alias("max_size"))
    return q.join(top, "day").select("day", F.col("n").alias("transfers"), "p50", "p90", "max_size")


def approx_transfer_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily 50th, 90th and 99th percentile sizes, each within 1% relative, from a log-bucket sketch."""
    events, decimals = _stable_events(Tables(spark, tables_dir))
    q = approximate_quantiles(transfer_sizes(events, decimals), ["day"], "size",
                              {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy=0.004)
    return q.select("day", F.col("n").alias("transfers"), "p50", "p90", "p99")


def anomalies(events: DataFrame, decimals: int, window_days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Days whose volume is more than ``threshold`` trailing standard deviations from the trailing mean.

    The dense day series has one row per calendar day between the first and
    last event, so the unpartitioned window over it is bounded by the range.
    """
    daily = events.groupBy(utc_day("evt_block_time").alias("day")).agg(F.sum("value").alias("raw"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    dense = days.join(F.broadcast(daily), "day", "left").select(
        "first", "day", F.coalesce(F.col("raw").cast("double") / F.lit(float(10 ** decimals)), F.lit(0.0)).alias("volume"))
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    stats = dense.select("first", "day", "volume", F.avg("volume").over(w).alias("trailing_mean"),
                         F.stddev_pop("volume").over(w).alias("trailing_std"))
    z = F.when(F.col("trailing_std") != 0, (F.col("volume") - F.col("trailing_mean")) / F.col("trailing_std"))
    return stats.where(F.col("day") >= F.date_add("first", window_days)).select(
        "day", "volume", "trailing_mean", "trailing_std", z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_anomaly"))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stable-token volume is far from its trailing 30-day norm."""
    events, decimals = _stable_events(Tables(spark, tables_dir))
    return anomalies(events, decimals)


def flows_between_labels(events: DataFrame, labels: DataFrame, decimals: int) -> DataFrame:
    """Per (day, from label, to label): transfer count and tokens.

    Events are first folded per (day, from, to) so the label joins see one
    row per address pair and day rather than one per event.
    """
    pairs = events.groupBy(utc_day("evt_block_time").alias("day"), "from", "to").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("raw"))
    current = current_labels(labels, chain="bsc")
    pairs = pairs.withColumn("from_hex", hex_address("from")).withColumn("to_hex", hex_address("to"))
    labelled = attach_label(attach_label(pairs, current, "from_hex", "from_label"), current, "to_hex", "to_label")
    return labelled.groupBy("day", "from_label", "to_label").agg(
        F.sum("n").alias("transfers"), F.sum("raw").alias("raw")).select(
        "day", "from_label", "to_label", "transfers",
        (F.col("raw").cast("double") / F.lit(float(10 ** decimals))).alias("tokens"))


def labelled_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stable-token flows between classes of addresses."""
    t = Tables(spark, tables_dir)
    events, decimals = _stable_events(t)
    return flows_between_labels(events, t.labels, decimals)


_TOKEN_CONTRACTS = "(SELECT unhex(substr(address, 3)) FROM token_registry WHERE chain = 'bsc' AND role IN ('stable', 'staked'))"
_TOKEN_EVENTS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS copy_no
    FROM token_transfers WHERE contract_address IN {_TOKEN_CONTRACTS}
  ) WHERE copy_no = 1"""
_ZERO = "unhex('0000000000000000000000000000000000000000')"

DAILY_MINT_BURN_SQL = f"""
WITH ev AS ({_TOKEN_EVENTS}),
reg AS (SELECT unhex(substr(address, 3)) AS c, coalesce(power(10, decimals), 1) AS scale
        FROM token_registry WHERE chain = 'bsc' AND role IN ('stable', 'staked')),
agg AS (
  SELECT contract_address, {sql.utc_date('evt_block_time')} AS day,
         count(*) FILTER (WHERE "from" = {_ZERO}) AS mints, count(*) FILTER (WHERE "to" = {_ZERO}) AS burns,
         coalesce(sum(value) FILTER (WHERE "from" = {_ZERO}), 0) AS m, coalesce(sum(value) FILTER (WHERE "to" = {_ZERO}), 0) AS b
  FROM ev WHERE "from" = {_ZERO} OR "to" = {_ZERO} GROUP BY 1, 2
)
SELECT '0x' || hex(contract_address) AS contract_address, day, mints, burns,
       CAST(m AS DOUBLE) / scale AS minted, CAST(b AS DOUBLE) / scale AS burned,
       CAST(m AS DOUBLE) / scale - CAST(b AS DOUBLE) / scale AS net_issuance
FROM agg JOIN reg ON agg.contract_address = reg.c
"""

DAILY_TRANSFER_ACTIVITY_SQL = f"""
WITH ev AS ({_TOKEN_EVENTS}),
ends AS (
  SELECT contract_address, {sql.utc_date('evt_block_time')} AS day, "from" AS address, 'from' AS side FROM ev
  UNION ALL
  SELECT contract_address, {sql.utc_date('evt_block_time')} AS day, "to" AS address, 'to' AS side FROM ev
),
counts AS (
  SELECT contract_address, day, count(DISTINCT address) FILTER (WHERE side = 'from' AND address <> {_ZERO}) AS senders,
         count(DISTINCT address) FILTER (WHERE side = 'to' AND address <> {_ZERO}) AS receivers,
         count(DISTINCT address) FILTER (WHERE address <> {_ZERO}) AS active_addresses
  FROM ends GROUP BY 1, 2
),
vol AS (
  SELECT contract_address, {sql.utc_date('evt_block_time')} AS day, count(*) AS transfers, sum(value) AS volume
  FROM ev GROUP BY 1, 2
)
SELECT '0x' || hex(contract_address) AS contract_address, day, transfers, CAST(volume AS DECIMAL(38,0)) AS volume,
       senders, receivers, active_addresses
FROM vol JOIN counts USING (contract_address, day)
"""

ADDRESS_ACTIVITY_SPANS_SQL = f"""
WITH ev AS ({_TOKEN_EVENTS}),
ends AS (
  SELECT contract_address, "from" AS address, evt_block_time, value, 1 AS s, 0 AS r FROM ev
  UNION ALL
  SELECT contract_address, "to" AS address, evt_block_time, value, 0 AS s, 1 AS r FROM ev
)
SELECT '0x' || hex(contract_address) AS contract_address, '0x' || hex(address) AS address,
       min(evt_block_time) AS first_seen, max(evt_block_time) AS last_seen,
       count(DISTINCT {sql.utc_date('evt_block_time')}) AS active_days, sum(s) AS sent, sum(r) AS received,
       CAST(coalesce(sum(value) FILTER (WHERE s = 1), 0) AS DECIMAL(38,0)) AS sent_value,
       CAST(coalesce(sum(value) FILTER (WHERE r = 1), 0) AS DECIMAL(38,0)) AS received_value
FROM ends GROUP BY contract_address, address
"""

WHALE_TRANSFERS_SQL = f"""
WITH ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
r AS (
  SELECT *, date_trunc('month', {sql.utc_date('evt_block_time')}) AS month,
         row_number() OVER (PARTITION BY date_trunc('month', {sql.utc_date('evt_block_time')})
                            ORDER BY value DESC, evt_tx_hash, evt_index) AS rank
  FROM ev
)
SELECT CAST(month AS DATE) AS month, CAST(rank AS INTEGER) AS rank, '0x' || hex(evt_tx_hash) AS tx_hash, evt_index,
       evt_block_time, '0x' || hex("from") AS from_address, '0x' || hex("to") AS to_address,
       CAST(value AS DOUBLE) / 1e18 AS tokens
FROM r WHERE rank <= 20
"""

DAILY_TRANSFER_QUANTILES_SQL = f"""
WITH ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
s AS (SELECT {sql.utc_date('evt_block_time')} AS day, CAST(value AS DOUBLE) / 1e18 AS size FROM ev),
r AS (SELECT day, size, row_number() OVER (PARTITION BY day ORDER BY size) AS i, count(*) OVER (PARTITION BY day) AS n FROM s)
SELECT day, max(n) AS transfers,
       min(size) FILTER (WHERE i >= ceil(0.5 * n)) AS p50,
       min(size) FILTER (WHERE i >= ceil(0.9 * n)) AS p90,
       max(size) AS max_size
FROM r GROUP BY day
"""

VOLUME_ANOMALIES_SQL = f"""
WITH ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
daily AS (SELECT {sql.utc_date('evt_block_time')} AS day, sum(value) AS raw FROM ev GROUP BY 1),
days AS (
  SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM daily), (SELECT max(day) FROM daily) + 1,
                                           INTERVAL 1 DAY) t(d)
),
dense AS (SELECT days.day, coalesce(CAST(raw AS DOUBLE) / 1e18, 0) AS volume FROM days LEFT JOIN daily USING (day)),
stats AS (
  SELECT day, volume,
         avg(volume) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_pop(volume) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS trailing_std
  FROM dense
)
SELECT day, volume, trailing_mean, trailing_std,
       CASE WHEN trailing_std <> 0 THEN (volume - trailing_mean) / trailing_std END AS z,
       coalesce(abs(CASE WHEN trailing_std <> 0 THEN (volume - trailing_mean) / trailing_std END) > 3, false) AS is_anomaly
FROM stats WHERE day >= (SELECT min(day) FROM daily) + 30
"""

CURRENT_BSC_LABELS_SQL = """
  SELECT lower(address) AS k, label FROM (
    SELECT address, label, row_number() OVER (PARTITION BY lower(address) ORDER BY labelled_at DESC, label) AS rn
    FROM account_labels WHERE chain = 'bsc'
  ) WHERE rn = 1"""

LABELLED_FLOWS_SQL = f"""
WITH ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
lab AS ({CURRENT_BSC_LABELS_SQL})
SELECT {sql.utc_date('evt_block_time')} AS day, coalesce(f.label, 'unlabelled') AS from_label,
       coalesce(t.label, 'unlabelled') AS to_label, count(*) AS transfers, CAST(sum(value) AS DOUBLE) / 1e18 AS tokens
FROM ev LEFT JOIN lab f ON f.k = lower('0x' || hex(ev."from")) LEFT JOIN lab t ON t.k = lower('0x' || hex(ev."to"))
GROUP BY 1, 2, 3
"""
