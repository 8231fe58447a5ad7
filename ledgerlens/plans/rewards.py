"""Rewards-feed reports: parsed responses, latest rewards, weekly history, feed health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.clock import as_utc, latest_time
from ledgerlens.functions.columns import utc_day, week_start
from ledgerlens.functions.rewards import reward_value, valid_json
from ledgerlens.sinks import stored
from ledgerlens.sources import Tables

# The chains whose rewards the dashboard reports, as the feed names them.
CHAINS = ("solana", "bsc")


def parse_responses(responses: DataFrame) -> DataFrame:
    """One typed row per stored response: validity, reward and week."""
    return responses.select(
        "fetched_at", "source", "http_status",
        valid_json("body").alias("valid_json"),
        reward_value("body").alias("reward"),
        week_start(utc_day("fetched_at")).alias("week_start"),
    )


def parse_reward_responses(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse every stored rewards response and store the typed table."""
    parsed = parse_responses(Tables(spark, tables_dir).responses)
    return stored(spark, parsed, "parsed_reward_responses", output_path)


def rewards_clock(responses: DataFrame) -> datetime:
    """Default ``as_of``: the newest fetch."""
    latest = latest_time(responses, "fetched_at")
    if latest is None:
        raise ValueError("no reward responses; pass as_of explicitly")
    return latest


def latest_rewards_report(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Reward of each chain's latest response at or before ``as_of``, and their sum; one row."""
    as_of = as_utc(as_of)
    recent = responses.where(F.col("source").isin(*CHAINS) & (F.col("fetched_at") <= F.lit(as_of)))
    parsed = recent.select("source", "fetched_at", reward_value("body").alias("reward"))
    latest = parsed.groupBy("source").agg(F.max(F.struct("fetched_at", "reward")).alias("r")).select(
        "source", F.col("r.reward").alias("reward"))
    per_chain = [F.max(F.when(F.col("source") == c, F.col("reward"))).alias(f"rewards_{c}") for c in CHAINS]
    day = as_of.date()
    return latest.agg(F.sum("reward").alias("rewards_total"), *per_chain).select(
        week_start(F.lit(day)).alias("week_start_utc"), "rewards_total", "rewards_solana", "rewards_bsc",
        F.lit(as_of).alias("fetched_at_utc"),
    )


def latest_rewards(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Latest reported rewards on Solana and BSC and their total, stamped with the run's week and time."""
    responses = Tables(spark, tables_dir).responses
    return latest_rewards_report(responses, as_of or rewards_clock(responses))


def weekly_rewards(responses: DataFrame) -> DataFrame:
    """Per (week, chain): fetch counts and the reward of the week's last successful fetch."""
    parsed = parse_responses(responses.where(F.col("source").isin(*CHAINS)))
    ok = F.col("reward").isNotNull()
    best = F.max(F.when(ok, F.struct("fetched_at", "reward"))).alias("best")
    return parsed.groupBy("week_start", "source").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~ok, F.lit(1))).alias("failed"),
        best,
    ).select("week_start", "source", "fetches", "failed", F.col("best.reward").alias("reward"),
             F.col("best.fetched_at").alias("last_fetched_at"))


def weekly_reward_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward per week and chain from the last successful fetch of the week."""
    return weekly_rewards(Tables(spark, tables_dir).responses)


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per (day, source as stored): fetches, error statuses, invalid bodies and missing rewards."""
    parsed = parse_responses(responses)
    return parsed.groupBy(utc_day("fetched_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("error_status"),
        F.count(F.when(~F.col("valid_json"), F.lit(1))).alias("invalid_json"),
        F.count(F.when(F.col("reward").isNull(), F.lit(1))).alias("no_reward"),
    )


def reward_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the rewards feed per source."""
    return fetch_health(Tables(spark, tables_dir).responses)


# A response's reward in DuckDB: a JSON number, or a string holding a number.
REWARD_SQL = """(CASE WHEN json_valid(body) THEN
  CASE WHEN json_type(body, '$.rewards') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(body, '$.rewards') AS DOUBLE)
       WHEN json_type(body, '$.rewards') = 'VARCHAR'
         THEN TRY_CAST(trim(json_extract_string(body, '$.rewards')) AS DOUBLE)
  END END)"""
WEEK_SQL = "(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(isodow(CAST(timezone('UTC', fetched_at) AS DATE)) - 1 AS INTEGER))"

PARSE_REWARD_RESPONSES_SQL = f"""
SELECT fetched_at, source, http_status, json_valid(body) AS valid_json, {REWARD_SQL} AS reward, {WEEK_SQL} AS week_start
FROM reward_responses
"""

LATEST_REWARDS_SQL = f"""
WITH clock AS (SELECT max(fetched_at) AS t FROM reward_responses),
p AS (
  SELECT source, fetched_at, {REWARD_SQL} AS reward FROM reward_responses, clock
  WHERE source IN ('solana', 'bsc') AND fetched_at <= clock.t
),
latest AS (
  SELECT source, reward FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, reward DESC NULLS LAST) AS rn FROM p
  ) WHERE rn = 1
),
tot AS (
  SELECT sum(reward) AS rewards_total, max(CASE WHEN source = 'solana' THEN reward END) AS rewards_solana,
         max(CASE WHEN source = 'bsc' THEN reward END) AS rewards_bsc FROM latest
)
SELECT CAST(timezone('UTC', clock.t) AS DATE) - CAST(isodow(CAST(timezone('UTC', clock.t) AS DATE)) - 1 AS INTEGER)
         AS week_start_utc,
       rewards_total, rewards_solana, rewards_bsc, clock.t AS fetched_at_utc
FROM tot, clock
"""

WEEKLY_REWARD_HISTORY_SQL = f"""
WITH p AS (
  SELECT source, fetched_at, {WEEK_SQL} AS week_start, {REWARD_SQL} AS reward
  FROM reward_responses WHERE source IN ('solana', 'bsc')
),
best AS (
  SELECT week_start, source, reward, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY week_start, source ORDER BY fetched_at DESC, reward DESC) AS rn
    FROM p WHERE reward IS NOT NULL
  ) WHERE rn = 1
),
agg AS (
  SELECT week_start, source, count(*) AS fetches, count(*) FILTER (WHERE reward IS NULL) AS failed
  FROM p GROUP BY 1, 2
)
SELECT agg.week_start, agg.source, fetches, failed, best.reward, best.fetched_at AS last_fetched_at
FROM agg LEFT JOIN best USING (week_start, source)
"""

REWARD_FETCH_HEALTH_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, source, count(*) AS fetches,
       count(*) FILTER (WHERE http_status <> 200) AS error_status,
       count(*) FILTER (WHERE NOT json_valid(body)) AS invalid_json,
       count(*) FILTER (WHERE {REWARD_SQL} IS NULL) AS no_reward
FROM reward_responses GROUP BY 1, 2
"""
