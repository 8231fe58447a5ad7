"""Packing of token sequences into fixed windows by a controlled mixture of sources.

Each source is a queue of documents.  In every round a source earns credit
for its target share of one window, and its queue is served up to there: a
document is cut where the credit ends, and its next part waits for the next
round.  As credit only adds up, the rounds of a document follow from the
tokens before it in its queue, and so does the order of service: no state has
to pass from one task to the next.  The served stream is cut at every window's
end, so all windows but the last are full, and each holds every source's share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored, with_start
from ledgerlens.llm.tokens import default_tokenizer, token_ids, wide

WINDOW_TOKENS = 2048
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "source string, ids binary")


def service_rates(sources: DataFrame, shares: dict[str, float] | None,
                  window: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``source, credit, since``, and the tokens served in all at the times when queues run empty.

    ``sources`` has ``source`` and ``tokens``.  From time ``since`` on, a source
    is served ``credit`` tokens in each unit of time.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    weights = {s: float(w) * window for s, w in (shares or {}).items() if w > 0}
    listed = sources.where(F.col("source").isin(list(weights))).collect() if weights else []
    credit, tokens = np.array([weights[r.source] for r in listed]), np.array([r.tokens for r in listed], float)
    times = np.unique(np.append(tokens / credit, 0.0))
    served = np.minimum(times[:, None] * credit, tokens).sum(1)
    since, rest = float(times[-1]), total - int(tokens.sum())
    if rest:
        times, served = np.append(times, since + rest / window), np.append(served, total)
    given = spark.createDataFrame([(r.source, weights[r.source], 0.0) for r in listed],
                                  "source string, credit double, since double")
    rates = sources.join(F.broadcast(given), "source", "left").select(
        "source", F.coalesce("credit", F.col("tokens") / max(rest, 1) * window).alias("credit"),
        F.coalesce("since", F.lit(since)).alias("since"))
    return rates, times, served


def service_order(queued: DataFrame, shares: dict[str, float] | None, window: int) -> DataFrame:
    """``row, parts``: the parts (``at, start, length``) of each document, ``at`` being their place in the served stream.

    ``queued`` has ``row`` (unique, its upper bits number the partition),
    ``source`` and ``n_tokens``.  ``shares`` are the sources' target shares of
    a window; without them each source gets its share of all tokens, and the
    mixture stays even to the end.  Sources that ``shares`` leaves out are
    served after all others, each by its share of what they hold.  Once a queue
    is empty, the others fill the windows in their own proportions.
    """
    spark = queued.sparkSession
    rates, times, served = service_rates(queued.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), shares, window)
    queues = with_start(queued.withColumn("part", F.shiftright("row", 33)), "n_tokens", "part", ["row"], "before",
                        group="source").join(rates, "source")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before, credit, since = (batch[c].to_numpy() for c in ("before", "credit", "since"))
            end = before + batch["n_tokens"].to_numpy()
            first, last = (np.floor(np.interp(since + q / credit, times, served) / window).astype(np.int64)
                           for q in (before, end))
            doc = np.repeat(np.arange(len(batch)), last - first + 1)
            turn = np.arange(len(doc)) - np.searchsorted(doc, doc)
            number = first[doc] + turn

            def due(rounds: np.ndarray) -> np.ndarray:
                """Tokens that the document's queue has been served when so many rounds are over."""
                tokens = np.floor((np.interp(rounds * float(window), served, times) - since[doc]) * credit[doc] + 1e-6)
                return np.clip(tokens.astype(np.int64), before[doc], end[doc])

            begin = np.where(turn == 0, before[doc], due(number))
            until = np.where(number == last[doc], end[doc], due(number + 1))
            yield pd.DataFrame({"row": batch["row"].to_numpy()[doc], "source": batch["source"].to_numpy()[doc],
                                "round": number, "begin": begin, "start": begin - before[doc],
                                "length": until - begin})[until > begin]

    parts = queues.select("row", "source", "n_tokens", "before", "credit", "since").mapInPandas(
        deal, "row long, source string, round long, begin long, start long, length long")
    # Rounds serve about one window of tokens, so equal spans of rounds are blocks of bounded size.
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    span = max(1, int(served[-1]) // window // blocks)
    placed = with_start(stored(parts.withColumn("block", F.floor(F.col("round") / span)), "packing-parts"), "length",
                        "block", ["round", "source", "begin"], "at")
    return placed.groupBy("row").agg(F.collect_list(F.struct("at", "start", "length")).alias("parts"))


def pieces_of(parts: pa.ListArray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``row, at, start, length`` of the runs of one document in one window, from each row's ``at, start, length``.

    Parts that follow each other in the stream too are one, until their window ends.
    """
    row, found = pc.list_parent_indices(parts).to_numpy(), parts.flatten()
    at, start, length = (pc.struct_field(found, c).to_numpy() for c in ("at", "start", "length"))
    order = np.lexsort((at, row))
    row, at, start, end = row[order], at[order], start[order], (at + length)[order]
    apart = (row[1:] != row[:-1]) | (at[1:] != end[:-1])
    first, last = np.append(True, apart)[:len(row)], np.append(apart, True)[:len(row)]
    row, at, start, end = row[first], at[first], start[first], end[last]
    n = (end - 1) // window - at // window + 1
    run = np.repeat(np.arange(len(at)), n)
    number = at[run] // window + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    begin, until = np.maximum(at[run], number * window), np.minimum(end[run], (number + 1) * window)
    return row[run], begin, start[run] + begin - at[run], until - begin


def pack(docs: DataFrame, tokenizer: str, shares: dict[str, float] | None = None, window: int = WINDOW_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs`` (``doc_id, text, source``) in windows of ``window`` tokens.

    Each row is a run of one document's ids that lies in one window
    (``sequence_id``) from ``offset`` on, with the ids in 32 bits.  A null or
    empty text is its end id alone; null ids and repeated rows are packed like
    any others; a null source is a queue of its own, shared with the empty name.
    """
    encoded = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        token_ids(F.col("text"), end_id, tokenizer).alias("ids"))
    rows = stored(encoded.select("*", (F.length("ids") / 2).cast("long").alias("n_tokens"),
                                 F.monotonically_increasing_id().alias("row")), "packing-ids")
    placed = rows.join(service_order(rows.select("row", "source", "n_tokens"), shares, window), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, start, length = pieces_of(batch.column("parts"), window)
            ids = [wide(i) for i in batch.column("ids").to_pylist()]
            pieces = [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (start + length).tolist())]
            doc_id, n_tokens, source = (batch.column(c).take(pa.array(row)) for c in ("doc_id", "n_tokens", "source"))
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(start), pa.array(length), pa.array(map(zlib.crc32, pieces), pa.int64()), n_tokens,
                 pa.array(at // window), pa.array(at % window), source, pa.array(pieces, pa.binary())],
                [c.split()[0] for c in PIECES.split(", ")])

    return placed.select(F.col("doc_id").cast("long"), "source", "ids", "n_tokens", "parts").mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the stored documents lies in the packed sequences."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer()).drop("source", "ids")
