"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A file is a row of records.  Each record is, all little-endian:

==========================  =====================================================
8 bytes                     length of the payload
4 bytes                     masked CRC-32 of those 8 bytes
payload                     1 byte: 1 if the document has an id; 8 bytes: the id;
                            then the token ids, 2 bytes each
4 bytes                     masked CRC-32 of the payload
==========================  =====================================================

Masking keeps a checksum of data that holds checksums from going blind.
Beside the record files lies ``index``, a Parquet table with the file, offset
and length of every record.  Files are written by the tasks themselves to a
folder that all executors share.  Each attempt of a task has a file of its
own, and the index names the files of the attempts that counted.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import read_table
from ledgerlens.llm.tokens import default_tokenizer, wide, word_tokenizer
from ledgerlens.session import output_dir

END_ID = 2
INDEX = "shard int, file string, position long, doc_id long, offset long, length long, n_tokens long"
SEQUENCES = "doc_id long, start long, ids binary"


def masked(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc_id: int | None, ids: bytes) -> bytes:
    payload = struct.pack("<?q", doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_record(source) -> tuple[int | None, bytes] | None:
    """The next record of an open file, checked; None at its end."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = source.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked(body[:size]):
        raise ValueError("damaged record")
    known, doc_id = struct.unpack("<?q", body[:9])
    return (doc_id if known else None), body[9:size]


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names by URI or plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``), write them in ascending ``doc_id`` order, and return the index.

    Null ids come first, rows that repeat an id follow one another in order of
    their text, and a null or empty text is the end id alone.  Each partition
    becomes one file.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encoder = TaskContext.get(), word_tokenizer(tokenizer)
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        name = f"records-{task.partitionId():06d}-{task.taskAttemptId()}"
        offset = position = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode_documents(batch["text"], end_id)):
                    record = framed(None if doc_id is pd.NA else int(doc_id), ids)
                    out.write(record)
                    rows.append((task.partitionId(), name, position, doc_id, offset, len(record), len(ids) // 2))
                    offset, position = offset + len(record), position + 1
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def n_files(index: DataFrame) -> int:
    """How many tasks should read records: as many as wrote them.

    The rows that tell a task what to read are tiny, so Spark would put them all in one.
    """
    return max(1, index.select("file").distinct().count())


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids``: every record in file order, with the number of ids before it and its ids in 32 bits."""
    index = read_index(spark, folder)
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"))
    past = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = opened(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as source:
                    rows, held = [], 0
                    while record := read_record(source):
                        rows.append((record[0], start, wide(record[1])))
                        start, held = start + len(record[1]) // 2, held + len(record[1])
                        if held > 1 << 22:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    return starts.repartitionByRange(n_files(index), "start").mapInPandas(read, SEQUENCES)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """``doc_id, ids``: every record once, in a random order that ``seed`` fixes, each read at its offset."""
    order = F.xxhash64("shard", "position", F.lit(seed))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = opened(folder)
        for batch in batches:
            rows: dict[int, tuple] = {}
            for name, part in batch.reset_index(drop=True).groupby("file"):
                with store.open_input_file(f"{root}/{name}") as source:
                    for row, offset in zip(part.index, part["offset"]):
                        source.seek(offset)
                        doc_id, ids = read_record(source)
                        rows[row] = (doc_id, 0, wide(ids))
            yield _frame([rows[i] for i in sorted(rows)]).drop(columns="start")

    index = read_index(spark, folder).select("file", "offset", order.alias("order"))
    return index.repartitionByRange(n_files(index), "order").sortWithinPartitions("order").mapInPandas(read, "doc_id long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored documents as token records, and report from the files what each document's record holds."""
    folder = output_dir(spark, "token-records")
    write_documents(read_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return read_records(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
