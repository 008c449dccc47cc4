"""Sum-of-squares packing of documents into training sequences of bounded length.

Documents are cut only where they are longer than a sequence.  Pieces are placed from long to
short; each goes into the open sequence for which the squared counts of open sequences per
residual gap become smallest, and a new sequence opens only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import default_tokenizer, read_definition, word_ids
from fleetlens.sources.workspace import materialize

CAPACITY = 4096
END_ID = 1
PIECES_PER_TASK = 32_768
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts and checksums of every document's pieces of at most `capacity` tokens.

    Each document is its text's ids and END_ID; null and empty texts are END_ID alone.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(definition), END_ID.to_bytes(4, "little")
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(encoder.of(text.as_py()) + end)
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    found.append((doc_id, at // (4 * capacity), at // 4, len(part) // 4,
                                  zlib.crc32(part)))
            columns = zip(*found) if found else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; `lengths` are 1 to `capacity`."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        gaps = np.flatnonzero(open_count[size:]) + size
        if len(gaps):
            change = open_count[gaps - size] - open_count[gaps]
            change[gaps == size] = -open_count[size] - 1  # a full sequence leaves no gap to count
            gap = int(gaps[change.argmin()])
            target = waiting[gap].pop()
            open_count[gap] -= 1
        else:
            gap, target = capacity, opened
            opened += 1
        sequence[at], offset[at] = target, capacity - gap
        if gap > size:
            waiting[gap - size].append(target)
            open_count[gap - size] += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), sequence_id and offset.  Offsets in a
    sequence have no gaps.  Groups of about PIECES_PER_TASK pieces are packed independently, each
    leaving less than one sequence's worth of room on typical lengths.  Repeated rows are packed
    each time; an empty table gives an empty result.
    """
    cut = materialize(pieces(docs, tokenizer_path, capacity), "token_pieces")
    groups = max(1, round(cut.count() / PIECES_PER_TASK))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=False)
        sequence, offset = place(frame["length"].to_numpy(), capacity)
        group = frame.pop("part").iloc[0]
        return frame.assign(sequence_id=sequence * groups + group, offset=offset)

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return (cut.withColumn("part", part).groupBy("part")
            .applyInPandas(run, PIECE_SCHEMA + ", sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
