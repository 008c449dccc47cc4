"""Token files: equal-length sequences in the Arrow IPC file format.

A file holds record batches with three columns: `ids`, a fixed-size list of token ids; `mask`, a
fixed-size list that is false on padding; and `documents`, the parts of documents in the sequence
as (doc_id, at, length, last), where `last` marks the part that ends its document.  Sequences are
full except the last of a file, and nothing is compressed, so any sequence of a memory-mapped file
can be read in place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fleetlens.llm.tokens import default_tokenizer, read_definition, word_ids
from fleetlens.sources.workspace import materialize, run_folder

LENGTH = 2048
BATCH_SEQUENCES = 128
END_ID = 1
FILE_SCHEMA = "part int, file string, tokens long, sequences long"
PART = pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("length", pa.int32()),
                  ("last", pa.bool_())])


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class SequenceWriter:
    """Writes documents one after the other into sequences of `length` tokens."""

    def __init__(self, sink, length: int, ids_type: pa.DataType):
        self.length, self.ids_type = length, ids_type
        self.schema = pa.schema([("ids", pa.list_(ids_type, length)),
                                 ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(PART))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.full = length * BATCH_SEQUENCES
        self.ids = np.zeros(self.full, ids_type.to_pandas_dtype())
        self.parts: list[list[dict]] = [[]]
        self.used = self.tokens = self.sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        while len(ids):
            at = self.used % self.length
            take = min(len(ids), self.length - at)
            self.ids[self.used:self.used + take] = ids[:take]
            self.parts[-1].append({"doc_id": doc_id, "at": at, "length": take,
                                   "last": take == len(ids)})
            self.used, self.tokens, ids = self.used + take, self.tokens + take, ids[take:]
            if at + take == self.length:
                self.parts.append([])
                if self.used == self.full:
                    self._flush()

    def _flush(self) -> None:
        count = -(-self.used // self.length)
        if count:
            size = count * self.length
            self.ids[self.used:size] = 0
            self.file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:size], self.ids_type),
                                                  self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < self.used),
                                                  self.length),
                pa.array(self.parts[:count], pa.list_(PART))], schema=self.schema))
        self.sequences, self.used, self.parts = self.sequences + count, 0, [[]]

    def close(self) -> None:
        self._flush()
        self.file.close()


def write(docs: DataFrame, folder: str, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Write all documents of `docs` (doc_id, text) in ascending doc_id order under `folder`.

    Returns the files in order: part, file, tokens, sequences.  Each document is its text's ids and
    END_ID; null and empty texts are END_ID alone, rows without doc_id come first, and repeated
    rows are written each time.  A task that runs again writes a file of its own, and only files of
    finished tasks are listed.  An empty table writes no file.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, task = word_ids(definition), END_ID.to_bytes(4, "little"), TaskContext.get()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        sink = writer = None
        for batch in batches:
            if batch.num_rows and writer is None:
                sink = store.open_output_stream(f"{base}/{name}")
                writer = SequenceWriter(sink, length, pa.uint16() if small else pa.uint32())
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                writer.add(doc_id, np.frombuffer(encoder.of(text.as_py()) + end, "<u4"))
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{
                "part": task.partitionId(), "file": f"{folder}/{name}", "tokens": writer.tokens,
                "sequences": writer.sequences}], pa.schema([
                    ("part", pa.int32()), ("file", pa.string()), ("tokens", pa.int64()),
                    ("sequences", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(run, FILE_SCHEMA), "sequence_files")


def open_file(file: str) -> pa.RecordBatchFileReader:
    """Open a sequence file; a local file is mapped, so its batches are read in place."""
    store, path = _store(file)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def sequence(reader: pa.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, mask) of one sequence, found without reading the others."""
    batch, at = reader.get_batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
    return (batch["ids"][at].values.to_numpy(),
            batch["mask"][at].values.to_numpy(zero_copy_only=False))


def documents(file: str) -> Iterator[tuple[int | None, int, int]]:
    """(doc_id, tokens, CRC-32 of the ids as little-endian 32-bit integers) in file order.

    A document may run over many sequences and ends with its part marked as the last; END_ID doesn't
    tell, since texts can hold it too.
    """
    tokens = crc = 0
    reader = open_file(file)
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids = batch["ids"].flatten().to_numpy().astype("<u4")
        length = batch.schema.field("ids").type.list_size
        for row, parts in enumerate(batch["documents"].to_pylist()):
            for part in parts:
                at = row * length + part["at"]
                own = ids[at:at + part["length"]]
                tokens, crc = tokens + len(own), zlib.crc32(own, crc)
                if part["last"]:
                    yield part["doc_id"], tokens, crc
                    tokens = crc = 0


def read_index(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files, read back from
    them; `start` counts the tokens of all documents before it."""
    before = F.sum("tokens").over(W.orderBy("part")) - F.col("tokens")
    placed = files.withColumn("before", before).repartitionByRange(max(1, files.count()), "part")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, start in zip(frame["file"], frame["before"]):
                found = pd.DataFrame(documents(file), columns=["doc_id", "n_tokens", "ids_crc32"])
                found["doc_id"] = found["doc_id"].astype("Int64")
                ends = found["n_tokens"].cumsum() + start
                yield found.assign(start=ends - found["n_tokens"])[
                    ["doc_id", "start", "n_tokens", "ids_crc32"]]

    return placed.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_index(write(docs, run_folder(spark, "sequences"), default_tokenizer()))
