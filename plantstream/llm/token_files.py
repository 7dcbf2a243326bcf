"""Token ids of a corpus in Arrow stream files of equal-length sequences.

Every record batch of a file holds the same number of fixed-size lists, so all
batches take the same number of bytes and the place of any sequence follows
from its number.  A reader seeks there and maps the bytes as arrays: nothing is
scanned, decoded or copied on memory-mapped storage.  Any Arrow library can
also read the files as plain streams.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import job_dir
from ..sinks.archive import full_address
from .common import quoted, read_table, text_identity, written
from .packing import byte_level_encoding, default_tokenizer

LENGTH = 2048
SEQUENCES_PER_BATCH = 64
END_OF_DOCUMENT = 2


class SequenceWriter:
    """Writes a run of token ids as sequences of ``length``; the last one is padded and masked."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([pa.field("ids", pa.list_(pa.from_numpy_dtype(id_type), length), nullable=False),
                                 pa.field("mask", pa.list_(pa.bool_(), length), nullable=False)])
        self.sink, self.stream = sink, pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ``ids``; returns the position of the first one among the file's tokens."""
        at = self.written + self.count
        self.waiting.append(ids.astype(self.id_type))
        self.count += len(ids)
        if self.count >= self.length * SEQUENCES_PER_BATCH:
            self._flush(self.length * SEQUENCES_PER_BATCH)
        return at

    def _flush(self, step: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, len(ids) - step + 1, step):
            self._batch(ids[start:start + step], np.ones(step, dtype=bool))
        rest = len(ids) % step
        self.written += len(ids) - rest
        self.waiting, self.count = [ids[len(ids) - rest:]], rest

    def _batch(self, ids: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.count:
            ids = np.concatenate(self.waiting)
            padding = -len(ids) % self.length
            self._batch(np.pad(ids, (0, padding)), np.arange(len(ids) + padding) < len(ids))
        self.stream.close()
        self.sink.close()


class TokenFile:
    """One file of token sequences, read at any place."""

    def __init__(self, address: str):
        fs, path = pafs.FileSystem.from_uri(address)
        self.file = pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self.file))
        self.length = self.schema.field("ids").type.list_size
        self.first = self.file.tell()
        self.per_batch = self._read().num_rows
        self.step = self.file.tell() - self.first

    def _read(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self.file), self.schema)

    def batch(self, number: int) -> pa.RecordBatch:
        self.file.seek(self.first + number * self.step)
        return self._read()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence; padding has a false mask."""
        row = self.batch(number // self.per_batch).slice(number % self.per_batch, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids at positions ``start`` to ``start + count`` of the file, batch by batch."""
        size = self.length * self.per_batch
        while count:
            ids = self.batch(start // size)["ids"].flatten().to_numpy()[start % size:][:count]
            yield ids
            start, count = start + len(ids), count - len(ids)


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, length: int = LENGTH, end_id: int = END_OF_DOCUMENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of all texts under ``folder`` and return where each document lies.

    Documents follow each other in ascending order of their ids, nulls first,
    each closed by ``end_id``.  Every Spark partition makes one file, so the
    session's number of shuffle partitions sets how many there are; only a
    file's last sequence is padded.  ``tokenizer`` is the path of a byte-level
    BPE file that every executor can read; its special tokens count as such
    where a text spells them out.  A null text counts as empty and is one end
    token, repeated rows are written once each, and an empty table makes no
    file.  Ids take two bytes if the vocabulary allows it, else four.

    Columns: doc_id, file, position (in the file), start (among all tokens) and n_tokens.  A task that is run again
    makes a new file; the ones that this table doesn't name are left over.
    """
    spark = docs.sparkSession
    address = full_address(spark, folder)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task, writer = byte_level_encoding(tokenizer), TaskContext.get(), None
        id_type = np.dtype(np.uint16 if max(encoding.max_token_value, end_id) < 1 << 16 else np.uint32)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for part in parts:
            if writer is None:
                fs, path = pafs.FileSystem.from_uri(address)
                fs.create_dir(path, recursive=True)
                writer = SequenceWriter(fs.open_output_stream(f"{path}/{name}"), length, id_type)
            places = []
            for text in part["text"]:
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id))
                places.append((writer.add(ids), len(ids)))
            out = pd.DataFrame(places, columns=["position", "n_tokens"], index=part.index)
            yield pd.DataFrame({"doc_id": part["doc_id"], "part": task.partitionId(), "file": name, **out})
        if writer is not None:
            writer.close()

    rows = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text"))
    order = [F.col("doc_id"), text_identity(F.col("text"))]
    kind = rows.schema["doc_id"].dataType.simpleString()
    places = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        write, f"doc_id {kind}, part int, file string, position long, n_tokens long"), "token-places")
    # One row for each file, and so for each partition at most.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = places.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    return places.join(F.broadcast(ahead), "part").select(
        "doc_id", "file", "position", (F.col("ahead") + F.col("position")).alias("start"), "n_tokens")


def token_checksums(places: DataFrame, folder: str) -> DataFrame:
    """Adds ``ids_crc32``, found by reading each document's ids back from the files under ``folder``.

    It is the unsigned checksum of the ids as little-endian unsigned 32-bit
    integers.  ``places`` is what :func:`write_sequences` returned for ``folder``.
    """
    address = full_address(places.sparkSession, folder)

    @F.pandas_udf("long")
    def checksum(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        name, tokens = None, None
        for files, positions, counts in batches:
            sums = []
            for file, position, count in zip(files, positions, counts):
                if file != name:
                    name, tokens = file, TokenFile(f"{address}/{file}")
                crc = 0
                for ids in tokens.tokens(position, count):
                    crc = zlib.crc32(ids.astype("<u4"), crc)
                sums.append(crc)
            yield pd.Series(sums, dtype="int64")

    return places.withColumn("ids_crc32", checksum("file", "position", "n_tokens"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as token ids in files, and what the files hold of each."""
    out = job_dir(spark, "token-files")
    places = write_sequences(read_table(spark, folder, "documents"), default_tokenizer(), out)
    return token_checksums(places, out).select("doc_id", "start", "n_tokens", "ids_crc32")
