"""Shards kept as logs of files, and a streaming source that reads them live.

Every shard is a folder of Parquet segments.  A segment's name gives its place
in the shard and its number of records, so a reader finds any position from
names alone.  The source keeps one position for each shard in the query's
checkpoint and reads every shard in a task of its own.  A client for another
sharded stream only has to offer the same three things: the shards with their
newest positions, the position at a given time, and the records between two.
"""

from __future__ import annotations

import datetime as dt
import itertools
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ..sinks.archive import full_address
from .records import SHARD_RECORD_SCHEMA

COLUMNS = [f.name for f in SHARD_RECORD_SCHEMA]
# A reader takes at most so many records of a shard at once.
MAX_RECORDS = 500
ROW_GROUP = 5_000


def append_records(records: DataFrame, root: str, landing: int = 0) -> int:
    """Append ``records`` to the shard logs under ``root``; returns how many there were.

    Within a landing, a shard's records are kept in order of their sequence
    numbers as text, copies included.  A later landing needs a higher number
    and follows the earlier ones; one that is run again replaces its own files.
    """
    address = full_address(records.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        fs, base = pafs.FileSystem.from_uri(address)
        total = 0
        pieces = (b.slice(a, n) for b in batches for a, n in _runs(b["shard_id"].to_pylist()))
        for shard, run in itertools.groupby(pieces, key=lambda b: b["shard_id"][0].as_py()):
            folder = f"{base}/shard={quote(shard, safe='')}"
            fs.create_dir(folder, recursive=True)
            name, rows, writer = f"{landing:08d}-{TaskContext.get().partitionId():06d}", 0, None
            with fs.open_output_stream(f"{folder}/.{name}") as sink:
                for piece in run:
                    writer = writer or pq.ParquetWriter(sink, piece.schema)
                    writer.write_batch(piece, row_group_size=ROW_GROUP)
                    rows += piece.num_rows
                writer.close()
            fs.move(f"{folder}/.{name}", f"{folder}/{name}-{rows}.parquet")
            total += rows
        yield pa.RecordBatch.from_pydict({"records": [total]})

    order = ["shard_id", "sequence_number"]
    dealt = records.select(*COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    return int(dealt.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0)


def _runs(values: list) -> list[tuple[int, int]]:
    """Start and length of each run of equal values."""
    lengths = [len(list(run)) for _, run in itertools.groupby(values)]
    return list(zip(itertools.accumulate([0, *lengths]), lengths))


class ShardLogs:
    """The logs under one address, as their readers see them."""

    def __init__(self, address: str):
        self.fs, self.base = pafs.FileSystem.from_uri(address)

    def segments(self, shard: str | None = None) -> dict[str, list[tuple[str, int]]]:
        """Path and number of records of each shard's segments, in order."""
        folder = self.base if shard is None else f"{self.base}/shard={quote(shard, safe='')}"
        found: dict[str, list[tuple[str, int]]] = {}
        for file in self.fs.get_file_info(pafs.FileSelector(folder, recursive=True, allow_not_found=True)):
            if file.extension == "parquet" and not file.base_name.startswith("."):
                name = file.path.rsplit("/", 2)[1].removeprefix("shard=")
                found.setdefault(unquote(name), []).append((file.path, int(file.base_name.rsplit("-", 1)[1][:-8])))
        return {shard: sorted(files) for shard, files in found.items()}

    def newest(self) -> dict[str, int]:
        return {shard: sum(n for _, n in files) for shard, files in self.segments().items()}

    def position_at(self, time: dt.datetime) -> dict[str, int]:
        """For each shard, the first record that arrived at ``time`` or later; arrival times rise within a shard."""
        out = {}
        for shard, files in self.segments().items():
            arrivals = lambda file: pq.read_table(self.fs.open_input_file(file[0]), columns=["arrival_ts"])["arrival_ts"]
            at = bisect_left(files, True, key=lambda file: arrivals(file)[-1].as_py() >= time)
            within = bisect_left(arrivals(files[at]).to_pylist(), time) if at < len(files) else 0
            out[shard] = sum(n for _, n in files[:at]) + within
        return out

    def read(self, shard: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """The records at positions ``start`` to ``end`` of a shard, one row group in memory at a time."""
        ahead = 0
        for path, count in self.segments(shard)[shard]:
            if ahead < end and ahead + count > start:
                file, first = pq.ParquetFile(self.fs.open_input_file(path)), ahead
                for i in range(file.num_row_groups):
                    rows = file.metadata.row_group(i).num_rows
                    if first < end and first + rows > start:
                        a, b = max(start - first, 0), min(end - first, rows)
                        yield from file.read_row_group(i, columns=COLUMNS).slice(a, b - a).to_batches()
                    first += rows
            ahead += count


@dataclass
class ShardRange(InputPartition):
    shard: str
    start: int
    end: int


class ShardLogReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.address, self.begin = options["path"], options.get("start", "first")
        self.most = int(options.get("maxrecords", MAX_RECORDS))

    def initialOffset(self) -> dict:
        logs = ShardLogs(self.address)
        if self.begin == "first":
            return {shard: 0 for shard in logs.newest()}
        return logs.newest() if self.begin == "latest" else logs.position_at(dt.datetime.fromisoformat(self.begin))

    def latestOffset(self) -> dict:
        return ShardLogs(self.address).newest()

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        return [ShardRange(shard, start.get(shard, 0), n) for shard, n in sorted(end.items()) if n > start.get(shard, 0)]

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        logs, at = ShardLogs(self.address), partition.start
        for batch in logs.read(partition.shard, partition.start, partition.end):
            while batch.num_rows:
                # A poll ends where a multiple of its size does, wherever reading began or stopped.
                taken = batch.slice(0, self.most - at % self.most)
                poll = pa.array([at // self.most + 1] * taken.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([*taken.columns, poll], names=[*COLUMNS, "poll_no"])
                at, batch = at + taken.num_rows, batch.slice(taken.num_rows)


class ShardLogSource(DataSource):
    """``shard_log``: options path, start (first, latest or an ISO time with its zone) and maxRecords of a poll."""

    @classmethod
    def name(cls) -> str:
        return "shard_log"

    def schema(self) -> str:
        return "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary, poll_no long"

    def streamReader(self, schema) -> ShardLogReader:
        return ShardLogReader(self.options)


def stream_shard_log(spark: SparkSession, root: str, start: str = "first", max_records: int = MAX_RECORDS) -> DataFrame:
    """The records of all shards under ``root`` as a stream.

    ``start`` holds for a new query; one with a checkpoint goes on where each
    shard stopped.  ``poll_no`` numbers a shard's polls of ``max_records``
    from its first record on.
    """
    spark.dataSource.register(ShardLogSource)
    return (spark.readStream.format("shard_log").option("path", full_address(spark, root))
            .option("start", start).option("maxRecords", max_records).load())
