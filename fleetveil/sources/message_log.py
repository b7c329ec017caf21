"""A partitioned message log on shared storage, written and followed by offset.

A log is a folder.  ``runs`` holds Parquet files, each an ordered run of
messages of one topic partition, and ``commits`` numbered manifests that name
the runs and the offset at which each begins.  Writing has two phases: tasks
write runs that nobody reads yet, and one new manifest then publishes them all.
A task that fails or is tried again leaves a file that no manifest names, so
offsets have no gap and no repeat.  One publisher writes to a log at a time;
any number of streams follow it, each with its own place.

Importing this module needs no session; ``register`` names the format
``message_log`` in one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceStreamReader,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from fleetveil.session import ship_package

#: Partitions of a topic in a new log.
PARTITIONS = 16
MESSAGE = ("vehicle_id long, record_id long, msg_ts timestamp, event_ts timestamp, value binary")
WRITTEN = f"topic string, partition int, {MESSAGE}"
READ = f"topic string, partition int, offset long, {MESSAGE}"


@dataclass
class Run(InputPartition):
    """Messages of one topic partition in one file, from offset ``first``."""

    topic: str
    partition: int
    count: int
    file: str
    first: int = 0


@dataclass
class TaskRuns(WriterCommitMessage):
    runs: list[Run]


class LogFolder:
    """The files of a log."""

    def __init__(self, path: str):
        if "://" in path:
            self.store, self.root = fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
        else:
            self.store, self.root = fs.LocalFileSystem(), path.removeprefix("file:")
        self.last = 0

    def _manifest(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def last_commit(self) -> int:
        """Number of the newest manifest; 0 if there is none."""
        if not self.last:
            found = self.store.get_file_info(
                fs.FileSelector(f"{self.root}/commits", allow_not_found=True))
            self.last = max((int(f.base_name[:-5]) for f in found if f.extension == "json"), default=0)
        while self.store.get_file_info(self._manifest(self.last + 1)).type == fs.FileType.File:
            self.last += 1
        return self.last

    def commit(self, number: int) -> dict:
        """A manifest: its ``transaction``, ``runs``, and where each partition ``ends``."""
        if not number:
            return {"transaction": None, "partitions": None, "runs": [], "ends": {}}
        with self.store.open_input_stream(self._manifest(number)) as file:
            return json.loads(file.read())

    def publish(self, runs: list[Run], transaction: str | None, partitions: int) -> None:
        """Give the runs their offsets, in order, and make them visible at once."""
        number = self.last_commit()
        before = self.commit(number)
        if transaction and transaction == before["transaction"]:
            return  # this batch was published before it was tried again
        ends = dict(before["ends"])
        for run in runs:
            name = f"{run.topic}/{run.partition}"
            run.first = ends.get(name, 0)
            ends[name] = run.first + run.count
        text = json.dumps({"transaction": transaction, "partitions": partitions, "ends": ends,
                           "runs": [vars(run) for run in runs]})
        self.store.create_dir(f"{self.root}/commits")
        draft = f"{self.root}/commits/{uuid.uuid4().hex}.draft"
        with self.store.open_output_stream(draft) as file:
            file.write(text.encode())
        self.store.move(draft, self._manifest(number + 1))


class RunWriter(DataSourceArrowWriter):
    """Writes each task's rows as one run per topic partition, in their order."""

    def __init__(self, path: str, transaction: str | None, partitions: int):
        self.path, self.transaction, self.partitions = path, transaction, partitions

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskRuns:
        folder, runs, writer = LogFolder(self.path), [], None
        folder.store.create_dir(f"{folder.root}/runs")
        try:
            for batch in iterator:
                table = pa.Table.from_batches([batch])
                for part in _stretches(table):
                    topic, partition = part["topic"][0].as_py(), part["partition"][0].as_py()
                    rows = part.drop_columns(["topic", "partition"])
                    if not runs or (runs[-1].topic, runs[-1].partition) != (topic, partition):
                        if writer:
                            writer.close()
                        runs.append(Run(topic, partition, 0, f"{uuid.uuid4().hex}.parquet"))
                        writer = pq.ParquetWriter(f"{folder.root}/runs/{runs[-1].file}", rows.schema,
                                                  filesystem=folder.store)
                    writer.write_table(rows)
                    runs[-1].count += len(rows)
        finally:
            if writer:
                writer.close()
        return TaskRuns(runs)

    def commit(self, messages: list[TaskRuns | None]) -> None:
        runs = [run for message in messages if message for run in message.runs]
        LogFolder(self.path).publish(runs, self.transaction, self.partitions)

    def abort(self, messages: list[TaskRuns | None]) -> None:
        """Nothing to undo: no manifest names the runs."""


def _stretches(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a sorted table where the topic partition changes."""
    names = pc.binary_join_element_wise(table["topic"], table["partition"].cast(pa.string()), "/")
    start = 0
    for stretch in pc.run_end_encode(names.combine_chunks()).run_ends.to_pylist():
        yield table.slice(start, stretch - start)
        start = stretch


class LogFollower(DataSourceStreamReader):
    """Reads what was committed since the stream's last batch."""

    def __init__(self, path: str, topics: list[str]):
        self.path, self.topics = path, topics
        self.folder = LogFolder(path)

    def __getstate__(self) -> dict:
        return {"path": self.path, "topics": self.topics}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def initialOffset(self) -> dict:
        return {"commit": 0}

    def latestOffset(self) -> dict:
        number = self.folder.last_commit()
        ends = self.folder.commit(number)["ends"]
        return {"commit": number, **{k: v for k, v in ends.items() if self._follows(k.rpartition("/")[0])}}

    def _follows(self, topic: str) -> bool:
        return not self.topics or topic in self.topics

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [Run(**run) for number in range(start["commit"] + 1, end["commit"] + 1)
                for run in self.folder.commit(number)["runs"] if self._follows(run["topic"])]

    def read(self, partition: Run) -> Iterator[pa.RecordBatch]:
        offset = partition.first
        with self.folder.store.open_input_file(f"{self.folder.root}/runs/{partition.file}") as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=1000):
                rows = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.topic] * rows), pa.array([partition.partition] * rows, pa.int32()),
                     pa.array(range(offset, offset + rows), pa.int64()), *batch.columns],
                    ["topic", "partition", "offset", *batch.schema.names])
                offset += rows


class MessageLog(DataSource):
    """Options: ``path``; to follow, ``topics`` (comma-separated, all if empty)."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return READ

    def streamReader(self, schema: StructType) -> LogFollower:
        topics = self.options.get("topics", "")
        return LogFollower(self.options["path"], topics.split(",") if topics else [])

    def writer(self, schema: StructType, overwrite: bool) -> RunWriter:
        return RunWriter(self.options["path"], self.options.get("transaction"),
                         int(self.options["partitions"]))


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(MessageLog)


def publish(messages: DataFrame, path: str, transaction: str | None = None,
            order: str = "msg_ts") -> None:
    """Append ``messages`` to the log, each vehicle's by ``order``.

    ``messages`` needs ``topic``, ``vehicle_id``, ``record_id``, ``msg_ts``,
    ``event_ts`` and ``value``.  A vehicle's messages share a partition.  Rows
    are sorted by ranges, so a busy vehicle is written by several tasks.  A
    ``transaction`` that was the last one published is not published again.
    """
    register(messages.sparkSession)
    folder = LogFolder(path)
    partitions = folder.commit(folder.last_commit())["partitions"] or PARTITIONS
    place = F.pmod(F.xxhash64("vehicle_id"), F.lit(partitions)).cast("int")
    by = list(dict.fromkeys(["topic", "partition", order, "vehicle_id", "record_id"]))
    writer = (messages.withColumn("partition", place)
              .repartitionByRange(*by).sortWithinPartitions(*by)
              .select("topic", "partition", "vehicle_id", "record_id", "msg_ts", "event_ts", "value")
              .write.format("message_log").mode("append").option("partitions", partitions))
    if transaction:
        writer = writer.option("transaction", transaction)
    writer.save(path)


def follow(spark: SparkSession, path: str, topics: Sequence[str] = ()) -> DataFrame:
    """The log as a stream, from its start or from where the stream stopped."""
    register(spark)
    return (spark.readStream.format("message_log").option("topics", ",".join(topics)).load(path))
