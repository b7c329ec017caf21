"""Files on shared storage: CSV traces and camera frame files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.sources.gps import INT_FIELDS, TRACE_FIELDS

TRACE_SCHEMA = T.StructType([
    T.StructField(n, T.IntegerType() if n in INT_FIELDS else T.DoubleType())
    for n in TRACE_FIELDS])


def read_trace_csv(spark: SparkSession, path: str, header: bool = True,
                   stream: bool = False) -> DataFrame:
    """A 31-field trace written as CSV (fixed schema, never inferred);
    unparsable fields become null instead of failing the job."""
    reader = spark.readStream if stream else spark.read
    return (reader.schema(TRACE_SCHEMA).option("header", header)
            .option("mode", "PERMISSIVE").csv(path))


def export_trace_csv(trace: DataFrame, path: str) -> None:
    """Save a trace as CSV with a header, timestamp column first, unless
    the target already exists (an existing export is left untouched)."""
    first = ["timestamp"] + [c for c in trace.columns if c != "timestamp"]
    trace.select(*first).write.mode("ignore").option("header", True).csv(path)


def read_frame_files(spark: SparkSession, path: str, suffix: str = ".png") -> DataFrame:
    """Frame files below ``path`` whose name ends with ``suffix``, as
    ``file_name, content`` rows (the binary file source reads each file
    once, in parallel)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
            .option("recursiveFileLookup", True).load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))
