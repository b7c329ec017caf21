"""Recorded drive folders to a typed, timestamped trace.

A drive folder holds ``oxts/data/NNNNNNNNNN.txt`` (one sample per file:
30 space-separated values), ``oxts/timestamps.txt`` (one UTC time per
sample, in order) and ``oxts/dataformat.txt`` (``name: description`` per
value).  Files arrive as rows ``(drive_id, path, content)`` in no order.
The k-th sample in file-number order pairs with the k-th timestamp line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.numeric import finite_double, strict_int
from fleetveil.functions.timefmt import parse_sensor_time
from fleetveil.operators.sequence import Scan, ordered_scan
from fleetveil.sinks.tables import write_table
from fleetveil.sources.files import export_trace_csv
from fleetveil.sources.gps import INT_FIELDS, TRACE_FIELDS

SAMPLE_FIELDS = TRACE_FIELDS[1:]          # lat ... orimode
SAMPLE_PATTERN = r"(^|/)data/([0-9]+)\.txt\z"


def drive_samples(files: DataFrame) -> DataFrame:
    """One row per sample file: drive, sample_no and its value texts."""
    f = files.dropDuplicates(["path"])
    samples = f.where(F.col("path").rlike(SAMPLE_PATTERN))
    first_line = F.substring_index(F.col("content"), "\n", 1)
    return samples.select(
        "drive_id",
        F.regexp_extract("path", SAMPLE_PATTERN, 2).try_cast("int")
        .alias("sample_no"),
        F.split(first_line, " ", -1).alias("_values"))


def drive_timestamps(files: DataFrame) -> DataFrame:
    """(drive_id, k, ts) for the k-th (0-based) non-empty timestamp line."""
    t = files.dropDuplicates(["path"]).where(F.col("path").endswith("oxts/timestamps.txt"))
    lines = t.select("drive_id", F.posexplode(F.split("content", "\n", -1)).alias("k", "line"))
    return (lines.where(F.trim(F.col("line")) != "")
            .select("drive_id", F.col("k").cast("int").alias("k"),
                    parse_sensor_time(F.col("line")).alias("ts")))


def drive_formats(files: DataFrame) -> DataFrame:
    """Field names per drive from its dataformat file."""
    f = files.dropDuplicates(["path"]).where(F.col("path").endswith("oxts/dataformat.txt"))
    names = F.transform(
        F.filter(F.split(F.col("content"), "\n", -1), lambda s: F.trim(s) != ""),
        lambda s: F.trim(F.substring_index(s, ":", 1)))
    return f.select("drive_id", names.alias("names"))


def _numbered_samples(files: DataFrame) -> DataFrame:
    """Samples numbered from 0 per drive in file-number order (a bucketed
    ordered scan, so one very long drive is numbered by many tasks)."""
    numbered = ordered_scan(drive_samples(files), ["drive_id"], ["sample_no"],
                            F.floor(F.col("sample_no") / F.lit(10_000)), {"_n": Scan("count")})
    return numbered.withColumn("k", (F.col("_n") - 1).cast("int")).drop("_n")


def _complete():
    """The sample has one value per field and a number that fits an int."""
    return (F.size("_values") == len(SAMPLE_FIELDS)) & F.col("sample_no").isNotNull()


def drive_folder_ingest(files: DataFrame) -> DataFrame:
    """The typed trace: one row per sample that has a timestamp line.

    Values are named by position (lat ... orimode); the first 25 are
    doubles, the last 5 ints; 'nan' or unparsable values become null.
    ``timestamp`` is ``ts`` in epoch seconds.  A drive whose format file
    names other fields is rejected (see ``drive_rejects``), and so is a sample
    that has not exactly 30 values; a drive without a format file is read by
    position.
    """
    s = _numbered_samples(files)
    t = drive_timestamps(files)
    j = s.where(_complete()).join(t, ["drive_id", "k"], "inner")
    cols = []
    for i, name in enumerate(SAMPLE_FIELDS):
        v = F.get(F.col("_values"), i)
        cols.append((strict_int(v) if name in INT_FIELDS else finite_double(v)).alias(name))
    typed = j.select("drive_id", "sample_no", "ts",
                     (F.unix_micros("ts") / F.lit(1e6)).alias("timestamp"), *cols)
    bad_drives = drive_formats(files).where(
        F.col("names") != F.array(*[F.lit(n) for n in SAMPLE_FIELDS])).select("drive_id")
    return typed.join(bad_drives, "drive_id", "left_anti")


def drive_rejects(files: DataFrame) -> DataFrame:
    """Samples that cannot be ingested, with the reason."""
    s = _numbered_samples(files)
    t = drive_timestamps(files)
    bad_drives = drive_formats(files).where(
        F.col("names") != F.array(*[F.lit(n) for n in SAMPLE_FIELDS])).select("drive_id")
    bad_format = s.join(bad_drives, "drive_id", "left_semi").select(
        "drive_id", "sample_no", F.lit("format_mismatch").alias("reason"))
    good_format = s.join(bad_drives, "drive_id", "left_anti")
    incomplete = good_format.where(~_complete()).select(
        "drive_id", "sample_no", F.lit("incomplete_sample").alias("reason"))
    no_ts = good_format.where(_complete()).join(t, ["drive_id", "k"], "left_anti").select(
        "drive_id", "sample_no", F.lit("no_timestamp").alias("reason"))
    return no_ts.unionByName(bad_format).unionByName(incomplete)


def drive_ingest_job(files: DataFrame, out_dir: str, export_path: str) -> None:
    """Write the trace table and its rejects, and export the trace as CSV
    (timestamp first, header) unless that export already exists."""
    trace = drive_folder_ingest(files)
    write_table(trace, f"{out_dir}/trace")
    write_table(drive_rejects(files), f"{out_dir}/rejects")
    export_trace_csv(trace.drop("drive_id", "sample_no", "ts"), export_path)
