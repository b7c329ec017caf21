"""Camera frame files: keys from file names and capture order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.operators.sequence import Scan, ordered_scan


def frame_number(file_name):
    """The file stem as an integer when it is all ASCII digits (spaces trimmed)."""
    stem = F.trim(F.substring_index(file_name, ".", 1))
    return F.when(stem.rlike(r"^[0-9]+\z"), stem.try_cast("bigint"))


def canonical_name(file_name, frame_no):
    """'0000000012.png' -> '12.png'; names without a numeric stem unchanged."""
    return F.when(frame_no.isNotNull(), F.concat(frame_no.cast("string"), F.lit(".png"))
                  ).otherwise(file_name)


def frame_order(frames: DataFrame, suffix: str = ".png") -> DataFrame:
    """Frames whose name ends with ``suffix`` (case-sensitive), keyed by the
    numeric stem and numbered per vehicle in capture order.

    Capture order is all ASCII digits of the name read as one integer,
    names without digits last, then the name, then frame_id.  Digits are
    compared as (length without leading zeros, text), so any length is
    exact; numbering is a skew-safe ordered scan whose buckets are the
    leading digits.  Images take no part in it.
    """
    f = (frames.where(F.col("content").isNotNull() & F.col("file_name").endswith(suffix))
         .select("frame_id", "vehicle_id", "file_name").dropDuplicates(["frame_id"]))
    digits = F.regexp_replace(F.col("file_name"), "[^0-9]", "")
    norm = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    f = f.withColumns({"_nodig": digits == "", "_dlen": F.length(norm), "_dig": norm})
    bucket = F.struct(F.col("_nodig"), F.col("_dlen"),
                      F.substring(F.col("_dig"), 1, F.greatest(F.col("_dlen") - 3, F.lit(0))))
    numbered = ordered_scan(f, ["vehicle_id"], ["_nodig", "_dlen", "_dig", "file_name",
                                                "frame_id"], bucket,
                            {"order_no": Scan("count")})
    no = frame_number(F.col("file_name"))
    return numbered.select("frame_id", "vehicle_id", "file_name", no.alias("frame_no"),
                           canonical_name(F.col("file_name"), no).alias("canonical_name"),
                           F.col("order_no").cast("bigint").alias("order_no"))


def frame_folder_scan(frames: DataFrame, suffix: str = ".png") -> DataFrame:
    """The rows of ``frame_order`` with their ``content``."""
    images = frames.where(F.col("content").isNotNull()).select("frame_id", "content")
    return frame_order(frames, suffix).join(images.dropDuplicates(["frame_id"]), "frame_id")
