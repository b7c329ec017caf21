"""GPS/IMU message payloads to typed readings, with a reject table.

A payload is one comma-separated line of 31 fields.  Parsing is pure
Column expressions (``split``, ``rlike``, ``try_cast``), so it runs inside
whole-stage codegen and works unchanged on a stream.  Lines are parsed before
repeated deliveries are dropped, so that numbers and not texts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.numeric import finite_double, strict_int
from fleetveil.functions.timefmt import epoch_to_timestamp

# The 31 fields of a GPS/IMU line, in order: 26 doubles then 5 ints.
TRACE_FIELDS = [
    "timestamp", "lat", "lon", "alt", "roll", "pitch", "yaw",
    "vn", "ve", "vf", "vl", "vu", "ax", "ay", "az", "af", "al", "au",
    "wx", "wy", "wz", "wf", "wl", "wu", "pos_accuracy", "vel_accuracy",
    "navstat", "numsats", "posmode", "velmode", "orimode",
]
INT_FIELDS = {"navstat", "numsats", "posmode", "velmode", "orimode"}
N_FIELDS = len(TRACE_FIELDS)

# Positions of the fields the privacy jobs read.
POS_TIME, POS_LAT, POS_LON, POS_ALT, POS_VEL, POS_AX, POS_AY = 0, 1, 2, 3, 9, 12, 13

READING_COLUMNS = ["vehicle_id", "seq", "msg_ts", "ts", "lat", "lon",
                   "altitude", "vel", "acc_x", "acc_y"]

_FIELDS = "_fields"


def payload_text(value: Column) -> Column:
    """The message bytes as text, exactly as received."""
    return value.cast("string")


def _split_fields(payload: Column) -> Column:
    """Drop one trailing CR and split on commas (fields are trimmed on use)."""
    text = F.when(payload.endswith("\r"),
                  payload.substr(F.lit(1), F.length(payload) - F.lit(1))
                  ).otherwise(payload)
    return F.split(text, ",", N_FIELDS + 1)


def field(i: int) -> Column:
    """Field ``i`` with spaces trimmed."""
    return F.trim(F.get(F.col(_FIELDS), i))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode and split each message and name why it cannot be a reading.

    Adds ``_payload`` (text), ``_fields`` (array) and ``reason`` (null for
    a valid line; else ``null_value``, ``short_line``, ``bad_timestamp`` or
    ``bad_position``, the first that applies).
    """
    df = messages.withColumn("_payload", payload_text(F.col("value")))
    # As a generator's result, the split is done once a row; Catalyst would
    # repeat a plain column in every expression and filter that uses it.
    df = df.withColumn(_FIELDS, F.explode(F.array(_split_fields(F.col("_payload")))))
    reason = (F.when(F.col("_payload").isNull(), F.lit("null_value"))
              .when(F.size(F.col(_FIELDS)) < N_FIELDS, F.lit("short_line"))
              .when(finite_double(field(POS_TIME)).isNull(), F.lit("bad_timestamp"))
              .when(finite_double(field(POS_LAT)).isNull()
                    | finite_double(field(POS_LON)).isNull(), F.lit("bad_position")))
    return df.withColumn("reason", reason)


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (vehicle_id, seq): repeated deliveries are identical."""
    return messages.dropDuplicates(["vehicle_id", "seq"])


def readings_from_classified(df: DataFrame, *extra: Column) -> DataFrame:
    return (df.where(F.col("reason").isNull())
            .select("vehicle_id", "seq", "msg_ts",
                    epoch_to_timestamp(finite_double(field(POS_TIME))).alias("ts"),
                    finite_double(field(POS_LAT)).alias("lat"),
                    finite_double(field(POS_LON)).alias("lon"),
                    finite_double(field(POS_ALT)).alias("altitude"),
                    finite_double(field(POS_VEL)).alias("vel"),
                    finite_double(field(POS_AX)).alias("acc_x"),
                    finite_double(field(POS_AY)).alias("acc_y"),
                    *extra))


def parse_gps_readings(messages: DataFrame) -> DataFrame:
    """Typed readings: event time, position, altitude, speed, acceleration.

    One row per distinct (vehicle_id, seq) whose payload has at least 31
    fields and finite numbers in fields 0 to 2; other fields that are
    empty or not finite numbers become null.
    """
    return distinct_deliveries(readings_from_classified(classify_messages(messages)))


def readings_with_payload(messages: DataFrame) -> DataFrame:
    """Readings plus the decoded payload text (``payload``), in one pass."""
    return distinct_deliveries(readings_from_classified(
        classify_messages(messages), F.col("_payload").alias("payload")))


def rejected_readings(messages: DataFrame) -> DataFrame:
    """Messages that cannot become readings, with the first reason."""
    return distinct_deliveries(
        classify_messages(messages).where(F.col("reason").isNotNull())
        .select("vehicle_id", "seq", "msg_ts", "reason", F.col("_payload").alias("payload")))


def trace_csv_scan(messages: DataFrame) -> DataFrame:
    """All 31 fields of every valid message, typed, under their names."""
    df = classify_messages(messages).where(F.col("reason").isNull())
    cols = []
    for i, name in enumerate(TRACE_FIELDS):
        if name in INT_FIELDS:
            cols.append(strict_int(field(i)).alias(name))
        else:
            cols.append(finite_double(field(i)).alias(name))
    return distinct_deliveries(df.select("vehicle_id", "seq", "msg_ts", *cols))
