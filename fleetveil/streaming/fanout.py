"""Deliver frames and log stage timers in one pass per micro-batch.

For every record of the fused stream a timer line goes to the timer log;
records that carry a frame also go to the frame sink.  Both writes of a
micro-batch land under ``batch=<id>`` and overwrite on replay, so a
replayed batch never delivers a frame or a timer line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetveil.session import stream_settings
from fleetveil.streaming.stamps import stage_stamp, timer_line


def _batch_writer(frame_dir: str, timer_dir: str, stream: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        stamped = stage_stamp(batch).persist()
        stamped.where(F.col("content").isNotNull()) \
            .select("vehicle_id", "seq", "frame_id", "content") \
            .write.mode("overwrite").parquet(f"{frame_dir}/batch={batch_id}")
        stamped.select("vehicle_id", "seq", F.lit(stream).alias("stream"),
                       timer_line(F.col("timers")).alias("line")) \
            .write.mode("overwrite").parquet(f"{timer_dir}/batch={batch_id}")
        stamped.unpersist()
    return process


def start_frame_timer_fanout(records: DataFrame, frame_dir: str, timer_dir: str,
                             checkpoint: str, stream: str = "gps",
                             available_now: bool = True) -> StreamingQuery:
    writer = (records.writeStream.foreachBatch(_batch_writer(frame_dir, timer_dir, stream))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 second")
    with stream_settings(records.sparkSession):
        return writer.start()


def delivered_frames(spark: SparkSession, frame_dir: str) -> DataFrame:
    return spark.read.parquet(frame_dir).drop("batch")


def timer_lines(spark: SparkSession, timer_dir: str) -> DataFrame:
    return spark.read.parquet(timer_dir).drop("batch")
