"""Access to the input tables of a data folder.

Every table is one parquet dataset named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GPS_MESSAGES = "gps_messages"
CAMERA_FRAMES = "camera_frames"
USER_COMMANDS = "user_commands"
VEHICLE_HOMES = "vehicle_homes"
PLACE_CATALOG = "place_catalog"
DRIVE_FILES = "drive_files"
TIMER_LOG = "timer_log"
REDEPLOY_LOG = "redeploy_log"
TECHNIQUE_CATALOG = "technique_catalog"
SCENE_CLASSES = "scene_classes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))
