"""Plan checks: Python only in Arrow batches, and scans read what they use."""

from __future__ import annotations

import re

import pytest

from fleetveil.plans import folder
from fleetveil.tables import CAMERA_FRAMES, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gps_release", "evaluate_policy", "frame_release",
                                  "location_dummies", "reading_frame_left_join", "stage_stamp"])
def test_no_row_at_a_time_python(spark, small, name):
    plan = plan_of(getattr(folder, name)(spark, small))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["policy_gated_frames", "reading_frame_left_join",
                                  "one_frame_per_reading", "route_streams"])
def test_frame_metadata_jobs_skip_image_bytes(spark, small, name):
    plan = plan_of(getattr(folder, name)(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    frame_scans = [s for s in schemas if "frame_id" in s]
    assert frame_scans and all("content" not in s and "class_map" not in s for s in frame_scans)
