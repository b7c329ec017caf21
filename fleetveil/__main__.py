"""Command line: run a job over a data folder and write its outputs.

    python -m fleetveil <job> <data_folder> <out_dir> [--seed N]
    python -m fleetveil --list

Multi-output jobs (gps_release, frame_release, unsegmented_frame_release,
fused_release, drive_ingest) write every output table below ``out_dir``.  The publishing jobs append to the
message log ``out_dir/log``.  Every other job writes its result as one parquet
table ``out_dir/<job>``, with the tables of what it left out beside it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetveil import tables as T
from fleetveil.plans import folder
from fleetveil.plans.frame_release import frame_release
from fleetveil.plans.fused_release import fused_release
from fleetveil.plans.gps_release import gps_release
from fleetveil.plans.unsegmented import unsegmented_frame_release
from fleetveil.session import build_session
from fleetveil.sinks.publish import append_to_log
from fleetveil.sinks.tables import write_table
from fleetveil.sources.drives import drive_ingest_job

#: What else a job writes: the rows that it could not use, with the reason.
REJECTS = {
    "command_state_history": ["rejected_commands"],
    "frames_decode": ["rejected_frames"],
    "frame_release_honor_ids": ["rejected_frames", "rejected_commands"],
    "gps_release_home_geofence": ["rejected_readings", "rejected_commands"],
}
#: Topic and key column of each publishing job.
TOPICS = {"publish_readings": ("gps", "drive_id"), "publish_frames": ("img", "vehicle_id")}
PARTITIONED = {"policy_switch_log": ["kind"]}


def _jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(folder, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == folder.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetveil")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--seed", type=int, default=folder.DEFAULT_SEED)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_jobs()))
        return 0
    spark = build_session()
    root, out = args.data_folder, args.out_dir.rstrip("/")

    def read(name: str):
        return T.read_table(spark, root, name)

    if args.job == "gps_release":
        gps_release(spark, read(T.GPS_MESSAGES), read(T.USER_COMMANDS),
                    read(T.TECHNIQUE_CATALOG), seed=args.seed).write(out)
    elif args.job == "frame_release":
        frame_release(spark, read(T.CAMERA_FRAMES), read(T.USER_COMMANDS),
                      read(T.TECHNIQUE_CATALOG), read(T.SCENE_CLASSES)).write(out)
    elif args.job == "unsegmented_frame_release":
        unsegmented_frame_release(spark, read(T.CAMERA_FRAMES), read(T.USER_COMMANDS),
                                  read(T.TECHNIQUE_CATALOG), read(T.SCENE_CLASSES)).write(out)
    elif args.job == "fused_release":
        fused_release(spark, read(T.GPS_MESSAGES), read(T.CAMERA_FRAMES),
                      read(T.USER_COMMANDS), read(T.TECHNIQUE_CATALOG),
                      read(T.SCENE_CLASSES), seed=args.seed).write(out)
    elif args.job == "drive_ingest":
        drive_ingest_job(read(T.DRIVE_FILES), out, f"{out}/trace_csv")
    elif args.job == "release_correction":
        changes = folder.release_correction(spark, root, args.seed, f"{out}/released_readings")
        write_table(changes, f"{out}/release_correction")
    elif args.job in TOPICS:
        topic, key = TOPICS[args.job]
        append_to_log(getattr(folder, args.job)(spark, root), key, topic, f"{out}/log")
    elif args.job in _jobs():
        for job in (args.job, *REJECTS.get(args.job, [])):
            write_table(getattr(folder, job)(spark, root), f"{out}/{job}",
                        partition_by=PARTITIONED.get(job))
    else:
        print(f"unknown job {args.job!r}; see --list", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
