"""The command-line runner lists the jobs it can run."""

from __future__ import annotations

from fleetveil.__main__ import _jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"gps_release", "frame_release", "latency_summary", "drive_folder_ingest"} <= set(listed)
    assert listed == _jobs()
