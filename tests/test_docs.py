"""Tests that the documentation covers every job and stream."""

from pathlib import Path

from smelthouse.jobs import JOBS
from smelthouse.streaming.folders import STREAMS


def test_every_job_and_stream_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in (*JOBS, *STREAMS) if f"`{name}`" not in text] == []
    assert all(job.__doc__ for job in JOBS.values())
