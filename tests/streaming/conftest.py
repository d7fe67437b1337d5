"""Fixtures for streaming from a landing directory and forcing Spark to replay a micro-batch."""

from pathlib import Path

import pytest

from terrace.sources.replay import land_rows
from terrace.streaming.runner import file_stream
from tests.support import trips


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes records as one landing file and returns a stream over its directory."""

    def land_records(*records, feed="trips"):
        landing_dir = str(tmp_path / feed)
        land_rows(trips(spark, *records).coalesce(1), landing_dir)
        return file_stream(spark, landing_dir)

    return land_records


@pytest.fixture
def crash(store):
    """Provide a function that simulates every stream crashing between its last batch write and checkpoint commit."""

    def delete_latest_commits():
        commit_dirs = list(Path(store.root).glob("**/checkpoints/*/commits"))
        assert commit_dirs
        for commit_dir in commit_dirs:
            last_batch_id = max(
                int(entry.name)
                for entry in commit_dir.iterdir()
                if entry.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commit_dir / name).unlink(missing_ok=True)

    return delete_latest_commits
