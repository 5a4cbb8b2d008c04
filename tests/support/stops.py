"""Fault injection helpers and a fake document store."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import cloudpickle

from cartilha.sinks.versioned import VersionedTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def stop_before_commit(table: Path, commits_allowed: int = 0) -> Iterator[None]:
    """Inject a failure after data is written to ``table`` but before it is committed, and expect the block to raise."""
    original_commit = VersionedTable.commit
    remaining_commits = iter(range(commits_allowed))

    def commit_or_fail(self, *args, **kwargs):
        if self.path == str(table) and next(remaining_commits, None) is None:
            raise InterruptedError("stopped for the test")
        original_commit(self, *args, **kwargs)

    with patch.object(VersionedTable, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def remove_last_batch_commit(checkpoint_dir: Path) -> None:
    """Simulate a stream crashing after writing its last micro-batch but before committing it to the checkpoint."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@dataclass(frozen=True)
class FileDocumentStore:
    """A fake document store that writes each document to a JSON file named after its ID."""

    folder: Path

    def clear(self) -> None:
        for file in self.folder.glob("*.json"):
            file.unlink()

    def put(self, batches: Iterable[Mapping[str, dict]]) -> None:
        for batch in batches:
            for key, document in batch.items():
                (self.folder / f"{key}.json").write_text(json.dumps(document))

    def documents(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self.folder.glob("*.json")]
