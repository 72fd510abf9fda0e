"""Fault injection that simulates a crash after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from growthlens.sources.publishing import CommitLog


class Crash(RuntimeError):
    """The injected failure."""


@contextmanager
def crash_at_commit(table_name: str) -> Iterator[None]:
    """Raise `Crash` on every commit to a table named `table_name` while the context is active."""
    original_commit = CommitLog.commit

    def commit_or_crash(log: CommitLog, record: dict) -> None:
        if log.folder.path.endswith(f"/{table_name}"):
            raise Crash(f"Crash before committing {table_name}")
        original_commit(log, record)

    with patch.object(CommitLog, "commit", commit_or_crash):
        yield
