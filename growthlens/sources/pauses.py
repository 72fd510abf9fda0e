"""Backoff coordinated across tasks and machines through a small file in shared storage."""

from __future__ import annotations

import time
from dataclasses import dataclass

from growthlens.sources.task_files import create_file, open_file

# How often a waiting task checks whether the backoff has been extended.
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class SharedBackoff:
    """A backoff deadline shared by all tasks through the file at `uri`. Assumes that clocks are synchronized."""

    uri: str

    def wait(self, seconds: float = 0) -> None:
        """Request a shared backoff of `seconds`, then block until no backoff from any task is active.

        Two tasks may write concurrently. If the later deadline is overwritten, its task writes it again.
        """
        deadline = time.time() + seconds if seconds else 0
        while (
            remaining := max(deadline, shared_deadline := self._posted()) - time.time()
        ) > 0:
            if shared_deadline < deadline:
                with create_file(self.uri) as stream:
                    stream.write(repr(deadline).encode())
            time.sleep(min(remaining, _POLL_SECONDS))

    def _posted(self) -> float:
        try:
            with open_file(self.uri) as stream:
                return float(stream.read())
        except FileNotFoundError:
            return 0
