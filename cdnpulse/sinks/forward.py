"""Forward raw lines to an external list (a message list of a key-value
store, say) for downstream consumers.

The caller passes a factory that opens a client on the executor; each task
opens one client, pushes its lines in chunks and closes it.  A client has
``push(lines: list[str])`` and ``close()``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

CHUNK = 1000

# The task function and the clients below run in Python workers, which need
# not have this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ListClient(Protocol):
    def push(self, lines: list[str]) -> None: ...

    def close(self) -> None: ...


def forward_lines(lines: DataFrame, client_factory: Callable[[], ListClient],
                  column: str = "line", chunk: int = CHUNK) -> None:
    """Push every value of ``column``, one list element per line."""

    def push_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            buffer: list[str] = []
            for row in rows:
                buffer.append(row[0])
                if len(buffer) >= chunk:
                    client.push(buffer)
                    buffer = []
            if buffer:
                client.push(buffer)
        finally:
            client.close()

    lines.select(column).foreachPartition(push_partition)


class FolderListClient:
    """A list kept as text files in a shared folder, one file per task
    partition: pushing writes the task's lines to a temporary file that is
    renamed into place on close, so a retried task replaces its own file."""

    def __init__(self, folder: str):
        import os
        from urllib.parse import urlparse

        from pyspark import TaskContext

        if folder.startswith("file:"):
            folder = urlparse(folder).path
        context = TaskContext.get()
        part = context.partitionId() if context else 0
        os.makedirs(folder, exist_ok=True)
        self._target = os.path.join(folder, f"part-{part:05d}.txt")
        self._temp = f"{self._target}.{os.getpid()}.tmp"
        self._out = open(self._temp, "w", encoding="utf-8", newline="\n")

    def push(self, lines: list[str]) -> None:
        for line in lines:
            self._out.write(line + "\n")

    def close(self) -> None:
        import os

        self._out.close()
        os.replace(self._temp, self._target)
