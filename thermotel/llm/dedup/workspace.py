"""Per-task working arrays that spill from memory to the executor's local disk above a size limit.

The files are anonymous and private to one task attempt, like Spark's own spill files. Nothing else reads them.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Workspace:
    """Allocates arrays, spilling those over ``memory_bytes`` to disk, and splits them into ``block``-item chunks."""

    memory_bytes: int = 48 << 20
    block: int = 1 << 16

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def parts(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return (values[block] for block in self.blocks(len(values)))

    def joined(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        spool = Spool(self, dtype)
        for chunk in chunks:
            spool.append(chunk)
        return spool.finish()


class Spool:
    """An append-only buffer for building an array whose length is not known in advance."""

    def __init__(self, space: Workspace, dtype: DTypeLike):
        self._limit = space.memory_bytes
        self._dtype = dtype
        self._file = tempfile.SpooledTemporaryFile(
            space.memory_bytes, dir=_get_spill_dir()
        )

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.asarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        with self._file as file:
            size = file.tell()
            file.seek(0)
            if size <= self._limit:
                return np.frombuffer(file.read(), self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


def _get_spill_dir() -> str | None:
    local_dirs = [
        path
        for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(path)
    ]
    return local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
