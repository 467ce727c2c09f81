"""Files that tasks write and other tasks read through the folder all machines share."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np

from statewright.session import work_folder

__all__ = ["work_folder", "write_array", "read_array"]


def _local(path: str) -> str | None:
    parts = urlparse(path)
    return parts.path if parts.scheme in ("", "file") else None


def write_array(path: str, values: np.ndarray) -> None:
    """Write an array so that a repeated or killed task never leaves half a file under ``path``."""
    local = _local(path)
    if local is None:
        from pyarrow import fs

        store, inner = fs.FileSystem.from_uri(path)
        with store.open_output_stream(inner) as f:
            f.write(values.tobytes())
        return
    os.makedirs(os.path.dirname(local), exist_ok=True)
    part = f"{local}.{uuid.uuid4().hex}"
    values.tofile(part)
    os.replace(part, local)


def read_array(path: str, dtype) -> np.ndarray:
    """Map an array into memory; pages load when touched and are shared by a machine's workers.

    From storage that is not mounted, the file is copied to an unnamed local file first,
    which vanishes with the task.
    """
    local = _local(path)
    if local is not None:
        return np.memmap(local, dtype, "r") if os.path.getsize(local) else np.zeros(0, dtype)
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(inner) as f:
        while block := f.read(8 << 20):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)
