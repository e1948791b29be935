"""Direct file I/O from Spark tasks, on any filesystem supported by pyarrow.

Each task attempt writes to unique file names and reports them in its output rows. Only the names
that Spark commits are ever read, so failed or retried tasks cannot corrupt the result.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", directory))


def unique_file_name(suffix: str) -> str:
    return f"{uuid.uuid4().hex}{suffix}"


def create(directory: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(directory)
    fs.create_dir(path)
    return fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_random_access(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random access, so ``read_at`` fetches only the requested byte range."""
    fs, path = _resolve_filesystem(directory)
    return fs.open_input_file(f"{path}/{name}")
