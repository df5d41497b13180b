"""Read and write files of a shared folder from within tasks."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def to_local_path(path: str) -> str | None:
    """The operating system's name for a qualified Hadoop path, if it has one."""
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Hadoop paths look like URIs but are not escaped, so only their start is parsed as one."""
    if mounted := to_local_path(path):
        return pyarrow.fs.LocalFileSystem(), mounted
    parts = urlsplit(path)
    root = f"{parts.scheme}://{parts.netloc}/"
    file_system, base = pyarrow.fs.FileSystem.from_uri(root.replace("s3a://", "s3://"))
    return file_system, posixpath.join(base, path.removeprefix(root))


def list_folder(
    path: str, recursive: bool
) -> Iterator[tuple[str, pyarrow.fs.FileInfo]]:
    """What lies in a folder, each entry with its path from there."""
    file_system, location = _resolve_filesystem(path)
    for entry in file_system.get_file_info(
        pyarrow.fs.FileSelector(location, recursive=recursive)
    ):
        yield entry.path.removeprefix(location).lstrip("/"), entry


def open_decompressed(path: str) -> pa.NativeFile:
    """Open a file to read it through, decompressed if its name ends like a compressed one."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_stream(location)


def open_file(path: str) -> pa.NativeFile:
    """Open a file to read its bytes as they are stored."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own name once it is complete.

    A lost task therefore leaves nothing that a reader would pick up, and a second attempt puts
    the same bytes in the same place.
    """
    file_system, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    file_system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(draft, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(draft, location)
