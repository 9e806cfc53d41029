"""Files that Spark tasks write to and read from a shared folder themselves.

A task writes under a name of its own and reports it in a row; only rows of
tasks whose result Spark committed name files that readers open.  A task that
is run again, after its executor is lost or on the side, writes another file
and disturbs nothing.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def locate(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file in ``folder``: its name and an open stream to write to."""
    fs, inner = locate(folder)
    fs.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(f"{inner}/{name}", compression=None)


def open_file(folder: str, name: str) -> NativeFile:
    """Open a file for reads at any position."""
    fs, inner = locate(folder)
    return fs.open_input_file(f"{inner}/{name}")
