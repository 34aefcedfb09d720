"""Binary files that tasks write to, and read from, the shared folder of a run.

Each attempt of a task writes a file of its own name, and only files that a
committed manifest table names are ever read, so a lost executor leaves
nothing wrong behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(folder: str, suffix: str):
    """A new file in ``folder``: its path and an open stream."""
    system, inside = locate(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{inside.rstrip('/')}/{name}")


def open_input(path: str):
    """A file for random access."""
    system, inside = locate(path)
    return system.open_input_file(inside)
