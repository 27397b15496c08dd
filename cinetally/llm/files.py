"""Files that tasks read and write themselves."""

from __future__ import annotations

import os
import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as every executor reaches it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else os.path.abspath(path))
