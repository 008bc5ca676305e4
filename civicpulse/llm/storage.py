"""Files in the shared folder: tables that end a plan's lineage, and binary files.

Everything goes under the folder that ``spark.checkpoint.dir`` names, which every
executor reaches, so a lost executor takes no intermediate result with it.
"""

from __future__ import annotations

from pyarrow import fs

from civicpulse.sources.staging import stored

__all__ = ["open_folder", "stored"]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, for tasks that read or write binary files."""
    return fs.FileSystem.from_uri(uri)
