"""Manifests that list the data files in each published folder, so that later runs can verify its integrity."""

import json

from chartlake.sources.folders import Folder

# JSON Lines format, with the fields `file` and `bytes`.
MANIFEST_FILE = "_MANIFEST"


def write_manifest(folder: Folder) -> None:
    (folder / MANIFEST_FILE).write_lines(
        json.dumps({"file": file, "bytes": size}) for file, size in folder.data_files()
    )


def is_intact(folder: Folder) -> bool:
    """Return whether the folder has a manifest that exactly matches its data file names and sizes. Reads no data.

    Without this check, Spark would silently read a folder with a missing file as a smaller table.
    """
    if not (folder / MANIFEST_FILE).exists():
        return False
    entries = map(json.loads, (folder / MANIFEST_FILE).read_text().splitlines())
    return {entry["file"]: entry["bytes"] for entry in entries} == dict(
        folder.data_files()
    )
