"""Helpers for parsing and building the names of landed files and batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, UNKNOWN_ENTITY
from chartlake.functions.cells import Cell, column

# Name prefixes for a sampled Bronze batch and for a file's clean and quarantined outputs.
SAMPLE_TAG = "CLEAN_BATCH"
SILVER_TAG = "CLEAN"
QUARANTINE_TAG = "DIRTY"


def base_name(path: Cell) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(column(path), "/", -1)


def entity_of(path: Cell) -> Column:
    """Return the first of `ENTITIES` found in the base name, or `other`. Directory names are ignored."""
    file_name = base_name(path)
    return F.coalesce(
        *(F.when(file_name.contains(entity), entity) for entity in ENTITIES),
        F.lit(UNKNOWN_ENTITY),
    )


def infer_entity_from_path(path: str) -> str:
    """Infer the entity from a single path or batch name. This is the plain Python equivalent of `entity_of`."""
    file_name = path.rpartition("/")[2]
    return next((entity for entity in ENTITIES if entity in file_name), UNKNOWN_ENTITY)


def build_tagged_name(tag: str, path: Cell) -> Column:
    """Build a name of the form `<tag>_<base name>`."""
    return F.concat(F.lit(f"{tag}_"), base_name(path))


def batch_name(entity: str, epoch: int, tag: str | None = None) -> str:
    """Build a batch name of the form `[<tag>_]<epoch seconds>_<entity>.csv`."""
    name = f"{epoch}_{entity}.csv"
    return f"{tag}_{name}" if tag else name


def build_upload_batch_name(upload_name: Cell) -> Column:
    """Build a safe directory name from the sanitized suffix of an upload name and a hash of the full name."""
    sanitized_suffix = F.right(
        F.regexp_replace(column(upload_name), "[^A-Za-z0-9._-]", "_"), F.lit(80)
    )
    return F.concat_ws(
        "-",
        F.lit("upload"),
        sanitized_suffix,
        F.left(F.sha2(column(upload_name), 256), F.lit(24)),
    )
