"""Temporary storage in the cluster's shared checkpoint folder, which survives executor loss.

All of the library's file deletion goes through this module, and is limited to files the running application created.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake.sources.folders import Folder
from chartlake.sources.manifests import write_manifest

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_published_in_run: set[str] = set()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the folder configured by `spark.checkpoint.dir`. The setting is optional only in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def create_temp_folder(parent: Folder) -> Folder:
    """Create a randomly named folder that is deleted when its `scratch_scope` or the application exits."""
    folder = parent / f"chartlake-tmp-{uuid.uuid4().hex}"
    fs, path = folder.hadoop
    fs.mkdirs(path)
    if (temp_folders := _scoped_temp_folders.get()) is None:
        fs.deleteOnExit(path)
    else:
        temp_folders.append(folder)
    return folder


def publish(staging_dir: Folder, target: Folder) -> None:
    """Write a staging folder's manifest, rename the folder to `target`, and record that this run owns it."""
    write_manifest(staging_dir)
    staging_dir.move_to(target)
    _published_in_run.add(target.path)


def move_published(folder: Folder, target: Folder) -> None:
    """Rename a published folder, preserving ownership if this run published it."""
    folder.move_to(target)
    if folder.path in _published_in_run:
        _published_in_run.remove(folder.path)
        _published_in_run.add(target.path)


def remove_own_files(folder: Folder, sparing: Sequence[str]) -> list[int]:
    """Delete a folder's contents except the names in `sparing`, but only if this run published it.

    Return the sizes of the deleted data files.
    """
    if folder.path not in _published_in_run:
        return []
    file_sizes = [size for _, size in folder.data_files()]
    for name in set(folder.names(hidden=True)) - set(sparing):
        _delete_folder(folder / name)
    _published_in_run.remove(folder.path)
    return file_sizes


def end_run(root: Folder) -> None:
    """Release ownership of the folders published under `root`, so they are treated as an earlier run's output."""
    _published_in_run.difference_update(
        [path for path in _published_in_run if path.startswith((root / "").path)]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so that long-running jobs do not accumulate them."""
    temp_folders: list[Folder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            _delete_folder(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block that reads it several times. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the checkpoint folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so a join broadcasts the table if it is small and shuffles it otherwise.
    """
    return _write_and_read_back(
        rows, create_temp_folder(get_checkpoint_folder(rows.sparkSession)), partition_by
    )


def materialize_with_counts(
    rows: DataFrame, *conditions: Column | str
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and count the rows that match each condition in the same pass."""
    observation = Observation()
    count_exprs = (
        F.count_if(condition).alias(f"count_{i}")
        for i, condition in enumerate(conditions)
    )
    materialized_df = materialize(rows.observe(observation, *count_exprs))
    return materialized_df, [
        observation.get[f"count_{i}"] for i in range(len(conditions))
    ]


def iterate_until_converged(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Materialize `rows`, then repeatedly apply `step` and materialize the result until `until` returns True.

    Each iteration deletes the previous iteration's table once its own is written.
    """
    checkpoint_folder = get_checkpoint_folder(rows.sparkSession)
    previous_folder = None
    while True:
        materialized_df = _write_and_read_back(
            rows, folder := create_temp_folder(checkpoint_folder)
        )
        if previous_folder is not None:
            _delete_folder(previous_folder)
        if until(materialized_df):
            return materialized_df
        rows = step(materialized_df)
        previous_folder = folder


def materialize_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result as the next stage's input.

    Once a stage's result is written, its temporary tables and the previous stage's result are deleted.
    """
    checkpoint_folder = get_checkpoint_folder(rows.sparkSession)
    previous_folder = None
    for stage in stages:
        folder = create_temp_folder(checkpoint_folder)
        with scratch_scope():
            rows = _write_and_read_back(stage(rows), folder)
        if previous_folder is not None:
            _delete_folder(previous_folder)
        previous_folder = folder
    return rows


def _write_and_read_back(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _delete_folder(owned_folder: Folder) -> None:
    fs, path = owned_folder.hadoop
    fs.delete(path, True)
