"""Register lake tables as SQL views."""

from pyspark.sql import DataFrame

from chartlake.functions.cells import quoted
from chartlake.sources.scans import as_pattern
from chartlake.sources.tables import SnapshotTable


def register_table(
    table: SnapshotTable, name: str, database: str | None = None
) -> DataFrame:
    """Register the table's latest snapshot as a SQL view and return the view as a DataFrame.

    Without a database, the view is temporary and session-scoped. With one, it is created in the session's
    catalog and shared with other applications. Registering again updates the path and the schema.
    """
    spark = table.folder.spark
    snapshot = table.current()
    if snapshot is None:
        raise FileNotFoundError(f"{table.folder.path} holds no table yet")
    if database is None:
        table.read().createOrReplaceTempView(name)
        return spark.table(name)
    view_name = f"{quoted(database)}.{quoted(name)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quoted(as_pattern(snapshot.path))}"
    )
    return spark.table(view_name)
