"""Writers for snapshots, change sets, appended log rows and published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet to a folder no run has written yet (by default) and returns the path.

    Spark's file commit protocol makes the folder's files visible together
    when the job commits; a failed job leaves no committed output.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Appends ``df`` to the Parquet dataset at ``path`` in one committed write."""
    return write_parquet(df, path, mode="append", partition_by=partition_by)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Writes ``df`` as JSON lines (one record per line), for message folders."""
    df.write.mode("errorifexists").json(path)
    return path
