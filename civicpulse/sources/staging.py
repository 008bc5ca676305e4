"""Writing tables: intermediate ones in the shared folder, and the rows of folders side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicpulse.session import fresh_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as a new Parquet table in the shared folder and read back.

    Jobs that run in rounds keep each round's result so: plans stay short, and a lost
    executor takes no earlier round with it.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_folder(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt out for a write that is partitioned by ``column``.

    Such a write sorts the rows of each task. Tasks of the advisory partition size keep that
    sort small, however large the input's files are, and a folder gets few files.
    """
    return df.hint("rebalance", column)
