"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from tallyloom.session import remove_run_dir, run_dir


def saved(df: DataFrame, purpose: str, replaces: DataFrame | None = None) -> DataFrame:
    """``df`` written once and read back, so that later steps and lost executors don't redo it.

    ``replaces`` is an earlier result of this function that nothing needs any more; it is deleted.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    if replaces is not None and (files := replaces.inputFiles()):
        remove_run_dir(df.sparkSession, os.path.dirname(files[0]))
    return df.sparkSession.read.schema(df.schema).parquet(path)
