"""Intermediate results that every executor can read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from segmentry.session import ensure_checkpoint_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and kept in ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
