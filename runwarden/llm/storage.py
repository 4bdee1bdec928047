"""Written intermediate results of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runwarden.sources.tables import write_new_version

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back from there.

    Later steps start from the files, so the shuffle files behind them are deleted at once
    instead of piling up over a long job.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return write_new_version(rows, name)
    finally:
        conf.set(_CLEANUP, before)
