"""Results of long jobs that are computed once and found again after a stop."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def computed_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows stored under ``path``; the first call computes and stores them.

    A result counts only once its write has ended and been noted, so a stop in
    between leaves nothing half-written to be read. ``path`` must be shared by
    the cluster.
    """
    noted = os.path.join(path, "noted")
    try:
        found = spark.read.schema("version string").json(noted).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    version = found["version"] if found else uuid.uuid4().hex
    if not found:
        make().write.parquet(os.path.join(path, version))
        spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(noted)
    return spark.read.parquet(os.path.join(path, version))


def fingerprint(rows: DataFrame, *settings: object) -> str:
    """A short name for the content of ``rows``, in any order, and the settings used on them."""
    content = F.xxhash64(*rows.columns)
    facts = rows.agg(F.count("*"), F.bit_xor(content), F.sum(content.cast("decimal(20,0)"))).first()
    return hashlib.sha256(repr((tuple(facts), settings)).encode()).hexdigest()[:16]
