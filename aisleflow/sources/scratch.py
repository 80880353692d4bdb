"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aisleflow.sources.files import Folder


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local sessions default to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aisleflow-"))
    return context.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for the lakes, tables and checkpoints of one run."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch space and read it back. The files last until the application exits.

    This truncates the lineage and survives executor loss. Downstream steps also get column
    pruning, counts from Parquet footers and accurate size statistics for join planning. If
    ``target_session`` is given, the result is read in that session.
    """
    spark = df.sparkSession
    path = Folder(spark, scratch_root(spark)).new_temporary()
    df.write.mode("append").parquet(path, compression=compression)
    return (target_session or spark).read.schema(df.schema).parquet(path)
