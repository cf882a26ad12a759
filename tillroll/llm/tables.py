"""Intermediate tables of corpus jobs, and keys that tell document rows apart.

A step whose result is read more than once is written to the folder that all
executors share (``spark.checkpoint.dir``), so that a lost executor never
costs more than the step it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Its size is then known to Spark, which broadcasts it in a later join only
    if the measured size allows.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_digest(text: Column) -> Column:
    """64-bit digest of a text.  With the id beside it, it tells rows apart even
    where ids are null or repeated; rows equal in both are the same document."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
