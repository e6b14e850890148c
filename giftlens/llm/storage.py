"""Intermediate tables in the shared folder, which survive the loss of executors and cut long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.session import checkpoint_dir


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path below the folder in ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the folder in ``spark.checkpoint.dir`` and read it back."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` has just returned, once everything read from them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Ids fall into this many buckets, so a table of buckets is small enough to broadcast at any size of the data.
_ID_BUCKETS = 1 << 22


def possibly_in(rows: DataFrame, ids: DataFrame, column: str = "doc_id", inside: bool = True) -> DataFrame:
    """The rows whose ``column`` may be in ``ids`` (or, not ``inside``, the others, which surely are not).

    Spares most other rows, with long texts or lists, the way through a shuffle before an exact join.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(_ID_BUCKETS)).cast("int")
    buckets = ids.select(bucket.alias("_bucket")).distinct()
    return rows.join(F.broadcast(buckets), bucket == F.col("_bucket"), "left_semi" if inside else "left_anti")
