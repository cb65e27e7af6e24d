"""Intermediate tables of jobs that read a result more than once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.storage import new_run_folder, stored

__all__ = ["NO_ID", "parts", "real_id", "row_keys", "stored", "stored_by", "texts"]

#: Stands for a missing document id inside a job, so that such rows keep their place.
NO_ID = -(1 << 63)


def stored_by(df: DataFrame, columns: str | list[str], name: str) -> DataFrame:
    """Like :func:`stored`, with the rows dealt out by ``columns`` once: joins on all of them then move only their other side."""
    columns = [columns] if isinstance(columns, str) else columns
    spark = df.sparkSession
    path, table, n = new_run_folder(spark, name), f"dealt_{uuid4().hex}", parts(spark)
    spark.sparkContext._jvm.System.gc()
    df.repartition(n, *columns).write.bucketBy(n, *columns).option("path", path).option("compression", "zstd").format("parquet").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files stay, and ``rows`` knows them
    return rows


def parts(spark: SparkSession) -> int:
    """Number of parts that packed arrays are dealt to: the session's shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only id and text, with NO_ID for a missing id."""
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))


def row_keys(docs: DataFrame, doc_id: str = "doc_id") -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells their rows apart and grows with the ids.

    That is the id itself where ids are complete and unique.  Otherwise the documents are stored once more
    with numbers, so that each row keeps its own; a missing id comes first.
    """
    if docs.groupBy(doc_id).count().filter(F.col(doc_id).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, doc_id
    key = f"row_{uuid4().hex}"
    return stored(docs.orderBy(doc_id, F.xxhash64("text")).withColumn(key, F.monotonically_increasing_id()), "rows"), key


def real_id(column: str):
    """The id without its stand-in."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)
