"""Reading and writing stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import with_small_tasks


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    with_small_tasks(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the catalog table ``name`` at the Parquet folder ``path``.

    A table that has the same columns switches in one step, so readers always find it;
    other columns need a new definition.
    """
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == spark.read.parquet(path).dtypes:
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A stored table by its catalog name, or by the path of its Parquet folder (which has a slash)."""
    with_small_tasks(spark)
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def store_table(df: DataFrame, target: str) -> DataFrame:
    """Replace the table ``target``, a catalog name or a path as in ``read_table``, and read it back.

    A named table gets a new folder in the warehouse and then switches to it, so its readers
    always find it and ``df`` may be computed from the version that it replaces. Earlier
    folders stay until they are removed from outside.
    """
    spark = df.sparkSession
    if "/" in target:
        write_parquet(df, target)
        return spark.read.parquet(target)
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{target}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return register_table(spark, target, path)
