"""Stored tables that are changed in place, a partition at a time.

A table's folder holds data folders and numbered versions. A version lists the folder of
every partition and is written last, so readers see the old state or the new one, never
half a change. Partitions that a change doesn't touch are shared by both. A change
that was cut off leaves data that no version names. There may be many readers but only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inspecta.plans import store

_LIST = "part string, folder string, schema string, source long"


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = store._fs(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def newest(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version; 0 if there is none."""
    numbers = sorted(map(int, _names(spark, f"{path}/versions")), reverse=True)
    return next((n for n in numbers if store.exists(spark, f"{path}/versions/{n}/_SUCCESS")), 0)


def _listed(spark: SparkSession, path: str, version: int) -> tuple[dict[str, str], StructType]:
    rows = spark.read.schema(_LIST).parquet(f"{path}/versions/{version}").collect()
    schema = next(r["schema"] for r in rows if r["schema"])
    return {r["part"]: r["folder"] for r in rows if r["folder"]}, StructType.fromJson(json.loads(schema))


def read(spark: SparkSession, path: str, version: int | None = None, parts: Collection[str] | None = None) -> DataFrame:
    """The table as of a version (default: the newest), or only some of its partitions."""
    folders, schema = _listed(spark, path, version or newest(spark, path))
    wanted = [f for part, f in sorted(folders.items()) if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def source_of(spark: SparkSession, path: str) -> int | None:
    """The version of another table from which the newest version was made, if it names one."""
    number = newest(spark, path)
    return spark.read.schema(_LIST).parquet(f"{path}/versions/{number}").agg(F.max("source")).first()[0] if number else None


def replace(spark: SparkSession, path: str, rows: DataFrame, part: str, parts: Collection[str] | None = None, source: int | None = None) -> int:
    """Writes a new version in which `rows` take the place of the partitions `parts` (default: all); returns its number.

    Column `part` of `rows` names each row's partition and isn't stored in the table. `source`
    notes the version of the table that `rows` were made from.
    """
    before = newest(spark, path)
    folder = f"{path}/data/{uuid.uuid4().hex}"
    rows.withColumn("part", F.col(part)).drop(*({part} - {"part"})).write.partitionBy("part").parquet(folder)
    schema = StructType([f for f in rows.schema if f.name != part])
    kept = {} if parts is None or not before else {p: f for p, f in _listed(spark, path, before)[0].items() if p not in parts}
    written = {name.removeprefix("part="): f"{folder}/{name}" for name in _names(spark, folder) if name.startswith("part=")}
    number = max([0, *map(int, _names(spark, f"{path}/versions"))]) + 1
    listed = [(None, None, schema.json(), source), *((p, f, None, None) for p, f in sorted((kept | written).items()))]
    spark.createDataFrame(listed, _LIST).coalesce(1).write.parquet(f"{path}/versions/{number}")
    return number
