"""Materialised stages: tables written once per input and reused by later jobs.

A stage table lives in the shared work folder under a name that carries a
fingerprint of its inputs (path, size and modification time of every file) and
of the code that makes tables, so a changed input or a new version of that code gets a
fresh table while repeated jobs read the stored one. Reading a written table
also cuts the lineage of the plan that built it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from inspecta.session import work_dir


ROOT = Path(__file__).resolve().parents[1]
# Code that decides what stored tables hold. Editing anything else keeps them.
TABLE_CODE = (
    "functions", "sources", "operators/cleaning.py", "operators/encoding.py", "operators/features.py", "operators/feed.py",
    "operators/history.py", "operators/sampling.py", "plans/stages.py",
)


def code_digest(*parts: str) -> str:
    """Digest of modules and packages of this library, named by their paths in it."""
    h = hashlib.sha1()
    for part in parts:
        for p in [ROOT / part] if part.endswith(".py") else sorted((ROOT / part).rglob("*.py")):
            h.update(p.relative_to(ROOT).as_posix().encode())
            h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_DIGEST = code_digest(*TABLE_CODE)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def fingerprint(spark: SparkSession, paths: Sequence[str], *params) -> str:
    """Digest of the input files' names, sizes and modification times."""
    h = hashlib.sha1(CODE_DIGEST.encode())
    for path in paths:
        fs, hpath = _fs(spark, path)
        h.update(path.encode())
        if not fs.exists(hpath):
            h.update(b"missing")
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    for p in params:
        h.update(repr(p).encode())
    return h.hexdigest()[:16]


def table_path(spark: SparkSession, name: str, key: str) -> str:
    return f"{work_dir(spark)}/inspecta/{name}-{key}"


def materialize(
    spark: SparkSession,
    name: str,
    key: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reads the stage table for `key`, writing it from `build()` first if absent.

    A table counts as present only once its writer committed (`_SUCCESS`), so a
    job that died mid-write is simply written again.
    """
    path = table_path(spark, name, key)
    if not exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)
