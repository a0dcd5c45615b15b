"""Removal of repeated runs of lines by winnowing, in DataFrame operations only.

A run is a stretch of consecutive lines with at least `min_words` words. A line is
removed exactly if some run that holds it occurs earlier as well: in a document with
a smaller id, or further up in the same one.

1. Every window (from a line on, as few lines as reach `min_words`) selects the
   smallest of its line hashes. Equal runs select equal lines, so a run can only be
   repeated where a selected fingerprint is.
2. Fingerprints found at one place only are dropped, and with them nearly all text.
3. Around the others the shortest runs are formed in both directions, down from
   each line and up from each line. Together they cover every longer run, so no pair
   of copies is ever formed: each run is compared with its first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_WORDS = 50


def _line_words(line: Column) -> Column:
    """Words in a line; an empty line counts as one so that runs stay bounded."""
    return F.greatest(F.lit(1), F.regexp_count(line, F.lit(r"\S+")))


def _runs(documents: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs around fingerprints that occur at several places."""
    keys = ["id", "version"]
    lines = (
        documents.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(*keys, "line", F.xxhash64(F.rtrim("content")).alias("hash"), _line_words(F.col("content")).cast("long").alias("words"))
        .repartition(*keys).dropDuplicates([*keys, "line"])
    )
    document = Window.partitionBy(*keys)
    lines = lines.withColumn("end", F.sum("words").over(document.orderBy("line"))).withColumn("start", F.col("end") - F.col("words"))
    down = document.orderBy("start").rangeBetween(0, min_words - 1)
    up = document.orderBy("end").rangeBetween(1 - min_words, 0)
    full = F.sum("words").over(down) >= min_words
    windows = lines.select(
        "*",
        F.when(full, F.min(F.struct("hash", -F.col("line"))).over(down)).alias("least"),
        F.when(full, F.struct(F.col("line").alias("first"), F.max("line").over(down).alias("last"), F.xxhash64(F.collect_list("hash").over(down)).alias("run"))).alias("below"),
    ).select(
        "*",
        F.when(F.sum("words").over(up) >= min_words, F.struct(F.min("line").over(up).alias("first"), F.col("line").alias("last"), F.xxhash64(F.collect_list("hash").over(up)).alias("run"))).alias("above"),
        # The run that ends here holds the whole window that starts at its first line.
        F.first("least").over(up).alias("above_least"),
    )
    found = windows.select(
        *keys,
        F.explode(F.array(
            F.struct(F.col("least.hash").alias("fingerprint"), (-F.col("least.col2")).alias("at"), F.col("below").alias("run")),
            F.struct(F.col("above_least.hash").alias("fingerprint"), (-F.col("above_least.col2")).alias("at"), F.col("above").alias("run")),
        )).alias("found"),
    ).select(*keys, "found.fingerprint", "found.at", "found.run.*").where("run is not null")
    place = F.struct("id", "version", "at")
    shared = found.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("fingerprint")
    return found.join(shared, "fingerprint", "left_semi").select(*keys, "first", "last", "run")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Positions (from 0) of the lines to remove, as one array per document (`id`, `version`) that has any."""
    runs = _runs(documents, min_words)
    place = F.struct("id", "version", "first")
    firsts = runs.groupBy("run").agg(F.min(place).alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(firsts, "run").where(place > F.col("earliest"))
    return (
        later.select("id", "version", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("id", "version").agg(F.collect_set("line").alias("repeated"))
    )


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Returns `documents` with repeated runs cut from `text`, plus `lines_total` and `lines_removed`.

    Documents come in the order of `doc_id`, null first; rows with the same id are
    ordered by a hash of their text, and rows that share id and text count as one
    document (both get its result). Null texts stay null and have no lines. Lines are
    compared without trailing spaces. All other columns stay as they are; columns
    named like the two counts are replaced.
    """
    rows = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")
    removed = repeated_lines(rows.select("id", "version", "text"), min_words)
    joined = rows.alias("d").join(removed.alias("r"), F.expr("d.id <=> r.id and d.version = r.version"), "left")
    # The lambda's variable holds the split text, which is thus split once per document.
    rest = F.expr("""
        transform(array(struct(split(d.text, '\n') as lines, r.repeated as repeated)), s ->
          array_join(transform(array_except(sequence(0, size(s.lines) - 1), s.repeated), i -> s.lines[i]), '\n'))[0]
    """)
    out = joined.select(
        "d.row",
        F.when(F.col("r.repeated").isNull(), F.col("d.text")).otherwise(rest).alias("rest"),
        F.when(F.col("d.text").isNull(), 0).otherwise(F.regexp_count("d.text", F.lit("\n")) + 1).cast("long").alias("total"),
        F.coalesce(F.size("r.repeated"), F.lit(0)).cast("long").alias("gone"),
    )
    replaced = {"text": F.col("rest"), "lines_total": F.col("total"), "lines_removed": F.col("gone")}
    kept = [replaced.pop(c).alias(c) if c in replaced else F.col("row").getField(c).alias(c) for c in documents.columns]
    return out.select(*kept, *[v.alias(k) for k, v in replaced.items()])


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    return remove_repeated_runs(documents)
