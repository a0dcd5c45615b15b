"""Restaurant lookups, name search, map points and the export sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K

ORDER = ("inspection_date", "row_id")


def latest_rows(df: DataFrame, columns: list[str], entity: str = "camis") -> DataFrame:
    """Each restaurant's latest row (greatest date, then greatest row id).

    `max_by` is an ordinary aggregate, so a restaurant with very many rows is
    reduced map-side before the shuffle instead of landing in one task.
    """
    key = F.struct(*[F.col(c) for c in ORDER])
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), key)
    return (
        df.filter(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(latest.alias("_r"))
        .select(entity, *[F.col(f"_r.{c}").alias(c) for c in columns])
    )


def risk_cards(featured: DataFrame) -> DataFrame:
    cols = ["row_id", "dba", "boro", "cuisine_description", "historical_fail_rate", "prev_score"]
    latest = latest_rows(featured, cols)
    return latest.select("camis", *cols, C.risk_level("historical_fail_rate").alias("risk_level"))


def id_lookups(cleaned: DataFrame, requests: DataFrame) -> DataFrame:
    """Each id lookup with the restaurant's latest row, or why none is shown."""
    asks = (
        requests.filter((F.col("search_by") == "CAMIS ID") & F.col("search_text").isNotNull() & (F.col("search_text") != ""))
        .dropDuplicates(["request_id"])
        .select("request_id", C.strip_edges("search_text").alias("_t"))
    )
    valid = F.col("_t").rlike(r"^[+-]?[0-9]+$")
    asks = asks.select(
        "request_id",
        valid.alias("_valid"),
        C.whole_text("_t").alias("_id"),
    )
    cols = ["row_id", "dba", "inspection_date", "score", "grade"]
    latest = latest_rows(cleaned, cols).withColumnRenamed("camis", "_id")
    joined = asks.join(latest, "_id", "left")
    found = F.col("row_id").isNotNull()
    return joined.select(
        "request_id",
        F.when(~F.col("_valid"), "invalid").when(found, "found").otherwise("not_found").alias("status"),
        "row_id",
        F.when(found, F.col("_id")).alias("camis"),
        "dba",
        "inspection_date",
        "score",
        "grade",
    )


def _grams(c, n: int):
    """All substrings of length n of a string column, as an array (empty if shorter)."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(c) - n + 1, F.lit(0))),
        lambda i: F.substring(c, i, n),
    )


def name_matches(names: DataFrame, terms: DataFrame, name_col: str = "dba", term_col: str = "term") -> DataFrame:
    """(term, name) pairs where the name contains the term as plain text.

    An inverted index of name n-grams (lengths 1 to 3) replaces a cross join:
    each term is joined only to the names holding its rarest n-gram, and those
    candidates are checked with `contains`. Only distinct names and terms take
    part, so rows and requests that repeat cost nothing extra.
    """
    dn = names.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    index = dn.select(
        "name",
        F.explode(F.array_distinct(F.concat(_grams(F.col("name"), 1), _grams(F.col("name"), 2), _grams(F.col("name"), 3)))).alias("gram"),
    )
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    dt = terms.select(F.col(term_col).alias("term")).filter(F.length("term") > 0).distinct()
    n = F.least(F.length("term"), F.lit(3))
    tgrams = dt.select("term", F.explode(F.array_distinct(
        F.when(n == 1, _grams(F.col("term"), 1)).when(n == 2, _grams(F.col("term"), 2)).otherwise(_grams(F.col("term"), 3))
    )).alias("gram"))
    # Terms whose grams never occur in any name match nothing; the inner join drops them.
    rarest = (
        tgrams.join(freq, "gram")
        .groupBy("term")
        .agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    )
    cand = rarest.join(index, "gram").select("term", "name")
    return cand.filter(F.col("name").contains(F.col("term")))


def name_searches(cleaned: DataFrame, requests: DataFrame, first_k: int = 10) -> DataFrame:
    """Each name search: distinct matching restaurants and the first row of the k smallest ids."""
    asks = (
        requests.filter(F.col("search_by") == "Name")
        .dropDuplicates(["request_id"])
        .select("request_id", F.upper(C.strip_edges("search_text")).alias("term"))
        .filter(F.col("term").isNotNull() & (F.length("term") > 0))
    )
    pairs = name_matches(cleaned, asks)
    # One row per name and restaurant meets the terms, however many inspections it has.
    order = F.struct(*[F.col(c) for c in ORDER])
    rows = cleaned.filter(F.col("camis").isNotNull()).groupBy(F.col("dba").alias("name"), "camis").agg(
        F.min(order).alias("_o"), F.min_by(F.struct("row_id", "dba", "boro", "cuisine_description"), order).alias("_f")
    )
    hits = pairs.join(rows, "name")
    first = (
        hits.groupBy("term", "camis")
        .agg(F.min_by("_f", "_o").alias("_f"))
    )
    # The count is an aggregate; the ten smallest ids come from a rank filter,
    # which Spark turns into a per-partition top-k before the shuffle.
    counts = first.groupBy("term").agg(F.count(F.lit(1)).alias("match_count"))
    ranked = first.withColumn("_k", F.row_number().over(Window.partitionBy("term").orderBy("camis")))
    top = ranked.filter(F.col("_k") <= first_k).drop("_k")
    per_term = top.join(counts, "term")
    return asks.join(per_term, "term").select(
        "request_id", "match_count", "camis",
        F.col("_f.row_id").alias("row_id"), F.col("_f.dba").alias("dba"),
        F.col("_f.boro").alias("boro"), F.col("_f.cuisine_description").alias("cuisine_description"),
    )


def valid_coordinates(df: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.filter(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0))


def map_points(featured: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(n, rows) located rows, coloured by failure rate.

    Ordering by a seeded hash of `row_id` and keeping n rows picks a uniform
    sample of exact size; Spark runs it as a distributed top-n.
    """
    located = valid_coordinates(featured)
    picked = located.orderBy(F.xxhash64(F.lit(seed), F.col("row_id")), F.col("row_id")).limit(n)
    return picked.select(
        "row_id", "latitude", "longitude", "historical_fail_rate",
        C.map_colour("historical_fail_rate", K.MAP_COLOURS).alias("color"),
    )


def sort_positions(sorted_with_id: DataFrame, id_col: str = "_mid") -> DataFrame:
    """1-based global positions from `monotonically_increasing_id` taken after a sort.

    The id holds the partition index in its upper bits and a consecutive
    position within the partition in its lower 33 bits. Counting rows per
    partition gives each partition's offset (one small row per partition), so
    positions are assigned without moving the rows to one task.
    """
    part = F.shiftright(F.col(id_col), 33)
    counts = sorted_with_id.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a tiny, bounded window.
    offsets = counts.select(
        "_p", F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = F.col(id_col).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        sorted_with_id.join(F.broadcast(offsets), part == F.col("_p"))
        .withColumn("position", (F.col("_off") + local + 1).cast("long"))
        .drop("_p", "_off", id_col)
    )
