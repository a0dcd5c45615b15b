"""Dashboard and exploratory report tables.

Each report is a grouped aggregate with partial (map-side) aggregation, so the
shuffle carries one row per group per task; top-k reports end in Spark's
`TakeOrderedAndProject`, which keeps only k rows per task. Null group keys are
dropped, and "rows" means rows with a non-null value where stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspecta.functions import columns as C

ALL = "ALL"


def headline_kpis(df: DataFrame, label: str = "inspection_failed") -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_distinct("camis").alias("restaurants"),
        (F.avg(label) * 100.0).alias("failure_pct"),
        F.max("inspection_date").alias("latest_date"),
    )


def monthly_trend(df: DataFrame, months: int = 24, label: str = "inspection_failed") -> DataFrame:
    """Rows and failure rate of the latest `months` months that have rows."""
    monthly = (
        df.filter(F.col("inspection_date").isNotNull())
        .groupBy(F.date_format("inspection_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("inspections"), F.avg(label).alias("failure_rate"))
    )
    kept = monthly.orderBy(F.desc("month")).limit(months)
    peak = kept.agg(F.max("inspections").alias("_peak"))
    return kept.crossJoin(F.broadcast(peak)).select(
        "month", "inspections", "failure_rate", (F.col("failure_rate") * F.col("_peak")).alias("scaled_rate")
    )


def borough_volume(df: DataFrame, label: str = "inspection_failed") -> DataFrame:
    return (
        df.filter(F.col("boro").isNotNull())
        .groupBy("boro")
        .agg(F.count(F.lit(1)).alias("inspections"), F.avg(label).alias("failure_rate"))
        .orderBy("inspections", "boro")
    )


def borough_fail_rate(df: DataFrame, label: str = "inspection_failed") -> DataFrame:
    return (
        df.filter(F.col("boro").isNotNull())
        .groupBy("boro")
        .agg((F.avg(label) * 100.0).alias("failure_pct"))
        .orderBy(F.desc("failure_pct"), "boro")
    )


def borough_profile(df: DataFrame, label: str = "failed") -> DataFrame:
    return (
        df.filter(F.col("boro").isNotNull())
        .groupBy("boro")
        .agg(
            F.count_distinct("camis").alias("restaurants"),
            F.bround(F.avg("score"), 3).alias("avg_score"),
            F.bround(F.avg(label), 3).alias("fail_rate"),
        )
        .orderBy(F.desc("fail_rate"), "boro")
    )


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    # `top` holds at most k rows after a limit, so this ranking window is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *top.columns)


def cuisine_fail_ranking(df: DataFrame, min_rows: int = 50, k: int = 15, label: str = "inspection_failed") -> DataFrame:
    stats = (
        df.filter(F.col("cuisine_description").isNotNull())
        .groupBy("cuisine_description")
        .agg(F.count(F.lit(1)).alias("inspections"), F.avg(label).alias("failure_rate"))
        .filter(F.col("inspections") >= min_rows)
    )
    order = [F.desc("failure_rate"), F.asc("cuisine_description")]
    return _ranked(stats.orderBy(*order).limit(k), order)


def cuisine_risk_by_restaurants(df: DataFrame, min_restaurants: int = 100, k: int = 20, label: str = "failed") -> DataFrame:
    stats = (
        df.filter(F.col("cuisine_description").isNotNull())
        .groupBy("cuisine_description")
        .agg(F.count_distinct("camis").alias("restaurants"), F.avg(label).alias("fail_rate"))
        .filter(F.col("restaurants") >= min_restaurants)
    )
    order = [F.desc("fail_rate"), F.asc("cuisine_description")]
    return _ranked(stats.orderBy(*order).limit(k), order)


def seasonal_fail_rate(df: DataFrame, label: str = "failed") -> DataFrame:
    return (
        df.filter(F.col("inspection_date").isNotNull())
        .groupBy(F.month("inspection_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("inspections"), F.avg(label).alias("fail_rate"))
        .orderBy("month")
    )


def share_of_values(df: DataFrame, column: str, denominator: str = "non_null") -> DataFrame:
    """Rows per non-null value and their share of all rows or of non-null rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(
        F.sum("rows").alias("_all"), F.sum(F.when(F.col(column).isNotNull(), F.col("rows"))).alias("_non_null")
    )
    base = F.col("_non_null") if denominator == "non_null" else F.col("_all")
    return (
        counts.filter(F.col(column).isNotNull())
        .crossJoin(F.broadcast(total))
        .select(column, "rows", (F.col("rows") / base).alias("share"))
    )


def score_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins between the least and greatest score; empty bins hold 0."""
    scores = df.filter(F.col("score").isNotNull()).select("score")
    bounds = scores.agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    near = F.floor((F.col("score") - F.col("lo")) / width).cast("int") + 1
    # The quotient may round to the wrong side of an edge; the bins' own edges decide.
    near = near + F.when(F.col("score") >= F.col("lo") + near * width, 1).when(F.col("score") < F.col("lo") + (near - 1) * width, -1).otherwise(0)
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(near, F.lit(bins)))
    counts = scores.crossJoin(F.broadcast(bounds)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            (F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
        .orderBy("bin")
    )


def facet_values(df: DataFrame, top_k: int = 20) -> DataFrame:
    """Filter choices: boroughs by name, the top cuisines by rows, years newest first."""
    boroughs = df.filter(F.col("boro").isNotNull()).select("boro").distinct()
    b = boroughs.select(
        F.lit("borough").alias("facet"), F.col("boro").alias("value"),
        F.row_number().over(Window.orderBy("boro")).alias("position"),
    )
    top = (
        df.filter(F.col("cuisine_description").isNotNull())
        .groupBy("cuisine_description")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "cuisine_description")
        .limit(top_k)
    )
    c = top.select(
        F.lit("cuisine").alias("facet"), F.col("cuisine_description").alias("value"),
        F.row_number().over(Window.orderBy(F.desc("rows"), "cuisine_description")).alias("position"),
    )
    years = df.filter(F.col("inspection_date").isNotNull()).select(F.year("inspection_date").alias("y")).distinct()
    y = years.select(
        F.lit("year").alias("facet"), F.col("y").cast("string").alias("value"),
        F.row_number().over(Window.orderBy(F.desc("y"))).alias("position"),
    )
    # The three ranking windows each run over a handful of distinct values.
    return b.unionByName(c).unionByName(y)


def choice(c: Column) -> Column:
    """A filter choice trimmed and upper-cased."""
    return F.upper(C.strip_edges(c))


def year_number(c: Column) -> Column:
    """A year choice read as a whole number; other text gives null."""
    return C.whole_text(c).try_cast("int")


def apply_filters(df: DataFrame, borough: str = ALL, cuisine: str = ALL, year: str = ALL) -> DataFrame:
    """Report filters: each choice other than 'All' keeps rows equal to it.

    The year becomes a date range, which the Parquet reader can push down.
    """
    out = df
    b = borough.strip().upper()
    if b != ALL:
        out = out.filter(F.col("boro") == b)
    c = cuisine.strip().upper()
    if c != ALL:
        out = out.filter(F.col("cuisine_description") == c)
    y = year.strip().upper()
    if y != ALL:
        if not y.lstrip("+-").isdigit():
            return out.limit(0)
        yi = int(y)
        lo = F.make_timestamp_ntz(F.lit(yi), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = F.make_timestamp_ntz(F.lit(yi + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        out = out.filter((F.col("inspection_date") >= lo) & (F.col("inspection_date") < hi))
    return out


ROLLED = "\u0000*"


def faceted_answers(df: DataFrame, requests: DataFrame, label: str = "inspection_failed") -> DataFrame:
    """Row count and failure rate for every logged filter request.

    The rows are first reduced to a cube over (borough, cuisine, year); every
    combination of choices, "All" included, is one cell of it. Each request is
    then an equi-join to its cell, so the cost is one aggregate over the table
    plus a join of two small tables, however many requests there are.
    """
    cube = (
        df.groupBy("boro", "cuisine_description", F.year("inspection_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_y"))
        .cube("boro", "cuisine_description", "year")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum("_y").alias("_fails"),
            F.grouping("boro").alias("gb"),
            F.grouping("cuisine_description").alias("gc"),
            F.grouping("year").alias("gy"),
        )
    )
    cells = cube.filter(
        (F.col("gb") == 1) | F.col("boro").isNotNull()
    ).filter((F.col("gc") == 1) | F.col("cuisine_description").isNotNull()).filter(
        (F.col("gy") == 1) | F.col("year").isNotNull()
    ).select(
        F.when(F.col("gb") == 1, F.lit(ROLLED)).otherwise(F.col("boro")).alias("kb"),
        F.when(F.col("gc") == 1, F.lit(ROLLED)).otherwise(F.col("cuisine_description")).alias("kc"),
        F.when(F.col("gy") == 1, F.lit(ROLLED)).otherwise(F.col("year").cast("string")).alias("ky"),
        "rows",
        "_fails",
    )
    b, c, y = choice(F.col("boro_choice")), choice(F.col("cuisine_choice")), choice(F.col("year_choice"))
    asks = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        F.when(b == ALL, F.lit(ROLLED)).otherwise(b).alias("kb"),
        F.when(c == ALL, F.lit(ROLLED)).otherwise(c).alias("kc"),
        F.when(y == ALL, F.lit(ROLLED)).otherwise(year_number(F.col("year_choice")).cast("string")).alias("ky"),
    )
    joined = asks.join(cells, ["kb", "kc", "ky"], "left")
    return joined.select(
        "request_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.col("_fails") / F.col("rows")).alias("failure_rate"),
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values with their rank and rows; ties by value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc(column)]
    return _ranked(counts.orderBy(*order).limit(k), order)


def approx_distinct_restaurants(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct restaurants per borough and year (HyperLogLog++).

    The sketch is a few kilobytes per group whatever the number of restaurants;
    with a relative standard deviation of 1% an error of 5% is five standard
    deviations, safe for every one of many groups.
    """
    return (
        df.filter(F.col("camis").isNotNull())
        .groupBy("boro", F.year("inspection_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("camis", rsd).alias("restaurants"))
    )


def approx_score_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Rows, median and 90th percentile of scores per cuisine from a bounded quantile sketch.

    `percentile_approx` with accuracy A keeps a sketch whose rank error is at
    most n / A, so A = 1000 keeps both quantiles within 0.001 · n of their ranks.
    """
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        df.filter(F.col("score").isNotNull() & F.col("cuisine_description").isNotNull())
        .groupBy("cuisine_description")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("cuisine_description", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def visit_outcomes(df: DataFrame, label: str = "inspection_failed") -> DataFrame:
    """One row per visit (restaurant and date): violations, critical ones, top score, grade, outcome.

    A plain grouped aggregate with partial aggregation, so a restaurant with
    very many visits or rows costs no single task more than its share.
    """
    def latest(c):
        # Latest non-null value of the visit, by row id.
        return F.expr(f"max_by({c}, row_id) FILTER (WHERE {c} IS NOT NULL)")

    return (
        df.filter(F.col("camis").isNotNull())
        .groupBy("camis", "inspection_date")
        .agg(
            latest("boro").alias("boro"),
            latest("cuisine_description").alias("cuisine_description"),
            F.count(F.lit(1)).alias("violations"),
            F.count_if(F.upper(F.col("critical_flag")) == "CRITICAL").alias("critical_violations"),
            F.max("score").alias("max_score"),
            latest("grade").alias("grade"),
            F.max(label).cast("int").alias("failed"),
        )
    )
