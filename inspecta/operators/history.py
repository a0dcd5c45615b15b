"""Per-restaurant history features as a skew-proof prefix scan.

Each restaurant's rows are ordered by `(inspection_date, row_id)`, and a row's
history summarises the rows before it: count, label mean, score mean and
maximum, critical count, the last two scores, the last label and the runs of
failures and passes that end at the previous row.

A plain window partitioned by restaurant would put every row of one
restaurant in one task, and one restaurant may hold a large share of all rows.
So the scan runs over a three-level hierarchy instead:

* rows, grouped into slices `(restaurant, day, row_id // slice_width)`;
* slices, grouped into days `(restaurant, day)` (a day is one visit);
* days, grouped by restaurant.

Each level computes an exclusive prefix of "summaries" with a window over its
own elements, and its groups' totals feed the level above. The restaurant
window only sees one row per day, the day window one row per slice, and the
row window at most one slice of rows, so no task holds more than a bounded
piece of a hot restaurant. Prefixes are then pushed back down with two joins
on the group keys. The wide rows are shuffled once (by slice key, for the
final join); a narrow projection of keys and numbers is shuffled once more to
get the slice totals; everything else moves per-slice or per-day summaries.

The summaries form a monoid: `combine(a, b)` is the summary of the rows of `a`
followed by the rows of `b`, and the empty summary has `n = 0`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspecta.functions import columns as C

# Additive fields of a summary (sums over its rows).
SUM_FIELDS = ("n", "sy", "ss", "cs", "sc", "sp", "st", "sh")
# Order-dependent fields: last two scores, last label, trailing runs of 1s and 0s.
LAST_FIELDS = ("l1", "l2", "ly")
RUN_FIELDS = ("t1", "t0")
ALL_FIELDS = SUM_FIELDS + ("mx",) + LAST_FIELDS + RUN_FIELDS

DEFAULT_SLICE_WIDTH = 1 << 16


def _row_summary(label: Column, score: Column, critical: Column, pest: Column, temp: Column, high: Column) -> dict:
    """Summary of a single row."""
    return {
        "n": F.lit(1).cast("long"),
        "sy": label.cast("long"),
        "ss": F.coalesce(score, F.lit(0.0)),
        "cs": F.when(score.isNotNull(), 1).otherwise(0).cast("long"),
        "sc": critical.cast("long"),
        "sp": pest.cast("long"),
        "st": temp.cast("long"),
        "sh": high.cast("long"),
        "mx": score,
        "l1": score,
        "l2": F.lit(None).cast("double"),
        "ly": label.cast("int"),
        "t1": F.when(label == 1, 1).otherwise(0).cast("long"),
        "t0": F.when(label == 0, 1).otherwise(0).cast("long"),
    }


def _combine(a: dict, b: dict) -> dict:
    """Summary of the rows of `a` followed by the rows of `b`."""
    out = {f: a[f] + b[f] for f in SUM_FIELDS}
    out["mx"] = F.greatest(a["mx"], b["mx"])
    out["l1"] = F.when(b["n"] >= 1, b["l1"]).otherwise(a["l1"])
    out["l2"] = F.when(b["n"] >= 2, b["l2"]).when(b["n"] == 1, a["l1"]).otherwise(a["l2"])
    out["ly"] = F.when(b["n"] >= 1, b["ly"]).otherwise(a["ly"])
    for t in RUN_FIELDS:
        out[t] = F.when(b[t] == b["n"], b["n"] + a[t]).otherwise(b[t])
    return out


def _fields(prefix: str) -> dict:
    return {f: F.col(f"{prefix}{f}") for f in ALL_FIELDS}


def _named(d: dict, prefix: str) -> list[Column]:
    return [d[f].alias(f"{prefix}{f}") for f in ALL_FIELDS]


def _exclusive_scan(df: DataFrame, own: str, out: str, partition: list[str], order: list[str]) -> DataFrame:
    """Adds `out*` fields: the summary of the elements before each one in its partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    o = _fields(own)
    ex = {f: F.coalesce(F.sum(o[f]).over(prior), F.lit(0)) for f in SUM_FIELDS}
    ex["ss"] = F.coalesce(F.sum(o["ss"]).over(prior), F.lit(0.0))
    ex["mx"] = F.max(o["mx"]).over(prior)
    ex["l1"] = F.lag(o["l1"], 1).over(w)
    ex["l2"] = F.when(F.lag(o["n"], 1).over(w) >= 2, F.lag(o["l2"], 1).over(w)).otherwise(F.lag(o["l1"], 2).over(w))
    ex["ly"] = F.lag(o["ly"], 1).over(w)
    seq = F.row_number().over(w)
    cum = F.sum(o["n"]).over(upto)
    # One window pass for sequence and running count, a second for the run breaks.
    staged = df.select("*", seq.alias("_seq"), cum.alias("_cum"))
    for t in RUN_FIELDS:
        # The last earlier element that is not all 1s (or 0s) ends the run; every
        # element after it adds its whole length.
        brk = F.when(F.col(f"{own}{t}") != F.col(f"{own}n"), F.struct(F.col("_seq"), F.col("_cum"), F.col(f"{own}{t}")))
        last = F.max(brk).over(prior)
        ex[t] = ex["n"] - F.coalesce(last["_cum"], F.lit(0)) + F.coalesce(last[f"{own}{t}"], F.lit(0))
    return staged.select("*", *_named(ex, out)).drop("_seq", "_cum")


def _group_totals(df: DataFrame, own: str, ex: str, keys: list[str], order: Column, extra: list[Column]) -> DataFrame:
    """Total summary of each group: the inclusive prefix at its last element."""
    incl = _combine(_fields(ex), _fields(own))
    last = F.max_by(F.struct(*_named(incl, "")), order)
    totals = df.groupBy(*keys).agg(last.alias("_t"), *extra)
    return totals.select(*keys, *[F.col(f"_t.{f}").alias(f"{own}{f}") for f in ALL_FIELDS], *[c for c in totals.columns if c not in keys and c != "_t"])


def history_scan(
    df: DataFrame,
    entity: str = "camis",
    date: str = "inspection_date",
    order_key: str = "row_id",
    label: str = "inspection_failed",
    score: str = "score",
    critical: str = "is_critical",
    slice_width: int = DEFAULT_SLICE_WIDTH,
    slices: Column | None = None,
) -> DataFrame:
    """Adds the raw history summary of each row (`h_*`), per-visit totals (`v_*`) and day facts.

    Output columns added: `h_<field>` (summary of the earlier rows of the same
    restaurant), `v_n`, `v_sc`, `v_sp`, `v_st`, `v_sh` (totals of the row's
    visit), `prev_date` (date of the restaurant's previous visit day),
    `first_date` (its first inspection date), `day_pos` (earlier rows of the
    same day) and `year_pos` (earlier rows of the same calendar year).

    A row with a null restaurant id is its own restaurant: it has no history.
    `order_key` is a number, or any other column that can be sorted if `slices` gives
    each row a slice in the same order.
    """
    code = F.col("violation_code") if "violation_code" in df.columns else F.lit(None).cast("string")
    from inspecta.functions import constants as K

    pest = C.flag(code.isin(*K.PEST_CODES))
    temp = C.flag(code.isin(*K.TEMPERATURE_CODES))
    high = C.flag(code.isin(*K.HIGH_RISK_CODES))
    crit = F.col(critical) if critical in df.columns else C.critical_flag()
    sc = F.col(score) if score in df.columns else F.lit(None).cast("double")

    alone = -1 - (F.col(order_key) if slices is None else F.abs(F.xxhash64(order_key)))
    base = df.withColumn("_ek", F.coalesce(F.col(entity).cast("long"), alone))
    base = base.withColumn("_d", F.col(date)).withColumn("_sl", F.floor(F.col(order_key) / slice_width).cast("long") if slices is None else slices)
    own = _row_summary(F.col(label), sc.cast("double"), crit, pest, temp, high)
    rows = base.select("*", *_named(own, "o_"))

    # Level 1: rows within a slice, on a narrow projection (keys and the numeric
    # summary only), to get each slice's total.
    narrow = rows.select("_ek", "_d", "_sl", order_key, *[f"o_{f}" for f in ALL_FIELDS])
    narrow = _exclusive_scan(narrow, "o_", "r_", ["_ek", "_d", "_sl"], [order_key])
    slices = _group_totals(narrow, "o_", "r_", ["_ek", "_d", "_sl"], F.col(order_key), [])

    # Level 2: slices within a day.
    slices = _exclusive_scan(slices, "o_", "s_", ["_ek", "_d"], ["_sl"])
    days = _group_totals(slices, "o_", "s_", ["_ek", "_d"], F.col("_sl"), [])

    # Level 3: days within a restaurant, plus calendar facts of each day.
    days = _exclusive_scan(days, "o_", "d_", ["_ek"], ["_d"])
    wd = Window.partitionBy("_ek").orderBy("_d")
    wy = Window.partitionBy("_ek", F.year("_d")).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "_ek",
        "_d",
        *[F.col(f"d_{f}") for f in ALL_FIELDS],
        *[F.col(f"o_{f}").alias(f"v_{f}") for f in ("n", "sc", "sp", "st", "sh")],
        F.lag("_d", 1).over(wd).alias("prev_date"),
        F.min("_d").over(Window.partitionBy("_ek")).alias("first_date"),
        F.coalesce(F.sum("o_n").over(wy), F.lit(0)).alias("_year_before"),
    )

    # Push day prefixes down to slices, then slice prefixes down to rows.
    slices = slices.select("_ek", "_d", "_sl", *[F.col(f"s_{f}") for f in ALL_FIELDS]).join(days, ["_ek", "_d"])
    carry = _combine(_fields("d_"), _fields("s_"))
    slices = slices.select(
        "_ek", "_d", "_sl",
        *_named(carry, "c_"),
        F.col("s_n").alias("_slice_day_pos"),
        "v_n", "v_sc", "v_sp", "v_st", "v_sh", "prev_date", "first_date", "_year_before",
    )
    # The wide rows are shuffled once, by the join on the slice key; the row
    # window after it needs the same partitioning and adds no exchange.
    out = rows.join(slices, ["_ek", "_d", "_sl"])
    out = _exclusive_scan(out, "o_", "r_", ["_ek", "_d", "_sl"], [order_key])
    hist = _combine(_fields("c_"), _fields("r_"))
    day_pos = F.col("_slice_day_pos") + F.col("r_n")
    keep = [c for c in df.columns]
    return out.select(
        *keep,
        *_named(hist, "h_"),
        F.col("v_n"), F.col("v_sc"), F.col("v_sp"), F.col("v_st"), F.col("v_sh"),
        "prev_date", "first_date",
        day_pos.alias("day_pos"),
        (F.col("_year_before") + day_pos).alias("year_pos"),
    )


def history_columns(scanned: DataFrame) -> list[Column]:
    """The history features before filling, from `history_scan` output."""
    h = {f: F.col(f"h_{f}") for f in ALL_FIELDS}
    return [
        h["n"].cast("int").alias("prev_inspection_count"),
        F.when(h["n"] > 0, h["sy"] / h["n"]).alias("historical_fail_rate"),
        F.when(h["cs"] > 0, h["ss"] / h["cs"]).alias("historical_avg_score"),
        h["mx"].alias("historical_max_score"),
        (h["l1"] - h["l2"]).alias("score_trend"),
        h["l1"].alias("prev_score"),
        h["ly"].alias("prev_failed"),
        h["sc"].alias("historical_critical_count"),
        h["t1"].cast("int").alias("consecutive_fails"),
        h["t0"].cast("int").alias("consecutive_passes"),
    ]
