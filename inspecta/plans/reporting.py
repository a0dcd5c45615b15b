"""Report and lookup jobs behind the dashboard and the exploratory analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K
from inspecta.operators import features, lookup, reports
from inspecta.plans import stages, store
from inspecta.plans.featuring import FEATURES_CTE, LABELLED_CTE, featured
from inspecta.plans.ingest import CLASSIFIED_CTE, _strip

log = logging.getLogger(__name__)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_labels(stages.cleaned(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.cleaned(spark, data_dir).withColumn("failed", C.score_only_label())


def headline_kpis(spark, data_dir):
    """Rows, distinct restaurants, failure percent and latest inspection date."""
    return reports.headline_kpis(_labelled(spark, data_dir))


def monthly_trend(spark, data_dir, months: int = 24):
    """Rows and failure rate per month for the latest months with data."""
    return reports.monthly_trend(_labelled(spark, data_dir), months)


def borough_volume(spark, data_dir):
    return reports.borough_volume(_labelled(spark, data_dir))


def borough_fail_rate(spark, data_dir):
    return reports.borough_fail_rate(_labelled(spark, data_dir))


def borough_profile(spark, data_dir):
    return reports.borough_profile(_scored(spark, data_dir))


def cuisine_fail_ranking(spark, data_dir, borough="All", cuisine="All", year="All", min_rows=50, k=15):
    rows = reports.apply_filters(_labelled(spark, data_dir), borough, cuisine, year)
    return reports.cuisine_fail_ranking(rows, min_rows, k)


def cuisine_risk_by_restaurants(spark, data_dir, min_restaurants=100, k=20):
    return reports.cuisine_risk_by_restaurants(_scored(spark, data_dir), min_restaurants, k)


def seasonal_fail_rate(spark, data_dir):
    return reports.seasonal_fail_rate(_scored(spark, data_dir))


def grade_distribution(spark, data_dir, borough="All", cuisine="All", year="All"):
    rows = reports.apply_filters(stages.cleaned(spark, data_dir), borough, cuisine, year)
    return reports.share_of_values(rows, "grade", "non_null")


def critical_distribution(spark, data_dir):
    return reports.share_of_values(stages.cleaned(spark, data_dir), "critical_flag", "all")


def score_histogram(spark, data_dir, bins=50, borough="All", cuisine="All", year="All"):
    rows = reports.apply_filters(stages.cleaned(spark, data_dir), borough, cuisine, year)
    return reports.score_histogram(rows, bins)


def facet_values(spark, data_dir):
    return reports.facet_values(stages.cleaned(spark, data_dir))


def faceted_filter(spark, data_dir):
    """Row count and failure rate for every logged report-filter request."""
    asks = stages.requests(spark, data_dir).filter(F.col("page") == "Data Explorer")
    return reports.faceted_answers(_labelled(spark, data_dir), asks)


def top_cuisines(spark, data_dir, k=10):
    return reports.top_values(stages.cleaned(spark, data_dir), "cuisine_description", k)


def top_violations(spark, data_dir, k=20):
    return reports.top_values(stages.cleaned(spark, data_dir), "violation_code", k)


def entity_time_sort(spark, data_dir):
    """Global 1-based position of each row ordered by restaurant, date and row id."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)])

    def build() -> DataFrame:
        rows = stages.cleaned(spark, data_dir).select("row_id", "camis", "inspection_date")
        ordered = rows.orderBy(F.asc_nulls_first("camis"), F.asc_nulls_first("inspection_date"), "row_id")
        return ordered.withColumn("_mid", F.monotonically_increasing_id())

    sorted_rows = store.materialize(spark, "sorted", key, build)
    return lookup.sort_positions(sorted_rows)


def name_search(spark, data_dir):
    """Matches of every logged name search: count and the first ten restaurants."""
    return lookup.name_searches(stages.cleaned(spark, data_dir), stages.requests(spark, data_dir))


def risk_card(spark, data_dir):
    return lookup.risk_cards(featured(spark, data_dir))


def id_lookup(spark, data_dir):
    return lookup.id_lookups(stages.cleaned(spark, data_dir), stages.requests(spark, data_dir))


def valid_coordinates(spark, data_dir):
    return lookup.valid_coordinates(stages.cleaned(spark, data_dir)).select("row_id", "latitude", "longitude")


def map_points(spark, data_dir, n=1000, seed=42):
    return lookup.map_points(featured(spark, data_dir), n, seed)


def approx_distinct_restaurants(spark, data_dir):
    """Approximate distinct restaurants inspected per borough and year."""
    return reports.approx_distinct_restaurants(stages.cleaned(spark, data_dir))


def approx_score_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of scores per cuisine."""
    return reports.approx_score_quantiles(stages.cleaned(spark, data_dir))


def grade_from_score(spark, data_dir):
    """Letter grade implied by each score and whether the reported grade agrees."""
    rows = stages.cleaned(spark, data_dir)
    derived = C.grade_from_score("score")
    graded = F.col("grade").isin("A", "B", "C")
    return rows.select("row_id", derived.alias("derived_grade"), F.when(graded, F.col("grade") == derived).alias("agrees"))


def risk_category(spark, data_dir):
    """HIGH / MEDIUM / LOW band of each row's historical failure rate, with colour and text."""
    f = featured(spark, data_dir)
    band = C.risk_struct("historical_fail_rate")
    return f.select("row_id", F.col("historical_fail_rate").alias("probability"), band["risk_level"].alias("risk_level"),
                    band["color"].alias("color"), band["description"].alias("description"))


def borough_centroids(spark, data_dir):
    """Each row with the fixed centre coordinates of its borough (a constant map, no join)."""
    rows = stages.cleaned(spark, data_dir)
    lat = C.lookup(F.col("boro"), {b: c[0] for b, c in K.BOROUGH_CENTROIDS.items()})
    lon = C.lookup(F.col("boro"), {b: c[1] for b, c in K.BOROUGH_CENTROIDS.items()})
    return rows.select("row_id", "boro", lat.alias("boro_latitude"), lon.alias("boro_longitude"))


def visit_outcomes(spark, data_dir):
    """One row per inspection visit with its violation counts, top score, grade and outcome."""
    return reports.visit_outcomes(_labelled(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes every dashboard table from the featured table and writes each one.

    Returns an index of the written tables: name, path and row count.
    """
    base = f"{store.table_path(spark, 'dashboard', store.fingerprint(spark, [stages.export_path(data_dir), stages.requests_path(data_dir)]))}"
    tables = {
        "headline_kpis": headline_kpis, "monthly_trend": monthly_trend, "borough_volume": borough_volume,
        "borough_fail_rate": borough_fail_rate, "cuisine_fail_ranking": cuisine_fail_ranking,
        "grade_distribution": grade_distribution, "score_histogram": lambda s, d: score_histogram(s, d, bins=30),
        "facet_values": facet_values, "faceted_filter": faceted_filter, "map_points": map_points,
        "risk_card": risk_card, "name_search": name_search, "id_lookup": id_lookup,
    }
    written = []
    for name, job in tables.items():
        path = f"{base}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        written.append((name, path))
    index = spark.createDataFrame(written, "table string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("table"), F.count(F.lit(1)).alias("rows")).groupBy("table").agg(F.sum("rows").alias("rows")) for n, p in written]
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    return index.join(allc, "table", "left").select("table", "path", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory analysis as one long table of (section, item, value) rows.

    Sections: missing values of the raw export, score distribution, grade and
    critical-flag shares, borough profile, cuisine ranking by restaurants,
    seasonal rate, top violations and the 36-month trend, all with the
    score-only label.
    """
    from inspecta.operators import quality

    raw = stages.raw_export(spark, data_dir)
    cleaned = stages.cleaned(spark, data_dir)
    scored = _scored(spark, data_dir)

    def rows(section, df, item, value):
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), F.col(value).cast("string").alias("value"))

    stats = cleaned.agg(
        F.avg("score").alias("mean"), F.percentile("score", 0.5).alias("median"),
        F.avg(C.score_only_label()).alias("fail_rate"), F.count_distinct("camis").alias("restaurants"),
        F.count(F.lit(1)).alias("rows"),
    )
    parts = [
        rows("missing", quality.missing_profile(raw), "column", "pct"),
        stats.select(F.lit("overview").alias("section"), F.inline(F.array(*[
            F.struct(F.lit(k).alias("item"), F.col(k).cast("string").alias("value")) for k in ("rows", "restaurants", "mean", "median", "fail_rate")
        ]))),
        rows("score_bins", reports.score_histogram(cleaned, 50), "bin", "rows"),
        rows("grade_share", reports.share_of_values(cleaned, "grade", "all"), "grade", "share"),
        rows("critical_share", reports.share_of_values(cleaned, "critical_flag", "all"), "critical_flag", "share"),
        rows("borough_fail_rate", reports.borough_profile(scored), "boro", "fail_rate"),
        rows("cuisine_fail_rate", reports.cuisine_risk_by_restaurants(scored), "cuisine_description", "fail_rate"),
        rows("seasonal_fail_rate", reports.seasonal_fail_rate(scored), "month", "fail_rate"),
        rows("top_violations", reports.top_values(cleaned, "violation_code", 20), "violation_code", "rows"),
        rows("monthly_fail_rate", reports.monthly_trend(scored, 36, "failed"), "month", "failure_rate"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- Check SQL: each result stated in plain SQL over the raw tables --------

HEADLINE_KPIS_SQL = f"""WITH {LABELLED_CTE}
SELECT count(*) AS inspections, count(DISTINCT camis) AS restaurants,
       100.0 * avg(inspection_failed) AS failure_pct, max(inspection_date) AS latest_date FROM lab"""

MONTHLY_TREND_SQL = f"""WITH {LABELLED_CTE},
m AS (SELECT strftime(inspection_date, '%Y-%m') AS month, count(*) AS inspections, avg(inspection_failed) AS failure_rate
      FROM lab GROUP BY 1 ORDER BY 1 DESC LIMIT 24)
SELECT month, inspections, failure_rate, failure_rate * (SELECT max(inspections) FROM m) AS scaled_rate FROM m"""

BOROUGH_VOLUME_SQL = f"""WITH {LABELLED_CTE}
SELECT boro, count(*) AS inspections, avg(inspection_failed) AS failure_rate FROM lab WHERE boro IS NOT NULL GROUP BY 1"""

BOROUGH_FAIL_RATE_SQL = f"""WITH {LABELLED_CTE}
SELECT boro, 100.0 * avg(inspection_failed) AS failure_pct FROM lab WHERE boro IS NOT NULL GROUP BY 1"""

BOROUGH_PROFILE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT boro, count(DISTINCT camis) AS restaurants, round_even(avg(score), 3) AS avg_score,
       round_even(avg(CASE WHEN score >= 14 THEN 1 ELSE 0 END), 3) AS fail_rate
FROM cleaned WHERE boro IS NOT NULL GROUP BY 1"""

CUISINE_FAIL_RANKING_SQL = f"""WITH {LABELLED_CTE},
c AS (SELECT cuisine_description, count(*) AS inspections, avg(inspection_failed) AS failure_rate
      FROM lab WHERE cuisine_description IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY failure_rate DESC, cuisine_description) AS INTEGER) AS rank, *
FROM c ORDER BY failure_rate DESC, cuisine_description LIMIT 15"""

CUISINE_RISK_BY_RESTAURANTS_SQL = f"""WITH {CLASSIFIED_CTE},
c AS (SELECT cuisine_description, count(DISTINCT camis) AS restaurants,
             avg(CASE WHEN score >= 14 THEN 1 ELSE 0 END) AS fail_rate
      FROM cleaned WHERE cuisine_description IS NOT NULL GROUP BY 1 HAVING count(DISTINCT camis) >= 100)
SELECT CAST(row_number() OVER (ORDER BY fail_rate DESC, cuisine_description) AS INTEGER) AS rank, *
FROM c ORDER BY fail_rate DESC, cuisine_description LIMIT 20"""

SEASONAL_FAIL_RATE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CAST(month(inspection_date) AS INTEGER) AS month, count(*) AS inspections,
       avg(CASE WHEN score >= 14 THEN 1 ELSE 0 END) AS fail_rate FROM cleaned GROUP BY 1"""

GRADE_DISTRIBUTION_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT grade, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM cleaned WHERE grade IS NOT NULL GROUP BY 1"""

CRITICAL_DISTRIBUTION_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT critical_flag, rows, rows / (SELECT count(*) FROM cleaned) AS share
FROM (SELECT critical_flag, count(*) AS rows FROM cleaned WHERE critical_flag IS NOT NULL GROUP BY 1)"""

SCORE_HISTOGRAM_SQL = f"""WITH {CLASSIFIED_CTE},
b AS (SELECT min(score) AS lo, max(score) AS hi FROM cleaned WHERE score IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi FROM b, range(1, 51) WHERE lo IS NOT NULL),
h AS (SELECT bin, count(*) AS rows
      FROM (SELECT max(CASE WHEN g.bin = 1 OR score >= g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AND g.hi > g.lo THEN g.bin END) AS bin
            FROM cleaned, g WHERE score IS NOT NULL GROUP BY row_id)
      GROUP BY bin)
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lower, lo + g.bin * ((hi - lo) / 50) AS upper,
       CAST(coalesce(h.rows, 0) AS BIGINT) AS rows
FROM g LEFT JOIN h ON g.bin = h.bin"""

FACET_VALUES_SQL = f"""WITH {CLASSIFIED_CTE},
b AS (SELECT DISTINCT boro FROM cleaned WHERE boro IS NOT NULL),
c AS (SELECT cuisine_description, count(*) AS rows FROM cleaned WHERE cuisine_description IS NOT NULL
      GROUP BY 1 ORDER BY rows DESC, cuisine_description LIMIT 20),
y AS (SELECT DISTINCT year(inspection_date) AS y FROM cleaned)
SELECT 'borough' AS facet, boro AS value, CAST(row_number() OVER (ORDER BY boro) AS INTEGER) AS position FROM b
UNION ALL SELECT 'cuisine', cuisine_description, CAST(row_number() OVER (ORDER BY rows DESC, cuisine_description) AS INTEGER) FROM c
UNION ALL SELECT 'year', CAST(y AS VARCHAR), CAST(row_number() OVER (ORDER BY y DESC) AS INTEGER) FROM y"""

def _choice(c: str) -> str:
    return f"upper({_strip(c)})"


_year = f"CASE WHEN regexp_full_match({_strip('year_choice')}, '[+-]?[0-9]{{1,9}}') THEN TRY_CAST({_strip('year_choice')} AS INTEGER) END"

FACETED_FILTER_SQL = f"""WITH {LABELLED_CTE},
r AS (SELECT DISTINCT ON (request_id) request_id, {_choice('boro_choice')} AS b, {_choice('cuisine_choice')} AS c,
             {_choice('year_choice')} AS y, {_year} AS yn
      FROM lookup_requests WHERE page = 'Data Explorer')
SELECT r.request_id, CAST(count(lab.row_id) AS BIGINT) AS rows, avg(lab.inspection_failed) AS failure_rate
FROM r LEFT JOIN lab ON (r.b = 'ALL' OR lab.boro = r.b) AND (r.c = 'ALL' OR lab.cuisine_description = r.c)
                    AND (r.y = 'ALL' OR year(lab.inspection_date) = r.yn)
GROUP BY r.request_id"""

TOP_CUISINES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine_description) AS INTEGER) AS rank, cuisine_description,
       count(*) AS rows FROM cleaned WHERE cuisine_description IS NOT NULL GROUP BY 2 ORDER BY 1 LIMIT 10"""

TOP_VIOLATIONS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, violation_code) AS INTEGER) AS rank, violation_code,
       count(*) AS rows FROM cleaned WHERE violation_code IS NOT NULL GROUP BY 2 ORDER BY 1 LIMIT 20"""

ENTITY_TIME_SORT_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, camis, inspection_date,
       row_number() OVER (ORDER BY camis NULLS FIRST, inspection_date NULLS FIRST, row_id) AS position FROM cleaned"""

NAME_SEARCH_SQL = f"""WITH {CLASSIFIED_CTE},
r AS (SELECT DISTINCT ON (request_id) request_id, upper({_strip('search_text')}) AS term
      FROM lookup_requests WHERE search_by = 'Name'),
m AS (SELECT r.request_id, c.camis, c.row_id, c.dba, c.boro, c.cuisine_description,
             row_number() OVER (PARTITION BY r.request_id, c.camis ORDER BY c.inspection_date, c.row_id) AS k
      FROM r JOIN cleaned c ON length(r.term) > 0 AND contains(c.dba, r.term) WHERE c.camis IS NOT NULL),
f AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS match_count,
             row_number() OVER (PARTITION BY request_id ORDER BY camis) AS j FROM m WHERE k = 1)
SELECT request_id, match_count, camis, row_id, dba, boro, cuisine_description FROM f WHERE j <= 10"""

RISK_CARD_SQL = f"""WITH {FEATURES_CTE},
x AS (SELECT c.camis, c.row_id, c.dba, c.boro, c.cuisine_description, f.historical_fail_rate, f.prev_score,
             row_number() OVER (PARTITION BY c.camis ORDER BY c.inspection_date DESC, c.row_id DESC) AS k
      FROM cleaned c JOIN feat f USING (row_id) WHERE c.camis IS NOT NULL)
SELECT camis, row_id, dba, boro, cuisine_description, historical_fail_rate, prev_score,
       CASE WHEN historical_fail_rate >= 0.7 THEN 'HIGH' WHEN historical_fail_rate >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM x WHERE k = 1"""

ID_LOOKUP_SQL = f"""WITH {CLASSIFIED_CTE},
r AS (SELECT DISTINCT ON (request_id) request_id, {_strip('search_text')} AS t FROM lookup_requests
      WHERE search_by = 'CAMIS ID' AND search_text IS NOT NULL AND search_text <> ''),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC, row_id DESC) AS k
                     FROM cleaned WHERE camis IS NOT NULL) WHERE k = 1),
v AS (SELECT request_id, regexp_full_match(t, '[+-]?[0-9]+') AS ok,
             CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') AND length(t) <= 19 THEN TRY_CAST(t AS BIGINT) END AS id FROM r)
SELECT v.request_id, CASE WHEN NOT v.ok THEN 'invalid' WHEN l.row_id IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,
       l.row_id, l.camis, l.dba, l.inspection_date, l.score, l.grade
FROM v LEFT JOIN l ON v.id = l.camis"""

VALID_COORDINATES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, latitude, longitude FROM cleaned
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0"""

GRADE_FROM_SCORE_SQL = f"""WITH {CLASSIFIED_CTE},
g AS (SELECT row_id, grade, CASE WHEN score <= 13 THEN 'A' WHEN score <= 27 THEN 'B' WHEN score > 27 THEN 'C' END AS derived_grade FROM cleaned)
SELECT row_id, derived_grade, CASE WHEN grade IN ('A', 'B', 'C') THEN grade = derived_grade END AS agrees FROM g"""

RISK_CATEGORY_SQL = f"""WITH {FEATURES_CTE},
b AS (SELECT row_id, historical_fail_rate AS probability,
             CASE WHEN historical_fail_rate >= 0.7 THEN 'HIGH' WHEN historical_fail_rate >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
      FROM feat)
SELECT row_id, probability, risk_level,
       CASE risk_level WHEN 'HIGH' THEN '#ff4444' WHEN 'MEDIUM' THEN '#ffaa00' ELSE '#00C851' END AS color,
       CASE risk_level WHEN 'HIGH' THEN 'Immediate attention recommended' WHEN 'MEDIUM' THEN 'Monitor closely'
            ELSE 'Normal risk profile' END AS description
FROM b"""

BOROUGH_CENTROIDS_SQL = f"""WITH {CLASSIFIED_CTE},
c(boro, lat, lon) AS (VALUES ('MANHATTAN', 40.7831, -73.9712), ('BROOKLYN', 40.6782, -73.9442), ('QUEENS', 40.7282, -73.7949),
                             ('BRONX', 40.8448, -73.8648), ('STATEN ISLAND', 40.5795, -74.1502))
SELECT x.row_id, x.boro, CAST(c.lat AS DOUBLE) AS boro_latitude, CAST(c.lon AS DOUBLE) AS boro_longitude
FROM cleaned x LEFT JOIN c ON x.boro = c.boro"""

VISIT_OUTCOMES_SQL = f"""WITH {LABELLED_CTE}
SELECT camis, inspection_date, arg_max(boro, row_id) FILTER (WHERE boro IS NOT NULL) AS boro,
       arg_max(cuisine_description, row_id) FILTER (WHERE cuisine_description IS NOT NULL) AS cuisine_description,
       count(*) AS violations, count(*) FILTER (WHERE upper(critical_flag) = 'CRITICAL') AS critical_violations,
       max(score) AS max_score, arg_max(grade, row_id) FILTER (WHERE grade IS NOT NULL) AS grade,
       CAST(max(inspection_failed) AS INTEGER) AS failed
FROM lab WHERE camis IS NOT NULL GROUP BY camis, inspection_date"""
