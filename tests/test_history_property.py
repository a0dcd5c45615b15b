"""The hierarchical prefix scan equals a brute-force history on random small tables."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inspecta.operators import history

# Made-up rows: a few restaurants, few distinct days so visits share dates,
# scores with nulls, labels 0/1, and row ids spread so slices split visits.
ROW = st.tuples(
    st.integers(1, 3),
    st.integers(0, 4),
    st.one_of(st.none(), st.integers(0, 40)),
    st.integers(0, 1),
    st.booleans(),
)


def brute(rows):
    df = pd.DataFrame(rows, columns=["row_id", "camis", "day", "score", "y", "crit"]).sort_values(["camis", "day", "row_id"])
    out = {}
    for _, g in df.groupby("camis"):
        recs = g.to_dict("records")
        for i, r in enumerate(recs):
            prev = recs[:i]
            scores = [p["score"] for p in prev if p["score"] is not None and not pd.isna(p["score"])]
            fails = 0
            for p in reversed(prev):
                if p["y"] != 1:
                    break
                fails += 1
            passes = 0
            for p in reversed(prev):
                if p["y"] != 0:
                    break
                passes += 1
            same_year = [p for p in prev if p["day"] // 3 == r["day"] // 3]
            out[r["row_id"]] = (
                len(prev),
                sum(p["y"] for p in prev) / len(prev) if prev else None,
                sum(scores) / len(scores) if scores else None,
                max(scores) if scores else None,
                fails,
                passes,
                sum(1 for p in prev if p["crit"]),
                len(same_year),
            )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25), st.sampled_from([1, 2, 4, 1 << 16]))
def test_scan_matches_brute_force(spark, rows, width):
    table = [(i * 3 + 1, c, d, s, y, crit) for i, (c, d, s, y, crit) in enumerate(rows)]
    # Days 0..4 map onto two calendar years so the per-year position is exercised.
    def day(d):
        return dt.datetime(2023 + d // 3, 1 + d % 3, 1)

    sdf = spark.createDataFrame(
        [(r, c, day(d), None if s is None else float(s), y, "CRITICAL" if crit else "NOT CRITICAL")
         for r, c, d, s, y, crit in table],
        "row_id long, camis long, inspection_date timestamp_ntz, score double, inspection_failed int, critical_flag string",
    )
    scanned = history.history_scan(sdf, slice_width=width)
    got = {
        r.row_id: r
        for r in scanned.select("row_id", *history.history_columns(scanned), "year_pos").collect()
    }
    want = brute(table)
    for rid, w in want.items():
        g = got[rid]
        assert g.prev_inspection_count == w[0]
        assert (g.historical_fail_rate is None and w[1] is None) or g.historical_fail_rate == pytest.approx(w[1])
        assert (g.historical_avg_score is None and w[2] is None) or g.historical_avg_score == pytest.approx(w[2])
        assert g.historical_max_score == w[3]
        assert (g.consecutive_fails, g.consecutive_passes) == (w[4], w[5])
        assert g.historical_critical_count == w[6]
        assert g.year_pos == w[7]
