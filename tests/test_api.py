"""The paged API reader, fed from a local JSON file."""

import json

import pytest

from inspecta.sources.api import read_api


def test_no_record_is_lost_to_request_limits(spark, tmp_path):
    # Made-up records; the service gives at most 3 at once.
    path = tmp_path / "records.json"
    path.write_text(json.dumps([{"record_id": f"row-{i}", "camis": str(30000000 + i), "fetch_seq": i, "location": {"type": "Point", "coordinates": [-73.5, 40.5]}} for i in range(23)]))

    def fetch(offset, rows):
        with open(path) as file:
            return json.load(file)[offset : offset + min(rows, 3)]

    table = read_api(spark, fetch, total=23, page_rows=10)
    assert table.rdd.getNumPartitions() == 3
    rows = table.collect()
    assert sorted(r.fetch_seq for r in rows) == list(range(23))
    assert rows[0].location.coordinates == [-73.5, 40.5] and rows[0].grade is None
    assert read_api(spark, fetch, total=23, page_rows=10, limit=12).count() == 12
    assert read_api(spark, fetch, total=0).count() == 0
    with pytest.raises(Exception, match="has no record 23"):
        read_api(spark, fetch, total=30, page_rows=10).collect()
