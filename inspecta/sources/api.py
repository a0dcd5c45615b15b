"""The inspection API as a Spark data source: one partition per page.

How a page is fetched is up to the caller: any function that can be pickled, such as an HTTP
request or a look into a local file.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from inspecta.sources.export import FEED_SCHEMA

PAGE_ROWS = 1000


class Page(InputPartition):
    """Records from `start` up to `end`."""

    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def read_api(spark: SparkSession, fetch: Callable[[int, int], list[dict]], total: int, page_rows: int = PAGE_ROWS, limit: int | None = None) -> DataFrame:
    """All records of the API, or the first `limit`, in the feed's declared schema.

    `fetch(offset, rows)` returns up to so many records from a place on, in an order that
    doesn't change; `total` is their number. A service may return fewer than asked for:
    the rest is then requested too. If nothing comes where records should be, the job fails.
    """
    wanted = total if limit is None else min(total, limit)

    class Reader(DataSourceReader):
        def partitions(self) -> list[Page]:
            return [Page(i, min(wanted, i + page_rows)) for i in range(0, wanted, page_rows)] or [Page(0, 0)]

        def read(self, page: Page) -> Iterator[tuple[str]]:
            at = page.start
            while at < page.end:
                records = fetch(at, page.end - at)[: page.end - at]
                if not records:
                    raise ValueError(f"the API has no record {at}, though it should have {total}")
                yield from ((json.dumps(record),) for record in records)
                at += len(records)

    class InspectionApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "inspection_api"

        def schema(self) -> str:
            return "record string"

        def reader(self, schema) -> Reader:
            return Reader()

    spark.dataSource.register(InspectionApi)
    parsed = F.from_json("record", FEED_SCHEMA, {"mode": "FAILFAST"})
    return spark.read.format("inspection_api").load().select(parsed.alias("r")).select("r.*")
