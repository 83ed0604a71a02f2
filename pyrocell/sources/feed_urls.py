"""The detection feed fetched from URLs as a Spark data source, one task per request.

``spark.read.format("feed_urls").option("urls", "u1,u2").load()`` yields ``(file, line_no, line)``
rows, numbered from 1 in feed order within each URL, ready for ``parse_feed_lines``.  Each URL is
one input partition, so requests run in parallel on the executors with a timeout and bounded
retries; a request that still fails fails its task.  Service keys belong in the URL template a
caller builds, never in a column.
"""

from __future__ import annotations

import time
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def fetch_text(url: str, timeout: float = 60.0, retries: int = 3, backoff: float = 2.0) -> str:
    """The body of ``url`` as UTF-8 text, retried with exponential backoff."""
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except OSError:
            if attempt == retries:
                raise
            time.sleep(backoff ** attempt)
    raise RuntimeError("unreachable")


class FeedUrlReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.timeout = float(options.get("timeout", "60"))
        self.retries = int(options.get("retries", "3"))

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition: UrlPartition):
        text = fetch_text(partition.url, self.timeout, self.retries)
        for i, line in enumerate(text.split("\n"), start=1):
            yield (partition.url, i, line)


class FeedUrls(DataSource):
    @classmethod
    def name(cls):
        return "feed_urls"

    def schema(self):
        return "file string, line_no bigint, line string"

    def reader(self, schema):
        return FeedUrlReader(self.options)


def read_feed_urls(spark: SparkSession, urls: list[str], timeout: float = 60.0, retries: int = 3) -> DataFrame:
    """Feed lines from each URL, one task per URL."""
    spark.dataSource.register(FeedUrls)
    return (spark.read.format("feed_urls").option("urls", ",".join(urls))
            .option("timeout", str(timeout)).option("retries", str(retries)).load())
