"""Download every page of a portal's package search as landed page rows.

A Python data source: the Spark driver asks the portal once for the total number
of packages, plans the page offsets, and hands each executor task a range of
offsets to fetch. Pages are fetched with retries; a page that still fails is
landed with its error body, so quarantine can list it for another attempt.
The number of partitions bounds how many requests hit the portal at once.

Options:

* ``url`` – a template with ``{start}`` and ``{rows}``, for example
  ``https://portal.example/api/3/action/package_search?start={start}&rows={rows}``.
  Any scheme ``urllib`` opens works, including ``file://`` for a saved mirror.
* ``site``, ``run`` – labels for the landed rows and file names.
* ``page_size`` (default 1000), ``partitions`` (default 8),
  ``retries`` (default 3), ``timeout`` in seconds (default 60).

Usage::

    spark.dataSource.register(catalog_page_source())
    pages = (spark.read.format("catalog_page_download")
             .option("url", template).option("site", "data_gov").option("run", "run1")
             .load())
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA_DDL = ("file_name string, site string, run string, page_offset bigint, "
                   "fetched_at timestamp_ntz, body string")
SOURCE_NAME = "catalog_page_download"


def catalog_page_source() -> type[DataSource]:
    """The data source class. It is built inside this factory so that Spark
    ships the reader to the executors by value, with no need to install this
    package there."""

    import datetime as dt
    import json
    import time
    import urllib.request

    def fetch(url: str, retries: int, timeout: float) -> tuple[str, int]:
        """Body of a page and the attempt that produced it."""
        last_error = ""
        for attempt in range(retries):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.read().decode("utf-8"), attempt
            except Exception as exc:
                last_error = str(exc)
                time.sleep(min(2 ** attempt, 30) * 0.1)
        return json.dumps({"success": False, "error": {"message": last_error}}), retries - 1

    class OffsetRange(InputPartition):
        def __init__(self, offsets: list[int]):
            super().__init__(offsets)
            self.offsets = offsets

    class CatalogPageReader(DataSourceReader):
        def __init__(self, options):
            self.url = options["url"]
            self.site = options.get("site", "site")
            self.run = options.get("run", "run")
            self.page_size = int(options.get("page_size", "1000"))
            self.n_partitions = int(options.get("partitions", "8"))
            self.retries = int(options.get("retries", "3"))
            self.timeout = float(options.get("timeout", "60"))

        def _url(self, start: int) -> str:
            return self.url.format(start=start, rows=self.page_size)

        def partitions(self):
            body, _ = fetch(self._url(0), self.retries, self.timeout)
            try:
                total = int(json.loads(body)["result"]["count"])
            except (ValueError, KeyError, TypeError) as error:
                raise RuntimeError(f"the first page of {self.site} cannot be read, so its size is unknown: "
                                   f"{body[:200]}") from error
            offsets = list(range(0, max(total, 1), self.page_size))
            n = max(1, min(self.n_partitions, len(offsets)))
            return [OffsetRange(offsets[i::n]) for i in range(n)]

        def read(self, partition):
            for start in partition.offsets:
                body, attempt = fetch(self._url(start), self.retries, self.timeout)
                name = f"{self.site}/{self.run}/package_search_{start:09d}_{attempt}.json"
                yield (name, self.site, self.run, start, dt.datetime.now(), body)

    class CatalogPageDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return PAGE_SCHEMA_DDL

        def reader(self, schema) -> DataSourceReader:
            return CatalogPageReader(self.options)

    return CatalogPageDataSource


def download_pages(spark, url: str, site: str, run: str, page_size: int = 1000,
                   partitions: int = 8):
    """Landed page rows of every page of one portal's package search."""
    spark.dataSource.register(catalog_page_source())
    return (spark.read.format(SOURCE_NAME)
            .option("url", url).option("site", site).option("run", run)
            .option("page_size", str(page_size)).option("partitions", str(partitions))
            .load())
