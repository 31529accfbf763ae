"""The search service as a Spark source: ask each term's result pages in order and record every reply.

How a request is made is the caller's choice: a *transport* is any function that takes a term and a page
number and returns ``(status, body)``, or None when no answer came.  Terms are dealt to groups by their
hash, each group is read by one task, and each task asks for one page at a time.  Reading the source
makes the requests, so write the result to a table before using it twice.
"""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Reply = tuple[int | None, str | None]
Transport = Callable[[str, int], Reply | None]

SOURCE_NAME = "vacancy_search"
REPLY_COLUMNS = "line_no bigint, term string, page int, status int, body string"


def ends_listing(reply: Reply) -> bool:
    """Whether a reply says that the results have run out: no error, and an object with an empty item list."""
    status, body = reply
    if status is None or status >= 400 or not body:
        return False
    try:
        found = json.loads(body)
    except ValueError:
        return False
    return isinstance(found, dict) and found.get("items") == []


def ask_pages(transport: Transport, term: str, last_page: int, pause: float = 0.0) -> Iterator[tuple[int, Reply]]:
    """``(page, reply)`` from page 1 to the first empty page, or to ``last_page``.

    Errors and missing answers do not end a term, as later pages may still hold results.
    """
    for page in range(1, last_page + 1):
        if page > 1 and pause:
            time.sleep(pause)
        reply = transport(term, page) or (None, None)
        yield page, reply
        if ends_listing(reply):
            return


def group_of(term: str, groups: int) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % groups


class SearchReader(DataSourceReader):
    def __init__(self, transport: Transport, lines: list[tuple[int, str]], groups: int, last_page: int, pause: float):
        self.transport, self.last_page, self.pause = transport, last_page, pause
        dealt: dict[int, list[tuple[int, str]]] = {}
        for line in lines:
            dealt.setdefault(group_of(line[1], groups), []).append(line)
        self.dealt = [dealt[group] for group in sorted(dealt)]

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(len(self.dealt))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for line_no, term in self.dealt[partition.value] if self.dealt else ():
            for page, (status, body) in ask_pages(self.transport, term, self.last_page, self.pause):
                yield line_no, term, page, status, body


def search_pages(
    spark: SparkSession, terms: DataFrame, transport: Transport, last_page: int, groups: int = 32, pause: float = 1.0
) -> DataFrame:
    """Search for every row of ``terms (line_no, term)``: one row per request with its reply.

    Returns ``(line_no, term, page, status, body)``; status and body are null where no answer came.  A
    term on several lines is searched for each of them.  ``groups`` bounds how many requests run at a
    time, ``pause`` is in seconds between the requests of a group.  The terms pass through the driver:
    each costs up to ``last_page`` slow requests, so a list that can be searched at all is short.
    """
    lines = [(r.line_no, r.term) for r in terms.select("line_no", "term").where("term is not null").collect()]

    class SearchSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return REPLY_COLUMNS

        def reader(self, schema) -> DataSourceReader:
            return SearchReader(transport, lines, groups, last_page, pause)

    spark.dataSource.register(SearchSource)
    return spark.read.format(SOURCE_NAME).load()


@dataclass
class SavedReplies:
    """A transport that answers from saved replies, for repeating a search without the service.

    Replies lie in one folder per group of terms; a task that asks for the terms of one group reads it once.
    """

    location: str
    groups: int
    _group: int = -1
    _replies: dict[tuple[str, int], Reply] = field(default_factory=dict)

    def __call__(self, term: str, page: int) -> Reply | None:
        group = group_of(term, self.groups)
        if group != self._group:
            self._group, self._replies = group, self._read(group)
        return self._replies.get((term, page))

    def _read(self, group: int) -> dict[tuple[str, int], Reply]:
        filesystem, path = pyarrow.fs.LocalFileSystem(), self.location
        if "://" in path:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(path)
        path = f"{path.removeprefix('file:')}/term_group={group}"
        if filesystem.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return {}
        rows = pyarrow.dataset.dataset(path, filesystem=filesystem, format="parquet").to_table().to_pylist()
        return {(r["term"], r["page"]): (r["status"], r["body"]) for r in rows}


def save_replies(answers: DataFrame, location: str, groups: int = 32) -> SavedReplies:
    """Save ``answers (reply_id, term, page, status, body)`` and return a transport that gives them again.

    Of several answers to one request the one with the lowest ``reply_id`` counts.
    """
    first = answers.groupBy("term", "page").agg(F.min(F.struct("reply_id", "status", "body")).alias("r"))
    grouped = first.select("term", "page", "r.status", "r.body", (F.crc32("term") % groups).cast("int").alias("term_group"))
    grouped.repartition("term_group").write.partitionBy("term_group").parquet(location)
    return SavedReplies(location, groups)
