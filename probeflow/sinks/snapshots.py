"""Tables that are replaced in one step and can be opened again by any process.

A table is a folder of immutable Parquet files, dealt into parts by date and
bucket, and a numbered list of the folders that hold the current part each.
An update writes new folders beside the old ones and then puts the next list in
place with one rename: readers see the old table or the new one, and a job that
dies in between leaves the old one whole.  If another job has put a list in place
since the update began, the update starts again from that one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Old lists that a job leaves to readers who are still at them.
KEPT_LISTS = 10


class SnapshotTable:
    """``date`` names the column whose dates are replaced apart from each other,
    ``bucket_by`` the one that deals a date into ``buckets``; without a date the
    table is always replaced whole.  More buckets mean that a small update
    rewrites less of a large date, and more files for small dates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date: str | None = "visit_date",
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date = date
        self.bucket_by = bucket_by
        self.buckets = buckets
        self._own: set[str] = set()
        self._passed: set[str] = set()
        self._lists: list[str] = []

    def _file(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, *names: str) -> list[str]:
        files, path = self._file(*names)
        found = files.listStatus(path) if files.exists(path) else []
        return sorted(x.getPath().getName() for x in found if not x.getPath().getName().startswith((".", "_")))

    def exists(self) -> bool:
        return bool(self._names("lists"))

    def create(self, rows: DataFrame | None = None) -> "SnapshotTable":
        """Open the table as it is stored, or start it with ``rows``."""
        if not self.exists():
            # If another job starts it at the same time, its table is as good.
            self._publish(self._written(rows) if rows is not None else {}, 0)
        return self

    def parts(self) -> dict[str, str]:
        """The folder that holds each part now."""
        return self._current()[1]

    def _current(self) -> tuple[int, dict[str, str]]:
        """The number of the last list, and the folder of each part in it."""
        lists = self._names("lists")
        if not lists:
            raise FileNotFoundError(f"no table at {self.path}")
        files, path = self._file("lists", lists[-1])
        stream = files.open(path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return int(lists[-1]), dict(line.split("\t") for line in text.splitlines())

    def _read(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        leaves = [f"{self.path}/data/{folder}/{part}" for part, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*leaves)

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def _written(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder; large parts are written by several tasks."""
        folder = uuid.uuid4().hex
        day = F.col(self.date).cast("string") if self.date else F.lit("all")
        bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)) if self.bucket_by else F.lit(0)
        dealt = rows.select(*self.schema.fieldNames(), day.alias("part_day"), bucket.alias("part_bucket"))
        dealt.hint("rebalance", "part_day", "part_bucket").write.partitionBy("part_day", "part_bucket").parquet(f"{self.path}/data/{folder}")
        self._own.add(folder)
        return {f"{day}/{bucket}": folder for day in self._names("data", folder) for bucket in self._names("data", folder, day)}

    def _publish(self, parts: dict[str, str], number: int) -> bool:
        """Put list ``number`` in place; false if another job has been faster."""
        files, draft = self._file("lists", f".{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray("".join(f"{part}\t{folder}\n" for part, folder in sorted(parts.items())).encode()))
        stream.close()
        _, final = self._file("lists", f"{number:012d}")
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            return False
        self._lists.append(f"{number:012d}")
        self._clean(set(parts.values()))
        return True

    def _clean(self, used: set[str]) -> None:
        """Delete folders of this run that the last list and the one before don't use."""
        for folder in self._passed - used:
            files, path = self._file("data", folder)
            files.delete(path, True)
            self._own.discard(folder)
        self._passed = self._own - used
        while len(self._lists) > KEPT_LISTS:
            files, path = self._file("lists", self._lists.pop(0))
            files.delete(path, False)

    def replace(self, rows: DataFrame) -> None:
        """Replace the parts that ``rows`` has rows for by exactly these; without dates, the whole table."""
        new = self._written(rows)
        while True:
            number, now = self._current() if self.exists() else (-1, {})
            if self._publish((now if self.date else {}) | new, number + 1):
                return

    def update(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that ``rows`` touches by ``combine(stored, rows)``; ``rows`` is computed once."""
        new = self._written(rows)
        while True:
            number, now = self._current()
            stored = self._read({part: folder for part, folder in now.items() if part in new})
            if self._publish(now | self._written(combine(stored, self._read(new))), number + 1):
                return
