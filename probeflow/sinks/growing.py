"""Tables that many small inputs add to, such as the micro-batches of a stream.

Every input writes one folder of its own and never touches what is there, so writers do not
get in each other's way, and an input that is taken in twice counts once.  Rows of equal keys
are put together when the table is read.  Folders of small inputs are merged into larger ones
as they grow in number, so that a table of many inputs is still read from few folders and
each row is rewritten only a few times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probeflow.sinks.folders import located, names, publish

#: So many folders of one size become one.
FAN = 16


class GrowingTable:
    """``measures`` says how each column outside ``keys`` is put together: ``sum``, ``min`` or
    ``max``.  Without keys, rows stay as they are.

    An input is named by its ``source`` and a number, ``epoch``, that counts up within the source.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], measures: dict[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.measures = measures
        self._made: set[str] = set()
        self._merged: list[str] = []

    def _parts(self, source: str) -> list[tuple[int, int]]:
        """First and last epoch of each folder that counts; those within a wider one are left over from merging."""
        parts: list[tuple[int, int]] = []
        for first, last in sorted((tuple(map(int, name.split("-"))) for name in names(self.spark, f"{self.path}/{source}")), key=lambda p: (p[0], -p[1])):
            if not parts or first > parts[-1][1]:
                parts.append((first, last))
        return parts

    def _folder(self, source: str, part: tuple[int, int]) -> str:
        return f"{self.path}/{source}/{part[0]:012d}-{part[1]:012d}"

    def _publish(self, rows: DataFrame, source: str, part: tuple[int, int]) -> str:
        folder = self._folder(source, part)
        if publish(rows, *folder.rsplit("/", 1)):
            self._made.add(folder)
        return folder

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def combined(self, rows: DataFrame) -> DataFrame:
        """One row for each key."""
        if not self.keys:
            return rows
        return rows.groupBy(*self.keys).agg(*[getattr(F, how)(c).alias(c) for c, how in self.measures.items()])

    def add(self, rows: DataFrame, source: str, epoch: int = 0) -> DataFrame:
        """Take in the rows of an input, and give them as stored."""
        return self._read([self._publish(rows.select(*self.schema.fieldNames()), source, (epoch, epoch))])

    def read(self, without: tuple[str, int] | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table, on request without one input, or only with the keys in ``only``."""
        folders = [self._folder(s, p) for s in names(self.spark, self.path) for p in self._parts(s) if (s, p[0]) != without]
        rows = self._read(folders)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return self.combined(rows).select(*self.schema.fieldNames())

    def merge(self, source: str, before: int) -> None:
        """Merge folders of finished inputs, those with an epoch below ``before``, where enough have one size."""
        while True:
            last = [p for p in self._parts(source) if p[1] < before][-FAN:]
            if len(last) < FAN or len({b - a for a, b in last}) > 1:
                return
            folders = [self._folder(source, part) for part in last]
            self._publish(self.combined(self._read(folders)), source, (last[0][0], last[-1][1]))
            # Readers may still be at the folders merged just now, but no longer at those before.
            for folder in self._merged:
                files, path = located(self.spark, folder)
                files.delete(path, True)
            self._merged = [folder for folder in folders if folder in self._made]
