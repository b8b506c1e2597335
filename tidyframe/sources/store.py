"""Tables whose files are never replaced, and that change together in one step.

A ``TableStore`` is a folder with any number of Parquet tables.  Every write goes
to files of its own, which nobody sees yet.  ``commit`` then publishes a new
version: one small list that says which files belong to which table.  So

* a reader sees all of a change or nothing of it, in every table it touches;
* a result that was opened before a change stays readable after it;
* a job that stops between two writes leaves the last version as it was.

One job at a time may change a store; a second one that commits the same version
fails.  ``sweep`` deletes what superseded versions held, and only when called.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyframe.workspace import discard, own_path, spread_shuffles

_VERSIONS = "_versions"
# New files that a compaction writes at the same time.
_FILES_AT_ONCE = 16


@dataclass(frozen=True)
class Version:
    """A published state: its number, the folders of files of each table, and facts that jobs noted."""

    number: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    facts: Mapping[str, str] = field(default_factory=dict)


class TableStore:
    """The tables below ``path``; an absent or emptied folder is a store without tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _file(self, *parts: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, _VERSIONS, *parts]))
        return file, file.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def latest(self) -> Version:
        """The last published version, number 0 and empty if there is none."""
        folder, files = self._file()
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
        if not numbers:
            return Version()
        return self._version(max(numbers))

    def _version(self, number: int) -> Version:
        file, files = self._file(f"{number:09d}.json")
        stream = files.open(file)
        try:
            found = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()
        return Version(number, found["tables"], found["facts"])

    def read(self, table: str, schema: StructType | str, version: Version | None = None) -> DataFrame:
        """``table`` as of ``version`` (the latest unless given); empty if no files belong to it."""
        return self.open((version or self.latest()).tables.get(table, []), schema)

    def open(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read some folders of files, published or not."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{f}" for f in folders]
        spread_shuffles(self.spark, *paths)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, table: str, rows_per_file: int | None = None) -> str:
        """Write ``df`` to new files for ``table``, visible once committed; returns their folder."""
        folder = self.new_folder(table)
        writer = df.write.mode("errorifexists")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", str(rows_per_file))
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def new_folder(self, table: str) -> str:
        """Name a folder for files of ``table`` that the caller writes, in a format of its own."""
        folder = f"{table}-{uuid.uuid4().hex[:16]}"
        own_path(f"{self.path}/{folder}")
        self._written.append(folder)
        return folder

    def commit(
        self,
        base: Version,
        add: Mapping[str, Iterable[str]] = {},
        replace: Mapping[str, Iterable[str]] = {},
        facts: Mapping[str, str] = {},
    ) -> Version:
        """Publish the version after ``base``: ``add`` appends folders to tables, ``replace`` sets all of a table's."""
        tables = {name: list(folders) for name, folders in base.tables.items()}
        for name, folders in add.items():
            tables[name] = [*tables.get(name, []), *folders]
        tables |= {name: list(folders) for name, folders in replace.items()}
        tables = {name: folders for name, folders in tables.items() if folders}
        version = Version(base.number + 1, tables, {**base.facts, **facts})
        body = json.dumps({"tables": tables, "facts": version.facts}, ensure_ascii=False).encode("utf-8")
        draft, files = self._file(f".{uuid.uuid4().hex}")
        final, _ = self._file(f"{version.number:09d}.json")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(body))
        finally:
            stream.close()
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            raise RuntimeError(f"version {version.number} of {self.path} was published by another job")
        return version

    def file_sizes(self, table: str, schema: StructType | str, version: Version | None = None) -> DataFrame:
        """A row per data file that holds rows of ``table``: file, folder and bytes."""
        path = F.col("_metadata.file_path")
        files = self.read(table, schema, version).select(path.alias("file"), F.col("_metadata.file_size").alias("bytes"))
        return files.distinct().withColumn("folder", F.element_at(F.split("file", "/"), -2))

    def compact(
        self,
        table: str,
        schema: StructType | str,
        file_bytes: int = 128 << 20,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Version:
        """Rewrite the small files of ``table`` into fewer of about ``file_bytes``, and publish them in one step.

        Folders whose files have half that size on average stay as they are, and folders without rows
        leave the list.  Every other file goes whole into one new file, so no group of rows is spread
        over more files than before.  With ``combine`` all rows are rewritten through that function
        instead.
        """
        base = self.latest()
        folders = base.tables.get(table, [])
        if len(folders) == 0:
            return base
        if combine is not None:
            return self.commit(base, replace={table: [self.write(combine(self.open(folders, schema)), table)]})
        files = self.file_sizes(table, schema, base)
        means = dict(files.groupBy("folder").agg(F.avg("bytes")).collect())
        large = [f for f in folders if means.get(f, 0) >= file_bytes / 2]
        chosen = [f for f in folders if f in means and f not in large]
        # The list of files is small: a running size over it numbers the new files.
        before = Window.orderBy("folder", "file").rowsBetween(Window.unboundedPreceding, -1)
        target = F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / file_bytes)
        plan = files.where(F.col("folder").isin(chosen)).select("folder", "file", target.alias("target"))
        count = plan.agg(F.count_distinct("target"), F.count("*")).first()
        if count[1] <= count[0]:
            filled = [f for f in folders if f in means]
            return self.commit(base, replace={table: filled}) if len(filled) < len(folders) else base
        # Each new file is one task that reads its old files straight from the folder, without a shuffle.
        sources: dict[int, list[str]] = {}
        for row in plan.collect():
            sources.setdefault(row["target"], []).append(f"{row['folder']}/{row['file'].rsplit('/', 1)[1]}")
        with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
            merged = list(pool.map(lambda files: self.write(self.open(files, schema).coalesce(1), table), sources.values()))
        return self.commit(base, replace={table: [*large, *merged]})

    def sweep(self) -> int:
        """Delete files that this object wrote and the latest version does not list; returns how many folders went.

        Results that still read an older version break, so call it when none is in use.  Files
        of earlier runs are left alone.
        """
        valid = {f for folders in self.latest().tables.values() for f in folders}
        old = [f for f in self._written if f not in valid]
        for folder in old:
            self.drop(folder)
        return len(old)

    def drop(self, folder: str) -> None:
        """Delete a folder that this object wrote and that no version lists, or none in use."""
        discard(self.spark, f"{self.path}/{folder}")
        self._written.remove(folder)
