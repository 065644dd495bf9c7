"""A lasting folder of Parquet tables.

Spark's Parquet tables enforce no constraint, so loads validate first and then
write here. Replacing a table that an earlier run stored writes a new version
beside it and leaves the old one in place: readers see the latest complete
version, a stopped run changes nothing, and no file of another run is deleted.

What a run adds to tables lies in a folder of its own and counts only once the
run is published, by the creation of one empty file. So the additions to all
its tables appear at once, and a run that was stopped anywhere before that can
be done again without loss or repeats.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class TableStore:
    """Tables under ``root``, each a Parquet folder named after the table,
    later versions with a number behind the name. One run writes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, str] = {}
        self._schemas: dict = {}

    def _found(self, pattern: str) -> list[str]:
        """Files under the root that match ``pattern``, as paths from there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        depth = pattern.count("/") + 1
        return sorted("/".join(f.getPath().toString().split("/")[-depth:]) for f in found)

    def create_marker(self, path: str) -> None:
        """An empty file at ``path`` from the root, which must not exist yet."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path, False).close()

    def _versions(self, name: str) -> list[int]:
        """Complete versions in the folder; the first is number 0."""
        return sorted(int(f.split("/")[0][len(name) + 2 :] or 0) for f in self._found(f"{name}{{,.v*}}/_SUCCESS"))

    def path(self, name: str) -> str:
        """The latest complete version, or where the first will be."""
        if name in self._made:
            return self._made[name]
        latest = max(self._versions(name), default=0)
        return f"{self.root}/{name}" + (f".v{latest}" if latest else "")

    def exists(self, name: str) -> bool:
        """Whether the table's folder is there, complete or not."""
        return bool(self._found(self.path(name).rsplit("/", 1)[1]))

    def _folders(self, name: str) -> list[str]:
        """What table ``name`` consists of: its latest version and what
        published runs have added to that."""
        path = self.path(name)
        version = path.rsplit("/", 1)[1]
        whole = name in self._made or bool(self._found(f"{version}/_SUCCESS"))
        first = {}
        for marker in self._found("runs/*/*/_PUBLISHED"):
            first.setdefault(marker.split("/")[1], marker.rsplit("/", 1)[0])
        added = {f.rsplit("/", 2)[0] for f in self._found(f"runs/*/*/{version}/_SUCCESS")}
        return [path] * whole + [f"{self.root}/{run}/{version}" for run in first.values() if run in added]

    def has(self, name: str) -> bool:
        return bool(self._folders(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as table ``name`` in place of any earlier copy."""
        if name in self._made:
            path, mode = self._made[name], "overwrite"
        else:
            versions = self._versions(name)
            path = f"{self.root}/{name}" + (f".v{versions[-1] + 1}" if versions else "")
            mode = "overwrite" if versions else "errorifexists"
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with self._open_files():
            writer.parquet(path)
        self._made[name] = path
        self._schemas[name] = df.schema
        return path

    @contextmanager
    def _open_files(self):
        """Within this, a task keeps a file open for each of a few partitions
        instead of sorting all its rows by partition first."""
        before = self.spark.conf.get(_OPEN_FILES, None)
        self.spark.conf.set(_OPEN_FILES, "8")
        try:
            yield
        finally:
            if before is None:
                self.spark.conf.unset(_OPEN_FILES)
            else:
                self.spark.conf.set(_OPEN_FILES, before)

    def with_appended(self, name: str, given: DataFrame) -> DataFrame:
        """``given`` and the rows that loads have appended to table ``name``."""
        return given.unionByName(self.read(name, given.schema)) if self.has(name) else given

    def run(self, name: str | None = None) -> Run:
        """A run that adds to tables; with a ``name`` it can be found again."""
        return Run(self, name or uuid.uuid4().hex)

    def published(self, run: str) -> bool:
        """Whether the run of that name was finished."""
        return bool(self._found(f"runs/{run}/*/_PUBLISHED"))

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df`` to table ``name``, all of it at once."""
        run = self.run()
        run.append(name, df)
        run.publish()

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a table back with the schema it was written with (so
        partition columns keep their types), or with ``schema``."""
        reader = self.spark.read
        schema = schema if schema is not None else self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*(self._folders(name) or [self.path(name)]))


class Run:
    """Rows that one run adds to tables of a store, unseen until published.

    Each attempt at a run writes to a new folder. Those of stopped attempts
    stay behind and count for nothing.
    """

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.folder = f"runs/{name}/{uuid.uuid4().hex}"

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as an addition to table ``name``; returns the rows as
        read back, for the run's own use."""
        path = f"{self.store.root}/{self.folder}/{self.store.path(name).rsplit('/', 1)[1]}"
        df.write.parquet(path)
        self.store._schemas.setdefault(name, df.schema)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Let all additions count, in one step."""
        self.store.create_marker(f"{self.folder}/_PUBLISHED")
