"""A table kept as JSON lines, replaced safely by writing whole new versions.

Layout under ``location``::

    _versions/<n>-<attempt>/part-*.json   rows written by one attempt at version n
    _commits/<n>.json                     commit marker of version n: its folders and metadata

A replacement first writes every row of the new version, then its commit marker under another name,
and renames it into place unless that name is taken, so a marker appears whole or not at
all and two writers cannot both commit version n. Readers take the
highest committed version. A job may therefore read the table it replaces: its plan reads
version n while version n + 1 is written. A failed or interrupted write leaves only an
uncommitted folder behind and the old version stays the readable table; a retry writes a
folder of its own. Old versions are kept; retiring them is left to the table's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoresh.sources.tables import read_table


#: Times keep their microseconds.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


class CommitConflict(RuntimeError):
    """Another writer committed the version this writer was about to commit."""


class JsonTable:
    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    # Hadoop file system access, so that any Hadoop-compatible URI works.
    def _path(self, suffix: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{suffix}")

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path("").getFileSystem(conf)

    def version_path(self, version: int, attempt: str) -> str:
        return f"{self.location}/_versions/{version:08d}-{attempt}"

    def _marker_names(self) -> list[str]:
        fs = self._fs()
        folder = self._path("_commits")
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted(n for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _marker(self, name: str) -> dict:
        stream = self._fs().open(self._path(f"_commits/{name}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commits(self) -> list[dict]:
        """Commit markers in version order."""
        return [self._marker(n) for n in self._marker_names()]

    def latest(self) -> dict | None:
        """The newest commit; only its marker is opened."""
        names = self._marker_names()
        return self._marker(names[-1]) if names else None

    def read(self, commit: dict | None = None) -> DataFrame:
        """The newest version, or that of ``commit``, read back as JSON lines under the fixed schema."""
        commit = commit or self.latest()
        if commit is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).options(**TIMES).json([*commit.get("earlier", []), commit["path"]])

    def replace(self, df: DataFrame, meta: dict | None = None,
                expected_version: int | None = None, keep: bool = False) -> DataFrame:
        """Write ``df`` as the next version in one write, commit it, return a fresh read of it.

        ``expected_version`` guards read-modify-write jobs: the commit fails if another
        writer committed since the caller read version ``expected_version``. With ``keep``
        the rows are added to those of the version before, which are not written again.
        """
        commit = self.latest()
        current = commit["version"] if commit else 0
        if expected_version is not None and expected_version != current:
            raise CommitConflict(f"{self.location}: expected version {expected_version}, found {current}")
        version = current + 1
        path = self.version_path(version, uuid.uuid4().hex)
        (df.select(*self.schema.fieldNames())
           .write.mode("errorifexists").option("ignoreNullFields", "true").options(**TIMES)
           .json(path))
        marker = {"version": version, "path": path, "meta": meta or {}}
        if keep and commit:
            marker["earlier"] = [*commit.get("earlier", []), commit["path"]]
        draft = self._path(f"_commits/draft-{uuid.uuid4().hex}")
        stream = self._fs().create(draft, False)
        try:
            stream.write(bytearray(json.dumps(marker).encode("utf-8")))
        finally:
            stream.close()
        self._publish(draft, version)
        return self.read(marker)

    def _publish(self, draft, version: int) -> None:
        """Rename a finished marker into place; refuses to replace another writer's."""
        jvm = self.spark._jvm
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(
            self.spark._jsc.hadoopConfiguration()).getUri(), self.spark._jsc.hadoopConfiguration())
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        plain = self.spark.sparkContext._gateway.new_array(rename, 1)
        plain[0] = rename.NONE
        try:
            files.rename(draft, self._path(f"_commits/{version:08d}.json"), plain)
        except Py4JJavaError as exc:
            if exc.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            raise CommitConflict(f"{self.location}: version {version} already committed") from exc

    def version(self) -> int:
        commit = self.latest()
        return commit["version"] if commit else 0


def change_table(store: JsonTable, original: DataFrame, change: Callable[[DataFrame], DataFrame],
                 meta: dict | None = None) -> DataFrame:
    """Store what ``change`` makes of the newest version, or of ``original`` before the first.

    The write is refused with ``CommitConflict`` if another job committed a version since that one
    was read, so no change is lost.
    """
    commit = store.latest()
    current = store.read(commit) if commit else original.select(*store.schema.fieldNames())
    return store.replace(change(current), meta, expected_version=commit["version"] if commit else 0)


def current_table(spark: SparkSession, folder: str, name: str, location: str | None, schema: StructType) -> DataFrame:
    """The version stored at ``location`` if there is one, else table ``name`` in ``folder``."""
    stored = JsonTable(spark, location, schema) if location else None
    if stored is not None and stored.latest() is not None:
        return stored.read()
    return read_table(spark, folder, name).select(*schema.fieldNames())
