"""A folder of versioned Parquet tables, written only through Spark jobs.

Parquet has no updates, deletes or keys, and overwriting a path while a job reads it
destroys the data. So a table here is a list of *segments* (folders of Parquet files,
each written by one Spark job) named by a small manifest file per version:

    <root>/<table>/_manifest/00000003.json   {"segments": [...]}
    <root>/<table>/seg-<name>/part-*.parquet

An append writes a new segment and commits the next manifest with it added; a
rewrite (update, delete, publish) writes one segment with the whole new table and
commits a manifest naming only it. Readers of the old version keep their files. A
manifest can also name an existing Parquet path, which is how a store starts from
tables that already exist without copying them. Segment names can be chosen by the
caller: committing a segment whose name the manifest already holds is a no-op, which
makes a replayed write idempotent. Every attempt writes to a folder of its own
(``seg-<name>--<unique>``), so nothing is ever overwritten or deleted; an attempt
that failed before its commit only leaves an unreferenced folder behind.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from opinara.schemas import SCHEMAS
from opinara.sources.tables import conform, empty_table


class _Fs:
    """Minimal file operations through Hadoop's FileSystem, so any cluster file system works."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def list_names(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def write_new(self, p: str, text: str) -> bool:
        """Create a file that must not exist yet; False when it already exists."""
        path, fs = self._path(p)
        if fs.exists(path):
            return False
        out = fs.create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        try:
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            reader.close()
        return "\n".join(lines)


class Store:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    # -- manifests -------------------------------------------------------------------

    def _manifest_dir(self, table: str) -> str:
        return f"{self.root}/{table}/_manifest"

    def version(self, table: str) -> int:
        """Latest committed version, -1 when the table has none."""
        names = [n for n in self._fs.list_names(self._manifest_dir(table)) if n.endswith(".json")]
        for name in reversed(names):
            try:
                json.loads(self._fs.read_text(f"{self._manifest_dir(table)}/{name}"))
                return int(name.split(".")[0])
            except (ValueError, json.JSONDecodeError):
                continue
        return -1

    def _manifest(self, table: str, version: int | None = None) -> tuple[list[str], dict[str, str]]:
        v = self.version(table) if version is None else version
        if v < 0:
            return [], {}
        body = json.loads(self._fs.read_text(f"{self._manifest_dir(table)}/{v:08d}.json"))
        return list(body["segments"]), dict(body.get("names", {}))

    def segments(self, table: str, version: int | None = None) -> list[str]:
        return self._manifest(table, version)[0]

    def segment_names(self, table: str, version: int | None = None) -> dict[str, str]:
        """Path -> caller-given name of the named segments of a version."""
        segs, names = self._manifest(table, version)
        out = {p: segment_name(p) for p in segs if segment_name(p) is not None}
        out.update({p: n for p, n in names.items() if p in segs})
        return out

    def _commit(self, table: str, segments: list[str], expected_version: int,
                names: dict[str, str] | None = None) -> int:
        new_version = expected_version + 1
        body = json.dumps({"segments": segments, "names": names or {}})
        if not self._fs.write_new(f"{self._manifest_dir(table)}/{new_version:08d}.json", body):
            raise RuntimeError(f"concurrent commit on table {table} at version {new_version}")
        return new_version

    def has_table(self, table: str) -> bool:
        return self.version(table) >= 0

    # -- reads -----------------------------------------------------------------------

    def read(self, table: str, version: int | None = None, exclude: str | None = None) -> DataFrame:
        """The table's rows at ``version`` (latest by default); ``exclude`` leaves out
        the segment of that name (the rows a replayed write committed before)."""
        segs = self.segments(table, version)
        if exclude is not None:
            names = self.segment_names(table, version)
            segs = [s for s in segs if names.get(s) != exclude]
        schema = SCHEMAS.get(table)
        if not segs:
            if schema is None:
                raise KeyError(f"table {table} has no data in {self.root}")
            return empty_table(self.spark, table)
        if schema is None:
            return self.spark.read.parquet(*segs)
        return conform(self.spark.read.schema(schema).parquet(*segs), table)

    # -- writes ----------------------------------------------------------------------

    def create(self, table: str, replace: bool = False) -> int:
        """Start an empty table (or empty an existing one when ``replace``)."""
        v = self.version(table)
        if v >= 0 and not replace:
            return v
        return self._commit(table, [], v)

    def attach(self, table: str, path: str) -> int:
        """Make an existing Parquet path the table's current content, without copying."""
        return self._commit(table, [path], self.version(table))

    def _write_segment(self, table: str, df: DataFrame, name: str | None) -> str:
        unique = uuid.uuid4().hex
        seg = f"{self.root}/{table}/seg-{name}--{unique}" if name else f"{self.root}/{table}/seg-{unique}"
        df.write.parquet(seg)
        return seg

    def committed_names(self, table: str) -> set[str]:
        """Names of the named segments in the table's current version."""
        return set(self.segment_names(table).values())

    def append(self, table: str, df: DataFrame, segment: str | None = None) -> str | None:
        """Write ``df`` as a new segment and commit it. With a ``segment`` name that is
        already committed, nothing is written (replays are no-ops)."""
        if segment is not None and segment in self.committed_names(table):
            return None
        seg_path = self._write_segment(table, df, segment)
        return self._commit_added(table, seg_path, segment)

    def append_path(self, table: str, path: str, segment: str) -> str | None:
        """Commit an already written folder of Parquet files (with the table's columns,
        possibly more) as a named segment, without copying it; a no-op when a segment
        of that name is already committed."""
        if segment in self.committed_names(table):
            return None
        return self._commit_added(table, path, segment)

    def _commit_added(self, table: str, path: str, name: str | None) -> str:
        v = self.version(table)
        current, names = self._manifest(table, v)
        names = {p: n for p, n in names.items() if p in current}
        if name is not None and segment_name(path) != name:
            names[path] = name
        self._commit(table, current + [path], v, names)
        return path

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the whole new version of the table. The previous version's
        files stay untouched, so a job still reading them is safe."""
        v = self.version(table)
        seg_path = self._write_segment(table, df, None)
        self._commit(table, [seg_path], v)
        return seg_path

    def replace_many(self, frames: dict[str, DataFrame]) -> None:
        """Write every new version first and commit them only after all writes succeed,
        so a failure leaves all previous versions current."""
        staged = {}
        for table, df in frames.items():
            staged[table] = (self.version(table), self._write_segment(table, df, None))
        for table, (v, seg) in staged.items():
            self._commit(table, [seg], v)


def segment_name(path: str) -> str | None:
    """The caller-given name of a segment path, None for unnamed segments."""
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    if not leaf.startswith("seg-") or "--" not in leaf:
        return None
    return leaf[len("seg-"):].rsplit("--", 1)[0]


def open_store(spark: SparkSession, root: str, base_dir: str | None = None,
               tables: list[str] | None = None) -> Store:
    """Open a store; tables missing from it start from ``<base_dir>/<table>.parquet``."""
    store = Store(spark, root)
    for table in tables or []:
        if not store.has_table(table):
            if base_dir is not None:
                store.attach(table, f"{base_dir.rstrip('/')}/{table}.parquet")
            else:
                store.create(table)
    return store
