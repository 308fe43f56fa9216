"""A run store: write several tables, then make them visible together with one commit record.

Parquet folders have no transactions, and overwriting a folder that the same job reads destroys
it. The store therefore never overwrites. Each run writes its tables into a new folder
``<root>/runs/<run_id>/<table>``; only then is a commit record written under
``<root>/_commits/seq=<n>/attempt=<id>``. The record lists, for every table, the folder holding its current
version, so tables a run did not touch carry over. Readers follow the newest commit, so they see
either the previous state or the new one, never a half-written run. A failed run leaves only an
uncommitted folder behind, and a rerun writes a new one. A record is one file that appears whole, in a
folder of its own attempt, so a stop while it is written leaves nothing that a later commit could meet.

The store assumes one writer at a time. Commit records also carry a free-text ``tag`` (such as the
last day a replay loaded) so that a stopped job can resume where it left off.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.schemas import TABLES

_COMMIT_SCHEMA = "table_name STRING, path STRING, run_id STRING, tag STRING, committed_at TIMESTAMP_NTZ"


class TableStore:
    """Publish groups of tables atomically under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._head: tuple[int, dict[str, str], str | None] | None = None
        # What this object wrote: folders of tables, and its commit records by number.
        self._tables_made: set[str] = set()
        self._commits_made: dict[int, str] = {}

    # -- reading ---------------------------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.spark.read.schema(_COMMIT_SCHEMA + ", seq INT, attempt STRING").parquet(f"{self.root}/_commits")

    def head(self, refresh: bool = False) -> tuple[int, dict[str, str], str | None]:
        """Return (sequence number, table -> folder, tag) of the newest commit; (0, {}, None) if none.

        The store assumes a single writer, so the newest commit is read from storage once and then
        kept up to date by this object's own commits; ``refresh=True`` reads it again.
        """
        if self._head is not None and not refresh:
            return self._head
        commits = self._commits()
        head: tuple[int, dict[str, str], str | None] = (0, {}, None)
        if commits is not None:
            rows = commits.filter(F.col("seq") == commits.agg(F.max("seq")).first()[0]).collect()
            if rows:
                head = (int(rows[0].seq), {r.table_name: r.path for r in rows}, rows[0].tag)
        self._head = head
        return head

    def tables(self) -> dict[str, str]:
        return self.head()[1]

    def tag(self) -> str | None:
        return self.head()[2]

    def has(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str, schema=None) -> DataFrame:
        """Read the committed version of table ``name``."""
        paths = self.tables()
        if name not in paths:
            raise KeyError(f"table {name!r} has not been published in {self.root}")
        reader = self.spark.read
        schema = schema or TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(paths[name])

    # -- writing ---------------------------------------------------------------------------
    def begin(self, run_id: str | None = None) -> "Run":
        """Start a run: tables written through it stay invisible until ``Run.commit``."""
        return Run(self, run_id)

    def commit(self, tables: dict[str, DataFrame], tag: str | None = None, run_id: str | None = None) -> str:
        """Write ``tables`` into a new run folder, then publish them with one commit record.

        Returns the run id. Nothing becomes visible to readers until the record is written.
        """
        run = self.begin(run_id)
        for name, df in tables.items():
            run.write(name, df)
        return run.commit(tag)


    # -- clean-up --------------------------------------------------------------------------
    def _kept(self, commits: int) -> tuple[set[int], set[str]]:
        """The newest ``commits`` commits and the folders they name."""
        found = self._commits()
        if found is None:
            return set(), set()
        newest = {int(r.seq) for r in found.select("seq").distinct().orderBy(F.desc("seq")).limit(commits).collect()}
        return newest, {r.path for r in found.filter(F.col("seq").isin(*newest)).select("path").distinct().collect()}

    def discard_unused(self, keep: int = 1) -> list[str]:
        """Remove what this object wrote and none of the newest ``keep`` commits names.

        That covers older versions, intermediate tables and runs that never committed, but only folders
        that this very object made; for others see ``unused_folders``. The current version always stays.
        Frames that still read a removed folder fail. Returns the removed folders.
        """
        commits, tables = self._kept(max(keep, 1))
        gone = {path for path in self._tables_made if path not in tables}
        old = {seq: path for seq, path in self._commits_made.items() if seq not in commits}
        jvm = self.spark.sparkContext._jvm
        # Records go first: a stop in between leaves unused folders, never a record of missing ones.
        for path in [*old.values(), *sorted(gone)]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._tables_made -= gone
        self._commits_made = {seq: path for seq, path in self._commits_made.items() if seq not in old}
        return sorted(gone)

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Folders of tables that none of the newest ``keep`` commits names, whoever wrote them.

        For an operator to remove: what stopped runs and earlier processes left behind. A run that is
        still writing is listed too, so look only while no job runs.
        """
        _, tables = self._kept(max(keep, 1))
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs/*/*")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        named = {jvm.org.apache.hadoop.fs.Path(path).toUri().getPath() for path in tables}
        found = files.globStatus(pattern) or []
        return sorted(str(f.getPath()) for f in found if f.getPath().toUri().getPath() not in named)


class Run:
    """Tables written for one run of a job, published together by ``commit``."""

    def __init__(self, store: TableStore, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        self.paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.store.root}/runs/{self.run_id}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the written copy.

        Later steps read the written copy, so the table is computed once and its lineage is cut.
        """
        path = self.path(name)
        self.store._tables_made.add(path)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        self.paths[name] = path
        return self.store.spark.read.schema(df.schema).parquet(path)

    def keep(self, name: str, published_as: str) -> None:
        """Publish the current version of table ``name`` under a second name too."""
        self.paths[published_as] = self.store.tables()[name]

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table that is read again but never published."""
        path = self.path(f"_scratch/{name}")
        self.store._tables_made.add(path)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.store.spark.read.schema(df.schema).parquet(path)

    def commit(self, tag: str | None = None) -> str:
        """Publish every table written so far, plus the unchanged tables of the previous commit."""
        seq, current, _ = self.store.head()
        paths = {**current, **self.paths}
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        record = self.store.spark.createDataFrame(
            [(name, path, self.run_id, tag, now) for name, path in sorted(paths.items())], _COMMIT_SCHEMA)
        folder = f"{self.store.root}/_commits/seq={seq + 1}/attempt={uuid.uuid4().hex}"
        record.coalesce(1).write.mode("errorifexists").parquet(folder)
        self.store._commits_made[seq + 1] = folder
        self.store._head = (seq + 1, paths, tag)
        return self.run_id
