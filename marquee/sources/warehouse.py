"""The relational warehouse the loads write to.

Rows arrive in commits.  A commit is a folder ``commits/<id>`` under the root
with one Parquet folder for each table that it adds rows to (``Usuarios``,
``Productos``, ..., ``OrdenesProductos``).  Distributed jobs write it aside and
one rename makes it appear, so readers see its rows in all of its tables or in
none.  A table is what all commits hold for it.

* :meth:`Warehouse.append` adds rows by column name; a rerun adds them again.
* :meth:`Warehouse.commit` adds rows to several tables at once.  A commit that
  exists is complete, so repeating one by its id adds nothing.
* :meth:`Warehouse.replace_together` replaces the rows of several tables as one
  unit: the new commit names the folders it takes the place of, and readers
  leave those out from the moment it appears.
* :meth:`Warehouse.replace` swaps new rows in only once they are complete, and
  puts the old ones back if that fails.  Replaced rows move to ``_retired`` and
  are never deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources import files


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, commit_id: str) -> str:
        return f"{self.root}/commits/{commit_id}"

    def _parts(self, table: str) -> str:
        """Pattern of the folders that hold the table's rows."""
        return self._commit_path(f"*/{table}")

    def _folders(self, table: str) -> list[str]:
        """Folders that hold the table's rows, without those that a later commit has replaced."""
        replaced = set()
        for marker in files.matching(self.spark, self._commit_path("*/_replaces")):
            replaced |= set(files.read_text_file(self.spark, marker).split("\n"))
        return [f for f in files.matching(self.spark, self._parts(table)) if "/".join(f.rsplit("/", 2)[1:]) not in replaced]

    def exists(self, table: str) -> bool:
        return bool(self._folders(table))

    def create(self, table: str, schema: T.StructType) -> None:
        """An empty table with the given columns, unless it exists."""
        if not self.exists(table):
            self.append(table, self.spark.createDataFrame([], schema))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self._folders(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        """The rows in the table's column order, matched by name."""
        if not self.exists(table):
            return df
        target = self.read(table).schema
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])

    def _staged(self, frames: dict[str, DataFrame], note: str = "") -> str:
        path = f"{self.root}/_staging/commit-{uuid.uuid4().hex}"
        for table, df in frames.items():
            self._by_name(table, df).write.parquet(f"{path}/{table}")
        files.write_text_file(self.spark, f"{path}/_note", note)
        return path

    def commit(self, frames: dict[str, DataFrame], commit_id: str | None = None, note: str = "") -> str:
        """Add rows to several tables as one unit; returns the commit's folder."""
        target = self._commit_path(commit_id or uuid.uuid4().hex)
        if not files.exists(self.spark, target):
            files.rename(self.spark, self._staged(frames, note), target)
        return target

    def note(self, commit_id: str) -> str | None:
        """The note a commit was made with; null if there is no such commit."""
        path = f"{self._commit_path(commit_id)}/_note"
        return files.read_text_file(self.spark, path) if files.exists(self.spark, path) else None

    def append(self, table: str, df: DataFrame) -> None:
        self.commit({table: df})

    def append_together(self, frames: dict[str, DataFrame]) -> dict[str, int]:
        """Append to several tables as one unit; returns rows added per table."""
        folder = self.commit(frames)
        return {table: self.spark.read.parquet(f"{folder}/{table}").count() for table in frames}

    def replace_together(self, frames: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> str:
        """Give several tables new rows, and add rows to others, as one unit; returns the commit's folder."""
        old = [f for table in frames for f in self._folders(table)]
        staged = self._staged(frames | (added or {}))
        files.write_text_file(self.spark, f"{staged}/_replaces", "\n".join("/".join(f.rsplit("/", 2)[1:]) for f in old))
        target = self._commit_path(uuid.uuid4().hex)
        files.rename(self.spark, staged, target)
        # Nobody reads these any more; a run stopped here leaves them where they are.
        for folder in old:
            files.rename(self.spark, folder, f"{self.root}/_retired/{'/'.join(folder.rsplit('/', 2)[1:])}")
        return target

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's rows; the old rows stay if the write or the swap fails."""
        staged = self._staged({table: df})
        retired = f"{self.root}/_retired/{table}-{uuid.uuid4().hex}"
        moved = []
        try:
            for k, part in enumerate(self._folders(table)):
                files.rename(self.spark, part, f"{retired}/{k}")
                moved.append((f"{retired}/{k}", part))
            files.rename(self.spark, staged, self._commit_path(uuid.uuid4().hex))
        except Exception:
            for kept, part in moved:
                files.rename(self.spark, kept, part)
            raise
