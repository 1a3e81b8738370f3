"""Tables that are replaced atomically: alone as a whole, or several together in parts.

Each write goes to a new numbered folder (``v=000001``, ``v=000002`` ...) and readers take the
highest folder that Spark marked complete with ``_SUCCESS``. A failed or half-written version is
never read, and the previous version stays readable while a new one is written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.base)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.base}/v={v[-1]:06d}" if v else None

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no complete version under {self.base}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder."""
        v = self.versions()
        path = f"{self.base}/v={(v[-1] + 1 if v else 1):06d}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def merge(self, df: DataFrame, keys: list[str]) -> str:
        """New rows replace rows with the same keys; other existing rows stay."""
        if self.latest_path() is None:
            return self.replace(df)
        current = self.read()
        kept = current.join(df.select(*keys), keys, "left_anti")
        return self.replace(df.unionByName(kept.select(*df.columns)))


class TableSet:
    """Several tables that change together, each in parts that can be replaced one by one.

    Every commit writes the new parts to folders of their own and then one list of the folders that
    make up all tables. Readers take the latest complete list, so a stop at any point leaves all
    tables as they were. Parts that a commit doesn't replace keep their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lists = VersionedTable(spark, f"{root.rstrip('/')}/_tables")
        self.root = root.rstrip("/")

    def _listed(self) -> list:
        return [] if self.lists.latest_path() is None else self.lists.read().collect()

    def note(self, table: str) -> str | None:
        """The note that the latest change of the table left, such as the version it reflects."""
        return next((r["note"] for r in self._listed() if r["table"] == table), None)

    def parts(self, table: str) -> list[int]:
        """The parts of a table that have rows."""
        return sorted(r["part"] for r in self._listed() if r["table"] == table and r["folder"])

    def read(self, table: str, parts: list | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        rows = [r for r in self._listed() if r["table"] == table]
        if not rows:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        folders = [r["folder"] for r in rows if r["folder"] and (parts is None or r["part"] in parts)]
        schema = T.StructType.fromJson(json.loads(rows[0]["schema"]))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, changes: dict[str, tuple[DataFrame, Column | None, list | None]], notes: dict[str, str] | None = None) -> None:
        """Write new contents of some tables and switch all of them at once.

        For each table: the rows, a column that deals them to numbered parts (None: a single part) and
        the parts they replace (None: all).
        """
        listed = [r.asDict() for r in self._listed()]
        for table, (rows, part, replaced) in changes.items():
            folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
            # Rows are rebalanced by part, and a part with most rows is split into several files.
            (rows.withColumn("_part", F.lit(0) if part is None else part.cast("int")).hint("rebalance", "_part")
             .write.partitionBy("_part").parquet(folder))
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
            note, schema = (notes or {}).get(table), rows.schema.json()
            kept = [] if replaced is None else [r for r in listed if r["table"] == table and r["folder"] and r["part"] not in replaced]
            listed = [r for r in listed if r["table"] != table]
            listed += [r | {"note": note, "schema": schema} for r in kept]
            listed += [{"table": table, "part": int(w.split("=")[1]), "folder": f"{folder}/{w}", "note": note, "schema": schema} for w in written]
            if not kept and not written:
                listed.append({"table": table, "part": 0, "folder": None, "note": note, "schema": schema})
        self.lists.replace(self.spark.createDataFrame(listed, "table string, part int, folder string, note string, schema string").coalesce(1))
