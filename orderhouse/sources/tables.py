"""Reading exported tables and writing warehouse tables.

Exported tables are Parquet files ``<root>/<name>.parquet``; they are always read with their
declared schema, never an inferred one.

Warehouse tables live in a ``TableStore``: a folder per table holding numbered versions
(``v=000001``, ``v=000002``...). A write creates the next version and the table reads as its
newest committed version (one whose ``_SUCCESS`` marker exists), so a failed or interrupted
write never changes what readers see, and a job can replace a table it has just read from.
The store also keeps key sequences: the highest surrogate key issued per sequence, so keys are
never reused after a truncate or a delete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.session import new_run_id, warehouse_root
from orderhouse.sources.specs import SPECS, TableSpec

_VERSION_PREFIX = "v="


def _bloom_filters(columns: Sequence[str]) -> dict[str, str]:
    """Parquet options for a Bloom filter on each of the columns."""
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def read_table(spark: SparkSession, root: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the declared schema of the table."""
    spec = spec or SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


class _FileSystem:
    """Directory listing through the Hadoop file system of the session (works on any store)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p).close()

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class TableStore:
    """Versioned Parquet tables and key sequences under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark)

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "TableStore":
        """A fresh store for one run of a job, under the session's warehouse folder."""
        return cls(spark, f"{warehouse_root(spark)}/runs/{new_run_id(label)}")

    # -- tables -------------------------------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed_versions(self, name: str) -> list[int]:
        base = self.table_path(name)
        versions = []
        for entry in self._fs.list_dirs(base):
            if entry.startswith(_VERSION_PREFIX) and self._fs.exists(f"{base}/{entry}/_SUCCESS"):
                versions.append(int(entry[len(_VERSION_PREFIX):]))
        return sorted(versions)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{version:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._committed_versions(name))

    def current_path(self, name: str) -> str | None:
        versions = self._committed_versions(name)
        return self._version_path(name, versions[-1]) if versions else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(path)

    def next_version_path(self, name: str) -> str:
        base = self.table_path(name)
        taken = [int(e[len(_VERSION_PREFIX):]) for e in self._fs.list_dirs(base)
                 if e.startswith(_VERSION_PREFIX)]
        return self._version_path(name, (max(taken) if taken else 0) + 1)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              check: Callable[[DataFrame], None] | None = None, looked_up_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the table read back.

        Columns in ``looked_up_by`` get Bloom filters, so a search for a few of their values skips most of the table.

        ``check`` sees the written rows before any reader does. If it raises, the version is never published,
        so a table is checked and still written only once.
        """
        path = self.next_version_path(name)
        writer = df.write.mode("errorifexists").options(**_bloom_filters(looked_up_by))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if check is None:
            writer.parquet(path)
            return self.spark.read.parquet(path)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        written = self.spark.read.parquet(path)
        check(written)
        self._fs.touch(f"{path}/_SUCCESS")
        return written

    def create(self, name: str, rows: DataFrame | T.StructType, looked_up_by: Sequence[str] = ()) -> DataFrame:
        """Create the table with these rows, or empty with this schema; one that exists stays as it is."""
        if self.exists(name):
            return self.read(name)
        return self.truncate(name, rows) if isinstance(rows, T.StructType) else self.write(
            name, rows, looked_up_by=looked_up_by)

    def truncate(self, name: str, schema: T.StructType) -> DataFrame:
        """Empty the table (a new, empty version); key sequences are left as they are."""
        return self.write(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame, looked_up_by: Sequence[str] = ()) -> DataFrame:
        """Add rows to the current version of ``name`` (creating it when absent)."""
        path = self.current_path(name)
        if path is None:
            return self.write(name, df, looked_up_by=looked_up_by)
        df.write.mode("append").options(**_bloom_filters(looked_up_by)).parquet(path)
        return self.spark.read.parquet(path)

    def publish_view(self, name: str, view_name: str | None = None) -> DataFrame:
        """Register the current version as a temporary view that later queries can read."""
        df = self.read(name)
        df.createOrReplaceTempView(view_name or name)
        return df

    # -- key sequences ------------------------------------------------------------------------

    def last_issued(self, sequence: str) -> int | None:
        """Highest key issued so far by ``sequence``; None before the first issue."""
        name = f"_sequences/{sequence}"
        if not self.exists(name):
            return None
        row = self.read(name).first()
        return None if row is None else row["last_issued"]

    def record_issued(self, sequence: str, last_issued: int | None) -> None:
        if last_issued is None:
            return
        previous = self.last_issued(sequence)
        if previous is not None and previous >= last_issued:
            return
        schema = T.StructType([T.StructField("last_issued", T.LongType(), False)])
        self.write(f"_sequences/{sequence}",
                   self.spark.createDataFrame([(int(last_issued),)], schema).coalesce(1))

    def record_issued_from(self, sequence: str, df: DataFrame, key: str) -> int | None:
        """Record the highest value of ``key`` in ``df`` (a one-row aggregate) as issued."""
        top = df.agg(F.max(key).alias("m")).first()["m"]
        self.record_issued(sequence, top)
        return top


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FileSystem(spark).exists(path)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it doesn't exist."""
    return _FileSystem(spark).list_dirs(path)
