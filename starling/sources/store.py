"""Stored tables with guarded, atomic writes.

Every write lands in a fresh folder (a segment) that no reader sees yet. Only
after the write job has committed is the table's catalog view replaced - one
catalog operation - to point at the new segment set. So:

* a reader never sees a half-written table;
* a write that fails (a guard fires, an executor is lost for good, the job is
  stopped) leaves the previous table in place;
* overwrite points the view at the new segment only; append adds it.

Writes enforce the declared constraints that Parquet does not: required
columns must be non-NULL, text must fit its declared length in characters, and
numbers must fit their types (ANSI casts raise on overflow). A violation fails
the whole write before anything is published.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.schemas import ALL_TABLES, TableSpec
from starling.sources.dated import ROWS_PER_FILE, in_even_files

_SEGMENTS_PROP = "starling.segments"


def guarded(df: DataFrame, spec: TableSpec) -> DataFrame:
    """`df` cast to the spec's schema, with write guards as raising expressions."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in spec.required:
            c = F.when(c.isNull(), F.raise_error(F.lit(
                f"NULL in required column {spec.name}.{f.name}"))).otherwise(c)
        if f.name in spec.max_lengths:
            n = spec.max_lengths[f.name]
            c = F.when(F.char_length(c) > n, F.raise_error(F.concat(
                F.lit(f"value longer than {n} characters in {spec.name}.{f.name}: "),
                F.substring(c, 1, 40)))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class TableStore:
    """Named tables under `root`, registered as views in catalog `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "starling",
                 buckets: int | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"invalid database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    # -- naming ---------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{self.database}.`{name}`"

    def _segment_table(self, name: str, seg: str) -> str:
        return f"{self.database}.`{name}__{seg}`"

    # -- reading --------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def segments(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)} ('{_SEGMENTS_PROP}')").collect()
        value = rows[0]["value"] if rows else ""
        return [s for s in value.split(",") if s and "does not have property" not in value]

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    # -- writing --------------------------------------------------------------
    def write(self, df: DataFrame, name: str, mode: str = "overwrite", spec: TableSpec | None = None,
              layout: bool = False, count: bool = True) -> int | None:
        """Store `df` as table `name` and return the number of rows written
        (None when `count` is off, which saves reading the new segment back).

        With a spec (default: the declared spec of `name`, if any) the rows are
        cast and guarded first. With `layout`, the segment is hash-distributed
        into buckets on the spec's distribution column (so tables bucketed alike
        join without a shuffle) and each bucket file is sorted on the sort key;
        tables without a distribution column are written as one sorted range.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        spec = spec or ALL_TABLES.get(name)
        out = guarded(df, spec) if spec is not None else df
        seg = f"s{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{seg}"
        writer = out
        if layout and spec is not None and spec.sort_by:
            if spec.distribute_by is None:
                writer = out.repartitionByRange(*spec.sort_by).sortWithinPartitions(*spec.sort_by)
            else:  # dealt as the buckets are, so that each bucket is one sorted file
                writer = out.repartition(self.buckets, spec.distribute_by)
        w = writer.write.mode("errorifexists").format("parquet").option("path", path)
        if layout and spec is not None and spec.distribute_by:
            w = w.bucketBy(self.buckets, spec.distribute_by).sortBy(*spec.sort_by)
        w.saveAsTable(self._segment_table(name, seg))
        written = self.spark.table(self._segment_table(name, seg)).count() if count else None
        keep = self.segments(name) if mode == "append" else []
        self._publish(name, keep + [seg])
        return written

    def extend(self, df: DataFrame, name: str, partition_by: str) -> None:
        """Append `df` to a table that stays one segment, with a folder for each value of
        `partition_by`, so that readers and later appends touch only the values they need.

        Values with many rows are written by several tasks. Nothing stored is read or written again. An append that is stopped may leave some of
        its files: callers repeat it and drop or merge what is there twice.
        """
        segment = self._segment_table(name, "extended")

        def append(rows: DataFrame) -> None:
            try:
                (rows.write.mode("append").format("parquet").partitionBy(partition_by)
                 .option("path", f"{self.root}/{name}/extended").saveAsTable(segment))
            finally:  # `df` may be of another session, as in a stream, whose writes this one does not notice
                if self.spark.catalog.tableExists(segment):
                    self.spark.catalog.refreshTable(segment)

        if not self.exists(name):
            append(df.limit(0))
            self._publish(name, ["extended"])
        rows = df.persist()  # counted, then written
        try:
            values = rows.groupBy(partition_by).count().limit(2).collect()
            if len(values) == 1:  # as for the batch of a stream: no table of sizes has to be broadcast
                append(rows.repartition(-(-values[0]["count"] // ROWS_PER_FILE)))
            elif values:
                append(in_even_files(rows, [partition_by]))
        finally:
            rows.unpersist()

    def _publish(self, name: str, segs: list[str]) -> None:
        body = " UNION ALL ".join(f"SELECT * FROM {self._segment_table(name, s)}" for s in segs)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES ('{_SEGMENTS_PROP}' = '{','.join(segs)}') AS {body}")

    def upsert(self, fresh: DataFrame, name: str, keys: list[str] | tuple[str, ...]) -> None:
        """Rows of `fresh` replace stored rows with the same keys (NULLs equal);
        other stored rows stay. The merged table is published atomically."""
        if self.exists(name):
            old = self.table(name)
            o, f = old.alias("o"), fresh.select(*keys).distinct().alias("f")
            cond = None
            for k in keys:
                e = o[k].eqNullSafe(f[k])
                cond = e if cond is None else cond & e
            kept = o.join(f, cond, "left_anti").select(*old.columns)
            merged = kept.unionByName(fresh.select(*old.columns))
        else:
            merged = fresh
        self.write(merged, name, "overwrite", count=False)

    def create_empty(self, spec: TableSpec) -> None:
        """Create `spec.name` as an empty table if it does not exist yet."""
        if not self.exists(spec.name):
            self.write(self.spark.createDataFrame([], spec.schema), spec.name, "overwrite", spec)

    def drop(self, name: str) -> None:
        """Unregister a table (its segment folders stay until storage retention removes them)."""
        for seg in self.segments(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._segment_table(name, seg)}")
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def reset(self, specs: list[TableSpec] | None = None) -> None:
        """Drop, then recreate every table empty."""
        specs = specs or list(ALL_TABLES.values())
        for s in specs:
            self.drop(s.name)
        for s in specs:
            self.create_empty(s)

    def register_views(self) -> None:
        """Expose every stored table under its plain name as a temporary view for SQL."""
        for row in self.spark.sql(f"SHOW VIEWS IN {self.database}").collect():
            n = row["viewName"]
            if not row["isTemporary"] and not n.startswith("_"):
                self.table(n).createOrReplaceTempView(n)

    def sql(self, statement: str) -> DataFrame:
        """Run caller-supplied SQL over the stored tables, referenced by plain name."""
        self.register_views()
        return self.spark.sql(statement)
