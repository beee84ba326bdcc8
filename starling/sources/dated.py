"""A store that later jobs find by its name, with the log and the play fact kept by date.

Each table is a Parquet folder under `<warehouse>/<name>`; nothing depends on a catalog or
on the session that wrote it. Tables with partition columns are rewritten one part at a
time. A rewritten part is worked out from other tables or stored elsewhere first, so
a job that is stopped half way is put right by running it again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.calendar import epoch_ms_to_date
from starling.operators.lineage import cut_lineage
from starling.schemas import ALL_TABLES, EVENTS_DATA, SONG_DATA

DAY = "event_date"
ROWS_PER_FILE = 100_000
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def _fields(*fields: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, kind) for name, kind in fields]


# Partition columns and further columns of the tables that differ from their declared form.
PARTS: dict[str, tuple[str, ...]] = {
    "events_data": ("load", DAY), "events_quarantine": ("load",), "song_data": ("load",), "song_quarantine": ("load",),
    "songplays": (DAY,), "time": (DAY,), "listener_days": (DAY,), "quality_report": ("load",), "loads": ("load",),
}
_TEXT, _PART_TYPES = T.StringType(), {"load": T.LongType(), DAY: T.DateType()}
_OWN_COLUMNS = {
    "events_data": EVENTS_DATA.schema.fields + _fields(("log_file", _TEXT)),
    "song_data": SONG_DATA.schema.fields,
    "events_quarantine": _fields(("log_file", _TEXT), ("line_no", T.IntegerType()), ("reason", _TEXT), ("line", _TEXT)),
    "song_quarantine": _fields(("path", _TEXT), ("reason", _TEXT)),
    "listener_days": ALL_TABLES["users"].schema.fields + _fields(("ts", T.LongType())),
    "quality_report": _fields(("check_id", T.IntegerType()), ("description", _TEXT), ("value", T.LongType()),
                              ("passed", T.BooleanType())),
    "loads": _fields(("kind", _TEXT), ("file", _TEXT), ("next_id", T.LongType())),
}


def in_even_files(rows: DataFrame, parts: Sequence[str], rows_per_file: int = ROWS_PER_FILE,
                  like: DataFrame | None = None) -> DataFrame:
    """Deal rows out so that each part is written in files of about equal size.

    A crowded part is dealt over as many tasks as it needs files, a thin one goes to a single task. With
    the writer's limit of `rows_per_file`, a part gets fewer than twice the files that it needs.

    `rows` are worked out once to count them and once to write them. Where that is costly, `like` names
    rows that are cheap to count and have about as many in each part.
    """
    match = None
    sizes = (rows if like is None else like).groupBy(*parts).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    sizes = sizes.select(*[F.col(p).alias(f"_{p}") for p in parts], "_files")
    for p in parts:
        same = F.col(p).eqNullSafe(F.col(f"_{p}"))
        match = same if match is None else match & same
    # One row for each date or load, however large the table.
    files = F.coalesce("_files", F.lit(1))
    dealt = rows.join(F.broadcast(sizes), match, "left").withColumn("_file", F.monotonically_increasing_id() % files)
    return dealt.repartition(*parts, "_file").select(*rows.columns)


class DatedStore:
    """The tables stored under `name` in the session's warehouse folder."""

    def __init__(self, spark: SparkSession, name: str, rows_per_file: int = ROWS_PER_FILE):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"invalid store name {name!r}")
        self.spark, self.name, self.rows_per_file = spark, name, rows_per_file
        self.root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"

    def schema(self, table: str) -> T.StructType:
        own = _OWN_COLUMNS.get(table) or ALL_TABLES[table].schema.fields
        return T.StructType([*own, *(T.StructField(p, _PART_TYPES[p]) for p in PARTS.get(table, ()))])

    def read(self, table: str) -> DataFrame:
        """A stored table with its partition columns; empty if it was never written."""
        try:
            return self.spark.read.schema(self.schema(table)).parquet(f"{self.root}/{table}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema(table))

    def table(self, table: str) -> DataFrame:
        """A stored table in its declared form."""
        return self.read(table).drop(*PARTS.get(table, ()))

    def _writer(self, rows: DataFrame, parts: Sequence[str], like: DataFrame | None = None, dealt: bool = False):
        if parts and not dealt:
            rows = in_even_files(rows, parts, self.rows_per_file, like)
        return rows.write.mode("overwrite").option("maxRecordsPerFile", self.rows_per_file).partitionBy(*parts)

    def write(self, rows: DataFrame, table: str, like: DataFrame | None = None) -> None:
        """Replace a whole table. `rows` must not come from the table itself. For `like`, see `in_even_files`."""
        self._writer(rows.select(*self.schema(table).names), PARTS.get(table, ()), like).parquet(f"{self.root}/{table}")

    def write_load(self, rows: DataFrame, table: str, load: int) -> None:
        """Replace what one load brought to a table."""
        parts = [p for p in PARTS[table] if p != "load"]
        names = [n for n in self.schema(table).names if n != "load"]
        self._writer(rows.select(*names), parts).parquet(f"{self.root}/{table}/load={load}")

    def write_parts(self, rows: DataFrame, table: str, replaced: Sequence[Row], dealt: bool = False) -> None:
        """Replace the parts `replaced` of a table, and no others, by `rows`, which may come from the table itself.

        The rows are stored in the checkpoint folder before anything is replaced. If they are `dealt`, as rows
        are that were only filtered out of the table's own files, they are written as they lie, without a shuffle.
        """
        if not replaced:
            return
        parts = PARTS[table]
        rows = cut_lineage(rows.select(*self.schema(table).names))
        self._writer(rows, parts, dealt=dealt).option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/{table}")
        left = {tuple(r) for r in rows.select(*parts).distinct().collect()}
        for gone in {tuple(r) for r in replaced} - left:  # Spark leaves parts alone that get no rows
            folder = "/".join(f"{p}={_NULL_PART if v is None else quote(str(v))}" for p, v in zip(parts, gone, strict=True))
            rows.drop(*parts).limit(0).write.mode("overwrite").parquet(f"{self.root}/{table}/{folder}")


def with_day(events: DataFrame) -> DataFrame:
    """`events` with the UTC date of each ts."""
    return events.withColumn(DAY, epoch_ms_to_date("ts"))


def on_days(rows: DataFrame, days: Sequence[Row]) -> DataFrame:
    """The rows of the given dates; only their parts are read."""
    known = [d[DAY] for d in days if d[DAY] is not None]
    found = F.col(DAY).isin(known) if known else F.lit(False)
    return rows.where(found | F.col(DAY).isNull() if len(known) < len(days) else found)


def stored_files(rows: DataFrame) -> DataFrame:
    """(event_date, rows, files) of a table kept by date."""
    return rows.groupBy(DAY).agg(F.count("*").alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files"))
