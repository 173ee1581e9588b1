"""The four monitoring tables as day-partitioned Parquet tables in the catalog.

Layout (see :class:`tidewatch.schemas.TableLayout`): every table has a ``day``
partition column, the UTC date of its day source, so that a lookback prunes
whole directories, and a ``batch`` partition naming the write that produced
the files. A repeated write of a batch replaces exactly the partitions it
produces (dynamic partition overwrite), which makes a replayed micro-batch or
a rerun backfill write the same files again instead of appending duplicates.
Files are sorted by the table's clustering columns within each partition, so
Parquet row-group statistics let filtered scans skip data.

Readers see a table through a view that leaves out superseded partitions. Days
are rewritten into partitions that the view does not show yet; one change of
the view then puts them in the place of the old ones, all days at once.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.clock import as_timestamp, to_datetime, utc_date, utc_hour
from tidewatch.schemas import LAYOUTS, TABLES, TableLayout

_PARTITIONS = ("day", "batch")
_PROPERTY = "tidewatch"
_DROPPED_AT_ONCE = 500
_INSERT = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
_HOURS = [f"-h{hour:02}" for hour in range(24)]


def hourly(batch: str, time: Column) -> Column:
    """``batch`` cut by the UTC hour of ``time``, so that single hours can be rewritten."""
    return F.concat(F.lit(f"{batch}-h"), F.lpad(utc_hour(time).cast("string"), 2, "0"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made and set as
    the checkpoint folder. On a cluster that is an error, as other machines
    could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tidewatch/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """A database holding the four monitoring tables."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A new database in a new workspace folder (for one job run or test)."""
        folder = new_workspace(spark, purpose)
        name = f"tidewatch_{purpose}_{uuid.uuid4().hex[:8]}"
        return cls(spark, name, folder)

    # ----------------------------------------------------------- definition

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def files(self, name: str) -> str:
        """The table that holds the partitions behind the view ``name``."""
        return self.qualified(f"{name}_files")

    def create(self, existing: Mapping[str, str] | None = None, tables: Iterable[TableLayout] = TABLES) -> None:
        """Create the database and ``tables`` if absent, by default the four; existing tables are left alone.

        ``existing`` gives the paths of tables that are stored as plain Parquet
        already, by name; these are registered as they are.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/warehouse'"
        )
        for layout in tables:
            if not self.exists(layout.name):
                path = (existing or {}).get(layout.name)
                self.spark.sql(self._create_statement(layout, path))
                if path:
                    self.spark.sql(f"CREATE VIEW {self.qualified(layout.name)} AS SELECT * FROM {self.files(layout.name)}")
                else:
                    self._show_all_but(layout.name, [], "CREATE VIEW")

    def _create_statement(self, layout: TableLayout, path: str | None) -> str:
        not_null = ",".join(n for n, _, nullable in layout.fields if not nullable)
        props = {
            f"{_PROPERTY}.day_source": layout.day_source,
            f"{_PROPERTY}.cluster_by": ",".join(layout.cluster_by),
            f"{_PROPERTY}.not_null": not_null,
            f"{_PROPERTY}.retention_days": str(layout.retention_days),
        }
        prop_text = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        columns = layout.ddl.replace(" NOT NULL", "") + ("" if path else ", `day` DATE, `batch` STRING")
        place = f"LOCATION '{path}'" if path else f"PARTITIONED BY ({', '.join(_PARTITIONS)})"
        return f"CREATE TABLE IF NOT EXISTS {self.files(layout.name)} ({columns}) USING parquet {place} TBLPROPERTIES ({prop_text})"

    def _show_all_but(self, name: str, hidden: Iterable[str], verb: str = "ALTER VIEW") -> None:
        """Let readers of ``name`` see all partitions but ``hidden`` (each as day/batch), from one moment to the next."""
        listed = ", ".join(f"'{h}'" for h in ["", *sorted(hidden)])
        self.spark.sql(
            f"{verb} {self.qualified(name)} AS SELECT * FROM {self.files(name)} WHERE concat(day, '/', batch) NOT IN ({listed})"
        )

    def _hidden(self, name: str) -> set[str]:
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'View Text'").first()
        return set(re.findall(r"'(\d{4}-\d\d-\d\d/[^']+)'", about.data_type))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.files(name)}").collect()
        return {r.key: r.value for r in rows}

    # ---------------------------------------------------------------- reads

    def table(self, name: str) -> DataFrame:
        """All rows of a table, declared columns only."""
        return self.spark.table(f"{self.database}.{name}").select(*LAYOUTS[name].columns)

    def since(self, name: str, start: datetime | str, inclusive: bool = True) -> DataFrame:
        """Rows whose day source is at or after ``start`` (after, when not inclusive).

        Adds the matching ``day`` predicate, which prunes partitions; a
        timestamp filter alone would list and open every day.
        """
        layout = LAYOUTS[name]
        start_dt = to_datetime(start)
        ts = F.col(layout.day_source)
        bound = as_timestamp(start_dt)
        keep = (ts >= bound) if inclusive else (ts > bound)
        frame = self.spark.table(f"{self.database}.{name}")
        return frame.where((F.col("day") >= F.lit(start_dt.date())) & keep).select(*layout.columns)

    # --------------------------------------------------------------- writes

    def _with_partitions(self, name: str, rows: DataFrame, batch: str | Column) -> DataFrame:
        """``rows`` as the table stores them, those of a day together; a missing required value fails the write."""
        layout = LAYOUTS[name]
        required = {
            column: F.coalesce(F.col(column), F.raise_error(F.lit(f"{name}.{column} is required")).cast(kind))
            for column, kind, nullable in layout.fields if not nullable
        }
        frame = rows.select(*[required.get(c, F.col(c)).alias(c) for c in layout.columns]).withColumns({
            "day": utc_date(F.col(layout.day_source)), "batch": batch if isinstance(batch, Column) else F.lit(batch)
        })
        return frame.hint("rebalance", "day").sortWithinPartitions(*_PARTITIONS, *layout.cluster_by)

    def _insert(self, name: str, frame: DataFrame, mode: str) -> None:
        """Append ``frame``, or replace exactly the partitions that it has rows for (``overwrite``).

        ``insertInto`` takes these settings from the session that runs the
        write (a micro-batch has one of its own), not from write options. Small
        days are spread over all cores: they cost a file each, however few
        their bytes, by which Spark would put them in one task.
        """
        conf = frame.sparkSession.conf
        before = {key: conf.get(key) for key in _INSERT}
        for key, value in _INSERT.items():
            conf.set(key, value)
        try:
            frame.write.mode(mode).insertInto(self.files(name))
        finally:
            for key, value in before.items():
                conf.set(key, value)

    def replace_batch(self, name: str, rows: DataFrame, batch: str | Column) -> None:
        """Write ``rows`` as batch ``batch``, replacing what an earlier run of that batch wrote."""
        self._insert(name, self._with_partitions(name, rows, batch), "overwrite")

    def append(self, name: str, rows: DataFrame) -> int:
        """Append ``rows`` to a table, as a batch of their own; returns how many there were."""
        written = Observation()
        frame = self._with_partitions(name, rows, f"write-{uuid.uuid4().hex[:12]}")
        self._insert(name, frame.observe(written, F.count(F.lit(1)).alias("rows")), "append")
        return written.get.get("rows", 0)

    def replace_days(self, name: str, rows: DataFrame, batch: str) -> list[date]:
        """Replace every day partition that ``rows`` touch, and all that ``batch`` wrote before, with ``rows``.

        The new rows are written first, so that a failure loses nothing; then
        the partitions they supersede go: those of other batches on the same
        days, and those of this batch on other days, which an earlier run under
        another clock wrote. Returns the days replaced. The set of days is
        bounded by the time span of the data, not its volume.
        """
        self.drop_superseded(name)
        frame = self._with_partitions(name, rows, batch)
        days = sorted(r.day for r in frame.select("day").distinct().collect() if r.day is not None)
        self._insert(name, frame, "overwrite")
        self.drop_partitions(name, [s for s in self.partitions(name) if (s["day"] in days) != (s["batch"] == batch)])
        return days

    # ----------------------------------------------------------- partitions

    def partitions(self, name: str) -> list[dict]:
        """The partition specs of a table, superseded ones included (metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.files(name)}").collect()
        specs = [dict(part.split("=", 1) for part in row.partition.split("/")) for row in rows]
        return [{**spec, "day": date.fromisoformat(spec["day"])} for spec in specs]

    def drop_partitions(self, name: str, specs: Iterable[dict]) -> None:
        """Drop partitions, many in one statement."""
        parts = ["PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in spec.items()) + ")" for spec in specs]
        for some in batched(parts, _DROPPED_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {self.files(name)} DROP IF EXISTS {', '.join(some)}")

    def expire(self, as_of: datetime | str, retention_days: int | None = None) -> dict[str, list[date]]:
        """Drop day partitions that end at or before ``as_of`` minus the retention.

        Returns the dropped days per table. Younger days, future days included,
        are untouched; a second run drops nothing.
        """
        dropped: dict[str, list[date]] = {}
        for layout in TABLES:
            keep_days = retention_days or int(
                self.properties(layout.name).get(f"{_PROPERTY}.retention_days", layout.retention_days)
            )
            cutoff = to_datetime(as_of) - timedelta(days=keep_days)
            # A day ends at the next midnight; it expires when that end is at or before the cutoff.
            last_expired = cutoff.date() - timedelta(days=1)
            gone = [spec for spec in self.partitions(layout.name) if spec["day"] <= last_expired]
            self.drop_partitions(layout.name, gone)
            dropped[layout.name] = sorted({spec["day"] for spec in gone})
        return dropped

    # ------------------------------------------------------- rewriting days

    def drop_superseded(self, name: str) -> None:
        """Drop the partitions that an earlier rewrite superseded, or left unfinished."""
        hidden = self._hidden(name)
        self.drop_partitions(name, [s for s in self.partitions(name) if f"{s['day']}/{s['batch']}" in hidden])
        if hidden:
            self._show_all_but(name, [])

    def rewrite_days(self, name: str, days: Iterable[date] | None, rewrite: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``rewrite`` of the rows of ``days`` (default all) in their place, for readers at one moment.

        The rows of a day must stay on that day. The old files stay for readers
        that are still scanning them, until the next rewrite of the table.
        Rows that others append meanwhile are kept as they are.
        """
        self.drop_superseded(name)
        chosen = None if days is None else set(days)
        old = [s for s in self.partitions(name) if chosen is None or s["day"] in chosen]
        batch = f"rewritten-{uuid.uuid4().hex[:12]}"
        self._rewrite(name, old, rewrite, batch, [batch])

    def rewrite_hours(self, name: str, batch: str, time: str, rewrite: Callable[[DataFrame], DataFrame]) -> bool:
        """As :meth:`rewrite_days`, for the hours of ``time`` that the :func:`hourly` batch ``batch`` has rows in.

        Returns whether it has any.
        A day that also holds pieces not cut by hour is rewritten whole, and is cut by hour from then on.
        """
        self.drop_superseded(name)
        parts = self.partitions(name)
        touched = {(s["day"], s["batch"][-4:]) for s in parts if s["batch"].startswith(batch)}
        uncut = {s["day"] for s in parts if s["batch"][-4:] not in _HOURS}
        days = {day for day, _ in touched}
        old = [s for s in parts if s["day"] in days & uncut or (s["day"], s["batch"][-4:]) in touched]
        new = f"rewritten-{uuid.uuid4().hex[:12]}"
        self._rewrite(name, old, rewrite, hourly(new, F.col(time)), [new + hour for hour in _HOURS])
        return bool(touched)

    def _rewrite(self, name: str, parts: list[dict], rewrite: Callable[[DataFrame], DataFrame],
                 batch: str | Column, names: list[str]) -> None:
        """Put ``rewrite`` of the rows of ``parts`` in their place, as ``batch``, which may take any of ``names``."""
        old = {f"{s['day']}/{s['batch']}": s["day"] for s in parts}
        if not old:
            return
        self._show_all_but(name, {f"{day}/{new}" for day in old.values() for new in names})
        stored = self.spark.table(self.files(name)).where(
            F.col("day").isin(*set(old.values())) & F.concat("day", F.lit("/"), "batch").isin(*old)
        )
        rows = rewrite(stored.select(*LAYOUTS[name].columns))
        self._insert(name, self._with_partitions(name, rows, batch), "append")
        self._show_all_but(name, old)

    def merge_days(self, name: str, before: date) -> list[date]:
        """Merge the pieces that several writes left in each day earlier than ``before``; returns the days merged."""
        hidden = self._hidden(name)
        pieces = Counter(s["day"] for s in self.partitions(name) if f"{s['day']}/{s['batch']}" not in hidden)
        days = sorted(day for day, n in pieces.items() if n > 1 and day < before)
        if days:
            self.rewrite_days(name, days, lambda rows: rows)
        return days

    def day_sizes(self, name: str) -> DataFrame:
        """Rows and files of each day that readers see: day, rows, files."""
        shown = ~F.concat("day", F.lit("/"), "batch").isin("", *self._hidden(name))
        return self.spark.table(self.files(name)).where(shown).groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files")
        )
