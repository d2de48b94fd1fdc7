"""Month-partitioned Parquet tables under one root folder.

Layout: ``<root>/<table>/ym=<YYYYMM>/batch_id=<id>/part-*.parquet``.

* Appends are dynamic partition overwrites of ``(ym, batch_id)``: a batch
  that is written again (a retried delivery, a replayed micro-batch) replaces
  its own files and nothing else.
* Rows are rebalanced on ``ym`` before the write (adaptive execution splits
  a hot month across tasks and merges small ones) and sorted on the sort key
  within each file, which lets Parquet min/max statistics skip row groups.
* Rewrites (compaction, expiry, upserts, backfills) write the new content of
  whole months to a staging folder first and then swap each month folder in
  one rename. The replaced month folder is moved to ``_retired/<token>/``,
  which readers never see (Spark skips folders starting with ``_``); the
  store itself deletes nothing it did not create in the same run.
* One writer at a time per table for rewrites, enforced by a lock file.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally import schemas
from apptally.functions.calendar import year_month
from apptally.session import configure
from apptally.sources.fs import FileSystem

# A stream's batch: its name, then ten digits of the epoch.
_EPOCH = re.compile(r"(.+)-\d{10}")
MAX_RECORDS_PER_FILE = 5_000_000
# Size a rewrite aims for per Parquet file: large enough that a month of a
# big table is a few thousand files rather than hundreds of thousands.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Rows that one task of a rewrite sorts and writes at most, on average: rows that are
# alike take little room in Parquet, but much more while they are shuffled and sorted.
TARGET_FILE_ROWS = 1_000_000
# A rewrite sends at most so many values of the leading sort columns to every task.
MOST_CLUSTERS = 100_000


def _ym_of(d: dt.date) -> int:
    return d.year * 100 + d.month


class Store:
    """The stored tables of one analytics deployment.

    ``rollups`` names those that every batch of events is added to; besides
    the two of the reports there is ``user_activity``.
    """

    def __init__(self, spark: SparkSession, root: str, rollups: tuple[str, ...] = schemas.ROLLUPS):
        self.spark, self.rollups = configure(spark), rollups
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    # -- paths and listings -------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def months(self, table: str) -> list[int]:
        out = []
        for name in self.fs.list_dirs(self.path(table)):
            if name.startswith("ym="):
                value = name[3:]
                if value.isdigit():
                    out.append(int(value))
        return sorted(out)

    def batches(self, table: str, ym: int) -> list[str]:
        return [n[len("batch_id=") :] for n in self.fs.list_dirs(f"{self.path(table)}/ym={ym}") if n.startswith("batch_id=")]

    def exists(self, table: str) -> bool:
        """Whether the table holds any partition folder (a cheap listing of
        its top level, not of every file)."""
        first = "source_table=" if table == "quarantine" else "ym="
        return any(n.startswith(first) for n in self.fs.list_dirs(self.folder(table)))

    def folder(self, table: str) -> str:
        """Where the table lies now.

        A job that replaces a table and is killed after it has set the old one
        aside leaves none in place; the old one is then the table.
        """
        live = self.path(table)
        if not self.fs.exists(live):
            for token in self.fs.list_dirs(f"{self.root}/_retired"):
                if self.fs.exists(f"{self.root}/_staging/{token}/{table}") and self.fs.exists(aside := f"{self.root}/_retired/{token}/{table}"):
                    return aside
        return live

    def put_back(self, table: str) -> None:
        """Put a table that a killed job has set aside in its place again, so that it can be written."""
        if (aside := self.folder(table)) != self.path(table):
            self.fs.rename(aside, self.path(table))

    # -- writing --------------------------------------------------------------

    @staticmethod
    def _partition_columns(table: str) -> tuple[str, ...]:
        return ("source_table", "batch_id") if table == "quarantine" else schemas.PARTITION_COLUMNS

    def _prepared(self, table: str, df: DataFrame, batch_id: str | None) -> DataFrame:
        """Select the table's columns and lay the rows out for the write.

        A rebalance on the first partition column lets adaptive execution
        cut a hot month into several tasks and merge small ones, so files
        come out near the advisory size without a sampling pass over the
        input; rows are then sorted on the table's sort key within files.
        """
        spec = schemas.STORED[table]
        cols = _table_columns(spec, df)
        if table == "quarantine":
            out = df.select(*cols, F.lit(batch_id).alias("batch_id"))
            return out.hint("rebalance", "source_table").sortWithinPartitions("source_table", "reason")
        out = self._with_storage_columns(df, cols, batch_id)
        return out.hint("rebalance", "ym").sortWithinPartitions("ym", "batch_id", *spec.sort_key)

    @staticmethod
    def _with_storage_columns(df: DataFrame, cols: list, batch_id: str | None) -> DataFrame:
        if "ym" in df.columns and batch_id is None:
            cols = cols + [F.col("ym").cast("int").alias("ym"), F.col("batch_id")]
        else:
            cols = cols + [year_month("date").alias("ym"), F.lit(batch_id).alias("batch_id")]
        return df.select(*cols)

    def files_for(self, table: str, months: list[int], target_bytes: int = TARGET_FILE_BYTES) -> dict[int, int]:
        """Planned files per month for a rewrite: the month's stored bytes
        over the target file size or its rows over those of a file, whichever
        is more, at least one. The rewrite of a month is never larger than
        what it replaces plus new batches, so this is an upper bound read from
        file metadata alone."""
        stored = self.read(table).where(F.col("ym").isin([int(m) for m in months]))
        rows = dict(stored.groupBy("ym").agg(F.count(F.lit(1))).collect())
        out = {}
        for m in months:
            size = self.fs.size_bytes(f"{self.path(table)}/ym={m}")
            out[int(m)] = max(1, -(-size // target_bytes), -(-rows.get(int(m), 0) // TARGET_FILE_ROWS))
        return out

    def _laid_out(self, table: str, df: DataFrame, files_per_month: dict[int, int]) -> DataFrame:
        """Rows of each month cut into its planned number of files by the leading columns of the sort key.

        Each file holds few values of these columns (an app and some of its event
        names), so a filter on them skips the other files. A value with more rows
        than one file takes several; its rows are spread over them by a hash of
        the sort key. Each file is sorted on the sort key.
        """
        spec = schemas.STORED[table]
        out = self._with_storage_columns(df, _table_columns(spec, df), None)
        numbers = F.create_map(*[F.lit(x) for m, first in _first_files(files_per_month).items() for x in (m, first)])
        place = F.coalesce("first_file", F.lit(0)) + F.pmod(F.xxhash64(*spec.sort_key), F.coalesce("files", self._planned(files_per_month)))
        clusters = self._clusters(spec, files_per_month)
        spread = out.join(F.broadcast(clusters), clusters.columns[:-2], "left").withColumn("place", (numbers[F.col("ym")] + place).cast("int"))
        return spread.repartitionById(sum(files_per_month.values()), "place").select(*out.columns).sortWithinPartitions("ym", "batch_id", *spec.sort_key)

    @staticmethod
    def _planned(files_per_month: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for m, k in sorted(files_per_month.items()) for x in (m, k)])[F.col("ym")].cast("long")

    def _clusters(self, spec: schemas.TableSpec, files_per_month: dict[int, int]) -> DataFrame:
        """For each month and value of the leading sort columns, its first file in the month and its number of files.

        Found from the rows stored now. There are none where every month takes one
        file, or where the columns have too many values to be sent to every task.
        """
        key = ["ym", *spec.sort_key[: spec.clustered]]
        rows = self.read(spec.name).where(F.col("ym").isin([m for m, k in files_per_month.items() if k > 1]))
        month = Window.partitionBy("ym")
        share = lambda n: n * self._planned(files_per_month) / F.sum("n").over(month)
        upto = F.sum("n").over(month.orderBy(*key[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        first, last = F.floor(share(upto - F.col("n"))), F.ceil(share(upto)) - 1
        sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(*key, first.alias("first_file"), (F.greatest(last - first, F.lit(0)) + 1).alias("files"))
        found = sizes.limit(MOST_CLUSTERS + 1).collect() if max(files_per_month.values()) > 1 else []
        return self.spark.createDataFrame(found if len(found) <= MOST_CLUSTERS else [], sizes.schema)

    def write(self, table: str, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` as batch ``batch_id``; writing a batch again replaces it.

        What the batch stored earlier in partitions that its new rows no
        longer cover is retired. A batch that a compaction has folded can no
        longer be told apart, so writing it again is refused.
        """
        _check_batch_id(batch_id)
        self.put_back(table)
        self.refuse_folded([table], batch_id)
        before = self._batch_files(table, batch_id)
        (
            self._prepared(table, df, batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*self._partition_columns(table))
            .parquet(self.path(table))
        )
        # A partition that was written has new file names.
        after, token = self._batch_files(table, batch_id) if before else {}, uuid.uuid4().hex[:12]
        for part, files in before.items():
            if after.get(part) == files:
                self.fs.rename(f"{self.path(table)}/{part}", f"{self.path(table)}/_retired/{token}/{part}")

    def write_schema(self, table: str) -> None:
        """Put a Parquet file without rows beside the months, from which Spark reads the table's columns.

        SQL that names the folder then works on an empty table too.
        """
        schema_file = f"{self.path(table)}/_common_metadata"
        self.put_back(table)
        if self.fs.exists(schema_file):
            return
        staging = f"{self.path(table)}/_staging/{uuid.uuid4().hex[:12]}"
        columns = [f for f in schemas.STORED[table].stored_schema if f.name != "batch_id"]
        self.spark.createDataFrame([], T.StructType(columns)).coalesce(1).write.parquet(staging)
        part = next(n for n in self.fs.list_files(staging) if n.endswith(".parquet"))
        self.fs.rename(f"{staging}/{part}", schema_file)
        self.fs.remove_own(staging)

    def refuse_folded(self, tables: list[str], batch_id: str) -> None:
        for table in tables:
            if batch_id in self.notes(table).get("folded", []):
                raise ValueError(f"batch {batch_id} of {table} has been compacted and cannot be replaced")

    def _batch_files(self, table: str, batch_id: str) -> dict[str, list[str]]:
        """The files of a batch by its partition folders."""
        parts = [f"{n}/batch_id={batch_id}" for n in self.fs.list_dirs(self.path(table)) if "=" in n]
        return {p: files for p in parts if (files := self.fs.list_files(f"{self.path(table)}/{p}"))}

    # -- reading --------------------------------------------------------------

    def read(
        self,
        table: str,
        start: dt.date | str | None = None,
        end: dt.date | str | None = None,
        batch_id: str | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Scan a stored table, optionally bounded by inclusive dates.

        Date bounds become ``ym`` bounds as well, so only the months in range
        are listed and read. With ``hidden`` the table's hidden columns come too.
        """
        spec = schemas.STORED[table]
        schema = spec.stored_schema if table != "quarantine" else _quarantine_schema()
        if not self.exists(table):
            return self.spark.createDataFrame([], schema).drop(*(() if hidden else (f.name for f in spec.hidden)))
        df = self.spark.read.schema(schema).parquet(self.folder(table))
        if start is not None:
            s = _as_date(start)
            df = df.where((F.col("ym") >= _ym_of(s)) & (F.col("date") >= F.lit(s)))
        if end is not None:
            e = _as_date(end)
            df = df.where((F.col("ym") <= _ym_of(e)) & (F.col("date") <= F.lit(e)))
        if batch_id is not None:
            df = df.where(F.col("batch_id") == batch_id)
        return df if hidden else df.drop(*(f.name for f in spec.hidden))

    def rows(self, table: str, **kw) -> DataFrame:
        """Like :meth:`read` but without the storage columns."""
        return self.read(table, **kw).drop("ym", "batch_id")

    # -- rewriting ------------------------------------------------------------

    @contextlib.contextmanager
    def writer_lock(self, table: str):
        """Lets one job at a time rewrite the table; the lock file names the job that holds it."""
        marker = f"{self.root}/_locks/{table}"
        if not self.fs.create_marker(marker):
            raise RuntimeError(f"table {table} is being rewritten by {self.fs.read_text(marker) or 'another job'} ({marker})")
        try:
            self.fs.write_text(marker, f"{self.spark.sparkContext.applicationId} since {dt.datetime.now(dt.UTC):%Y-%m-%d %H:%M:%S} UTC")
            self.put_back(table)
            yield
        finally:
            self.fs.remove_own(marker)

    def settled_listing(self, table: str, months: list[int] | None = None) -> dict[int, set[str]]:
        """The batches of each month that will not be written again.

        A stream's last micro-batch may be replayed until the next one has
        begun, so the batch with a stream's highest epoch is left out.
        """
        every = self.batch_listing(table)
        last: dict[str, str] = {}
        for batch in set().union(*every.values()):
            if m := _EPOCH.fullmatch(batch):
                last[m[1]] = max(last.get(m[1], ""), batch)
        return {m: every.get(m, set()) - set(last.values()) for m in (months if months is not None else every)}

    def read_batches(self, table: str, listing: dict[int, set[str]]) -> DataFrame:
        """The rows of exactly the listed batches, with hidden columns."""
        wanted = F.lit(False)
        for month, batches in listing.items():
            if batches:
                wanted = wanted | ((F.col("ym") == month) & F.col("batch_id").isin(sorted(batches)))
        return self.read(table, hidden=True).where(wanted)

    def batch_listing(self, table: str, months: list[int] | None = None) -> dict[int, set[str]]:
        """The committed batches of each month, as seen now."""
        return {m: set(self.batches(table, m)) for m in (months if months is not None else self.months(table))}

    def _move_all(self, moves: Iterable[tuple[str, str]], undone: Callable[[], None] = lambda: None) -> None:
        """Rename one after another; if one fails, undo those before it and call ``undone``."""
        done = []
        try:
            for src, dst in moves:
                self.fs.rename(src, dst)
                done.append((src, dst))
        except BaseException:
            for src, dst in reversed(done):
                self.fs.rename(dst, src)
            undone()
            raise

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        months: list[int],
        read_batches: dict[int, set[str]] | None = None,
        files_per_month: dict[int, int] | None = None,
        merged_into: str | None = None,
    ) -> None:
        """Swap in new content for whole months.

        ``df`` holds the complete new rows of ``months`` (with ``ym`` and
        ``batch_id``). Months with no row in ``df`` are dropped. All months
        are staged before the first swap, and a failed swap undoes those before
        it, so a failure leaves the table as it was. ``read_batches`` names the batches ``df`` was
        built from; a batch committed into one of the months after that is
        carried over into the new month unchanged rather than set aside.
        ``files_per_month`` (see :meth:`files_for`) fixes how many files
        each month is written as; without it adaptive execution decides.
        ``merged_into`` names the batch that now holds the rows of those in
        ``read_batches``: they can't be replaced any more, unless the swap fails.
        """
        if not months:
            return
        token = uuid.uuid4().hex[:12]
        staging = f"{self.path(table)}/_staging/{token}"
        wanted = sorted(set(int(m) for m in months))
        rows = df.where(F.col("ym").isin(wanted))
        laid = self._laid_out(table, rows, files_per_month) if files_per_month else self._prepared(table, rows, None)
        (
            laid.write.mode("errorifexists")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*schemas.PARTITION_COLUMNS)
            .parquet(staging)
        )

        def moves() -> Iterator[tuple[str, str]]:
            for ym in wanted:
                live = f"{self.path(table)}/ym={ym}"
                staged = f"{staging}/ym={ym}"
                if read_batches is not None and self.fs.exists(live):
                    for late in sorted(set(self.batches(table, ym)) - read_batches.get(ym, set())):
                        yield f"{live}/batch_id={late}", f"{staged}/batch_id={late}"
                if self.fs.exists(live):
                    yield live, f"{self.path(table)}/_retired/{token}/ym={ym}"
                if self.fs.exists(staged):
                    yield staged, live

        folded = self.notes(table).get("folded", [])
        if merged_into:
            self.note(table, "folded", sorted(set(folded).union(*(read_batches or {}).values()) - {merged_into}))
        self._move_all(moves(), lambda: self.note(table, "folded", folded) if merged_into else None)
        self.fs.remove_own(staging)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Replace a whole table: stage the new content, then swap folders; if that fails, the old table is put back."""
        token = uuid.uuid4().hex[:12]
        staging = f"{self.root}/_staging/{token}/{table}"
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        writer.partitionBy(*self._partition_columns(table)).parquet(staging)
        live = self.path(table)
        if self.fs.exists(f"{live}/_common_metadata"):
            self.fs.copy(f"{live}/_common_metadata", f"{staging}/_common_metadata")
        old = [(live, f"{self.root}/_retired/{token}/{table}")] if self.fs.exists(live) else []
        self._move_all([*old, (staging, live)])
        self.fs.remove_own(f"{self.root}/_staging/{token}")

    # -- small metadata -------------------------------------------------------

    def note(self, table: str, key: str, value) -> None:
        meta = self.notes(table)
        meta[key] = value
        self.fs.write_text(f"{self.root}/_notes/{table}.json", json.dumps(meta, sort_keys=True))

    def notes(self, table: str) -> dict:
        """Facts about a table, kept beside the tables so that replacing one does not lose them."""
        text = self.fs.read_text(f"{self.root}/_notes/{table}.json")
        return json.loads(text) if text else {}

    # -- SQL ------------------------------------------------------------------

    def register_views(self, tables=schemas.DATA_TABLES) -> list[str]:
        """Register every stored table as a temporary view under its name."""
        for t in tables:
            self.read(t).createOrReplaceTempView(t)
        return list(tables)


def _first_files(files_per_month: dict[int, int]) -> dict[int, int]:
    """How many files the months before each month take."""
    months = sorted(files_per_month)
    return dict(zip(months, itertools.accumulate([0, *(files_per_month[m] for m in months)]), strict=False))


def _table_columns(spec: schemas.TableSpec, df: DataFrame) -> list:
    own = [F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
    return own + [(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in spec.hidden]


def _quarantine_schema():
    return T.StructType(list(schemas.QUARANTINE.schema.fields) + [T.StructField("batch_id", T.StringType(), True)])


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def _check_batch_id(batch_id: str) -> None:
    if not batch_id or any(not (ch.isalnum() or ch in "-_.") for ch in batch_id):
        raise ValueError(f"batch id must be letters, digits, '-', '_' or '.': {batch_id!r}")
