"""The settlement store: five Parquet tables that imports append to.

A store is read from a list of folders per table: read-only base folders (an
existing store) plus the store's own folder, where every import writes its rows
under ``load=<n>``. Writing a load overwrites only that load's folder, so
repeating a load after a failure replaces its partial output instead of adding
to it, and the store "as it was before load n" is a partition filter. A complete
load also leaves a note of its batches and of the largest ids; the note of the ids
is written last and marks the load as complete.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane import schema as S
from ledgerlane.session import folder_names, make_folder, path_exists, read_text, write_text

# File names of a store kept as one Parquet file or folder per table.
GIVEN_STORE_FILES = {
    "merchants": "store_merchants.parquet",
    "batches": "store_batches.parquet",
    "card_types": "store_card_types.parquet",
    "transaction_types": "store_txn_types.parquet",
    "transactions": "store_txns.parquet",
}


# A batch that the store knows: its key, and whether it has transactions.
KNOWN_BATCHES = T.StructType(S.BATCHES.fields + [T.StructField("loaded", T.BooleanType())])

# Number that stands for the rows of the read-only base folders, before any load.
BASE = -1
# End of the name of the note on a load that stopped midway and was not repeated.
STOPPED = ".stopped.json"


def feed_digest(feed: str) -> str:
    return hashlib.sha256(feed.encode()).hexdigest()


@dataclass
class Store:
    spark: SparkSession
    root: str | None = None
    base: dict[str, list[str]] = field(default_factory=dict)

    def _written(self, path: str, schema: T.StructType, loads: Callable[[Column], Column] | None) -> DataFrame | None:
        """Rows under the ``load=<n>`` folders of ``path``, or None if it does not exist."""
        if self.root is None or not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema(
            T.StructType(schema.fields + [T.StructField("load", T.IntegerType())])
        ).parquet(path)
        return (rows if loads is None else rows.where(loads(F.col("load")))).drop("load")

    def table(self, name: str, before_load: int | None = None) -> DataFrame:
        """Rows of one table; with ``before_load``, only loads numbered below it."""
        schema = S.STORE_TABLES[name]
        parts = [self.spark.read.schema(schema).parquet(p) for p in self.base.get(name, [])]
        own = self._written(
            f"{self.root}/{name}", schema, None if before_load is None else lambda load: load < before_load
        )
        if own is not None:
            parts.append(own)
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def tables(self, before_load: int | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n, before_load) for n in S.STORE_TABLES}

    def load_rows(self, name: str, load: int) -> DataFrame:
        """Rows that one load added to a table."""
        if load == BASE:
            return self.table(name, before_load=0)
        rows = self._written(f"{self.root}/{name}", S.STORE_TABLES[name], lambda number: number == load)
        return self.spark.createDataFrame([], S.STORE_TABLES[name]) if rows is None else rows

    def write_load(self, name: str, load: int, rows: DataFrame) -> None:
        """Write (or rewrite) one load's new rows of a table."""
        self._check_writable()
        cols = [f.name for f in S.STORE_TABLES[name].fields]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.root}/{name}/load={load}", compression="zstd")

    def _check_writable(self) -> None:
        if self.root is None:
            raise ValueError("this store is read-only")

    def _owners(self) -> dict[int, str]:
        """Load number -> digest of the feed it belongs to."""
        names = [name.partition("-") for name in folder_names(self.spark, f"{self.root}/_imports/feeds")]
        return {int(number): digest for number, _, digest in names}

    def _notes(self) -> dict[int, str]:
        """Load number -> name of the note that ended it, ascending."""
        names = folder_names(self.spark, f"{self.root}/_imports/largest_ids") if self.root is not None else []
        return {int(n.partition(".")[0]): n for n in sorted(names, key=lambda n: int(n.partition(".")[0]))}

    def last_load(self) -> int:
        """Number of the latest complete load; :data:`BASE` if there is none."""
        return max([BASE, *self._notes()])

    def first_loads(self) -> list[int]:
        """The first complete load of every feed, without those that imported one again."""
        complete = {load for load, note in self._notes().items() if not note.endswith(STOPPED)}
        first = {digest: load for load, digest in sorted(self._owners().items(), reverse=True) if load in complete}
        return sorted(first.values())

    def complete_loads(self, feed: str) -> list[int]:
        """Numbers of the loads that imported ``feed`` to the end, ascending."""
        digest = feed_digest(feed)
        complete = {load for load, note in self._notes().items() if not note.endswith(STOPPED)}
        return sorted(load for load, owner in self._owners().items() if owner == digest and load in complete)

    def open_load(self, feed: str) -> int:
        """The number under which ``feed`` is to be imported now.

        A load that stopped before its end is repeated under its number, so it replaces its
        partial output. A feed whose load is complete gets a new one, and so does any other
        feed; a load that another feed left unfinished then counts with what it has written.
        """
        self._check_writable()
        owners, digest = self._owners(), feed_digest(feed)
        stored = [int(n.removeprefix("load=")) for n in folder_names(self.spark, f"{self.root}/transactions")
                  if n.startswith("load=")]
        last = max([BASE, *owners, *stored])
        unfinished = sorted({BASE, *owners, *stored} - set(self._notes()))
        repeats = last in unfinished and owners.get(last) == digest
        for load in unfinished:
            if load != last or not repeats:
                self.finish_load(load, stopped=load in owners)
        if repeats:
            return last
        make_folder(self.spark, f"{self.root}/_imports/feeds/{last + 1}-{digest}")
        return last + 1

    def finish_load(self, load: int, stopped: bool = False) -> None:
        """Mark a load as complete, after noting its batches and the largest ids so far.

        Later imports read these notes, so their cost does not follow the number of stored
        transactions. Both are taken from what the load wrote. ``stopped`` marks one that another
        feed found unfinished.
        """
        note = f"{self.root}/_imports/largest_ids/{load}{STOPPED if stopped else '.json'}"
        if load == BASE and not self.base:
            write_text(self.spark, note, json.dumps(dict.fromkeys(S.STORE_TABLES, 0)))
            return
        rows = {n: self.load_rows(n, load) for n in S.STORE_TABLES}
        used = rows["transactions"].select(F.col("batch_id").alias("id")).distinct()
        new = rows["batches"].join(used.withColumn("loaded", F.lit(True)), "id", "left").withColumn(
            "loaded", F.coalesce("loaded", F.lit(False))
        )
        if load > BASE:
            continued = self.known_batches(load).where(~F.col("loaded")).join(used, "id", "left_semi")
            new = new.unionByName(continued.withColumn("loaded", F.lit(True)))
        new.write.mode("overwrite").parquet(f"{self.root}/_imports/batches/load={load}", compression="zstd")
        ids = reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("name"), "id") for n, df in rows.items()])
        largest = self.largest_ids(load)
        for row in ids.groupBy("name").agg(F.max("id").alias("id")).collect():
            largest[row["name"]] = max(largest[row["name"]], row["id"] or 0)
        write_text(self.spark, note, json.dumps(largest))

    def known_batches(self, before_load: int, reopened: int | None = None) -> DataFrame:
        """Batches of the loads below a number. A batch that was continued has a row for each.

        What the load ``reopened`` added counts as without transactions.
        """
        path = f"{self.root}/_imports/batches"
        rows = self._written(path, KNOWN_BATCHES, lambda load: load < before_load)
        if rows is None:
            return self.spark.createDataFrame([], KNOWN_BATCHES)
        if reopened is None:
            return rows
        others = self._written(path, KNOWN_BATCHES, lambda load: (load < before_load) & (load != reopened))
        own = self._written(path, KNOWN_BATCHES, lambda load: load == reopened)
        return others.unionByName(own.withColumn("loaded", F.lit(False)))

    def largest_ids(self, before_load: int) -> dict[str, int]:
        """Largest id of every table in the loads below a number; 0 for an empty table."""
        earlier = [note for load, note in self._notes().items() if load < before_load]
        if not earlier:
            return dict.fromkeys(S.STORE_TABLES, 0)
        return json.loads(read_text(self.spark, f"{self.root}/_imports/largest_ids/{earlier[-1]}"))


def given_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> Store:
    """A store whose existing rows are the ``store_*`` tables of ``tables_dir``."""
    base = {n: [f"{tables_dir.rstrip('/')}/{f}"] for n, f in GIVEN_STORE_FILES.items()}
    return Store(spark, root=root, base=base)


def empty_store(spark: SparkSession, root: str | None) -> Store:
    return Store(spark, root=root, base={})
