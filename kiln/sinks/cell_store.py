"""A lasting store of cell changes: load, put, delete, compact and read in one place.

The store is a folder of generations. Writes append to the newest complete one,
and readers read it. Compaction writes the resolved cells as a new generation,
which takes over only when it is complete; a reader that began before goes on
with the old one, and a failed compaction changes nothing.

Each change has a seq of its own. New changes continue from the highest seq the
store has ever held, and a change whose seq is known is skipped, also when its
cell was compacted away since. One writer at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import cells as C
from kiln.operators.ordering import number_rows
from kiln.session import read_written, write_marker
from kiln.sinks.versions import new_version, newest_version

STORED = f"{C.CHANGE_SCHEMA}, reason string, accepted boolean"
NEW_COLS = C.CHANGE_COLS[1:]


class CellStore:
    """The change store in ``folder``, which is made by the first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _generation(self) -> str:
        found = newest_version(self.spark, self.folder)
        if found is None:
            found = new_version(self.folder)
            write_marker(self.spark, f"{found}/_SUCCESS")
        return found

    def _stored(self) -> DataFrame:
        return read_written(self.spark, f"{self._generation()}/changes", STORED)

    def _seqs(self) -> DataFrame:
        """The seq of every change that the store holds or held."""
        retired = read_written(self.spark, f"{self._generation()}/retired", "seq bigint")
        return self._stored().select("seq").union(retired)

    def _append(self, rows: DataFrame, generation: str) -> None:
        rows.select(*C.CHANGE_COLS, "reason", F.col("reason").isNull().alias("accepted")).write.mode("append").partitionBy(
            "accepted").parquet(f"{generation}/changes")

    def last_seq(self) -> int:
        return self._seqs().agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]

    def changes(self) -> DataFrame:
        """All accepted changes of the current generation."""
        return self._stored().where("accepted").select(*C.CHANGE_COLS)

    def rejected(self) -> DataFrame:
        """``seq, table_name, row_key, reason`` of the changes that could not be applied."""
        return self._stored().where("NOT accepted").select("seq", "table_name", "row_key", "reason")

    def load(self, changes: DataFrame, families: DataFrame) -> None:
        """Add changes that have their seq already, each once; repeated loads add nothing."""
        judged = C.classify_changes(changes, families).dropDuplicates(["seq"])
        self._append(judged.join(self._seqs(), "seq", "left_anti"), self._generation())

    def add(self, changes: DataFrame) -> DataFrame:
        """Add new changes, which get the next seqs, and return them as stored.

        Of several values for one cell and time, the greatest by bytes gets the
        highest seq and so wins.
        """
        last = self.last_seq()
        order = [F.asc(name) for name in (*C.CELL_KEY, "ts", "value")]
        numbered = number_rows(changes.select(*NEW_COLS), order, "place")
        self._append(numbered.select((F.col("place") + last).alias("seq"), *NEW_COLS, F.lit(None).cast("string").alias("reason")),
                     self._generation())
        return self.changes().where(F.col("seq").between(last + 1, self.last_seq()))

    def compact(self, families: DataFrame) -> None:
        """Keep only the resolved versions of every cell, sorted by key.

        Deletes are gone afterwards, so a put that arrives later with an older time
        than such a delete brings its cell back.
        """
        target = new_version(self.folder)
        kept = C.resolve_versions(self.changes(), families).withColumn("op", F.lit("put")).withColumn("accepted", F.lit(True))
        rows = kept.drop("version").unionByName(self._stored().where("NOT accepted"), allowMissingColumns=True)
        (rows.select(*C.CHANGE_COLS, "reason", "accepted").repartitionByRange("accepted", *C.CELL_KEY, "ts")
         .sortWithinPartitions("accepted", *C.CELL_KEY, "ts").write.partitionBy("accepted").parquet(f"{target}/changes"))
        written = read_written(self.spark, f"{target}/changes", STORED)
        self._seqs().join(written, "seq", "left_anti").write.parquet(f"{target}/retired")
        write_marker(self.spark, f"{target}/_SUCCESS")
