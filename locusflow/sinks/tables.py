"""Incrementally updated tables whose write cost scales with the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from locusflow.functions.text import is_in, quote
from locusflow.runtime.frames import conform_to_schema, derive
from locusflow.runtime.parallel import estimate_size_bytes
from locusflow.runtime.scratch import materialize, write_and_read
from locusflow.runtime.tuning import tuned
from locusflow.sinks.manifest import Manifest

_MAX_PARTS = 16

Transformation = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest = Manifest(spark, path)

    def n_commits(self) -> int:
        """Return the number of commits to the table."""
        return self._manifest.load()["version"]

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return conform_to_schema(self._spark.range(1).limit(0), schema)
        return self._spark.read.schema(schema).parquet(
            *map(self._manifest.path_of, folders)
        )


class UpsertTable(_StoredTable):
    """A merge-on-read table that uses ``merge`` to reduce its batches to one row per key.

    Each batch is written as a separate part. When there are too many parts, the smaller ones are
    compacted into one. ``merge`` must therefore be associative, like a sum or last-write-wins.
    Without it, the table is append-only. With ``cluster_by``, each part is sorted by that column
    so that filters on it can skip most unrelated data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transformation = _identity,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._merge = merge
        self._cluster_by = cluster_by

    def read(self, key_filter: Transformation = _identity) -> DataFrame:
        """Read the current rows. ``key_filter`` may drop entire keys before the merge."""
        return self._merged(self._manifest.load().get("parts", []), key_filter)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert a batch and return True, or return False if ``batch_id`` indicates a replay."""
        state = self._manifest.load()
        last_batch_id = state.get("batch_id", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return False
        parts = [
            *state.get("parts", []),
            self._write(self._merge(conform_to_schema(rows, self._schema))),
        ]
        if len(parts) > _MAX_PARTS:
            n_large = _count_parts_to_skip([part["bytes"] for part in parts])
            parts = [*parts[:n_large], self._write(self._merged(parts[n_large:]))]
        self._manifest.publish(
            state, parts=parts, batch_id=last_batch_id if batch_id is None else batch_id
        )
        return True

    def _merged(
        self, parts: list[dict], key_filter: Transformation = _identity
    ) -> DataFrame:
        rows = key_filter(self._read([part["folder"] for part in parts], self._schema))
        return (
            conform_to_schema(self._merge(rows), self._schema)
            if len(parts) > 1
            else rows
        )

    def _write(self, rows: DataFrame) -> dict:
        folder = self._manifest.new_folder()
        if self._cluster_by:
            # Salt with a row hash so that a skewed key can span several tasks.
            range_keys = self._cluster_by, xxhash64(*rows.columns)
            rows = (
                materialize(rows, "part")
                .repartitionByRange(*range_keys)
                .sortWithinPartitions(range_keys[0])
            )
        written_df = write_and_read(
            conform_to_schema(rows, self._schema), self._manifest.path_of(folder)
        )
        return {"folder": folder, "bytes": estimate_size_bytes(written_df)}


def _count_parts_to_skip(sizes: list[int]) -> int:
    """Count the leading parts to exclude from compaction.

    A part that is larger than all later parts combined is not worth rewriting yet.
    """
    limit = _MAX_PARTS // 2
    return next((i for i in range(limit) if sizes[i] <= sum(sizes[i + 1 :])), limit)


class UnitTable(_StoredTable):
    """A table whose rows are grouped into units, such as cases or files, each overwritten in full.

    The ledger is an index that maps each unit to the folder holding its rows. Overwriting units
    writes their rows and a new ledger without rewriting other units' files. Superseded and
    uncommitted rows are not referenced by the ledger and are never returned.
    """

    def __init__(
        self, spark: SparkSession, path: str, unit: str, schema: str, ledger_schema: str
    ):
        super().__init__(spark, path)
        self._unit = unit
        self._schema = f"{schema}, _folder string"
        self._ledger_schema = f"{ledger_schema}, _folder string"

    def ledger(self) -> DataFrame:
        """Return the ledger entry for each unit, including units with no rows."""
        return self._ledger(self._manifest.load()).drop("_folder")

    def read(self) -> DataFrame:
        """Read the current rows of all units."""
        state = self._manifest.load()
        return self._current(state, state.get("folders", []))

    def _current(self, state: dict, folders: list[str]) -> DataFrame:
        rows = self._read(folders, self._schema)
        current_df = rows.join(
            self._ledger(state), [self._unit, "_folder"], "left_semi"
        )
        return current_df.selectExpr(*rows.columns).drop("_folder")

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a staging folder and return its name. Readers see them after ``commit``."""
        folder = self._manifest.new_folder()
        staged_df = conform_to_schema(derive(rows, _folder=quote(folder)), self._schema)
        with tuned(rows.sparkSession):
            staged_df.write.parquet(self._manifest.path_of(folder))
        return folder

    def commit(self, folder: str, entries: DataFrame) -> None:
        """Atomically overwrite each unit in ``entries`` with its rows from a staging folder."""
        state = self._manifest.load()
        new_entries = conform_to_schema(
            derive(entries, _folder=quote(folder)), self._ledger_schema
        )
        ledger = (
            self._ledger(state)
            .join(new_entries, self._unit, "left_anti")
            .unionByName(new_entries)
        )
        ledger_folder = self._manifest.new_folder("ledger")
        active_folders = (
            write_and_read(ledger, self._manifest.path_of(ledger_folder))
            .select("_folder")
            .distinct()
        )
        self._manifest.publish(
            state,
            ledger=ledger_folder,
            folders=[row[0] for row in active_folders.collect()],
        )

    def replace(self, rows: DataFrame, entries: DataFrame) -> None:
        """Stage and commit ``rows``, overwriting the units in ``entries``."""
        self.commit(self.stage(rows), entries)

    def compact(self) -> None:
        """Rewrite the current rows into one folder, leaving all earlier folders unreferenced."""
        self.replace(self.read(), self.ledger())

    def fold_small_folders(self) -> None:
        """Compact the folders with the fewest units into one to keep the folder count bounded."""
        state = self._manifest.load()
        if len(state.get("folders", [])) > _MAX_PARTS:
            ledger = self._ledger(state)
            folders, unit_counts = zip(
                *ledger.groupBy("_folder").count().orderBy(desc("count")).collect()
            )
            small_folders = list(folders[_count_parts_to_skip(unit_counts) :])
            self.replace(
                self._current(state, small_folders),
                ledger.filter(is_in("_folder", small_folders)),
            )

    def _ledger(self, state: dict) -> DataFrame:
        return self._read(
            [state["ledger"]] if "ledger" in state else [], self._ledger_schema
        )
