"""Lookup store holding six catalogue tables per genome release, plus their source versions."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.contigs import RELEASES
from locusflow.functions.spans import join_bin
from locusflow.functions.text import is_in
from locusflow.operators.catalogues import IS_ALLELE_TOO_LONG
from locusflow.operators.keyed import CONTIG, last_wins
from locusflow.runtime.frames import (
    conform_to_schema,
    derive,
    create_local_dataframe,
    summarize,
)
from locusflow.sinks.manifest import Manifest
from locusflow.sinks.tables import UpsertTable

FREQUENCY_SCHEMA = (
    "table_name string, release string, chrom string, start bigint, end bigint, ref string, "
    "alt string, het int, hom int, hemi int, af double"
)
STORE_SCHEMA = f"{FREQUENCY_SCHEMA}, variation_name string"

_VERSION_KEY = ["genome_release", "db_name"]
_VERSIONS_SCHEMA = "genome_release string, db_name string, release string, batch_no int, entry_no bigint"
_FILE_STATS_TYPES = {
    "table_name": "string",
    "release": "string",
    "chrom": "string",
    "n_rows": "bigint",
    "min_start": "bigint",
    "max_start": "bigint",
}
_LOCUS_BIN_SHIFT = 20


def _get_latest_versions(notes: DataFrame) -> DataFrame:
    return last_wins(notes, _VERSION_KEY, ["batch_no", "entry_no"])


class LookupStore:
    """Catalogue tables stored as Parquet, range-partitioned by locus.

    Each file holds at most ``rows_per_file`` rows of one table. An import records per-contig
    statistics (extents) for each file, so lookups skip files that cannot contain their alleles and
    per-contig row counts need no scan. If ``release`` is set, only the rows and versions of that
    genome release are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        release: str | None = None,
        rows_per_file: int = 2**19,
    ):
        self._spark = spark
        self._release = release
        self._rows_per_file = rows_per_file
        self._manifest = Manifest(spark, f"{path}/tables")
        self._versions = UpsertTable(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, _get_latest_versions
        )

    @property
    def releases(self) -> tuple[str, ...]:
        """The genome releases included in reads."""
        return RELEASES if self._release is None else (self._release,)

    def exists(self) -> bool:
        """Return whether any import has been committed."""
        return self._manifest.load()["version"] > 0

    def extents(self) -> DataFrame:
        """Return the table, release, row count and min/max start for each file and contig."""
        rows = (
            [stats[name] for name in _FILE_STATS_TYPES] for stats in self._extents()
        )
        return create_local_dataframe(
            self._spark, rows, ", ".join(map(" ".join, _FILE_STATS_TYPES.items()))
        )

    def read(self) -> DataFrame:
        """Read the rows of all tables."""
        return self._read_files(self._extents())

    def read_near(self, alleles: DataFrame) -> DataFrame:
        """Read only the files whose min/max range may contain a start position in ``alleles``."""
        file_stats = self._extents()
        # Bound the collect to one row per megabase of the store's contigs, for any input size.
        bins = summarize(
            alleles.filter(is_in("chrom", {stats["chrom"] for stats in file_stats})),
            [*CONTIG, join_bin("start", _LOCUS_BIN_SHIFT)],
            low="min(start)",
            high="max(start)",
        )
        ranges_by_contig = defaultdict(list)
        for release, chrom, _, low, high in bins.collect():
            ranges_by_contig[release, chrom].append((low, high))
        return self._read_files(
            stats
            for stats in file_stats
            if any(
                low <= stats["max_start"] and stats["min_start"] <= high
                for low, high in ranges_by_contig[stats["release"], stats["chrom"]]
            )
        )

    def replace(
        self, df: DataFrame, tables: Iterable[tuple[str, str]] = ()
    ) -> DataFrame:
        """Atomically overwrite each (table name, release) in ``df``, leaving the others unchanged.

        Pairs listed in ``tables`` are overwritten even if ``df`` has no rows for them.
        Returns the rows that were rejected because their alleles are too long.
        """
        state = self._manifest.load()
        folder = self._manifest.new_folder()
        path = self._manifest.path_of(folder)
        # Releases are overwritten independently, so they must not share files. The release is
        # hashed because it can be any string.
        with_partition_key = derive(
            conform_to_schema(df, STORE_SCHEMA),
            part=f"if({IS_ALLELE_TOO_LONG}, 'too_long', concat(table_name, '-', left(md5(release), 12)))",
        )
        sort_keys = ["part", *CONTIG, "start"]
        sorted_df = with_partition_key.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_df.write.option("maxRecordsPerFile", self._rows_per_file).parquet(
            path, partitionBy="part"
        )

        written_df = self._spark.read.schema(with_partition_key.schema).parquet(path)
        file_expr = f"concat('{folder}/part=', part, '/', _metadata.file_name) AS file"
        file_stats = summarize(
            written_df.filter("part != 'too_long'").selectExpr("*", file_expr),
            ["file", "table_name", *CONTIG],
            n_rows="count(*)",
            min_start="min(start)",
            max_start="max(start)",
        )
        stats_by_table = defaultdict(list, {"/".join(table): [] for table in tables})
        for stats in file_stats.collect():
            stats_by_table[f"{stats.table_name}/{stats.release}"].append(stats.asDict())
        self._manifest.publish(state, tables=state.get("tables", {}) | stats_by_table)
        return conform_to_schema(written_df.filter("part = 'too_long'"), STORE_SCHEMA)

    def versions(self) -> DataFrame:
        """Return the latest recorded ``release`` for each ``genome_release`` and ``db_name``."""
        notes = self._versions.read().filter(self._in_view("genome_release"))
        return notes.selectExpr(*_VERSION_KEY, "release")

    def upsert_versions(self, notes: DataFrame) -> None:
        """Upsert ``parse_release_notes`` rows, keeping the batch's highest ``entry_no`` per key."""
        self._versions.upsert(derive(notes, batch_no=str(self._versions.n_commits())))

    def _extents(self) -> list[dict]:
        tables = self._manifest.load().get("tables", {})
        if legacy_tables := sorted(
            name for name, table in tables.items() if isinstance(table, str)
        ):
            raise ValueError(
                f"the tables {legacy_tables} have an older layout; import them again"
            )
        file_stats = (stats for table in tables.values() for stats in table)
        return [
            stats for stats in file_stats if self._release in (None, stats["release"])
        ]

    def _read_files(self, file_stats: Iterable[dict]) -> DataFrame:
        paths = sorted({self._manifest.path_of(stats["file"]) for stats in file_stats})
        if not paths:
            return create_local_dataframe(self._spark, [], STORE_SCHEMA)
        return self._spark.read.schema(STORE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _in_view(self, release: str) -> str:
        return "true" if self._release is None else is_in(release, self.releases)
