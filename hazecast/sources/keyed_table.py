"""Named, versioned Parquet tables with a primary key, partitioned by the UTC date of their event time.

    <root>/<name>/v<version>/table.json               table spec: schema, primary key and event time column
                            /data/event_date=.../     data files: plain Parquet that any tool can read
                            /pending/                 staged files and manifest of the upsert being committed
                            /history/upsert-.../      files replaced by each upsert

Upserts are copy-on-write. The changed rows, plus the unchanged rows of the affected files, are written once to a
staging directory. The commit then only moves files: replaced files out of `data` and new files in. Reads fail during
the commit, and the next writer completes an interrupted one. A table supports one writer at a time. `history` is never
read or cleaned up; expire it according to your retention policy.
"""

import json
import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DateType, StructType

from hazecast.frames import conform_to_schema, create_empty_df, estimate_input_bytes
from hazecast.functions.utc import utc_date
from hazecast.operators.cleaning import keep_last
from hazecast.schema import FEATURE_SCHEMA, OBSERVATION_KEY, build_schema
from hazecast.sources.positions import position, with_position_flag
from hazecast.sources.retries import RetryPolicy
from hazecast.storage import Folder, materialize, scratch_scope

log = logging.getLogger(__name__)

PARTITION = "event_date"
# Replaced files up to this total size are compacted with the batch. Above it, they are rewritten without a shuffle.
MERGED_BYTES = 16 << 20
# Insert-only batches up to this size are shuffled in full: deduplicating by row position isn't worth the extra jobs.
SHUFFLED_BYTES = 4 << 20
_DECLARATION = "table.json"
_REPLACED = "replaced.json"
_STAMPS = ".stamps-"


class IncompleteUpsertError(RuntimeError):
    """Raised when a read overlaps an unfinished upsert. The next write, or `recover`, completes the upsert."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If `sequence` is set, a row is only replaced by one with a greater value in that column."""

    name: str
    version: int
    schema: StructType
    key: tuple[str, ...] = tuple(OBSERVATION_KEY)
    event_time: str = "timestamp"
    sequence: str | None = None
    description: str = ""

    def __post_init__(self):
        if self.event_time not in self.key:
            raise ValueError(
                "The event time must be part of the key, so that a key stays in one partition"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "TableSpec":
        spec_dict = json.loads(text)
        return cls(
            **spec_dict
            | {
                "schema": StructType.fromJson(spec_dict["schema"]),
                "key": tuple(spec_dict["key"]),
            }
        )


FEATURE_TABLE = TableSpec(
    "aqi_features",
    1,
    FEATURE_SCHEMA,
    description="Hourly observations with calendar, lag and rolling features",
)


class KeyedTable:
    """One version of a table. Use `get_or_create` for writing and `open` for reading."""

    def __init__(
        self, folder: Folder, spec: TableSpec, retries: RetryPolicy = RetryPolicy()
    ):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.retries = retries
        self._data = folder / "data"
        self._pending = folder / "pending"
        self._dated_schema = build_schema(spec.schema, **{PARTITION: DateType()})

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, version: int
    ) -> "KeyedTable":
        """Open an existing table. Opening and reading never modify storage."""
        folder = Folder(spark, f"{root}/{name}/v{version}")
        if not folder.holds(_DECLARATION):
            raise LookupError(
                f"There is no table {name} with version {version} in {root}"
            )
        return cls(folder, TableSpec.from_json(folder.read_text(_DECLARATION)))

    @classmethod
    def get_or_create(
        cls, spark: SparkSession, root: str, spec: TableSpec = FEATURE_TABLE
    ) -> "KeyedTable":
        """Open the table for `spec`, creating it if it doesn't exist. Existing data is never cleared."""
        folder = Folder(spark, f"{root}/{spec.name}/v{spec.version}")
        if not folder.holds(_DECLARATION):
            folder.write_text(_DECLARATION, spec.to_json())
        table = cls.open(spark, root, spec.name, spec.version)
        if (table.spec.schema, table.spec.key) != (spec.schema, spec.key):
            raise ValueError(
                f"{spec.name} v{spec.version} has other columns or another key; use a new version"
            )
        return table

    def read(self, dates: list[date] | None = None) -> DataFrame:
        """Read a consistent snapshot of the table. If `dates` is given, only those partitions are listed and read."""
        return self._read_settled(dates).drop(PARTITION)

    def read_labelled(self, labels: DataFrame, name: str) -> DataFrame:
        """Read the table with column `name` looked up by key in `labels`, or null. It must have low cardinality."""
        df = self._read_settled().withColumn("_position", position())
        key_cols = list(self.spec.key)
        matched_df = materialize(
            df.join(labels, key_cols).select("_position", name), "labels"
        )
        df = df.withColumn(name, F.lit(None).cast(matched_df.schema[name].dataType))
        for (label,) in matched_df.select(name).dropna().distinct().collect():
            df = with_position_flag(
                df, "_has_label", matched_df.where(F.col(name) == label).drop(name)
            )
            df = df.withColumn(
                name, F.when(F.col("_has_label"), label).otherwise(F.col(name))
            )
        return df.select(*self.spec.schema.names, name)

    def dates_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition dates of `rows`. The result is bounded by the date range, not the row count."""
        return [
            day
            for (day,) in rows.select(utc_date(self.spec.event_time))
            .distinct()
            .collect()
        ]

    def fingerprints(self) -> dict[date, str]:
        """Return a fingerprint per partition that changes on every write to it, without listing data files."""
        entries = self._settled_entries()
        fingerprints = self._stamps(entries)
        return {
            date.fromisoformat(name.partition("=")[2]): fingerprints.get(name, "")
            for name in _filter_partitions(entries)
        }

    def upsert(self, rows: DataFrame, unique: bool = False) -> None:
        """Insert rows with new keys and overwrite all columns of rows with matching keys.

        Rows in the batch that share a key must be exact duplicates, unless the table has a sequence column to rank by.
        Set `unique` if the keys are known to be unique, which avoids a shuffle when all rows are new.

        Cost scales with the batch, not the table. Only the batch's partitions are read, only files with changed rows
        are rewritten, and a batch with no changes leaves every file untouched.
        """
        self.recover()
        batch_df = conform_to_schema(rows, self.spec.schema).withColumn(
            PARTITION, utc_date(self.spec.event_time)
        )
        self.retries.run(
            lambda: self._pending.exists() or self._prepare(batch_df, unique)
        )
        self.retries.run(self._apply)

    def recover(self) -> None:
        """Complete an upsert that was interrupted after staging. An earlier interruption leaves the table unchanged."""
        if self._pending.exists():
            log.warning("Finishing the interrupted upsert of %s", self.folder.path)
            self.retries.run(self._apply)

    def _prepare(self, batch_df: DataFrame, unique: bool) -> None:
        """Stage the new files and a manifest of the files they replace, then mark the upsert pending in one rename."""
        entries = self._data.names()
        with scratch_scope(self.spark), (self.folder / "drafts").working_child(
            "upsert"
        ) as temp_dir:
            merged_df, replaced_files = self._merged(batch_df, entries, unique)
            staging_dir = temp_dir / "data"
            sorted_df = merged_df.sortWithinPartitions(PARTITION, *self.spec.key)
            sorted_df.write.partitionBy(PARTITION).parquet(
                staging_dir.path, compression="zstd"
            )
            if partitions := _filter_partitions(staging_dir.names()):
                write_id = uuid.uuid4().hex
                staging_dir.write_text(
                    _STAMPS + write_id,
                    json.dumps(
                        self._stamps(entries) | dict.fromkeys(partitions, write_id)
                    ),
                )
                temp_dir.write_text(
                    _REPLACED, json.dumps(replaced_files + _filter_stamp_files(entries))
                )
                temp_dir.rename_to(self._pending)

    def _merged(
        self, batch_df: DataFrame, entries: list[str], unique: bool
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows to write and the files they replace."""
        # Deduplicating new keys by sequence shuffles full rows twice, so large batches shuffle only their keys instead.
        needs_sequence_dedup = bool(self.spec.sequence) and not unique
        batch_df = (
            materialize(batch_df, "batch", "zstd")
            if entries or needs_sequence_dedup
            else batch_df
        )
        partitions = entries and _filter_partitions(entries, self.dates_of(batch_df))
        if not partitions and not (
            needs_sequence_dedup and estimate_input_bytes(batch_df) > SHUFFLED_BYTES
        ):
            return _by_date(batch_df if unique else self._one_per_key(batch_df)), []
        changes_df = materialize(self._changes(batch_df, partitions), "changes", "zstd")
        affected_files = {
            name for (name,) in changes_df.select("file").distinct().collect()
        }
        if not affected_files:
            return self._load([]), []

        def filter_by_change(df: DataFrame, side: str, is_change: bool) -> DataFrame:
            flagged_df = with_position_flag(
                df.withColumn("_position", position()),
                "_is_change",
                changes_df.select(side),
            )
            return flagged_df.where(F.col("_is_change") == is_change).select(
                *df.columns
            )

        upserts_df = filter_by_change(batch_df, "new", True)
        replaced_files = sorted(affected_files - {None})
        if not replaced_files:
            return _by_date(upserts_df), []
        existing_df = self._load(replaced_files)
        unchanged_df = filter_by_change(existing_df, "old", False)
        if estimate_input_bytes(existing_df) <= MERGED_BYTES:
            return _by_date(upserts_df.unionByName(unchanged_df)), replaced_files
        return _by_date(upserts_df).unionByName(unchanged_df), replaced_files

    def _changes(self, batch_df: DataFrame, partitions: list[str]) -> DataFrame:
        """Return the `new` row position of each insert or update, plus the `old` position and `file` for updates."""
        key_cols = list(self.spec.key)
        version = self._version()
        new_version = F.col("_new_version")
        old_version = F.col("_old_version")
        source_df = (
            batch_df.select(
                *key_cols, version.alias("_new_version"), position().alias("_new")
            )
            .withColumn(
                "_place",
                F.row_number().over(
                    Window.partitionBy(*key_cols).orderBy(new_version.desc())
                ),
            )
            .where("_place = 1")
        )
        if not partitions:
            return source_df.selectExpr(
                "_new AS new", "IF(false, _new, NULL) AS old", "string(NULL) AS file"
            )
        existing_df = self._load(partitions)
        file = F.substring_index("_metadata.file_path", "/", -2)
        target_df = existing_df.select(
            *key_cols,
            version.alias("_old_version"),
            position().alias("_old"),
            file.alias("_file"),
        )
        is_update = (
            F.array(new_version) > F.array(old_version)
            if self.spec.sequence
            else new_version != old_version
        )
        changes_df = source_df.join(target_df, key_cols, "left").where(
            F.col("_file").isNull() | is_update
        )
        return changes_df.selectExpr("_new AS new", "_old AS old", "_file AS file")

    def _version(self) -> Column:
        """Return the value used to compare rows with the same key: the sequence column, or else a 64-bit row hash."""
        if self.spec.sequence:
            return F.col(self.spec.sequence)
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        values = [
            F.col(f.name) if isinstance(f.dataType, AtomicType) else F.to_json(f.name)
            for f in self.spec.schema
        ]
        return F.xxhash64(*values, *map(F.isnull, values))

    def _apply(self) -> None:
        """Commit a pending upsert by moving its files. Safe to retry after an interruption at any point."""
        if self._pending.exists():
            self._retire(json.loads(self._pending.read_text(_REPLACED)))
            self._append(self._pending / "data")
            self._pending.rename_to(
                (self.folder / "history").create() / f"upsert-{uuid.uuid4().hex}"
            )

    def _retire(self, files: list[str]) -> None:
        for name in filter(self._data.holds, files):
            (self._data / name).rename_to(self._pending / name.replace("/", "-"))

    def _append(self, staging_dir: Folder) -> None:
        if self._data.exists():
            staging_dir.move_files_to(self._data)
        else:
            staging_dir.rename_to(self._data)

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        if self.spec.sequence:
            return keep_last(rows, self.spec.sequence, self.spec.key).select(
                *rows.columns
            )
        return rows.dropDuplicates(list(self.spec.key))

    def _read_settled(self, dates: list[date] | None = None) -> DataFrame:
        entries = self._settled_entries()
        df = self._load(_filter_partitions(entries, dates))
        if self._settled_entries() != entries:
            raise IncompleteUpsertError(
                f"{self.folder.path} changed while its files were listed"
            )
        return df

    def _settled_entries(self) -> list[str]:
        if self._pending.exists():
            raise IncompleteUpsertError(
                f"An upsert of {self.folder.path} is unfinished; run the job that writes it again"
            )
        return self._data.names()

    def _stamps(self, entries: list[str]) -> dict[str, str]:
        return next(
            (
                json.loads(self._data.read_text(name))
                for name in _filter_stamp_files(entries)
            ),
            {},
        )

    def _load(self, names: list[str]) -> DataFrame:
        """Read the given partitions or files."""
        if not names:
            return create_empty_df(self.spark, self._dated_schema)
        reader = self.spark.read.schema(self._dated_schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*(f"{self._data.path}/{name}" for name in names))


def _by_date(rows: DataFrame) -> DataFrame:
    """Rebalance by date to write few files per partition. Skewed dates are split across tasks."""
    return rows.hint("rebalance", PARTITION)


def _filter_partitions(
    entries: list[str], dates: list[date] | None = None
) -> list[str]:
    if dates is None:
        return [name for name in entries if name.startswith(PARTITION)]
    return sorted(
        {f"{PARTITION}={day.isoformat()}" for day in dates}.intersection(entries)
    )


def _filter_stamp_files(entries: list[str]) -> list[str]:
    return [name for name in entries if name.startswith(_STAMPS)]
