"""Merge-on-read upserts by key on plain Parquet, for tables of any size.

Re-sent orders are spread over the whole history, so an upsert that rewrote the affected files or
partitions would rewrite nearly all of a large table every day. Instead, a table consists of a base
folder and one delta folder of the rows changed since. Readers combine the two with one anti-join,
and only `compact` merges them on disk.

While the delta is small, the anti-join is on its keys. For a larger delta, every read would send
all those keys through the driver or shuffle the whole base. The upsert therefore finds the replaced
rows once, and stores a bitmask of their positions (a deletion vector) alongside the delta.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr, xxhash64

from cartlake.operators.joins import skew_join
from cartlake.operators.latest import latest_by_key
from cartlake.operators.packing import pack_strings, get_string_columns
from cartlake.operators.sieve import Sieve
from cartlake.operators.stacking import union_all
from cartlake.schemas import INGESTED_AT
from cartlake.storage.files import PARQUET_CODEC, Folder
from cartlake.storage.masks import (
    MASK_SCHEMA,
    ROW_POSITION_COLUMNS,
    union_masks,
    sort_by_file_position,
    join_mask,
    build_mask,
    with_row_positions,
)
from cartlake.storage.scratch import materialize
from cartlake.storage.snapshots import Snapshot, timestamp_expr
from cartlake.storage.tables import Table

DataFrameFilter = Callable[[DataFrame], DataFrame]

# Up to this many keys, broadcasting them is faster than building a mask.
FEW_KEYS = 10_000

# Spark skips paths that start with an underscore when it scans a folder.
_DELETION_VECTOR_FOLDER = "_replaced/mask"


class KeyedTable(Table):
    """A table with one row per `key`. Null counts as a key value only with `nullable_key`."""

    def __init__(
        self,
        folder: Folder,
        key: str,
        sorted_by: str | None = None,
        nullable_key: bool = False,
    ):
        super().__init__(folder, sorted_by)
        self.key = key
        self._nullable_key = nullable_key

    def parts(self, snapshot: Snapshot) -> Iterator[Snapshot]:
        """Return the delta snapshot, if any, followed by the base snapshot."""
        versions = dict.fromkeys([snapshot.version, snapshot.since])
        return map(self.snapshot, versions if snapshot.folder else ())

    def watermark(self) -> datetime | None:
        """Return the latest ingestion time.

        Scans the table only if the latest base row may have been replaced or deleted.
        """
        current = self.snapshot()
        max_ingested_at = current.newest_time(INGESTED_AT)
        if not self.snapshot(current.since).has_arrivals(
            max_ingested_at or datetime.min
        ):
            return max_ingested_at
        df = self.read()
        return df.selectExpr(f"max({timestamp_expr(df, INGESTED_AT)})").first()[0]

    def append(self, rows: DataFrame, marks: Mapping | None = None) -> int:
        """Upsert `rows` and merge `marks` into the existing progress markers."""
        return self.upsert(rows, marks=self.snapshot().marks | dict(marks or {}))

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        marks: Mapping | None = None,
    ) -> int:
        """Upsert `rows` and delete the keys in `removed`. Keys must be unique across both.

        Returns the number of keys written. The write size grows with the changes since the last
        compaction. At most the key column is read from the base.
        """
        before, marks = self.snapshot(), dict(marks or {})
        if not before.folder:
            return self.overwrite(rows, marks)
        version = before.version + 1
        changes = _to_change_records(rows, version)
        if removed is not None:
            changes = union_all(
                [changes, _to_change_records(removed.select(self.key), version, False)]
            )
        if before.masked:
            # Align schemas: the previous delta is carried over once the new keys are known.
            changes = union_all([changes, self._scan([before]).limit(0)])
        elif _has_changes(before):
            all_changes = union_all([changes, self._scan([before])])
            changes = latest_by_key(all_changes, [self.key], ["_version"])
        written, key_count = self._write(
            changes, version, counting=f"_version = {version}"
        )
        # Skip no-op commits: an unchanged version tells downstream tables they are up to date.
        if key_count or marks != before.marks:
            if before.masked or written.rows > FEW_KEYS:
                written = self._with_mask(written, before)
            self._publish(replace(written, since=before.since, marks=marks))
        return key_count

    def matching(
        self, lookup_df: DataFrame, column: str, scratch_folder: Folder
    ) -> DataFrame:
        """Return the rows whose `column` value occurs in `lookup_df`.

        The values are first materialized in `scratch_folder` so that Spark knows their size. As
        long as they are small enough to broadcast, the table is scanned but not shuffled.
        """
        lookup_keys = materialize(lookup_df.select(column).distinct(), scratch_folder)
        parts = self._stored_parts()
        return self._rows(
            parts, lambda rows: skew_join(rows, lookup_keys, column, "left_semi")
        )

    def candidates(
        self, lookup_df: DataFrame, column: str, scratch_folder: Folder
    ) -> DataFrame:
        """Like `matching`, but may include rare false positives from hash collisions.

        For callers that compare the values afterwards. Regardless of the number of values, the
        lookup shuffles only hashes and row positions, and very few of those for unmatched rows.
        """
        parts = self._stored_parts()
        observation = Observation()
        existing_df = union_all(
            self._placed(part).select(column, *ROW_POSITION_COLUMNS) for part in parts
        )
        hashes = _hash_column(
            lookup_df.filter(col(column).isNotNull()), column, like=existing_df
        ).distinct()
        hashes = materialize(
            hashes.observe(observation, count("*").alias("values")), scratch_folder
        )
        if observation.get["values"] <= FEW_KEYS:
            return _filter_by_hashes(self._rows(parts), column, hashes)
        hashed_df = _prefilter_by_hashes(existing_df, column, hashes).select(
            xxhash64(column).alias("_hash"), *ROW_POSITION_COLUMNS
        )
        mask = materialize(
            sort_by_file_position(
                build_mask(hashed_df.join(hashes, "_hash", "left_semi"))
            ),
            scratch_folder,
        )
        return self._rows(parts, lambda rows: join_mask(rows, mask, "left_semi"))

    def upserted_since(self, version: int) -> DataFrame | None:
        """Return the rows upserted after `version`.

        Returns None if the table has been rewritten since, as any row may have changed.
        """
        changes = self._changes_since(version)
        return None if changes is None else _kept(changes)

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the old and new rows for keys changed after `version`, or None if unknown."""
        changes = self._changes_since(version)
        old_parts = list(self.parts(self.snapshot(version)))
        if changes is None or not all(
            self.folder.exists(part.folder) for part in old_parts
        ):
            return None
        current = self.snapshot()

        def filter_to_replaced(rows: DataFrame) -> DataFrame:
            # A mask covers the previous delta only if that delta also had a mask.
            if (
                current.masked
                and version == current.version - 1
                and all(p.masked for p in old_parts[:-1])
            ):
                mask = union_all(
                    self._mask(current, part.version) for part in old_parts
                )
                return join_mask(rows, mask, "left_semi")
            return self._join_keys(rows, changes, "left_semi")

        return self._rows(old_parts, filter_to_replaced).unionByName(_kept(changes))

    def _changes_since(self, version: int) -> DataFrame | None:
        latest_part = self._stored_parts()[0]
        if version < latest_part.since:
            return None
        df = self._scan([latest_part])
        changes = (
            df
            if _has_changes(latest_part)
            else _to_change_records(df, latest_part.version)
        )
        return changes.filter(f"_version > {version}")

    def _recent_parts(self, after: datetime) -> list[Snapshot]:
        """Return the parts needed to read rows ingested later than `after`.

        A delta with only older rows is still needed, as it may supersede recent base rows.
        """
        parts = list(self.parts(self.snapshot()))
        while parts and not parts[-1].has_arrivals(after):
            parts.pop()
        return parts

    def _rows(
        self, parts: list[Snapshot], row_filter: DataFrameFilter = lambda rows: rows
    ) -> DataFrame:
        latest_df, *base_dfs = map(self._placed, parts)
        if not _has_changes(parts[0]):
            return row_filter(latest_df).drop(*ROW_POSITION_COLUMNS)
        unchanged_dfs = [self._unchanged(row_filter(df), parts[0]) for df in base_dfs]
        return union_all([*unchanged_dfs, row_filter(_kept(latest_df))]).drop(
            *ROW_POSITION_COLUMNS
        )

    def _placed(self, part: Snapshot) -> DataFrame:
        return with_row_positions(self._scan([part]), part.version)

    def _unchanged(self, base_df: DataFrame, changes: Snapshot) -> DataFrame:
        if changes.masked:
            return join_mask(base_df, self._mask(changes, changes.since), "left_anti")
        return self._join_keys(base_df, self._scan([changes]), "left_anti")

    def _mask_path(self, changes: Snapshot) -> str:
        return f"{self.folder.path}/{changes.folder}/{_DELETION_VECTOR_FOLDER}"

    def _mask(self, changes: Snapshot, part_version: int) -> DataFrame:
        """Read the mask of the rows that `changes` supersedes in an earlier version's folder."""
        reader = self.folder.spark.read.schema(MASK_SCHEMA)
        return reader.parquet(self._mask_path(changes)).filter(
            f"_part = {part_version}"
        )

    def _with_mask(self, written: Snapshot, before: Snapshot) -> Snapshot:
        """Write the mask for a new delta, and carry over any earlier changes it is missing."""
        old_parts = (
            list(self.parts(before)) if before.masked else [self.snapshot(before.since)]
        )
        existing_df = union_all(
            self._placed(part).select(self.key, *ROW_POSITION_COLUMNS)
            for part in old_parts
        )
        changes = self._scan([written])
        # Prefiltering drops most rows before the shuffle, unless most rows have changed.
        if 2 * written.rows < sum(part.rows for part in old_parts):
            existing_df = _prefilter_by_hashes(
                existing_df, self.key, _hash_column(changes, self.key, like=existing_df)
            )
        string_columns = get_string_columns(
            existing_df, get_string_columns(changes, [self.key])
        )
        # Hint a sort-merge join so that the keys are never broadcast through the driver.
        keys = pack_strings(changes, string_columns).hint("merge")
        mask = build_mask(
            self._join_keys(
                pack_strings(existing_df, string_columns), keys, "left_semi"
            )
        )
        if before.masked:
            mask = union_masks(mask, self._mask(before, before.since))
        sort_by_file_position(mask).write.parquet(
            self._mask_path(written), compression=PARQUET_CODEC
        )
        if before.masked:
            carryover_df = join_mask(
                self._placed(before), self._mask(written, before.version), "left_anti"
            )
            written, _ = self._add_files(
                union_all([changes.limit(0), carryover_df.drop(*ROW_POSITION_COLUMNS)]),
                written,
            )
        return replace(written, masked=True)

    def _join_keys(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        keys = other.selectExpr(f"{self.key} AS _other_key")
        equality_op = "<=>" if self._nullable_key else "="
        return rows.join(keys, expr(f"{self.key} {equality_op} _other_key"), how)


def _has_changes(part: Snapshot) -> bool:
    return part.version > part.since


def _hash_column(rows: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Hash `column` after casting it to its type in `like`, since hashes depend on the type."""
    value = col(column).try_cast(like.schema[column].dataType)
    return rows.select(xxhash64(value).alias("_hash"))


def _filter_by_hashes(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    return rows.join(hashes, expr(f"xxhash64(`{column}`) = _hash"), "left_semi")


def _prefilter_by_hashes(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """Like `_filter_by_hashes`, but allows a few false positives and never shuffles `rows`."""
    return Sieve(hashes, f"xxhash64(`{column}`)").passing(rows)


def _to_change_records(
    rows: DataFrame, version: int, is_upsert: bool = True
) -> DataFrame:
    return rows.selectExpr("*", f"{version} AS _version", f"{is_upsert} AS _kept")


def _kept(changes: DataFrame) -> DataFrame:
    return changes.filter("_kept").drop("_version", "_kept")
