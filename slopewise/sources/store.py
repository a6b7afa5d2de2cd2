"""Versioned result tables that stay consistent when a job is interrupted or rerun.

Each write goes to a new Parquet directory, `version=N`, and is visible only once its marker is in
`_commits`. Nothing is overwritten or deleted, so readers always see the last committed snapshot.

When versions accumulate, the newest are compacted, stopping at an older version larger than their
combined size, so a row is rewritten a logarithmic number of times. Compacted versions are
range-partitioned into files by key, which lets a lookup of a few keys skip the other ranges.
"""

import json
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from slopewise.runtime import join_lookup_table
from slopewise.sources.files import Folder, escape_glob

AREA_GROUP_BITS = 6
# Compact when a table has more live versions than this. Upserts are more expensive to read.
COMPACTION_THRESHOLDS = {"upsert": 32, "append": 1024}
NUM_KEY_RANGES = 32
_COMMITS_DIR = "_commits"
_AREA_GROUP_COL = "area_group"
_DELETED_COL = "_deleted"


@dataclass(frozen=True)
class _Commit:
    """A committed write. Its marker file stores the table's schema and key.

    A compaction commit supersedes all earlier versions from `merged_from` onwards.
    """

    version: int
    mode: str
    batch: int | None
    merged_from: int | None = None

    @property
    def first_version(self) -> int:
        return self.merged_from or self.version

    @property
    def folder(self) -> str:
        return f"version={self.version:09}"

    @property
    def marker(self) -> str:
        return f"{_COMMITS_DIR}/{self.version:09}-{self.mode}-{self.merged_from}-{self.batch}"

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        version, mode, *numbers = name.split("-")
        return cls(
            int(version),
            mode,
            *(int(n) if n.isdigit() else None for n in numbers[::-1]),
        )


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate of a few ranges that cover every integer `key` in `df`."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    range_id = shiftright(
        col(key).cast("bigint"), ((max_key - min_key) // NUM_KEY_RANGES).bit_length()
    )
    ranges = (
        df.dropna(subset=key).groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        operator.or_, (col(key).between(lower, upper) for _, lower, upper in ranges)
    )


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    A write with a streaming `batch` ID is skipped if that batch is already committed, which makes
    replays after a restart idempotent. Compacted versions are sorted by `sorted_by`, which
    defaults to the key. The column name `version` is reserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.key = list(key)
        self._sorted_by = list(sorted_by or key)
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._history())

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the streaming batch has been committed. Assumes ascending batch IDs."""
        if batch is None:
            return False
        return batch <= next(
            (c.batch for c in self._history() if c.batch is not None), -1
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(lambda stored_df: stored_df)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read current rows whose key occurs in `df`. The first key column must be an integer."""
        keys_df = df.select(self.key).distinct()
        in_key_ranges = key_range_predicate(df, self.key[0])
        return self._read(
            lambda stored_df: stored_df.filter(in_key_ranges).join(
                keys_df, self.key, "left_semi"
            )
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read current rows matching `condition`, which must not use columns changed by upserts."""
        return self._read(lambda stored_df: stored_df.filter(condition))

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return them read back from storage."""
        self._commit(df, "replace", batch)
        return self.read()

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df` to the table."""
        self._commit(df, "append", batch)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert `df` and delete any keys in `keys_df` that have no rows in `df`."""
        tombstones_df = keys_df.distinct().withColumn(_DELETED_COL, lit(True))
        self.upsert(df.unionByName(tombstones_df, allowMissingColumns=True))

    def upsert(
        self, df: DataFrame, batch: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, superseding all stored rows with the same key. Only `df` is written."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if delete_if is not None:
            df = df.withColumn(_DELETED_COL, delete_if)
        self._commit(df, "upsert", batch)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        batch: int | None,
        merged_from: int | None = None,
    ) -> None:
        if self.has_batch(batch):
            return
        last_started_version = next(
            self._folder.last_names("version=*"), "0"
        ).removeprefix("version=")
        commit = _Commit(int(last_started_version) + 1, mode, batch, merged_from)
        self._writer(df).parquet(f"{self._folder.path}/{commit.folder}")
        metadata = {
            "fields": df.drop(_DELETED_COL).schema.toNullable().toDDL(),
            "key": self.key,
        }
        self._folder.create_text(commit.marker, json.dumps(metadata))
        if (
            mode in COMPACTION_THRESHOLDS
            and len(self._live_commits()) > COMPACTION_THRESHOLDS[mode]
        ):
            self._compact()

    def _compact(self) -> None:
        live_commits = self._live_commits()
        sizes = [self._folder.size(commit.folder) for commit in live_commits]
        # Compact at least half, or ever smaller versions would trigger compaction on every write.
        n_retained = (len(live_commits) - 1) // 2
        while n_retained and sizes[n_retained - 1] <= sum(sizes[n_retained:]):
            n_retained -= 1
        to_compact, mode = live_commits[n_retained:], live_commits[-1].mode
        if n_retained and all(commit.mode == mode for commit in to_compact):
            df = self._newest_rows(to_compact, lambda stored_df: stored_df)
        else:
            df, to_compact, mode = self.read(), live_commits, "replace"
        df = df.orderBy(self._sorted_by) if self._sorted_by else df
        self._commit(df, mode, None, to_compact[0].first_version)

    def _history(self) -> Iterator[_Commit]:
        """Iterate over the commits, newest first."""
        return map(_Commit.from_name, self._folder.last_names(f"{_COMMITS_DIR}/[0-9]*"))

    def _live_commits(self) -> list[_Commit]:
        """Return the last replace and later commits not superseded by compaction, oldest first."""
        commits = []
        for commit in self._history():
            if not commits or commit.version < commits[-1].first_version:
                commits.append(commit)
            if commit.mode == "replace":
                break
        return commits[::-1]

    def _read(
        self, filter_fn: Callable[[DataFrame], DataFrame], *partition_fields: str
    ) -> DataFrame:
        """Read the current rows for the keys selected by `filter_fn`."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(
                f"no table has been committed at {self._folder.path}"
            )
        df = self._newest_rows(commits, filter_fn, *partition_fields)
        if any(commit.mode == "upsert" for commit in commits):
            df = df.filter(~col(_DELETED_COL).eqNullSafe(True))
        return df.drop(_DELETED_COL)

    def _newest_rows(
        self,
        commits: Sequence[_Commit],
        filter_fn: Callable[[DataFrame], DataFrame],
        *partition_fields: str,
    ) -> DataFrame:
        """Return the rows of `commits` not superseded by a later commit, including tombstones."""
        metadata = json.loads(self._folder.read_text(commits[-1].marker))
        schema = ", ".join(
            [
                metadata["fields"],
                f"{_DELETED_COL} boolean",
                "version int",
                *partition_fields,
            ]
        )
        paths = [escape_glob(f"{self._folder.path}/{c.folder}") for c in commits]
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        stored_df = reader.parquet(*paths)
        df = filter_fn(stored_df)
        columns = stored_df.columns[: stored_df.columns.index(_DELETED_COL) + 1]
        upsert_versions = [
            commit.version for commit in commits[1:] if commit.mode == "upsert"
        ]
        if upsert_versions:
            upserts_df = df.filter(col("version").isin(upsert_versions))
            latest_versions_df = upserts_df.groupBy(metadata["key"]).agg(
                F.max("version").alias("_newest")
            )
            # Rows from the last upsert onwards cannot be superseded, so they skip the join.
            is_final = col("version") >= upsert_versions[-1]
            older_df = join_lookup_table(
                df.filter(~is_final), latest_versions_df, metadata["key"], "left"
            )
            older_df = older_df.filter(col("version") >= coalesce("_newest", "version"))
            df = older_df.select(columns).union(df.filter(is_final).select(columns))
        return df.select(columns)


class AreaMap(StoredTable):
    """A map table keyed by study area, so that individual areas can be read or upserted.

    Areas with adjacent IDs share a partition and are sorted within its files. This avoids one
    small file per small area, while a very large area is still split across several files. If
    `order` is given, each area's rows are sorted by it across files, in file name order.
    """

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str] = ()):
        super().__init__(spark, path, key=["area_id"])
        self.order = list(order)

    def read_area(self, area_id: int) -> DataFrame:
        """Read one area's rows, pruning all other partitions."""
        in_partition = col(_AREA_GROUP_COL) == area_id >> AREA_GROUP_BITS
        in_area = in_partition & (col("area_id") == area_id)
        return self._read(
            lambda stored_df: stored_df.filter(in_area), f"{_AREA_GROUP_COL} bigint"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.withColumn(_AREA_GROUP_COL, shiftright("area_id", AREA_GROUP_BITS))
        if self.order:
            df = df.orderBy(_AREA_GROUP_COL, "area_id", *self.order)
        else:
            df = df.hint("rebalance", _AREA_GROUP_COL).sortWithinPartitions(
                _AREA_GROUP_COL, "area_id"
            )
        return df.write.partitionBy(_AREA_GROUP_COL)
