"""Incrementally written Parquet tables. Each batch writes only its own rows and is committed atomically."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxframe.operators.skew import get_latest_records, skew_join
from boxframe.sources import editions
from boxframe.sources.storage import qualify_path

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#_group": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class _StoredTable:
    """A table stored as a list of parts, one per batch. ``group`` is the lookup key for reading earlier rows."""

    # Compact this many parts into one whenever they each cover the same number of batches, to limit the part count.
    parts_per_merge = 16
    # Look up at most this many groups with an IN filter, which allows Parquet data skipping; use a join for more.
    max_listed_groups = 2000

    def __init__(self, spark: SparkSession, folder: str, group: Sequence[str] = ()):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._group = F.xxhash64(*group) if group else F.lit(0)

    def exists(self) -> bool:
        return editions.read_latest_commit(self.folder) is not None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the groups present in ``matching``."""
        commit = editions.read_latest_commit(self.folder)
        if commit is None:
            raise FileNotFoundError(f"No table has been stored at {self.folder}")
        df = self._scan(commit, commit["parts"])
        if matching is not None:
            groups_df = matching.select(self._group.alias("_group")).distinct()
            group_hashes = [
                str(row[0]) for row in groups_df.take(self.max_listed_groups + 1)
            ]
            if 0 < len(group_hashes) <= self.max_listed_groups:
                df = df.filter(f"_group IN ({', '.join(group_hashes)})")
            else:
                df = skew_join(df, groups_df, ["_group"], "left_semi")
        return self._merge(df).drop("_group", "_edition")

    def _add(
        self, df: DataFrame, commit: dict[str, Any] | None, **metadata: int
    ) -> None:
        version, version_dir = editions.allocate_next_version(commit)
        parts = commit["parts"] if commit else []
        n = self.parts_per_merge
        while len(parts) >= n and parts[-n]["n_batches"] == parts[-1]["n_batches"]:
            n_batches = n * parts[-1]["n_batches"]
            compacted_df = self._merge(self._scan(commit, parts[-n:])).hint(
                "rebalance", "_group"
            )
            parts = [
                *parts[:-n],
                self._write(compacted_df, f"{version_dir}-of-{n_batches}", n_batches),
            ]
        df = df.withColumns(
            {"_group": self._group, "_edition": F.lit(version).cast("long")}
        )
        parts = [*parts, self._write(df, version_dir, 1)]
        editions.commit_version(
            self.folder, version, parts=parts, schema=df.schema.jsonValue(), **metadata
        )

    def _last_batch(self) -> DataFrame:
        commit = editions.read_latest_commit(self.folder)
        return self._scan(commit, commit["parts"][-1:]).drop("_group", "_edition")

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, commit: dict[str, Any], parts: list[dict[str, Any]]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(f"{self.folder}/{part['folder']}" for part in parts))

    def _write(self, df: DataFrame, part_dir: str, n_batches: int) -> dict[str, Any]:
        df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(f"{self.folder}/{part_dir}")
        return {"folder": part_dir, "n_batches": n_batches}


class AppendTable(_StoredTable):
    """An append-only table that writes each streaming micro-batch exactly once, based on its batch ID."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, unless it was already committed before the stream restarted, and return the stored rows."""
        commit = editions.read_latest_commit(self.folder)
        if commit and batch_id < commit["batch_id"]:
            raise ValueError(
                f"{self.folder} is ahead of batch {batch_id}: it belongs to another stream checkpoint"
            )
        if not commit or batch_id > commit["batch_id"]:
            self._add(df, commit, batch_id=batch_id)
        return self._last_batch()


class UpsertTable(_StoredTable):
    """A table deduplicated by ``key``. Keeps the row with the highest ``precedence`` values, or the latest on a tie."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        group: Sequence[str] = (),
    ):
        super().__init__(spark, folder, group)
        self.key = tuple(key)
        self.precedence = tuple(precedence)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must not contain duplicate keys, and return the stored batch."""
        self._add(df, editions.read_latest_commit(self.folder))
        return self._last_batch()

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, [*self.precedence, "_edition"])
