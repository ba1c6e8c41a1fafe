"""Persisted status of all versions. Published model URIs are preserved when the status is recomputed."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.operators.status import ENTRY_KEY, MODEL_URIS, publish_model_uris
from boxframe.sources.stored_tables import UpsertTable
from boxframe.sources.tables import VERSION_KEY
from boxframe.workspace import materialize


class StatusTable:
    """Stores status entries in ``<folder>/status`` and each version's exported model URIs in ``<folder>/exports``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = UpsertTable(spark, f"{folder}/status", ENTRY_KEY)
        self._exports = UpsertTable(spark, f"{folder}/exports", VERSION_KEY)

    def store(self, entries_df: DataFrame, exports_df: DataFrame | None = None) -> None:
        """Upsert the aggregated entries of complete versions, applying model URIs from new and earlier exports."""
        if exports_df is not None:
            self._exports.upsert(exports_df.select(*VERSION_KEY, *MODEL_URIS.values()))
        if self._exports.exists():
            entries_df = publish_model_uris(
                materialize(entries_df, "status"), self._exports.read()
            )
        self._entries.upsert(entries_df)

    def read(self) -> DataFrame:
        return self._entries.read()
