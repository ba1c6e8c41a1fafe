"""Streaming ingestion of fetched annotation pages and uploaded images. Invalid rows go to the ``quarantine`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.operators.annotations import count_annotations
from boxframe.operators.images import flag_unreadable, probe_images
from boxframe.operators.screening import filter_accepted, filter_rejected
from boxframe.sources.server_pages import PAGE_KEY, get_latest_pages, parse_responses
from boxframe.sources.stored_tables import AppendTable, UpsertTable
from boxframe.sources.tables import VERSION_KEY
from boxframe.streaming.runner import StreamJob, reused


class AnnotationPageStream(StreamJob):
    """Upsert each page's files into the ``pages`` table, keeping the latest valid fetch regardless of arrival order."""

    inputs = ("server_pages",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.pages = UpsertTable(
            spark, f"{self.folder}/pages", PAGE_KEY, precedence=["request_id"]
        )
        self.quarantine = AppendTable(spark, f"{self.folder}/quarantine")

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return parse_responses(responses_df.filter("endpoint = 'files'"))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            self.quarantine.append(
                filter_rejected(batch).drop("files", "total", "tags"), batch_id
            )
            self.pages.upsert(get_latest_pages(filter_accepted(batch)))

    def result(self) -> DataFrame:
        files_df = self.pages.read().select(
            *VERSION_KEY, F.posexplode_outer("files").alias("file_pos", "file")
        )
        return files_df.groupBy(*VERSION_KEY).agg(
            F.expr("count_if(file_pos IS NULL OR file_pos = 0)").alias("n_pages"),
            F.count("file_pos").alias("n_files"),
            F.count_distinct("file.url").alias("n_urls"),
            F.sum(count_annotations("file.tags")).alias("n_annotations"),
        )


class ImageIngestionStream(StreamJob):
    """Append readable uploads to the ``images`` table, and each micro-batch's totals by day and format to ``daily``."""

    inputs = ("image_files",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.images = AppendTable(spark, f"{self.folder}/images")
        self.daily = AppendTable(spark, f"{self.folder}/daily")
        self.quarantine = AppendTable(spark, f"{self.folder}/quarantine")

    def prepare(self, uploads_df: DataFrame) -> DataFrame:
        return flag_unreadable(probe_images(uploads_df)).drop("content")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        upload_date = F.col("updated_at").cast("date").alias("upload_date")
        with reused(batch):
            totals_df = batch.groupBy(
                upload_date, F.coalesce("format", F.lit("unreadable")).alias("format")
            ).agg(
                F.count("*").alias("n_images"),
                F.sum("n_bytes").alias("n_bytes"),
                F.expr("try_sum(coalesce(try_multiply(width, height), 0))").alias(
                    "n_pixels"
                ),
            )
            self.images.append(filter_accepted(batch), batch_id)
            self.quarantine.append(filter_rejected(batch), batch_id)
            self.daily.append(totals_df, batch_id)

    def result(self) -> DataFrame:
        grouped = self.daily.read().groupBy("upload_date", "format")
        return grouped.agg(
            *(
                F.try_sum(name).alias(name)
                for name in ("n_images", "n_bytes", "n_pixels")
            )
        )
