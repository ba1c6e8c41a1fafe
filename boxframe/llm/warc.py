"""Write pages to sorted, sharded, byte-reproducible WARC archives, and read them back."""

import bisect
import hashlib
import itertools
import math
from collections.abc import Iterator
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm import warc_records
from boxframe.llm.texts import sanitize_text
from boxframe.llm.warc_records import CaptureMetadata
from boxframe.operators.bloom import bloom_left_join
from boxframe.operators.skew import repartition_by_hash
from boxframe.sources.files import read_files, write_files
from boxframe.sources.storage import create_file, file_exists, qualify_path
from boxframe.tasks import Batches, flat_map, map_batches, iter_batch_rows
from boxframe.workspace import materialize

MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = "name STRING, n_records BIGINT, n_bytes BIGINT, sha256 STRING, first_url STRING, last_url STRING"

# Together, these three limit the size of the key sample used to compute range boundaries.
MAX_RANGES = 50_000
_SAMPLED_PER_RANGE = 20
_SAMPLED_URL_BYTES = 200


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 256 << 20,
    range_bytes: int = 2 << 30,
    min_ranges: int = 24,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``folder``, and return the manifest.

    Records are sorted by URL and id, and range-partitioned into at least ``min_ranges`` ranges of up to roughly
    ``range_bytes`` of HTML. One task writes each range, rolling over to a new file before the compressed size would
    exceed ``max_file_bytes``. Record ids, lengths and digests are recomputed and every record is dated ``date``, so
    the output is byte-identical regardless of input partitioning. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: only the page with the largest id stores the payload, and the others become revisit records that
    refer to it.

    Each file is written under a temporary name and renamed once complete, so tasks can be retried safely. The manifest
    is written last and commits the archives. A folder that already has a manifest raises ``FileExistsError``; a folder
    without one can be rewritten.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A record larger than the size
    limit is written to its own file. Duplicate rows produce duplicate records, and all rows tied for the largest id
    are written as responses. Null ids sort first. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if file_exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds committed archives")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha1("payload"))
    page_metadata = materialize(
        pages.select("page_id", "url", "digest", F.length("payload").alias("n_bytes")),
        "pages",
    )

    boundaries = _compute_range_boundaries(page_metadata, range_bytes, min_ranges)
    members = _build_gzip_members(
        bloom_left_join(
            pages, _find_original_pages(page_metadata, min_revisit_bytes), ["digest"]
        ),
        boundaries,
        date,
    )
    sorted_members = members.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("range", "url", "page_id", "digest")
    files = materialize(
        _write_ranges(sorted_members, folder, date, max_file_bytes), "archives"
    )
    _commit(files, folder)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``MANIFEST_SCHEMA`` row per committed archive in ``folder``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{qualify_path(spark, folder)}/{MANIFEST}"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the committed archives in ``folder``, verifying their digests."""

    def parse_archive(stream: BinaryIO) -> Iterator[tuple]:
        for headers, payload in warc_records.read_records(stream):
            if headers["WARC-Type"] != "warcinfo":
                page_id = headers.get(warc_records.PAGE_ID_HEADER)
                header_values = map(
                    headers.get,
                    (
                        "WARC-Type",
                        "WARC-Target-URI",
                        "WARC-Record-ID",
                        "WARC-Refers-To",
                    ),
                )
                yield page_id and int(
                    page_id
                ), *header_values, warc_records.digest_to_hex(
                    headers["WARC-Payload-Digest"]
                ), payload

    paths = read_manifest(spark, folder).select(
        F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "name").alias("path")
    )
    output_schema = """page_id BIGINT, record_type STRING, url STRING, record_id STRING, refers_to_record STRING,
        payload_digest STRING, payload BINARY"""
    return read_files(repartition_by_hash(paths, "path"), parse_archive, output_schema)


def _find_original_pages(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` page for the ``digest`` of each duplicated payload of at least ``min_bytes``."""
    by_digest = page_metadata.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    return materialize(originals.where("n_pages > 1").drop("n_pages"), "originals")


def _sort_key(url: bytes, page_id: int | None) -> tuple[bytes, float]:
    return url, -math.inf if page_id is None else page_id


def _compute_range_boundaries(
    page_metadata: DataFrame, range_bytes: int, min_ranges: int
) -> list[tuple]:
    """Return deterministic range boundaries. Spark's own range partitioner picks different boundaries on each run.

    Pages are sampled by key hash with probability proportional to size, so ranges hold similar numbers of bytes.
    """
    weight = F.col("n_bytes") + 1
    total_weight = page_metadata.agg(F.sum(weight)).first()[0] or 1
    sample_size = _SAMPLED_PER_RANGE * min(
        max(min_ranges, math.ceil(total_weight / range_bytes)), MAX_RANGES
    )
    hash_fraction = F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 52)) / (1 << 52)
    sampled = page_metadata.where(hash_fraction < weight * (sample_size / total_weight))
    url_prefix = F.substring(F.col("url").cast("binary"), 1, _SAMPLED_URL_BYTES)
    keys = sampled.select(url_prefix, "page_id").distinct().collect()
    return sorted(_sort_key(bytes(url), page_id) for url, page_id in keys)[
        _SAMPLED_PER_RANGE::_SAMPLED_PER_RANGE
    ]


def _build_gzip_members(
    pages: DataFrame, boundaries: list[tuple], date: str
) -> DataFrame:
    """Compress each record before the shuffle, so that only compressed bytes are shuffled and sorted."""

    def compress(
        page_id: int | None,
        url: str,
        digest: str,
        payload: bytes,
        original: dict | None,
    ) -> Iterator[tuple]:
        refers_to = (
            CaptureMetadata(**original, digest=digest)
            if original and original["page_id"] != page_id
            else None
        )
        member = warc_records.build_page_record(
            CaptureMetadata(page_id, url, digest), payload, date, refers_to
        )
        yield bisect.bisect(boundaries, _sort_key(url.encode(), page_id)), member

    keys = ["page_id", "url", "digest"]
    return flat_map(
        pages,
        compress,
        [*keys, "payload", "original"],
        "range INT, member BINARY",
        keep=keys,
    )


def _write_ranges(
    sorted_members: DataFrame, folder: str, date: str, max_file_bytes: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_range(range_id: int, records: Iterator[tuple]) -> Iterator[dict]:
        _, url, member = next(records)
        for file_index in itertools.count():
            name = f"pages-{range_id:05d}-{file_index:05d}.warc.gz"
            warcinfo = warc_records.build_warcinfo_record(name, date)
            entry = {
                "name": name,
                "n_records": 0,
                "n_bytes": len(warcinfo),
                "first_url": url,
            }
            checksum = hashlib.sha256(warcinfo)
            with create_file(f"{folder}/{name}") as stream:
                stream.write(warcinfo)
                while member and (
                    not entry["n_records"]
                    or entry["n_bytes"] + len(member) <= max_file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    entry.update(
                        n_records=entry["n_records"] + 1,
                        n_bytes=entry["n_bytes"] + len(member),
                        last_url=url,
                    )
                    _, url, member = next(records, (None, None, None))
            yield entry | {"sha256": checksum.hexdigest()}
            if not member:
                return

    def write_partition(batches: Batches) -> Batches:
        records = (
            record
            for batch in batches
            for record in iter_batch_rows(batch, ["range", "url", "member"])
        )
        for range_id, range_records in itertools.groupby(records, itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                list(write_range(range_id, range_records)), arrow_schema
            )

    return map_batches(sorted_members, write_partition, MANIFEST_SCHEMA)


def _commit(files: DataFrame, folder: str) -> None:
    """Write the manifest, one line per archive. A null placeholder row ensures the file is created even if empty."""
    lines = files.select(
        "name",
        F.concat(F.to_json(F.struct("*")), F.lit("\n")).cast("binary").alias("line"),
    )
    lines = lines.union(files.sparkSession.sql("SELECT NULL, NULL")).withColumn(
        "file", F.lit(MANIFEST)
    )
    sorted_lines = lines.repartition(1).sortWithinPartitions("name")
    write_files(sorted_lines, folder, lambda batch: batch["line"].to_pylist()).count()
