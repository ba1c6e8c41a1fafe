"""Read and write TFRecord shards of ``Example`` records, named ``<split>-NNNNN-of-NNNNN.tfrecords``."""

import base64
import json
import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from boxframe.formats.framing import CorruptFileError, encode_frame, read_frames
from boxframe.formats.messages import decode_text, new_message, parse_message
from boxframe.functions import paths
from boxframe.functions.numbers import ceil_div, seeded_hash
from boxframe.operators.screening import REASON_COLUMN
from boxframe.operators.skew import skew_join
from boxframe.sources.files import (
    repartition_and_sort_by_file,
    list_files,
    read_files,
    write_files,
)
from boxframe.sources.storage import qualify_path
from boxframe.tasks import iter_batch_rows
from boxframe.workspace import materialize

# The features that object detection trainers expect in every record.
EXAMPLE_SCHEMA = (
    StructType()
    .add("image/height", LongType())
    .add("image/width", LongType())
    .add("image/filename", StringType())
    .add("image/source_id", StringType())
    .add("image/encoded", BinaryType())
    .add("image/format", StringType())
    .add("image/object/bbox/xmin", ArrayType(FloatType()))
    .add("image/object/bbox/xmax", ArrayType(FloatType()))
    .add("image/object/bbox/ymin", ArrayType(FloatType()))
    .add("image/object/bbox/ymax", ArrayType(FloatType()))
    .add("image/object/class/text", ArrayType(StringType()))
    .add("image/object/class/label", ArrayType(LongType()))
)

SHARD_BYTES = 256 << 20
SHARD_RECORDS = 4096
MAX_SHARDS = 99_999
MALFORMED_RECORD_REASON = "malformed_record"

_LIST_KINDS = {
    "string": "bytes_list",
    "binary": "bytes_list",
    "float": "float_list",
    "long": "int64_list",
}


class _Feature(NamedTuple):
    """Mapping between a Spark column and an ``Example`` feature."""

    name: str
    kind: str
    is_list: bool
    is_text: bool

    @classmethod
    def of(cls, field: StructField) -> "_Feature":
        is_list = isinstance(field.dataType, ArrayType)
        type_name = (
            field.dataType.elementType if is_list else field.dataType
        ).typeName()
        if type_name not in _LIST_KINDS:
            raise TypeError(
                f"An Example cannot hold {field.name}: use one of {', '.join(_LIST_KINDS)}"
            )
        return cls(field.name, _LIST_KINDS[type_name], is_list, type_name == "string")

    def read(self, feature_map: dict[str, Any]) -> Any:
        values = (
            getattr(feature_map[self.name], self.kind).value
            if self.name in feature_map
            else []
        )
        values = [decode_text(value) for value in values] if self.is_text else values[:]
        return values if self.is_list else next(iter(values), None)

    def write(self, value: Any, add_entry: Callable[..., Any]) -> None:
        if value is not None:
            values = value if self.is_list else [value]
            value_list = getattr(add_entry(key=self.name.encode()).value, self.kind)
            value_list.SetInParent()
            value_list.value.extend(
                [text.encode() for text in values] if self.is_text else values
            )


def features(*names: str) -> StructType:
    """Return a subset of ``EXAMPLE_SCHEMA``. Omitted features are pruned in the task that parses the records."""
    return StructType([EXAMPLE_SCHEMA[name] for name in names])


def read_records(
    files_df: DataFrame,
    message_type: str,
    to_row: Callable[[Any], tuple],
    schema: StructType,
) -> DataFrame:
    """Return one row per framed record in each file, with its ``record_pos`` and the columns returned by ``to_row``.

    ``reason`` is set for records that fail to parse, and for the first corrupt frame, where reading of that file stops.
    """
    null_values = (None,) * len(schema)

    def parse_file(stream: BinaryIO) -> Iterator[tuple]:
        position = 0
        try:
            for payload in read_frames(stream):
                parsed = parse_message(message_type, payload)
                yield (
                    (position, *null_values, MALFORMED_RECORD_REASON)
                    if parsed is None
                    else (position, *to_row(parsed), None)
                )
                position += 1
        except CorruptFileError as error:
            yield position, *null_values, str(error)

    output_schema = StructType(
        [
            StructField("record_pos", LongType()),
            *schema.fields,
            StructField(REASON_COLUMN, StringType()),
        ]
    )
    return read_files(files_df, parse_file, output_schema)


def read_examples(
    files_df: DataFrame, schema: StructType = EXAMPLE_SCHEMA
) -> DataFrame:
    """Decode the features in ``schema`` from every record. Missing lists are empty and missing scalars are null."""
    feature_specs = [_Feature.of(field) for field in schema]

    def to_row(example: Any) -> tuple:
        feature_map = _get_features_by_name(example)
        return tuple(spec.read(feature_map) for spec in feature_specs)

    return read_records(files_df, "Example", to_row, schema)


def scan_tfrecords(
    spark: SparkSession, pattern: str, schema: StructType = EXAMPLE_SCHEMA
) -> DataFrame:
    """Run ``read_examples`` on the shards matching a glob. Each shard is streamed from storage by a single task."""
    return read_examples(list_files(spark, pattern), schema)


def inspect_records(files_df: DataFrame) -> DataFrame:
    """Return one row per shard with its intact record count, a corruption flag and a summary of its first record."""

    def inspect_file(stream: BinaryIO) -> Iterator[tuple]:
        n_records = 0
        is_corrupt = False
        first_summary = (None, None, None)
        try:
            for n_records, payload in enumerate(read_frames(stream), 1):
                if n_records == 1:
                    first_summary = _summarize_example(
                        parse_message("Example", payload) or new_message("Example")
                    )
        except CorruptFileError:
            is_corrupt = True
        yield n_records, is_corrupt, *first_summary

    output_schema = "n_records BIGINT, damaged BOOLEAN, first_filename STRING, first_n_boxes BIGINT, first_json STRING"
    return read_files(files_df, inspect_file, output_schema)


def plan_shards(
    df: DataFrame,
    key: Sequence[str],
    splits: Sequence[str],
    group_cols: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    min_shards: int = 1,
) -> DataFrame:
    """Assign each row a shard (``file``) and a sort key within that shard (``place``).

    The shard count for each group and ``split`` scales with its row count and total ``n_bytes``, so large splits are
    written in parallel. Rows are partitioned and sorted by a hash of ``key``, which also shuffles them for training.
    Every shard gets a placeholder row with a null ``place``, so that empty shards are still written and each of
    ``splits`` has a complete shard set.
    """
    shard_set_key = [*group_cols, "split"]
    groups_df = (
        df.select(*group_cols).distinct()
        if group_cols
        else df.sparkSession.range(1, numPartitions=1)
    )
    expected_df = groups_df.select(
        *group_cols, F.explode(F.lit(list(splits))).alias("split")
    )
    required_shards = F.greatest(
        ceil_div(F.sum("n_bytes"), shard_bytes),
        ceil_div(F.count("n_bytes"), SHARD_RECORDS),
    )
    n_shards = F.least(
        F.greatest(required_shards, F.lit(min_shards)), F.lit(MAX_SHARDS)
    ).alias("n_shards")
    sizes_df = df.select(*shard_set_key, "n_bytes").unionByName(
        expected_df, allowMissingColumns=True
    )
    shard_sets_df = materialize(
        sizes_df.groupBy(*shard_set_key).agg(n_shards), "shard-sets"
    )

    assigned_df = skew_join(
        df.withColumn("place", seeded_hash(0, *key)),
        shard_sets_df,
        shard_set_key,
        "inner",
    )
    assigned_df = assigned_df.withColumn("shard", F.pmod("place", "n_shards"))
    placeholders_df = shard_sets_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    file_path = paths.group_file_path(
        group_cols,
        paths.shard_name(paths.sanitize_file_name("split"), "shard", "n_shards"),
    )
    return (
        assigned_df.unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("file", file_path)
        .drop("shard", "n_shards")
    )


def write_tfrecords(
    plan_df: DataFrame,
    output_dir: str,
    keep: Sequence[str] = (),
    schema: StructType = EXAMPLE_SCHEMA,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write the shards planned by ``plan_shards`` and return a manifest. Nothing is written until an action runs on it.

    ``complete`` is a row-wise transformation that adds features after the shuffle, which avoids shuffling them.
    """
    feature_specs = [_Feature.of(field) for field in schema]

    def serialize(values: Sequence[Any]) -> bytes:
        example = new_message("Example")
        add_entry = example.features.feature.add
        for spec, value in zip(feature_specs, values):
            spec.write(value, add_entry)
        return example.SerializeToString()

    def encode_batch(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        for sort_key, *values in iter_batch_rows(batch, ["place", *schema.names]):
            yield None if sort_key is None else encode_frame(serialize(values))

    sorted_df = repartition_and_sort_by_file(plan_df, ["place"])
    examples_df = (complete(sorted_df) if complete else sorted_df).select(
        "file", "place", *keep, *schema.names
    )
    manifest_df = write_files(
        examples_df, qualify_path(plan_df.sparkSession, output_dir), encode_batch, keep
    )
    return manifest_df.withColumnRenamed("n_pieces", "n_records")


def validate_shard_sets(files_df: DataFrame) -> DataFrame:
    """Check that each shard set in a file listing (``path``, ``n_bytes``) has no missing or extra shards.

    ``n_foreign`` counts shards from other write attempts, which a trainer would also read through the set's glob.
    """
    prefix, index, count = (
        F.regexp_extract("path", paths.SHARD_PATTERN, group) for group in (1, 2, 3)
    )
    shards_df = files_df.filter(F.col("path").rlike(paths.SHARD_PATTERN)).select(
        prefix.alias("prefix"),
        index.cast("long").alias("shard"),
        count.cast("long").alias("n_declared"),
        "n_bytes",
    )
    shard_sets_df = shards_df.groupBy("prefix", "n_declared").agg(
        F.count("*").alias("n_found"),
        F.expr("n_declared - count_if(shard < n_declared)").alias("n_missing"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    shard_sets_df = shard_sets_df.withColumn(
        "n_foreign", F.expr("sum(n_found) OVER (PARTITION BY prefix) - n_found")
    )
    complete_expr = (
        "n_missing = 0 AND n_foreign = 0 AND n_found = n_declared AS complete"
    )
    return shard_sets_df.selectExpr(
        "prefix",
        "n_declared",
        "n_found",
        "n_missing",
        "n_foreign",
        "n_bytes",
        complete_expr,
    )


def _get_features_by_name(example: Any) -> dict[str, Any]:
    return {decode_text(entry.key): entry.value for entry in example.features.feature}


def _summarize_example(example: Any) -> tuple[str | None, int, str]:
    """Return a record's file name, its box count and all its features as JSON. Non-text bytes are base64-encoded."""
    feature_map = _get_features_by_name(example)
    feature_specs = {field.name: _Feature.of(field) for field in EXAMPLE_SCHEMA}
    json_features = {}
    for name, feature in sorted(feature_map.items()):
        is_text = name in feature_specs and feature_specs[name].is_text
        json_features[name] = [
            *(
                decode_text(value if is_text else base64.b64encode(value))
                for value in feature.bytes_list.value
            ),
            *(
                value if math.isfinite(value) else str(value)
                for value in feature.float_list.value
            ),
            *feature.int64_list.value,
        ]
    filename, xmins = (
        feature_specs[name].read(feature_map)
        for name in ("image/filename", "image/object/bbox/xmin")
    )
    return filename, len(xmins), json.dumps(json_features, ensure_ascii=False)
