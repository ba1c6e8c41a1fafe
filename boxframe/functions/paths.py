"""Expressions for parsing and building storage paths. Paths are not trimmed, case-folded or percent-decoded."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# File naming conventions within a run directory.
CHECKPOINT_PATTERN = r"ckpt-([0-9]{1,18})\z"
SHARD_PATTERN = r"(?s)\A(.*)-([0-9]{5})-of-([0-9]{5})\.tfrecords\z"
MANIFEST_PAGE_PATTERN = r"/dataset/all/files-[0-9]+\.csv\z"
SPLIT_FILE_PATTERN = r"/split/(train|val|test)\.csv\z"
SHARD_SUFFIX = ".tfrecords"
TAG_MAP_SUFFIX = "/tag_map.csv"
EVENT_LOG_PREFIX = "events.out.tfevents."

# The characters that Spark escapes in partition directory names, and its placeholder for a null or empty value.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def basename(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_name(path: Column | str) -> Column:
    """Return the name of the parent directory, or null if the path has none."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def bucket(path: Column | str) -> Column:
    """Return the ``bucket`` of ``scheme://bucket/key``, or null."""
    return F.get(F.split(path, "/", 4), 2)


def object_key(path: Column | str) -> Column:
    """Return the ``key`` of ``scheme://bucket/key``, or null."""
    return F.get(F.split(path, "/", 4), 3)


def checkpoint_step(path: Column | str) -> Column:
    """Extract the step number from a path ending in ``ckpt-<digits>``, or return null."""
    digits = F.regexp_extract(path, CHECKPOINT_PATTERN, 1)
    return F.nullif(digits, F.lit("")).cast("long")


def shard_name(
    prefix: Column | str, index: Column | str, count: Column | str
) -> Column:
    return F.format_string(f"%s-%05d-of-%05d{SHARD_SUFFIX}", prefix, index, count)


def shard_split(path: Column | str) -> Column:
    """Return the ``<split>`` of a file named ``<split>-NNNNN-of-NNNNN.tfrecords``, or null for any other file."""
    return F.nullif(F.regexp_extract(basename(path), SHARD_PATTERN, 1), F.lit(""))


def shard_glob(prefix: Column | str) -> Column:
    """Build the glob pattern that a trainer uses to match all shards with this prefix."""
    return F.concat(prefix, F.lit(f"-?????-of-?????{SHARD_SUFFIX}"))


def sanitize_file_name(value: Column | str) -> Column:
    """URL-encode a value for use in a file name, so that it contains no path separators or glob characters."""
    return F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A"))


def group_file_path(group_cols: Sequence[str], file_name: Column) -> Column:
    """Build the relative path ``column=value/.../file_name`` for a group's file."""
    dirs = (
        F.concat(F.lit(f"{column}="), sanitize_file_name(F.col(column).cast("string")))
        for column in group_cols
    )
    return F.concat_ws("/", *dirs, file_name)


def partition_path(partition_cols: Sequence[str]) -> Column:
    """Build the relative directory that Spark's built-in writers use for a row when partitioning by these columns."""

    def escape(character: Column) -> Column:
        escaped = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(_PARTITION_ESCAPE_PATTERN), escaped).otherwise(
            character
        )

    def partition_dir(column: str) -> Column:
        text = F.col(column).cast("string")
        escaped = F.array_join(F.transform(F.split(text, ""), escape), "")
        value = (
            F.when(text.rlike(_PARTITION_ESCAPE_PATTERN), escaped)
            .when(text != "", text)
            .otherwise(_DEFAULT_PARTITION_NAME)
        )
        return F.concat(F.lit(f"{column}="), value)

    return F.concat_ws("/", *map(partition_dir, partition_cols))


def unescape_partition_value(escaped: Column) -> Column:
    """Unescape the value part of a partition directory name, returning null for an empty or default partition."""
    return F.when(
        ~escaped.isin("", _DEFAULT_PARTITION_NAME),
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))),
    )
