"""Convert manifests to and from the CSV format, which stores an image's boxes as six parallel ';'-separated lists."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS
from boxframe.functions.numbers import (
    is_finite,
    lengths_differ,
    parse_number,
    parse_whole_number,
)
from boxframe.functions.text import LIST_SEPARATOR, join_list, null_to_empty, split_list
from boxframe.operators.columns import expand_struct
from boxframe.operators.screening import flag_invalid_rows

# Maps each list column of a manifest CSV, in file order, to its box field.
PACKED_LISTS = {
    "labels": "label",
    "labelIds": "label_id",
    "xmins": "xmin",
    "xmaxs": "xmax",
    "ymins": "ymin",
    "ymaxs": "ymax",
}
PACKED_COLUMNS = ("path", "name", *PACKED_LISTS)


def pack_lists(manifest: DataFrame) -> DataFrame:
    """Serialize ``boxes`` into the six lists. A separator in a label would misalign them, so its row gets a ``reason``."""
    has_separator = F.exists(
        "boxes.label", lambda label: label.contains(LIST_SEPARATOR)
    )
    list_cols = {
        column: join_list(F.col("boxes")[field])
        for column, field in PACKED_LISTS.items()
    }
    return (
        flag_invalid_rows(manifest, separator_in_label=has_separator)
        .withColumns(list_cols)
        .drop("boxes")
    )


def unpack_lists(packed: DataFrame) -> DataFrame:
    """Parse the lists into typed ``boxes`` and give malformed rows a ``reason``. The raw lists are kept for reporting."""
    raw_arrays = {
        field: split_list(F.col(column)) for column, field in PACKED_LISTS.items()
    }
    typed_arrays = {
        "label": raw_arrays["label"],
        "label_id": F.transform(raw_arrays["label_id"], parse_whole_number),
        **{name: F.transform(raw_arrays[name], parse_number) for name in CORNERS},
    }
    boxes = F.arrays_zip(
        *(values.alias(field) for field, values in typed_arrays.items())
    )
    return flag_invalid_rows(
        expand_struct(packed, F.struct(boxes.alias("boxes"))),
        no_path=null_to_empty("path") == "",
        uneven_lists=lengths_differ(*raw_arrays.values()),
        bad_number=F.exists(
            "boxes", lambda box: ~is_finite(*(box[name] for name in CORNERS))
        ),
        bad_class_id=F.exists("boxes.label_id", F.isnull),
    )


def union_manifests(*manifests: DataFrame) -> DataFrame:
    """Union manifests by column name, filling missing columns with null. Rows are not deduplicated."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), manifests
    )
