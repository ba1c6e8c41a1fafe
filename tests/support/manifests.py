"""Row-by-row reference implementations for building and parsing manifests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from tests.support.evaluation import all_finite
from tests.support.files import parse_csv_rows, reference_parse_header
from tests.support.tables import load

MANIFEST_HEADER = [
    "path",
    "name",
    "labels",
    "labelIds",
    "xmins",
    "xmaxs",
    "ymins",
    "ymaxs",
]


def job_files(data_dir, pattern):
    return [
        row for row in load(data_dir, "job_files") if re.search(pattern, row["path"])
    ]


def load_readable_images(data_dir):
    """Return ``path -> (content, format, width, height)`` for images with a valid header."""
    images = ((row["path"], row["content"]) for row in load(data_dir, "image_files"))
    return {
        path: (content, *header)
        for path, content in images
        if (header := reference_parse_header(content))
    }


def load_tagged_files(data_dir):
    """Return tagged files deduplicated by ID, each with an ordered ``annotations`` list of (label, class ID, points)."""
    version_tags = sorted(load(data_dir, "version_tags"), key=lambda row: row["pos"])
    class_ids = {
        (row["namespace"], row["version_id"], row["tag_id"]): row["label_map_id"]
        for row in version_tags
    }
    files = {
        row["file_id"]: row for row in load(data_dir, "annotated_files") if row["tags"]
    }
    for file in files.values():
        file["version"] = file["namespace"], file["version_id"]
        file["annotations"] = [
            (
                tag["name"],
                class_ids.get((*file["version"], tag["id"])),
                (annotation or {}).get("bounding_poly"),
            )
            for tag in filter(None, file["tags"])
            for annotation in tag["annotations"] or []
        ]
    return list(files.values())


def get_bounding_box(points):
    if not points or not all(
        point and all_finite(point["x"], point["y"]) for point in points
    ):
        return None
    xs, ys = ([point[axis] for point in points] for axis in "xy")
    return min(xs), min(ys), max(xs), max(ys)


def load_manifest_rows(data_dir):
    """Return ``(run_id, fields)`` for every row of every manifest page, with fields in ``MANIFEST_HEADER`` order."""
    rows = []
    for file in job_files(data_dir, r"/dataset/all/files-\d+\.csv$"):
        header, *records = parse_csv_rows(file["content"]) or [[]]
        rows += [
            (
                file["run_id"],
                [dict(zip(header, record)).get(name, "") for name in MANIFEST_HEADER],
            )
            for record in records
        ]
    return rows


def unpack_boxes(fields):
    """Parse a CSV row into (label, class ID, xmin, ymin, xmax, ymax) boxes, or return None if the row is invalid."""
    labels, *numeric_fields = (
        text.split(";") if text else [] for text in (fields + [""] * 8)[2:8]
    )
    try:
        ids, xmins, xmaxs, ymins, ymaxs = (
            [float(text) for text in items] for items in numeric_fields
        )
        boxes = list(zip(labels, ids, xmins, ymins, xmaxs, ymaxs, strict=True))
    except ValueError:
        return None
    if not fields[0] or not all(
        all_finite(*box[1:]) and box[1].is_integer() for box in boxes
    ):
        return None
    return [(label, int(class_id), *box) for label, class_id, *box in boxes]


def narrowed(box):
    return tuple(np.array(box, np.float32).tolist())


def total_stored_box_area(boxes):
    return sum(
        (
            (xmax - xmin) * (ymax - ymin)
            for xmin, ymin, xmax, ymax in map(narrowed, boxes)
        ),
        0.0,
    )


def expected_split_sizes(n):
    n_holdout = math.ceil(3 * n / 10)
    return n - n_holdout, n_holdout // 2, n_holdout - n_holdout // 2


def assert_exact_splits(assignments):
    """Assert that the ``(group, split)`` pairs give each group the expected train/val/test sizes."""
    split_counts = defaultdict(Counter)
    for group, split in assignments:
        split_counts[group][split] += 1
    for sizes in split_counts.values():
        assert (sizes["train"], sizes["val"], sizes["test"]) == expected_split_sizes(
            sizes.total()
        )
