"""Small input tables of edge-case rows. All data, including the corrupt files, is synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common.
"""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np

from boxframe.operators.metrics import MEAN_AP_TAG
from boxframe.operators.packing import PACKED_COLUMNS
from tests.support.evaluation import BBOX_COLUMNS
from tests.support.files import (
    encode_bmp,
    encode_csv,
    encode_event,
    encode_example,
    encode_tfrecords,
    encode_png,
)

# Shortly before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 0)
VERSIONS = [("plain", 1), ("plain", 2), ("007", 1), ("a/b c%20=*", 1), ("", 3)]
CLASSES = ["cat", "Cat", "tür", "two words"]
NAMES = [
    *CLASSES,
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "#1",
    "007",
    "it's\t",
]
IMAGE_PATHS = [
    f"gs://made-up/dir {number % 3}/a+b%20,{number // 3}.jpg" for number in range(14)
]
MISSING_IMAGE_PATHS = ["gs://made-up/nowhere.png", "", None]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    images = _random_image_files(rng)
    return {
        "label_map": list(enumerate(CLASSES, 1)),
        "image_files": images,
        "boxes": _shuffle_with_duplicates(
            rng, [_random_box_row(rng) for _ in range(260)]
        ),
        "detections": _shuffle_with_duplicates(
            rng, [_random_detection(rng, det_id) for det_id in range(1200)]
        ),
        "annotated_files": _shuffle_with_duplicates(
            rng, [_random_annotated_file(rng, file_id) for file_id in range(160)]
        ),
        "version_tags": [
            (*version, pos, *tag)
            for version in VERSIONS[:-1]
            for pos, tag in enumerate(_random_tags(rng))
        ],
        "server_pages": _shuffle_with_duplicates(
            rng, [_random_response(rng, request_id) for request_id in range(70)]
        ),
        "job_requests": [_random_request(rng, run_id) for run_id in range(45)],
        "job_files": [
            row for run_id in range(4) for row in _random_run_files(rng, run_id, images)
        ],
        "metric_events": _shuffle_with_duplicates(
            rng, [_random_metric_event(rng, position) for position in range(150)]
        ),
        "run_checkpoints": _shuffle_with_duplicates(
            rng, [_random_checkpoint(rng) for _ in range(60)]
        ),
        "status_updates": _shuffle_with_duplicates(
            rng, [_random_status_update(rng, seq) for seq in range(130)]
        ),
    }


def _choose_with_outliers(rng, typical_values, outliers, outlier_rate=0.12):
    return rng.choice(outliers if rng.random() < outlier_rate else typical_values)


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return START_TIME + timedelta(
        hours=rng.choice([0, 0.5, 1, 1.5, 2, 3, 4.25, 24, 25, 26, 49])
    )


def _random_bbox(rng):
    xs, ys = (
        sorted(rng.sample([0.0, 0.25, 0.5, 0.625, 0.75, 1.0], 2)) for _ in range(2)
    )
    outliers = [None, math.nan, math.inf, -0.0, -0.25, 0.5, 37.0]
    return [
        _choose_with_outliers(rng, [value], outliers, 0.04)
        for value in (xs[0], ys[0], xs[1], ys[1])
    ]


def _random_image_files(rng):
    np_rng = np.random.default_rng(rng.randrange(1000))
    sizes = [
        (9, 12),
        (1, 1),
        (30, 7),
        (5, 41),
        (24, 32),
        (3, 8),
        (16, 16),
        (20, 25),
        (11, 13),
        (260, 330),
    ]
    pixels = [np_rng.integers(0, 256, (*size, 3), np.uint8) for size in sizes]
    valid_images = [
        encode_png(image, range(5)) if n % 2 else encode_bmp(image, n > 4)
        for n, image in enumerate(pixels)
    ]
    contents = [
        *valid_images,
        valid_images[7][:200],
        valid_images[0][:7],
        b"",
        b"<html>gone</html>",
    ]
    return [
        (path, _random_timestamp(rng), content)
        for path, content in zip(IMAGE_PATHS, contents, strict=True)
    ] + [
        ("no-folder", _random_timestamp(rng), valid_images[0]),
        ("gs://made-up/", _random_timestamp(rng), valid_images[1]),
    ]


def _random_box_row(rng):
    split = _choose_with_outliers(
        rng, ["TRAIN", "VALIDATION", "VALIDATION", "TEST"], ["train", "VAL", None]
    )
    label = _choose_with_outliers(rng, CLASSES, [None, "", "cat ", "a;b", "tür"])
    return (
        _choose_with_outliers(rng, IMAGE_PATHS, MISSING_IMAGE_PATHS),
        split,
        label,
        *_random_bbox(rng),
        _random_timestamp(rng),
    )


def _random_detection(rng, det_id):
    is_hot_key = det_id % 2
    run_id, path = (
        (0, IMAGE_PATHS[0])
        if is_hot_key
        else (rng.randrange(4), rng.choice(IMAGE_PATHS))
    )
    if det_id % 100 == 0:
        run_id, path = 9, "gs://made-up/without-truth.png"
    label_id = _choose_with_outliers(rng, range(1, 9 if is_hot_key else 5), [None, 99])
    score = _choose_with_outliers(
        rng,
        [0.05, 0.15, 0.35, 0.5, 0.55, 0.7, 0.95, 1.0, rng.random()],
        [None, math.nan, math.inf, 0.0],
    )
    return (
        det_id,
        run_id,
        path,
        label_id,
        score,
        *_random_bbox(rng),
        _random_timestamp(rng),
    )


def _random_tags(rng):
    tag_ids = [
        "t0",
        "t1",
        "t2",
        "t3",
        *rng.sample(["t1", "t8", "t9"], rng.randrange(3)),
    ]
    return [
        (
            tag_id,
            _choose_with_outliers(rng, [class_id], [None, 1, 40]),
            _choose_with_outliers(rng, NAMES, [None, ""]),
        )
        for class_id, tag_id in enumerate(tag_ids, 1)
    ]


def _random_file_tags(rng, polygon_key, outlier_coords):
    def random_list(make_item, max_length, outlier_rate=0.08):
        return _choose_with_outliers(
            rng,
            [[make_item() for _ in range(rng.randint(1, max_length))]],
            [None, [], [None]],
            outlier_rate,
        )

    def random_point():
        return {
            axis: _choose_with_outliers(
                rng, [0.0, 5e-05, 0.3, 0.75, 1.0], outlier_coords, 0.02
            )
            for axis in "xy"
        }

    def random_tag():
        return {
            "id": _choose_with_outliers(
                rng, ["t0", "t1", "t2", "t3"], ["unknown", None], 0.04
            ),
            "name": _choose_with_outliers(rng, NAMES, [None, "", "a;b"], 0.08),
            "annotations": random_list(
                lambda: {polygon_key: random_list(random_point, 4, 0.03)}, 3
            ),
        }

    return random_list(random_tag, 3)


def _random_annotated_file(rng, file_id):
    tags = _random_file_tags(
        rng, "bounding_poly", [None, math.nan, -math.inf, -0.1, 1.5]
    )
    if file_id == 0:
        dense_annotations = [
            {"bounding_poly": [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": size / 60}]}
            for size in range(60)
        ]
        tags = [
            {"id": "t0", "name": name, "annotations": dense_annotations}
            for name in "ab"
        ]
    return (
        file_id,
        *rng.choice(VERSIONS),
        _choose_with_outliers(rng, IMAGE_PATHS, MISSING_IMAGE_PATHS),
        _choose_with_outliers(rng, NAMES, [None]),
        tags,
    )


def _random_response(rng, request_id):
    endpoint = _choose_with_outliers(
        rng, ["files", "files", "tags"], ["versions"], 0.05
    )
    files = [
        {
            "url": _choose_with_outliers(rng, IMAGE_PATHS, MISSING_IMAGE_PATHS),
            "name": _choose_with_outliers(rng, NAMES, [None, ""]),
            "extra": {"files": []},
            "tags": _random_file_tags(rng, "boundingPoly", [None, -0.1, 2]),
        }
        for _ in range(rng.randrange(7))
    ]
    data = {
        "files": files,
        "total": _choose_with_outliers(rng, [0, 10, 11, 45], [None, -1, "many"], 0.3),
    }
    if endpoint == "tags":
        data = {
            "tags": [
                dict(zip(("id", "labelMapId", "name"), tag))
                for tag in _random_tags(rng)
            ]
            + [{}]
        }
    body = json.dumps(
        {"data": data}, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        body + " 1",
        f"[{body}]",
        "null",
    ]
    malformed_bodies += [
        '{"data":null}',
        '{"data":{"files":{},"tags":"none"}}',
        "{'data':{'files':[],'tags':[]}}",
    ]
    limit = _choose_with_outliers(rng, [10], [None, 0, 20])
    offset = _choose_with_outliers(rng, [0, 10, 20, 40], [None, -10, 5, 900])
    status = _choose_with_outliers(rng, [200], [None, 503])
    request = request_id, *rng.choice(VERSIONS), endpoint, limit, offset
    return (
        *request,
        _random_timestamp(rng),
        status,
        _choose_with_outliers(rng, [body], malformed_bodies, 0.25),
    )


def _random_request(rng, run_id):
    parent_overrides = {0: None, 30: 30, 31: 32, 32: 31, 33: 31}
    parent_id = parent_overrides.get(
        run_id,
        run_id - 1 if run_id < 22 else rng.choice([None, 777, rng.randrange(45)]),
    )
    return (
        run_id,
        _choose_with_outliers(rng, ["train", "retrain", "convert"], ["Train"]),
        *_choose_with_outliers(
            rng, VERSIONS, [("silent", 1), ("brief", 1), ("brief", 2)], 0.3
        ),
        _random_timestamp(rng),
        rng.choice(["high-accuracy", "faster-prediction", "balanced", None]),
        rng.choice(["cloud", "edge", "edge", "EDGE", None]),
        rng.choice([None, 1, 3, 5, 7, 1000]),
        parent_id,
        rng.choice(["gs://made-up/model", "", None]),
        rng.choice(["gs://made-up/model.tflite", None]),
    )


def _random_scalars(rng):
    tags = [MEAN_AP_TAG, MEAN_AP_TAG, "Loss/total_loss", None]
    values = [0.0, -0.5, 0.25, 0.5, 0.75, math.nan, None]
    return _choose_with_outliers(
        rng,
        [[(rng.choice(tags), rng.choice(values)) for _ in range(rng.randrange(4))]],
        [None],
    )


def _step(rng):
    return rng.choice([0, 90, 10_000, 20_000, 30_000, 50_000, 2**20, 3_000_000, 10**12])


def _random_metric_event(rng, position):
    run_id = rng.randrange(8)
    values = _random_scalars(rng)
    file = f"run-{run_id}/{rng.choice('aBé')}"
    return (
        run_id,
        file,
        position,
        _random_timestamp(rng),
        _step(rng),
        None if values is None else (values,),
    )


def _random_checkpoint(rng):
    invalid_suffixes = ["best", "5_temp", "5\n", "9" * 19, "", "1/ckpt-2"]
    suffix = _choose_with_outliers(
        rng, [_step(rng), f"000{_step(rng)}"], invalid_suffixes, 0.25
    )
    return (
        rng.randrange(9),
        f"gs://made-up/{rng.choice('ab')}/ckpt-{suffix}",
        rng.choice([START_TIME, None]),
    )


def _random_status_update(rng, seq):
    steps = ["createDataset", "startTrainingJob", "evaluate", "done"]
    step = rng.choice(steps)
    args = [
        rng.choice(["a", "a=", "B", "é", "tfjsUri", "tfliteUri", "", None])
        for _ in range(rng.randrange(9))
    ]
    version = _choose_with_outliers(
        rng, VERSIONS, [("brief", version_id) for version_id in range(15)], 0.4
    )
    timestamp = _random_timestamp(rng)
    new_step = _choose_with_outliers(rng, [step], [None, "other", *steps], 0.4)
    return (
        seq,
        *version,
        timestamp,
        step,
        new_step,
        _choose_with_outliers(rng, [args], [None]),
    )


def _random_packed_row(rng):
    n_boxes = rng.randrange(4)
    labels = [rng.choice(NAMES) for _ in range(n_boxes)]
    n_ids = _choose_with_outliers(rng, [n_boxes], [2], 0.06)
    ids = [
        _choose_with_outliers(rng, ["1", "2", "3.0", "007"], ["3.5", "x", ""], 0.06)
        for _ in range(n_ids)
    ]
    valid_coords = ["0.25", "5e-05", "1", ".5"]
    invalid_coords = ["None", "inf", "1d"]
    coords = [
        [_choose_with_outliers(rng, valid_coords, invalid_coords, 0.02) for _ in labels]
        for _ in BBOX_COLUMNS
    ]
    row = [
        _choose_with_outliers(rng, IMAGE_PATHS, MISSING_IMAGE_PATHS),
        rng.choice(NAMES),
        *map(";".join, [labels, ids, *coords]),
    ]
    return dict(zip(PACKED_COLUMNS, row))


def _random_example(rng, images):
    path, _, content = rng.choice(images)
    boxes = [
        [value or 0.0 for value in _random_bbox(rng)]
        for _ in range(rng.choice([0, 1, 2, 3, 130]))
    ]
    features = {
        "image/height": [24],
        "image/width": [32],
        "image/filename": [path.encode()],
        "image/source_id": ["é".encode()],
        "image/encoded": [content],
        "image/format": [b"PNG"],
        **{
            f"image/object/bbox/{name}": list(values)
            for name, values in zip(BBOX_COLUMNS, zip(*boxes))
        },
        "image/object/class/text": [rng.choice(NAMES).encode() for _ in boxes],
        "image/object/class/label": [rng.choice([1, 300, -1]) for _ in boxes],
        "note": [b"\xff"],
    }
    names = rng.sample(
        list(features), len(features) - _choose_with_outliers(rng, [0], [1, 2], 0.3)
    )
    return encode_example({name: features[name] for name in names})


def _maybe_corrupt(rng, content):
    offset = rng.randrange(len(content))
    bit_flipped = (
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
    )
    return _choose_with_outliers(
        rng, [content], [b"", content[:offset], bit_flipped, content + b"\0"], 0.4
    )


def _random_run_files(rng, run_id, images):
    def random_csv(header, columns):
        packed_rows = [_random_packed_row(rng) for _ in range(rng.randrange(16))]
        rows = [[row.get(name, "1") for name in columns] for row in packed_rows]
        rows = [
            _choose_with_outliers(rng, [row], [row[:2], [*row, "surplus"], []], 0.08)
            for row in _shuffle_with_duplicates(rng, rows)
        ]
        return encode_csv(header, *rows, line_end=rng.choice(["\n", "\r\n"]))

    files = {}
    for page, columns in enumerate(
        [
            PACKED_COLUMNS,
            ["batch", *PACKED_COLUMNS[::-1]],
            ["path", *PACKED_COLUMNS[2:]],
        ]
    ):
        files[f"dataset/all/files-{page}.csv"] = random_csv(columns, columns)
    for name in ("train.csv", "val.csv", "test.csv", "test.csv.bak"):
        files[f"split/{name}"] = random_csv(
            [column.upper() for column in PACKED_COLUMNS], PACKED_COLUMNS
        )
    extra_tags = [
        ["t5", "3.0", "x"],
        ["t6", "007", "x"],
        ["t7", "9" * 19, "x"],
        ["t8", "4"],
    ]
    tags = _random_tags(rng) + extra_tags if run_id else []
    files["dataset/tag_map.csv"] = encode_csv(["id", "labelMapId", "name"], *tags)
    shards = [
        "train-00000-of-00002",
        "train-00001-of-00002",
        "train-00000-of-00003",
        "val-00001-of-00001",
        "loose",
    ]
    for name in rng.sample(shards, 4):
        examples = [_random_example(rng, images) for _ in range(5)]
        files[f"records/{name}.tfrecords"] = _maybe_corrupt(
            rng, encode_tfrecords(*examples)
        )
    for name in (
        "eval_0/events.out.tfevents.1",
        "eval_0/events.out.tfevents.2",
        "train/events.out.tfevents.1",
    ):
        events = [
            encode_event(
                _step(rng), _random_scalars(rng), rng.choice([1.74e9, math.nan, 1e300])
            )
            for _ in range(12)
        ]
        files[f"model/{name}"] = _maybe_corrupt(rng, encode_tfrecords(*events))
    for name in (
        "dataset/all/files-x.csv",
        "records/val-00000-of-00001.tfrecords.tmp",
        "old/tag_map.csv",
    ):
        files[name] = b""
    return [
        (f"gs://made-up/run {run_id}/{name}", run_id, START_TIME, content)
        for name, content in files.items()
    ]
