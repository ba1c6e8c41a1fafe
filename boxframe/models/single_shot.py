"""Load small single-shot detectors from checkpoint weights and apply each run's detector to its images."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.formats.pixels import resize, normalize_pixels
from boxframe.functions.boxes import CORNERS
from boxframe.functions.numbers import ceil_div
from boxframe.operators import greedy
from boxframe.operators.decoding import MAX_PIXELS, as_pixels, decode_images
from boxframe.operators.detections import MAX_DETECTIONS, MAX_OVERLAP
from boxframe.operators.images import attach_images_before_shuffle
from boxframe.operators.screening import REASON_COLUMN, flag_invalid_rows
from boxframe.operators.skew import repartition_by_hash, skew_join
from boxframe.sources.tables import RUN_KEY
from boxframe.tasks import flat_map
from boxframe.workspace import materialize

NETWORK_COLUMNS = ("input_size", "label_ids", "anchors", "layers")
DETECTION_FIELD_TYPES = {
    "anchor_no": "BIGINT",
    "label_id": "BIGINT",
    **dict.fromkeys(("score", *CORNERS), "DOUBLE"),
}
MIN_SCORE = 1e-8

# Box coder scale factors: centre offsets and log sizes are divided by these when decoding.
_CENTRE_SCALE, _SIZE_SCALE = 10, 5
_IMAGES_PER_PARTITION = 128
# Boxes kept by non-maximum suppression (NMS) are nearly always among this many top candidates, avoiding a full sort.
_MAX_CANDIDATES = 5 * MAX_DETECTIONS


def is_valid_network() -> Column:
    """Check that a ``checkpoint_weights`` row has complete, finite values and consistent layer and anchor shapes."""

    def all_finite(array_expr: str) -> str:
        return f"size({array_expr}) > 0 AND forall({array_expr}, value -> abs(value) < double('inf'))"

    in_channels = "if(n = 0, 3, size(get(layers, n - 1).bias))"
    conditions = [
        "input_size > 0 AND size(label_ids) > 0 AND size(layers) > 0",
        "size(array_distinct(array_compact(label_ids))) = size(label_ids)",
        all_finite("concat(anchors.width, anchors.height)"),
        "forall(anchors, anchor -> anchor.width > 0 AND anchor.height > 0)",
        f"""forall(transform(layers, (layer, n) ->
            layer.kernel % 2 = 1 AND layer.stride > 0 AND {all_finite("layer.weights")} AND {all_finite("layer.bias")}
            AND size(layer.weights) = pow(layer.kernel, 2) * size(layer.bias) * {in_channels}), fits -> fits)""",
        "size(try_element_at(layers, -1).bias) = size(anchors) * (4L + size(label_ids))",
    ]
    return F.expr(f"({' AND '.join(conditions)}) IS TRUE")


class SingleShotNetwork:
    """A convolutional network whose final feature map holds box offsets and per-class logits for each anchor."""

    def __init__(
        self,
        input_size: int,
        label_ids: list[int],
        anchors: list[dict],
        layers: list[dict],
    ):
        self._input_size = input_size
        self._class_order = np.argsort(label_ids)
        self._label_ids = np.sort(label_ids)
        self._shapes = np.array(
            [[anchor["width"], anchor["height"]] for anchor in anchors]
        )
        self._layers = [
            (
                layer["kernel"],
                layer["stride"],
                np.reshape(layer["weights"], (len(layer["bias"]), -1)).T,
                layer["bias"],
            )
            for layer in layers
        ]

    def detect(self, pixels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return one array per ``DETECTION_FIELD_TYPES`` field for the top boxes after NMS, highest score first."""
        boxes, scores = self._candidates(self._grid(pixels))
        valid_indices = np.flatnonzero(
            (scores > MIN_SCORE) & (boxes[2:] > boxes[:2]).all(axis=0)[:, None]
        )
        for n_candidates in (_MAX_CANDIDATES, len(valid_indices)):
            anchors, classes = np.divmod(
                valid_indices[_top_k_indices(scores.take(valid_indices), n_candidates)],
                scores.shape[1],
            )
            keep_indices = greedy.suppress_top_k(
                classes, boxes.take(anchors, axis=1), MAX_OVERLAP, MAX_DETECTIONS
            )
            if len(keep_indices) == MAX_DETECTIONS or len(anchors) == len(
                valid_indices
            ):
                break
        anchors = anchors[keep_indices]
        classes = classes[keep_indices]
        return (
            anchors,
            self._label_ids[classes],
            scores[anchors, classes],
            *boxes.take(anchors, axis=1),
        )

    def _grid(self, pixels: np.ndarray) -> np.ndarray:
        features = normalize_pixels(
            resize(pixels, self._input_size, self._input_size).astype(float)
        )
        for layer_index, (kernel, stride, weights, bias) in enumerate(self._layers):
            padded_size = len(features) + kernel - 1
            interior = slice(kernel // 2, kernel // 2 + len(features))
            padded = np.zeros((padded_size, padded_size, features.shape[2]))
            padded[interior, interior] = (
                np.maximum(features, 0) if layer_index else features
            )
            patches = np.lib.stride_tricks.sliding_window_view(
                padded, (kernel, kernel, padded.shape[2])
            )
            patches = patches[::stride, ::stride]
            features = patches.reshape(*patches.shape[:2], -1) @ weights + bias
        return features

    def _candidates(self, feature_map: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid_size = len(feature_map)
        outputs = feature_map.reshape(grid_size * grid_size, len(self._shapes), -1)
        cell_centres = (
            np.column_stack(
                np.divmod(np.arange(grid_size * grid_size), grid_size)[::-1]
            )[:, None]
            + 0.5
        ) / grid_size
        centres = cell_centres + self._shapes * outputs[..., [1, 0]] / _CENTRE_SCALE
        with np.errstate(over="ignore"):
            half_sizes = self._shapes * np.exp(outputs[..., [3, 2]] / _SIZE_SCALE) / 2
            scores = 1 / (1 + np.exp(-outputs[..., 4 + self._class_order]))
        boxes = np.concatenate(
            [centres - half_sizes, centres + half_sizes], axis=2
        ).clip(0, 1)
        return boxes.reshape(-1, 4).T, scores.reshape(-1, len(self._label_ids))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, including ties. Equal scores keep their input order."""
    threshold = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
    top_indices = np.flatnonzero(scores >= threshold)
    return top_indices[np.argsort(-scores[top_indices], kind="stable")]


def run_inference(
    run_images: DataFrame,
    networks: DataFrame,
    image_files: DataFrame,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Return ``DETECTION_FIELD_TYPES`` arrays, or a failure ``reason``, for each distinct ``run_id`` and ``path``.

    Runs without a network are skipped. Each run's images are hashed into buckets, so a large run is spread over many
    tasks. Its weights are shuffled once per bucket, as a row sorted before that bucket's images.
    """
    bucket_counts = run_images.groupBy(*RUN_KEY).agg(
        ceil_div(F.count("*"), _IMAGES_PER_PARTITION).alias("n_parts")
    )
    networks = materialize(networks.join(bucket_counts, list(RUN_KEY)), "networks")
    bucketed = skew_join(
        run_images, networks.select(*RUN_KEY, "step", "n_parts"), RUN_KEY, "inner"
    )
    bucketed = materialize(
        bucketed.selectExpr(
            *RUN_KEY, "step", "path", "pmod(xxhash64(path), n_parts) AS part"
        ),
        "listed",
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    network_rows = networks.select(
        *RUN_KEY, bucket_ids.alias("part"), F.struct(*NETWORK_COLUMNS).alias("network")
    )

    rows = repartition_by_hash(
        attach_images_before_shuffle(bucketed, image_files).unionByName(
            network_rows, allowMissingColumns=True
        ),
        *RUN_KEY,
        "part",
    )
    rows = flag_invalid_rows(
        rows.sortWithinPartitions(*RUN_KEY, "part", F.isnull("network")),
        missing_image=F.isnull("content"),
    )
    current_network = None

    def process_row(
        weights: dict | None, raster: bytes | None, reason: str | None
    ) -> Iterator[tuple]:
        nonlocal current_network
        if weights:
            current_network = SingleShotNetwork(**weights)
        else:
            yield reason, *(
                [None] * len(DETECTION_FIELD_TYPES)
                if reason
                else current_network.detect(as_pixels(raster))
            )

    output_schema = ", ".join(
        [
            f"{REASON_COLUMN} STRING",
            *(
                f"{name} ARRAY<{sql_type}>"
                for name, sql_type in DETECTION_FIELD_TYPES.items()
            ),
        ]
    )
    decoded = decode_images(rows, max_pixels)
    return flat_map(
        decoded,
        process_row,
        ["network", "raster", REASON_COLUMN],
        output_schema,
        keep=[*RUN_KEY, "step", "path"],
    )
