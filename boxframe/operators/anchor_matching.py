"""Match boxes to the anchor grids of a single-shot detector without enumerating all of an image's anchors."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS


@dataclass(frozen=True)
class AnchorGridConfig:
    """Anchor layout for a square input of ``side`` pixels: a grid per stride, with an anchor per cell, scale and ratio."""

    side: int = 640
    strides: Sequence[int] = (8, 16, 32, 64, 128)
    scales: Sequence[float] = (4, 4 * math.sqrt(2))
    ratios: Sequence[float] = (1, 2, 0.5)

    def shapes(self) -> Column:
        """Return an array with the ``stride``, ``x_size`` and ``y_size`` of each anchor shape, in pixels."""
        shapes = [
            {
                "stride": stride,
                "x_size": stride * scale * ratio**0.5,
                "y_size": stride * scale / ratio**0.5,
            }
            for stride, scale, ratio in itertools.product(
                self.strides, self.scales, self.ratios
            )
        ]
        return F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in shape.items()))
                for shape in shapes
            )
        )


def compute_anchor_coverage(
    boxes: DataFrame,
    config: AnchorGridConfig = AnchorGridConfig(),
    min_overlap: float = 0.5,
) -> DataFrame:
    """Return ``best_iou`` over all anchors and the ``n_anchors`` assigned, for each distinct valid box of a ``path``.

    An anchor is assigned to the box in its image with the highest IoU, if that is at least ``min_overlap``. Ties go to
    the box whose coordinates sort first. For each shape, the best anchor is in the cell containing the box's centre.
    Neighbouring cells are searched only if that anchor meets the threshold, so the cost scales with the number of
    boxes rather than the number of anchors.
    """
    box_key = ["path", *CORNERS]
    box_min, box_max = (
        {axis: F.col(f"{axis}{bound}") * config.side for axis in "xy"}
        for bound in ("min", "max")
    )
    anchor_size = {axis: F.col(f"{axis}_size") for axis in "xy"}
    stride = F.col("stride")
    last_cell = F.ceil(config.side / stride) - 1
    area_sum = (box_max["x"] - box_min["x"]) * (
        box_max["y"] - box_min["y"]
    ) + anchor_size["x"] * anchor_size["y"]

    def overlap_length(axis: str, cell: Column) -> Column:
        centre = (cell + 0.5) * stride
        half_size = anchor_size[axis] / 2
        return F.greatest(
            F.least(box_max[axis], centre + half_size)
            - F.greatest(box_min[axis], centre - half_size),
            F.lit(0),
        )

    def compute_iou(cells: dict[str, Column]) -> Column:
        intersection = overlap_length("x", cells["x"]) * overlap_length("y", cells["y"])
        return intersection / (area_sum - intersection)

    centre_cell = {
        axis: F.least(F.floor((box_min[axis] + box_max[axis]) / 2 / stride), last_cell)
        for axis in "xy"
    }

    def explode_candidate_cells(axis: str, other_axis: str) -> Column:
        min_length = (
            area_sum
            * (min_overlap / (1 + min_overlap))
            / overlap_length(other_axis, centre_cell[other_axis])
        )
        first = F.floor((box_min[axis] + min_length - anchor_size[axis] / 2) / stride)
        last = F.floor((box_max[axis] - min_length + anchor_size[axis] / 2) / stride)
        return F.explode(
            F.sequence(F.greatest(first, F.lit(0)), F.least(last, last_cell))
        )

    box_shape_pairs = (
        boxes.select(*box_key).distinct().select("*", F.inline(config.shapes()))
    )
    box_shape_pairs = box_shape_pairs.withColumn("best_iou", compute_iou(centre_cell))
    candidate_matches = (
        box_shape_pairs.filter(F.col("best_iou") >= min_overlap)
        .withColumn("x", explode_candidate_cells("x", "y"))
        .withColumn("y", explode_candidate_cells("y", "x"))
        .withColumn("iou", compute_iou({axis: F.col(axis) for axis in "xy"}))
        .filter(F.col("iou") >= min_overlap)
    )
    by_anchor = candidate_matches.groupBy(
        "path", "stride", "x_size", "y_size", "x", "y"
    )
    assignments = (
        by_anchor.agg(F.min(F.struct(-F.col("iou"), *CORNERS)).alias("box"))
        .select("path", "box.*")
        .select(*box_key)
    )
    return (
        box_shape_pairs.select(*box_key, "best_iou")
        .unionByName(assignments, allowMissingColumns=True)
        .groupBy(*box_key)
        .agg(
            F.max("best_iou").alias("best_iou"),
            F.count_if(F.isnull("best_iou")).alias("n_anchors"),
        )
    )
