"""Bounding box geometry. Coordinates are normalized by image width and height, with the origin at the top left."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxframe.functions.numbers import is_finite, array_sum

CORNERS = ("xmin", "ymin", "xmax", "ymax")


def has_finite_corners() -> Column:
    return is_finite(*CORNERS)


def is_valid_box() -> Column:
    """Check that a row's box has positive area and lies within the image bounds."""
    return F.expr(
        "0 <= xmin AND xmin < xmax AND xmax <= 1 AND 0 <= ymin AND ymin < ymax AND ymax <= 1"
    )


def polygon_extent(points: Column) -> Column:
    """Return a polygon's unclipped bounding box, or null if the polygon is empty or has a non-finite point."""
    xs, ys = points["x"], points["y"]
    is_valid = (F.size(points) > 0) & F.forall(
        points, lambda point: is_finite(point["x"], point["y"])
    )
    corners = (F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))
    return F.when(
        is_valid,
        F.struct(*(value.alias(name) for name, value in zip(CORNERS, corners))),
    )


def box_area(box: Column) -> Column:
    """Return the signed area of a box in double precision."""
    xmin, ymin, xmax, ymax = (box[name].cast("double") for name in CORNERS)
    return (xmax - xmin) * (ymax - ymin)


def intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the IoU of two boxes, or 0 if either is degenerate or inverted."""
    width, height = (
        F.least(box_a[f"{axis}max"], box_b[f"{axis}max"])
        - F.greatest(box_a[f"{axis}min"], box_b[f"{axis}min"])
        for axis in "xy"
    )
    iou = F.try_divide(
        width * height, box_area(box_a) + box_area(box_b) - width * height
    )
    return F.when(
        (width > 0) & (height > 0) & (F.nanvl(iou, F.lit(0.0)) > 0), iou
    ).otherwise(0.0)


def area_sum(boxes: Column | str) -> Column:
    return array_sum(boxes, box_area, "double")


def with_corners(box: Column, **corners: Column) -> Column:
    """Replace the given coordinates of a box, preserving its other fields."""
    for name, value in corners.items():
        box = box.withField(name, value)
    return box


def mirror_box(box: Column) -> Column:
    return with_corners(box, xmin=1 - box["xmax"], xmax=1 - box["xmin"])


def scale_box(box: Column, x_factor: Column, y_factor: Column) -> Column:
    factors = dict(zip(CORNERS, (x_factor, y_factor, x_factor, y_factor)))
    return with_corners(
        box, **{name: box[name] * factor for name, factor in factors.items()}
    )


def coverage_ratio(
    box: Column, window: Column, width: Column, height: Column
) -> Column:
    """Return the fraction of a box's area inside a pixel ``window`` (x, y, w, h), or 0 for a degenerate box."""
    left, top, right, bottom = _to_pixel_coords(box, width, height)
    inner_left, inner_top, inner_right, inner_bottom = _clip_to_window(
        box, window, width, height
    )
    area = (right - left) * (bottom - top)
    overlaps = (inner_right > inner_left) & (inner_bottom > inner_top) & ~F.isnan(area)
    return F.when(
        overlaps,
        F.try_divide((inner_right - inner_left) * (inner_bottom - inner_top), area),
    ).otherwise(0.0)


def crop_box_to_window(
    box: Column, window: Column, width: Column, height: Column
) -> Column:
    """Clip a box to a pixel ``window`` (x, y, w, h) and normalize its coordinates to that window."""
    left, top, right, bottom = _clip_to_window(box, window, width, height)
    x, y, w, h = (window[name] for name in "xywh")
    return with_corners(
        box,
        xmin=(left - x) / w,
        ymin=(top - y) / h,
        xmax=(right - x) / w,
        ymax=(bottom - y) / h,
    )


def _to_pixel_coords(box: Column, width: Column, height: Column) -> list[Column]:
    return [
        box[name] * size for name, size in zip(CORNERS, (width, height, width, height))
    ]


def _clip_to_window(
    box: Column, window: Column, width: Column, height: Column
) -> list[Column]:
    left, top, right, bottom = _to_pixel_coords(box, width, height)
    x, y, w, h = (window[name] for name in "xywh")
    return [
        F.greatest(left, x),
        F.greatest(top, y),
        F.least(right, x + w),
        F.least(bottom, y + h),
    ]
