"""Fit the aspect ratios of a detector's anchor boxes to a dataset."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.workspace import materialize

DEFAULT_ASPECT_RATIOS = (0.5, 1.0, 2.0)


def fit_anchor_ratios(
    boxes: DataFrame,
    initial_ratios: Sequence[float] = DEFAULT_ASPECT_RATIOS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means on log(width / height) and return each cluster's 1-based ``centre``, ``aspect_ratio`` and ``n_boxes``.

    Each iteration scans one materialized column and collects only a count and a mean per cluster to the driver.
    """
    log_ratios = materialize(
        boxes.selectExpr("ln((xmax - xmin) / (ymax - ymin)) AS value"), "aspects"
    )
    clusters = {
        cluster_id: (math.log(ratio), 0)
        for cluster_id, ratio in enumerate(initial_ratios, 1)
    }
    for _ in range(iterations):
        distances = F.array(
            *(F.abs(F.col("value") - centroid) for centroid, _ in clusters.values())
        )
        nearest_cluster = F.array_position(distances, F.array_min(distances))
        cluster_stats = (
            log_ratios.groupBy(nearest_cluster)
            .agg(F.avg("value"), F.count("*"))
            .collect()
        )
        clusters = {
            cluster_id: (centroid, 0) for cluster_id, (centroid, _) in clusters.items()
        }
        clusters |= {
            cluster_id: (mean, count) for cluster_id, mean, count in cluster_stats
        }
    centroids, counts = zip(*clusters.values())
    result = {
        "centre": list(clusters),
        "aspect_ratio": list(map(math.exp, centroids)),
        "n_boxes": counts,
    }
    return boxes.sparkSession.createDataFrame(pa.table(result))
