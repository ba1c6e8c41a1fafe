"""Error analysis and score calibration for matched detections. All results use the first IoU threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.numbers import array_sum
from boxframe.functions.thresholds import ThresholdGrid
from boxframe.operators.detections import is_matched, is_truth
from boxframe.operators.skew import top_k
from boxframe.sources.tables import RUN_KEY

# Min-max formula for isotonic regression: the fit at band i is the max over first <= i of the min over last >= i
# of the precision of bands first..last. `sums` holds cumulative sums with a leading zero.
_ISOTONIC_FIT_EXPR = """
    array_max(transform(slice(sums, 1, i + 1), before ->
        array_min(transform(slice(sums, i + 2, size(sums)), upto ->
            (upto.n_hits - before.n_hits) / (upto.n_detections - before.n_detections)))))"""
_CUMULATIVE_SUMS_EXPR = """
    aggregate(bands, array(named_struct('n_detections', 0L, 'n_hits', 0L)), (sums, band) ->
        array_append(sums, named_struct('n_detections', element_at(sums, -1).n_detections + band.n_detections,
                                        'n_hits', element_at(sums, -1).n_hits + band.n_hits)))"""


def find_best_threshold(
    matches: DataFrame,
    grid: ThresholdGrid = ThresholdGrid(),
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Return the score threshold that maximizes F1, and its counts, for each group with ground truth.

    Ties go to the lowest threshold.
    """
    histograms_df = _aggregate_score_bands(matches, grid, by).filter("n_truth > 0")
    passing_bands = F.filter(
        "bands", lambda band: band["band"] >= F.col("threshold_no")
    )
    count_exprs = {
        name: array_sum(passing_bands[name], lambda count: count)
        for name in ("n_detections", "n_hits")
    }
    f1_curve_df = (
        histograms_df.withColumn("threshold_no", F.explode(grid.numbers()))
        .withColumns(count_exprs)
        .select(
            *by,
            grid.percent(F.col("threshold_no")).alias("score_pct"),
            "n_truth",
            *count_exprs
        )
        .withColumn("f1", F.expr("2 * n_hits / (n_detections + n_truth)"))
    )
    return top_k(f1_curve_df, 1, by, [F.desc("f1"), "score_pct"], "place").drop("place")


def calibrate_scores(
    matches: DataFrame,
    grid: ThresholdGrid = ThresholdGrid(),
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Estimate the ``probability`` of a true positive for each non-empty score band using isotonic regression."""
    histograms_df = _aggregate_score_bands(matches, grid, by).withColumn(
        "sums", F.expr(_CUMULATIVE_SUMS_EXPR)
    )
    bands_df = histograms_df.select(
        *by, "sums", F.posexplode("bands").alias("i", "counts")
    )
    return bands_df.select(
        *by, "counts.*", F.expr(_ISOTONIC_FIT_EXPR).alias("probability")
    )


def class_confusion(matches: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute confusion matrix counts from class-agnostic matches. A null class means the box was unmatched."""
    cases_df = matches.filter(~(is_truth() & is_matched()))
    truth_id = F.when(is_truth(), F.col("label_id")).otherwise(F.col("partner_id"))
    detected_id = F.when(~is_truth(), F.col("label_id"))
    by_class_pair = cases_df.groupBy(
        *by, truth_id.alias("truth_id"), detected_id.alias("detected_id")
    )
    return by_class_pair.agg(F.count("*").alias("n_cases"))


def hardest_images(
    matches: DataFrame, k: int = 10, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return each group's ``k`` images with the most false positives and false negatives combined."""
    errors_by_image = matches.filter(~is_matched()).groupBy(*by, "path")
    counts_df = errors_by_image.agg(
        F.count_if(~is_truth()).alias("n_false"),
        F.count_if(is_truth()).alias("n_missed"),
    )
    ranked_df = top_k(
        counts_df, k, by, [F.expr("n_false + n_missed").desc(), "path"], "place"
    )
    return ranked_df.select(*by, "place", "path", "n_false", "n_missed")


def _aggregate_score_bands(
    matches: DataFrame, grid: ThresholdGrid, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_truth`` and an array of counts per score band, whose length is bounded by the grid."""
    counts_df = matches.groupBy(*by, grid.band("score").alias("band")).agg(
        F.count_if(is_truth()).alias("n_truth"),
        F.count("score").alias("n_detections"),
        F.count_if(~is_truth() & is_matched()).alias("n_hits"),
    )
    band = F.when(F.col("n_detections") > 0, F.struct("band", "n_detections", "n_hits"))
    return counts_df.groupBy(*by).agg(
        F.sum("n_truth").alias("n_truth"),
        F.sort_array(F.collect_list(band)).alias("bands"),
    )
