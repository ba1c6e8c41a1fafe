import math
import time
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxframe.functions.thresholds import ThresholdGrid
from boxframe.operators import detections as post_processing
from boxframe.operators import greedy, precision
from boxframe.operators.detections import (
    PostProcessingConfig,
    get_ground_truth,
    match_detections,
    non_max_suppression,
)
from boxframe.plans import detections, evaluation
from boxframe.sources.tables import read_table
from boxframe.workspace import materialize
from tests.support.evaluation import (
    IOU_THRESHOLDS,
    average_precision,
    evaluate,
    iou,
    survivors,
)
from tests.support.tables import (
    assert_same_rows,
    make_table,
    write_tables,
    read_output_rows,
)

THRESHOLD_PERCENTS = range(5, 100, 5)


def expected_matches(data_dir):
    def matched_iou(run, detection, threshold):
        return (
            iou(detection.box, run.taken[threshold][detection].box)
            if detection in run.taken[threshold]
            else None
        )

    return [
        (
            *detection[:5],
            matched_iou(run, detection, 0.5),
            matched_iou(run, detection, 0.75),
            sum(detection in matches for matches in run.taken.values()),
        )
        for run in evaluate(data_dir)
        for detection in run.kept
    ]


def expected_class_scores(data_dir):
    rows = []
    for run in evaluate(data_dir):
        for label_id in run.classes():
            aps, recalls = zip(
                *(run.class_scores(label_id, threshold) for threshold in IOU_THRESHOLDS)
            )
            n_truth = sum(box.label_id == label_id for box in run.truth)
            rows.append(
                (
                    run.run_id,
                    label_id,
                    n_truth,
                    fmean(aps),
                    aps[0],
                    aps[5],
                    fmean(recalls),
                )
            )
    return rows


def test_non_max_suppression(spark, data_dir):
    expected = [(*detection[:5], *detection.box) for detection in survivors(data_dir)]
    assert_same_rows(detections.non_max_suppression(spark, data_dir), expected)


def test_suppressed_box_does_not_suppress_other_boxes(spark, tmp_path):
    rows = [
        (n, 1, "image", 1, 0.9 - n / 10, 2.0 * n, 0.0, 10.0 + 2 * n, 10.0)
        for n in range(3)
    ]
    nms_df = detections.non_max_suppression(
        spark, write_tables(tmp_path, detections=rows)
    )
    assert_same_rows(nms_df.select("det_id"), [(0,), (2,)])


def test_match_detections(spark, data_dir):
    assert_same_rows(
        evaluation.match_detections(spark, data_dir), expected_matches(data_dir)
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_images_can_span_multiple_arrow_batches(spark, odd_dir, set_conf, batch_rows):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    assert_same_rows(
        evaluation.match_detections(spark, odd_dir), expected_matches(odd_dir)
    )
    nms_df = detections.non_max_suppression(spark, odd_dir).select("det_id")
    assert_same_rows(nms_df, [detection[:1] for detection in survivors(odd_dir)])


@pytest.mark.parametrize("crowd", [5, 100, 400])
def test_pruning_crowded_images_preserves_results(spark, odd_dir, crowd):
    raw_df, boxes_df, label_map_df = (
        read_table(spark, odd_dir, name)
        for name in ("detections", "boxes", "label_map")
    )
    truth_df = get_ground_truth(boxes_df, label_map_df)
    assert_same_rows(
        match_detections(raw_df, truth_df, crowd=crowd),
        match_detections(raw_df, truth_df).collect(),
    )
    assert_same_rows(
        non_max_suppression(raw_df, crowd=crowd), non_max_suppression(raw_df).collect()
    )


def test_matching_avoids_sorting_entire_crowded_image_in_one_task(spark, monkeypatch):
    # The 30,000 highest-scoring boxes are identical, so NMS on the top candidates keeps far fewer boxes than the cap.
    xmin_expr = "if(id < 30000, 0D, double(id))"
    columns = (
        "id AS det_id",
        "1L AS run_id",
        "'image' AS path",
        "1L AS label_id",
        "1 - id / 1e6 AS score",
    )
    box = (
        f"{xmin_expr} AS xmin",
        "0D AS ymin",
        f"{xmin_expr} + 1 AS xmax",
        "1D AS ymax",
    )
    raw_df = materialize(
        spark.range(60_000, numPartitions=4).selectExpr(*columns, *box), "raw"
    )
    sorted_row_counts = []

    def count_and_sort(df, image_key, original_sort=post_processing._image_by_image):
        sorted_row_counts.append(df.count())
        return original_sort(df, image_key)

    def top_k_with_plan_check(*args, original_top_k=post_processing.top_k):
        top_df = original_top_k(*args)
        assert (
            "row_number(), 1000, Partial"
            in top_df._jdf.queryExecution().executedPlan().toString()
        )
        return top_df

    monkeypatch.setattr(post_processing, "_image_by_image", count_and_sort)
    monkeypatch.setattr(post_processing, "top_k", top_k_with_plan_check)
    matches_df = match_detections(raw_df, raw_df.drop("run_id").limit(0)).select(
        "det_id"
    )
    assert_same_rows(matches_df, [(det_id,) for det_id in (0, *range(30_000, 30_099))])
    assert max(sorted_row_counts) <= 1001


def test_nms_processes_100k_disjoint_boxes_within_time_limit():
    rows, columns = np.divmod(np.random.default_rng(0).permutation(100_000), 300)
    start_time = time.process_time()
    boxes = np.array([columns, rows, columns + 0.9, rows + 0.9]) / 400
    keep_mask = greedy.suppress_overlaps(np.zeros(100_000, int), boxes, 0.6, math.inf)
    assert keep_mask.all() and time.process_time() - start_time < 10


@pytest.mark.parametrize("max_overlap", [0.05, 0.3, 0.6, 0.9])
def test_spatial_search_nms_matches_brute_force(max_overlap):
    rng = np.random.default_rng(0)
    starts = rng.integers(-20, 40, (2, 6000)) / 40
    sizes = rng.choice([-0.1, 0, 0.01, 0.1, 0.11, 0.2, 0.5, 3], (2, 6000))
    boxes = np.vstack([starts, starts + sizes])
    groups = rng.choice([0, 0, 0, 5], 6000)
    expected = np.zeros(6000, bool)
    for row in range(6000):
        kept_boxes = boxes[:, expected & (groups == groups[row])]
        expected[row] = not (
            greedy.overlap(kept_boxes, boxes[:, [row]]) > max_overlap
        ).any()
    assert np.array_equal(
        greedy.suppress_overlaps(groups, boxes, max_overlap, math.inf), expected
    )


def test_per_class_and_per_image_caps_apply_separately(spark, tmp_path):
    rows = [
        (n, 1, "image", n // 4, 0.9, float(n), 0.0, n + 1.0, 1.0) for n in range(12)
    ]
    capped_df = detections.cap_detections(
        spark, write_tables(tmp_path, detections=rows), per_class=2, per_image=5
    )
    expected = [(0, 1, 1), (1, 2, 2), (4, 1, 3), (5, 2, 4), (8, 1, 5)]
    assert_same_rows(capped_df.select("det_id", "class_rank", "image_rank"), expected)

    raw_df = make_table(spark, "detections", rows + rows)
    matches_df = match_detections(
        raw_df,
        raw_df.drop("run_id").limit(0),
        post=PostProcessingConfig(per_class=2, per_image=5),
    )
    assert_same_rows(matches_df.select("det_id"), [row[:1] for row in expected])


@pytest.mark.parametrize(
    ("per_class", "third"), [(2, (4, "a", 8, 1, 3)), (3, (3, "a", 7, 3, 3))]
)
def test_caps_ignore_duplicates_and_rank_rows_with_null_or_reused_keys(
    spark, tmp_path, per_class, third
):
    duplicate_rows = [(1, 1, "a", 7, 0.9)] * 5 + [
        (2, 1, "a", 7, 0.9),
        (3, 1, "a", 7, 0.8),
        (4, 1, "a", 8, 0.7),
    ] * 2
    null_key_rows = [(5, None, None, 7, 0.5), (None, None, None, 7, 0.5)] * 2
    same_id_rows = [
        (6, 1, "b", 7, 0.5),
        (6, 1, "b", 8, 0.5),
        (6, 1, "b", 7, 0.4),
        (6, 1, "c", 7, 0.5),
    ]
    invalid_rows = [
        (7, 1, "a", None, 1.0),
        (8, 1, "a", 7, None),
        (9, 1, "a", 7, math.nan),
    ]
    rows = [
        (*row, 0.0, 0.0, 1.0, 1.0)
        for row in duplicate_rows + null_key_rows + same_id_rows + invalid_rows
    ]
    capped_df = detections.cap_detections(
        spark, write_tables(tmp_path, detections=rows), per_class, per_image=3
    )
    expected = [
        (1, "a", 7, 1, 1),
        (2, "a", 7, 2, 2),
        third,
        (None, None, 7, 1, 1),
        (5, None, 7, 2, 2),
    ]
    expected += [
        (6, "b", 7, 1, 1),
        (6, "b", 8, 1, 2),
        (6, "b", 7, 2, 3),
        (6, "c", 7, 1, 1),
    ]
    assert_same_rows(
        capped_df.select("det_id", "path", "label_id", "class_rank", "image_rank"),
        expected,
    )


def test_class_average_precision(spark, data_dir):
    assert_same_rows(
        evaluation.class_average_precision(spark, data_dir),
        expected_class_scores(data_dir),
    )


@pytest.mark.parametrize("large_class", [2, 30])
def test_ranking_large_classes_in_blocks_preserves_results(spark, odd_dir, large_class):
    raw_df, boxes_df, label_map_df = (
        read_table(spark, odd_dir, name)
        for name in ("detections", "boxes", "label_map")
    )
    matches_df = match_detections(raw_df, get_ground_truth(boxes_df, label_map_df))
    sweep_df = precision.sweep_thresholds(matches_df, large_class=large_class)
    assert_same_rows(sweep_df, precision.sweep_thresholds(matches_df).collect())
    scores_df = precision.class_average_precision(matches_df, large_class=large_class)
    columns = ("run_id", "label_id", "n_truth", "ap", "ap_50", "ap_75", "recall")
    assert_same_rows(scores_df.select(*columns), expected_class_scores(odd_dir))


def test_mean_average_precision(spark, data_dir):
    expected = [
        (run.run_id, len(run.classes()), *run.mean_scores())
        for run in evaluate(data_dir)
    ]
    assert_same_rows(evaluation.mean_average_precision(spark, data_dir), expected)


def test_average_recall(spark, data_dir):
    expected = [
        (
            run.run_id,
            threshold,
            fmean(
                run.class_scores(label_id, threshold)[1] for label_id in run.classes()
            ),
        )
        for run in evaluate(data_dir)
        for threshold in IOU_THRESHOLDS
        if run.truth
    ]
    assert_same_rows(evaluation.average_recall(spark, data_dir), expected)


def test_threshold_sweep_matches_per_threshold_evaluation(spark, data_dir):
    expected = [
        (run.run_id, percent, *run.mean_scores())
        for percent in THRESHOLD_PERCENTS
        for run in evaluate(data_dir, percent / 100)
    ]
    assert_same_rows(evaluation.evaluate_score_thresholds(spark, data_dir), expected)


def test_fine_threshold_grid_contains_coarse_grid_results(spark, odd_dir):
    fine_rows = evaluation.evaluate_score_thresholds(
        spark, odd_dir, increment=0.01
    ).collect()
    coarse_df = evaluation.evaluate_score_thresholds(spark, odd_dir)
    assert {row.score_pct for row in fine_rows} == set(range(1, 100))
    assert_same_rows(
        coarse_df, [row for row in fine_rows if row.score_pct in THRESHOLD_PERCENTS]
    )


def test_curve_with_custom_increment_matches_hand_computed_values(
    spark, tmp_path, output
):
    first_box = (0.0, 0.0, 0.2, 0.2)
    second_box = (0.5, 0.5, 0.9, 0.9)
    unmatched_box = (0.0, 0.8, 0.1, 0.9)
    tables_dir = write_tables(
        tmp_path,
        label_map=[(1, "cat")],
        boxes=[("image", "VALIDATION", "cat", *box) for box in (first_box, second_box)],
        detections=[
            (n, 1, "image", 1, (9 - n) / 10, *box)
            for n, box in enumerate((first_box, unmatched_box, second_box))
        ],
    )
    evaluation.evaluate_score_thresholds(spark, tables_dir, output, increment=0.1)
    expected = [(k / 10, (51 + 50 * 2 / 3) / 101, 1.0) for k in range(1, 7)]
    expected += [(0.7, 51 / 101, 0.5), (0.8, 51 / 101, 0.5), (0.9, 0.0, 0.0)]
    curve = [
        (row.scoreThreshold, row.precision, row.recall)
        for row in read_output_rows(spark, output, "curves")
    ]
    assert_same_rows(curve, expected)


@pytest.mark.parametrize(
    ("increment", "size"), [(0.05, 19), (0.1, 9), (0.3, 3), (0.025, 39)]
)
def test_score_bands_are_exact_at_threshold_boundaries(spark, increment, size):
    grid = ThresholdGrid(increment)
    thresholds = [float(Fraction(str(increment)) * k) for k in range(1, size + 1)]
    scores = [
        -1.0,
        0.0,
        1.0,
        1e300,
        *(
            math.nextafter(value, target)
            for value in thresholds
            for target in (0, value, 1)
        ),
    ]
    bands_df = (
        spark.range(1)
        .select(F.explode(F.lit(scores)).alias("score"))
        .select("score", grid.band("score"))
    )
    assert grid.size == size
    assert_same_rows(
        bands_df,
        [(score, sum(value < score for value in thresholds)) for score in scores],
    )


def test_chosen_score_threshold_maximizes_f1(spark, data_dir):
    def compute_operating_point(run, percent):
        positives = [
            detection for detection in run.kept if detection.score > percent / 100
        ]
        n_tp = sum(detection in run.taken[0.5] for detection in positives)
        return (
            run.run_id,
            percent,
            len(run.truth),
            len(positives),
            n_tp,
            2 * n_tp / (len(positives) + len(run.truth)),
        )

    runs = [run for run in evaluate(data_dir) if run.truth]
    expected = [
        max(
            (compute_operating_point(run, percent) for percent in THRESHOLD_PERCENTS),
            key=lambda row: row[-1],
        )
        for run in runs
    ]
    assert_same_rows(evaluation.choose_score_threshold(spark, data_dir), expected)


def test_calibration_matches_pool_adjacent_violators(spark, data_dir):
    expected = []
    for run in evaluate(data_dir):
        outcomes = defaultdict(list)
        for detection in run.kept:
            outcomes[
                sum(percent / 100 < detection.score for percent in THRESHOLD_PERCENTS)
            ].append(detection in run.taken[0.5])
        pools = []
        for band, tp_flags in sorted(outcomes.items()):
            pools.append(([band], tp_flags))
            while len(pools) > 1 and fmean(pools[-2][1]) > fmean(pools[-1][1]):
                pools[-2:] = [
                    (pools[-2][0] + pools[-1][0], pools[-2][1] + pools[-1][1])
                ]
        for bands, tp_flags in pools:
            expected += [
                (
                    run.run_id,
                    band,
                    len(outcomes[band]),
                    sum(outcomes[band]),
                    fmean(tp_flags),
                )
                for band in bands
            ]
    assert_same_rows(evaluation.calibrate_scores(spark, data_dir), expected)


def test_class_confusion(spark, data_dir):
    counts = Counter()
    for run in evaluate(data_dir, 0.5, same_class=False):
        matches = run.taken[0.5]
        counts.update(
            (
                run.run_id,
                matches[row].label_id if row in matches else None,
                row.label_id,
            )
            for row in run.kept
        )
        counts.update(
            (run.run_id, box.label_id, None)
            for box in set(run.truth) - set(matches.values())
        )
    assert_same_rows(
        evaluation.class_confusion(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_hardest_images(spark, data_dir):
    expected = []
    for run in evaluate(data_dir, 0.5):
        fp_counts = Counter(
            detection.path for detection in run.kept if detection not in run.taken[0.5]
        )
        fn_counts = Counter(
            box.path for box in set(run.truth) - set(run.taken[0.5].values())
        )
        hardest = sorted((-n, path) for path, n in (fp_counts + fn_counts).items())[:10]
        expected += [
            (run.run_id, rank, path, fp_counts[path], fn_counts[path])
            for rank, (_, path) in enumerate(hardest, 1)
        ]
    assert_same_rows(evaluation.hardest_images(spark, data_dir), expected)


def test_approx_map_is_bounded_by_worst_and_best_order_within_bins(spark, data_dir):
    def compute_map_bound(run, tp_first):
        outcomes = [
            (math.floor(1000 * row.score), row in run.taken[0.5], row.label_id)
            for row in run.kept
        ]
        outcomes.sort(key=lambda outcome: (-outcome[0], outcome[1] != tp_first))
        return fmean(
            average_precision(
                tuple(
                    is_tp
                    for _, is_tp, det_label_id in outcomes
                    if det_label_id == label_id
                ),
                n_truth,
            )
            for label_id, n_truth in Counter(box.label_id for box in run.truth).items()
        )

    runs = {run.run_id: run for run in evaluate(data_dir) if run.truth}
    estimates = evaluation.approx_mean_average_precision(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(run_id, len(run.classes())) for run_id, run in runs.items()],
    )
    for row in estimates:
        assert (
            compute_map_bound(runs[row.run_id], False) - 1e-9
            <= row.map_50
            <= compute_map_bound(runs[row.run_id], True) + 1e-9
        )


def test_approx_score_quantiles_are_within_rank_error(spark, data_dir):
    scores = defaultdict(dict)
    for row in (
        read_table(spark, data_dir, "detections")
        .dropna(subset=["label_id", "score"])
        .collect()
    ):
        if math.isfinite(row.score):
            scores[row.label_id][row.det_id] = row.score
    estimates = detections.approx_score_quantiles(spark, data_dir).collect()
    assert {row.label_id: row.n_detections for row in estimates} == {
        key: len(values) for key, values in scores.items()
    }
    for label_id, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(score < estimate for score in scores[label_id].values())
                <= (probability + 0.001) * n + 1
            )
            assert (
                sum(score <= estimate for score in scores[label_id].values())
                >= (probability - 0.001) * n - 1
            )
