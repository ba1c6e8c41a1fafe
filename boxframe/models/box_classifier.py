"""A baseline classifier that predicts a box's class from the colour inside it."""

from collections.abc import Iterator

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS
from boxframe.operators.decoding import as_pixels, decode_images
from boxframe.operators.screening import filter_accepted
from boxframe.tasks import flat_map

COLOUR_CHANNELS = ("red", "green", "blue")

# Sample positions along each axis of a box, as fractions of its side length.
_SAMPLE_GRID_FRACTIONS = np.linspace(0.15, 0.85, 5)


def compute_box_colours(pixels: np.ndarray, boxes: list[dict]) -> np.ndarray:
    """Return the median colour over a grid inside each box, which is robust to edge pixels and small occlusions."""
    height, width, _ = pixels.shape
    corners = np.array([[box[name] for box in boxes] for name in CORNERS])
    xs, ys = (
        corners[:2, :, None]
        + _SAMPLE_GRID_FRACTIONS * (corners[2:] - corners[:2])[:, :, None]
    )
    columns = (xs * width).clip(0, width - 1).astype(np.intp)
    rows = (ys * height).clip(0, height - 1).astype(np.intp)
    return np.median(
        pixels[rows[:, :, None], columns[:, None]].reshape(
            len(boxes), _SAMPLE_GRID_FRACTIONS.size**2, 3
        ),
        axis=1,
    )


def extract_colour_features(images: DataFrame) -> DataFrame:
    """Return one row per box with its fields and colour. Each image is decoded once; undecodable ones are dropped."""

    def extract_colours(raster: bytes, boxes: list[dict]) -> Iterator[tuple]:
        yield tuple(compute_box_colours(as_pixels(raster), boxes).T.tolist())

    output_schema = ", ".join(f"{channel} ARRAY<DOUBLE>" for channel in COLOUR_CHANNELS)
    colours = flat_map(
        filter_accepted(decode_images(images)),
        extract_colours,
        ["raster", "boxes"],
        output_schema,
        keep=["path", "boxes"],
    )
    return colours.select(
        "path", F.inline(F.arrays_zip("boxes", *COLOUR_CHANNELS))
    ).select("path", "boxes.*", *COLOUR_CHANNELS)


def fit_classifier(boxes: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes to predict ``label_id`` from colour, in one aggregation with no random initialization."""
    stages = [
        StringIndexer(
            inputCol="label_id", outputCol="class_no", stringOrderType="alphabetAsc"
        ),
        VectorAssembler(inputCols=list(COLOUR_CHANNELS), outputCol="features"),
        NaiveBayes(
            modelType="gaussian",
            labelCol="class_no",
            probabilityCol="",
            rawPredictionCol="",
        ),
    ]
    indexer, *fitted_stages = Pipeline(stages=stages).fit(boxes).stages
    return PipelineModel(
        [
            *fitted_stages,
            IndexToString(
                inputCol="prediction", outputCol="class_id", labels=indexer.labels
            ),
        ]
    )


def classify_boxes(boxes: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(boxes).select(
        *boxes.columns, F.col("class_id").cast("long").alias("predicted_id")
    )
