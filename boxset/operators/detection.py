"""Running a detector over pictures in batches of one shape.

Models want many pictures at once, all of one size. Pictures are decoded and
stretched to the model's input size, and Spark's batch prediction loads the
model once per Python worker. Boxes come back in pixels of the picture as it
was received.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxset.functions.image_udfs import with_pixels_any
from boxset.session import new_output_dir

#: One picture's boxes: label, confidence and pixel corners x1, y1, x2, y2.
Boxes = list[tuple[str, float, int, int, int, int]]
#: Pictures as a uint8 array (n, height, width, 3) and their own sizes (n, 2) as width, height.
BatchDetector = Callable[[np.ndarray, np.ndarray], list[Boxes]]

FIELDS = (("label", T.StringType(), object), ("confidence", T.DoubleType(), np.float64),
          *[(c, T.IntegerType(), np.int32) for c in ("x1", "y1", "x2", "y2")])


def fixed_boxes() -> BatchDetector:
    """A stand-in without a model: the same three boxes, relative to its size, for every picture."""
    def detect(pictures: np.ndarray, sizes: np.ndarray) -> list[Boxes]:
        return [[("Car", 0.9, 0, 0, w // 2, h // 2), ("Bus", 0.5, w // 4, h // 4, w, h),
                 ("Truck", 0.3, 0, 0, w, h)] for w, h in sizes.tolist()]
    return detect


def detect_boxes(pictures: DataFrame, keys: Sequence[str], load_detector: Callable[[], BatchDetector],
                 input_size: tuple[int, int] = (224, 224), batch_size: int = 32) -> DataFrame:
    """One row per box that the detector finds: the keys, the picture's width and height,
    label, confidence and pixel corners.

    ``pictures`` holds ``content`` (JPEG or PNG), ``width`` and ``height`` beside the
    keys. Rows whose content cannot be decoded give no boxes."""
    width, height = input_size
    own = {"width": "picture_width", "height": "picture_height"}
    decoded = with_pixels_any(pictures.select(*keys, "content", *[F.col(a).alias(b) for a, b in own.items()]),
                              [*keys, *own.values()], new_output_dir(pictures.sparkSession, "detect"),
                              width=width, height=height).where("pixels IS NOT NULL")

    def load():
        detector = load_detector()

        def predict(pixels, widths, heights):
            batch = np.stack([np.frombuffer(x, np.uint8) for x in pixels]).reshape(-1, height, width, 3)
            found = detector(batch, np.stack([widths, heights], axis=1))
            return [{name: np.array([box[k] for box in boxes], kind)
                     for k, (name, _, kind) in enumerate(FIELDS)} for boxes in found]
        return predict

    boxes = predict_batch_udf(load, batch_size=batch_size, return_type=T.StructType(
        [T.StructField(name, T.ArrayType(kind)) for name, kind, _ in FIELDS]))
    names = [name for name, *_ in FIELDS]
    return (decoded.withColumn("boxes", boxes("pixels", *own.values()))
            .select(*keys, *own.values(), F.explode(F.arrays_zip(*[F.col(f"boxes.{n}").alias(n) for n in names])).alias("box"))
            .select(*keys, *[F.col(b).alias(a) for a, b in own.items()],
                    *[F.col(f"box.{n}").alias(n) for n in names]))
