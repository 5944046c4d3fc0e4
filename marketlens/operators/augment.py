"""Seeded random training variants of images.

Each image is exploded into ``variants`` rows; every random choice of a variant is drawn as a
column from md5(seed, path, variant, step), so the draws are reproducible and independent of
partitioning, and the pixel steps then run in an Arrow batch function. In order: a random crop
of 8-20% of the area resized back (p 0.3), a rectangular dropout (p 0.2), colour jitter of
brightness, contrast and saturation (p 0.5), with p 0.7 one of local contrast equalisation,
brightness/contrast +-0.1 or gamma 0.9-1.1 (weights 0.25 : 0.3 : 0.3), and Gaussian noise (p 0.4).
Local contrast equalisation and hue shift are hooks that default to no change.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.shipping import ship_by_value
from marketlens.operators.images import PIXEL_BATCH_ROWS, resize_array

ship_by_value()

# Number of uniform draws per variant.
DRAWS = 22


def uniform_draw(seed: int, *parts: Column) -> Column:
    """A uniform number in [0, 1) from md5 of the seed and the parts (first 13 hex digits)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16 ** 13)


def augment_array(img: np.ndarray, u: list[float], clahe: Callable | None = None,
                  hue_shift: Callable | None = None) -> np.ndarray:
    """Applies the training augmentations to one HxWx3 image with uniform draws ``u``."""
    h, w = img.shape[:2]
    out = img.copy()
    if u[0] < 0.3:
        area = (0.08 + 0.12 * u[1]) * h * w
        ratio = np.exp(np.log(3 / 4) + (np.log(4 / 3) - np.log(3 / 4)) * u[2])
        ch = int(min(h, max(1, round(np.sqrt(area / ratio)))))
        cw = int(min(w, max(1, round(np.sqrt(area * ratio)))))
        y0 = int(u[3] * (h - ch + 1))
        x0 = int(u[4] * (w - cw + 1))
        out = resize_array(out[y0:y0 + ch, x0:x0 + cw], h, w)
    if u[5] < 0.2:
        dh, dw = max(1, int(h * (0.1 + 0.2 * u[6]))), max(1, int(w * (0.1 + 0.2 * u[7])))
        y0, x0 = int(u[16] * (h - dh + 1)), int(u[17] * (w - dw + 1))
        out[y0:y0 + dh, x0:x0 + dw] = 0
    x = out.astype(np.float32)
    if u[8] < 0.5:
        b = 1 + 0.4 * (u[9] - 0.5)
        c = 1 + 0.4 * (u[10] - 0.5)
        s = 1 + 0.4 * (u[11] - 0.5)
        x = x * b
        x = (x - x.mean()) * c + x.mean()
        grey = x.mean(axis=2, keepdims=True)
        x = (x - grey) * s + grey
        if hue_shift is not None:
            x = hue_shift(x, u[18])
    if u[12] < 0.7:
        pick = u[13] * 0.85
        if pick < 0.25:
            if clahe is not None:
                x = clahe(np.clip(x, 0, 255).astype(np.uint8)).astype(np.float32)
        elif pick < 0.55:
            x = x * (1 + 0.2 * (u[14] - 0.5)) + 255 * 0.2 * (u[15] - 0.5)
        else:
            gamma = 0.9 + 0.2 * u[19]
            x = 255.0 * np.power(np.clip(x, 0, 255) / 255.0, gamma)
    if u[20] < 0.4:
        rng = np.random.default_rng(int(u[21] * 2 ** 31))
        x = x + rng.normal(0.0, 5.0, size=x.shape)
    return np.clip(np.rint(x), 0, 255).astype(np.uint8)


def augment_images(images: DataFrame, variants: int = 2, seed: int = 0, clahe: Callable | None = None,
                   hue_shift: Callable | None = None) -> DataFrame:
    """``variants`` augmented copies of every decoded image: path, variant, height, width, data."""
    exploded = images.select("path", "height", "width", "data",
                             F.explode(F.sequence(F.lit(0), F.lit(variants - 1))).alias("variant"))
    draws = exploded.withColumn("u", F.array(*[uniform_draw(seed, F.col("path"), F.col("variant"), F.lit(k))
                                               for k in range(DRAWS)]))
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("variant", T.IntegerType()),
                           T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("data", T.BinaryType())])
    arrow_schema = pa.schema([("path", pa.string()), ("variant", pa.int32()), ("height", pa.int32()),
                              ("width", pa.int32()), ("data", pa.binary())])

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), PIXEL_BATCH_ROWS):
                chunk = rows[start:start + PIXEL_BATCH_ROWS]
                out = {"path": [], "variant": [], "height": [], "width": [], "data": []}
                for r in chunk:
                    img = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3)
                    aug = augment_array(img, r["u"], clahe, hue_shift)
                    out["path"].append(r["path"])
                    out["variant"].append(r["variant"])
                    out["height"].append(aug.shape[0])
                    out["width"].append(aug.shape[1])
                    out["data"].append(aug.tobytes())
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return draws.mapInArrow(run, schema)
