"""Small one-channel images stored as flat pixel arrays: preparation,
principal-component classification and augmentation.

Images arrive as (vec_id, image array<int> of side × side pixels in row
order, label). Every per-image step is an array expression; an augmented
image is a gather of source pixels by index, with parameters drawn from key
hashes so reruns agree. Only fitted model parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.hashing import unit_hash
from tablecraft.session import fresh_folder

TEST_FRACTION = 0.2
COMPONENTS = 16
HIDDEN = [32]
CLASSES = 10


def prepare_images(images: DataFrame) -> DataFrame:
    """(vec_id, pixels, label): flat pixels divided by 255 once, in [0, 1]."""
    return images.select("vec_id", F.transform("image", lambda p: p.cast("double") / 255.0).alias("pixels"), "label")


def classify_images(images: DataFrame) -> DataFrame:
    """PCA to 16 components fitted on train images, then a dense classifier; test predictions. The fitted pipeline is saved."""
    spark = images.sparkSession
    prepared = prepare_images(images).where(F.col("label").isNotNull()).select(
        "vec_id", F.col("label").cast("int"), array_to_vector("pixels").alias("pixels"),
        F.col("label").cast("double").alias("target"), unit_hash("vec_id").alias("h"),
    )
    train = prepared.where(F.col("h") >= TEST_FRACTION)
    pipeline = Pipeline(stages=[
        PCA(k=COMPONENTS, inputCol="pixels", outputCol="components"),
        MultilayerPerceptronClassifier(featuresCol="components", labelCol="target", layers=[COMPONENTS, *HIDDEN, CLASSES], maxIter=200, seed=42),
    ])
    path = fresh_folder(spark, "image-classifier")
    pipeline.fit(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    test = prepared.where(F.col("h") < TEST_FRACTION)
    return model.transform(test).select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"))


def _gather(image: Column, side: int, source) -> Column:
    """Pixel p of the result is image[source(row, col)], or 0 where the source falls outside."""

    def pick(p: Column) -> Column:
        r, c = F.floor(p / side), p % side
        sr, sc = source(r, c)
        inside = (sr >= 0) & (sr < side) & (sc >= 0) & (sc < side)
        return F.when(inside, F.element_at(image, (sr * side + sc + 1).cast("int"))).otherwise(F.lit(0))

    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), pick)


def augment_images(images: DataFrame, side: int = 8) -> DataFrame:
    """Train images plus one zoomed and one sheared copy each, and a flipped copy of about half of them.

    The choice of images to flip, zoom factor (1 to 1.3) and shear (−0.3 to 0.3) come from hashes of the
    image id; sampling is nearest-pixel and uncovered pixels are 0.
    """
    train = images.where(unit_hash("vec_id") >= TEST_FRACTION)
    centre = (side - 1) / 2.0
    zoom = 1.0 + 0.3 * unit_hash("vec_id", 101)
    shear = 0.6 * unit_hash("vec_id", 202) - 0.3

    def flip(r, c):
        return r, side - 1 - c

    def zoomed(r, c):
        return F.round(centre + (r - centre) / zoom), F.round(centre + (c - centre) / zoom)

    def sheared(r, c):
        return r, F.round(c - shear * (r - centre))

    flipped = train.where(unit_hash("vec_id", 303) < 0.5)
    variants = [
        train.select("vec_id", F.lit("original").alias("variant"), "image", "label"),
        flipped.select("vec_id", F.lit("flip").alias("variant"), _gather(F.col("image"), side, flip).alias("image"), "label"),
        train.select("vec_id", F.lit("zoom").alias("variant"), _gather(F.col("image"), side, zoomed).alias("image"), "label"),
        train.select("vec_id", F.lit("shear").alias("variant"), _gather(F.col("image"), side, sheared).alias("image"), "label"),
    ]
    out = variants[0]
    for v in variants[1:]:
        out = out.unionByName(v)
    return out


# ---------------------------------------------------------------- pictures of any size


def area_weights(size: int, wanted: int) -> np.ndarray:
    """(wanted, size): the share that each old row or column has in each new one."""
    edges = np.arange(wanted + 1) * size / wanted
    low, high = np.maximum(edges[:-1, None], np.arange(size)), np.minimum(edges[1:, None], np.arange(size) + 1)
    return np.maximum(0, high - low) * wanted / size


@dataclass(frozen=True)
class ConvolutionNetwork:
    """One layer of square filters, a maximum over 2x2 blocks, and one dense layer.

    ``filters`` is (filter, row, column) of odd size; ``dense`` is (class, filter,
    block row, block column).
    """

    filters: np.ndarray
    dense: np.ndarray

    def scores(self, pictures: np.ndarray) -> np.ndarray:
        """Class scores of (picture, row, column), with zeros around each picture; negative filter sums count as 0."""
        size = self.filters.shape[1]
        padded = np.pad(pictures, ((0, 0), (size // 2, size // 2), (size // 2, size // 2)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, (size, size), axis=(1, 2))
        found = np.maximum(0, np.einsum("nrcij,fij->nfrc", windows, self.filters))
        n, f, rows, columns = found.shape
        blocks = found.reshape(n, f, rows // 2, 2, columns // 2, 2).max((3, 5))
        return np.einsum("nfrc,kfrc->nk", blocks, self.dense)


def _classify(network: ConvolutionNetwork, side: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, widths, pixels = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
            shapes = np.column_stack([widths, pixels.value_lengths().to_numpy()])
            for width, length in np.unique(shapes, axis=0):
                at = pa.array(np.flatnonzero((shapes == (width, length)).all(1)))
                old = pixels.take(at).flatten().to_numpy().reshape(len(at), length // width, width)
                new = np.einsum("ar,nrc,bc->nab", area_weights(length // width, side), old, area_weights(width, side))
                scores = network.scores(new)
                columns = [ids.take(at), pa.array(list(new.reshape(len(at), -1))), pa.array(list(scores)), pa.array(scores.argmax(1), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "pixels", "scores", "predicted"])

    return run


def classify_pictures(pictures: DataFrame, network: ConvolutionNetwork, side: int = 6) -> DataFrame:
    """Pictures of any size (vec_id, width, pixels row by row) brought to ``side`` x ``side`` and scored by a supplied network.

    A new pixel is the mean over the area it covers, partly covered pixels counting
    by that part. The network goes along with each task once, and pictures of one
    size are worked out together. Returns vec_id, pixels, scores and predicted, the
    class with the highest score (the smaller one of equals).
    """
    rows = pictures.select("vec_id", "width", F.col("pixels").cast("array<double>"))
    return rows.mapInArrow(_classify(network, side), "vec_id long, pixels array<double>, scores array<double>, predicted int")
