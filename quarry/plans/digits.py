"""Digit classifier jobs over the ``digit_images`` table: loading, checks,
statistics, training on one or two workers, scoring and export."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import images as I
from quarry.operators import training as T
from quarry.session import scratch_path
from quarry.sources.images import read_images
from quarry.sources.tables import read_table, table_path

TABLE = "digit_images"
log = logging.getLogger(__name__)
DEFAULTS = dict(epochs=1, batch_size=128, lr=0.01, momentum=0.9, seed=2026)


def _split(spark: SparkSession, folder: str, split: str | None) -> DataFrame:
    return read_images(spark, table_path(folder, TABLE), split)


def load_image_split(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Rows of one split: ``image_id, label, pixels``."""
    return _split(spark, folder, split)


def normalize_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Training images with pixels scaled and standardised by the fixed constants."""
    return I.normalize_pixels(_split(spark, folder, "train"))


def first_n_images(spark: SparkSession, folder: str, split: str = "train", n: int = 1000
                   ) -> DataFrame:
    """The ``n`` images of a split with the smallest ids (all when ``n <= 0``)."""
    return I.take_first(_split(spark, folder, split), n)


def assign_training_batches(spark: SparkSession, folder: str, world_size: int = 2,
                            batch_size: int = 128, seed: int = 2026, epoch: int = 1
                            ) -> DataFrame:
    """One epoch of training images dealt into shards and mini-batches."""
    dealt = I.assign_batches(_split(spark, folder, "train").select("image_id"), world_size,
                             batch_size, seed, epoch)
    return dealt.select("rank", "position", "step", "image_id")


def validate_digit_images(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a malformed picture, label, split or a repeated id, with the reason."""
    return I.validate_images(_split(spark, folder, None))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Images and share per label in each split."""
    return I.label_distribution(_split(spark, folder, None))


def pixel_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of scaled training pixels."""
    return I.pixel_mean_std(_split(spark, folder, "train"))


def train_model(spark: SparkSession, folder: str, world_size: int = 1, max_rows: int = 0,
                **overrides) -> T.TrainResult:
    """Train on the ``train`` split with the default settings (overridable).

    ``max_rows`` trains on the images with the smallest ids only, for trial
    runs; 0, the default, trains on all.
    """
    params = {**DEFAULTS, **overrides}
    images = I.take_first(_split(spark, folder, "train"), max_rows)
    return T.train(spark, images, world_size=world_size, **params)


def _evaluate(spark, folder, result):
    scored = T.predict(spark, _split(spark, folder, "test"), result.params)
    return T.accuracy(scored).first()


def train_digits_single(spark: SparkSession, folder: str) -> DataFrame:
    """One worker, one epoch: loss, test accuracy and training time."""
    result = train_model(spark, folder, world_size=1)
    acc = _evaluate(spark, folder, result)
    row = (1, result.epochs, result.batch_size, result.train_samples, acc["total"],
           result.final_loss(0), float(acc["accuracy"]), result.train_seconds)
    return spark.createDataFrame([row], (
        "world_size int, epochs int, per_worker_batch_size int, train_samples bigint, "
        "test_samples bigint, final_loss double, accuracy double, train_seconds double"))


def train_digits_data_parallel(spark: SparkSession, folder: str, world_size: int = 2
                               ) -> DataFrame:
    """Two synchronous data-parallel workers: per-rank loss, rank 0's test accuracy."""
    result = train_model(spark, folder, world_size=world_size)
    acc = _evaluate(spark, folder, result)
    rows = [(rank, world_size, result.epochs, result.batch_size, result.train_samples,
             acc["total"], result.final_loss(rank),
             float(acc["accuracy"]) if rank == 0 else None, result.train_seconds)
            for rank in range(world_size)]
    return spark.createDataFrame(rows, (
        "rank int, world_size int, epochs int, per_worker_batch_size int, "
        "train_samples bigint, test_samples bigint, final_loss double, accuracy double, "
        "train_seconds double"))


def training_scaling_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """One and two workers side by side: steps, training time, loss and accuracy."""
    rows = []
    for world_size in (1, 2):
        result = train_model(spark, folder, world_size=world_size)
        acc = _evaluate(spark, folder, result)
        rows.append((world_size, result.steps_per_epoch, result.train_seconds,
                     result.final_loss(0), float(acc["accuracy"])))
    return spark.createDataFrame(rows, (
        "world_size int, steps_per_epoch bigint, train_seconds double, final_loss double, "
        "accuracy double"))


def epoch_loss_history(spark: SparkSession, folder: str, epochs: int = 3,
                       world_size: int = 2) -> DataFrame:
    """Mean training loss per epoch and rank over several data-parallel epochs."""
    result = train_model(spark, folder, world_size=world_size, epochs=epochs)
    return T.epoch_loss(loss_parts(spark, result, range(1, epochs + 1), world_size))


def loss_parts(spark: SparkSession, result: T.TrainResult, epochs: Iterable[int], world_size: int) -> DataFrame:
    """``epoch, rank, n, loss`` of a training; every rank has a row, also without images."""
    none = [(epoch, rank, 0, 0.0) for epoch in epochs for rank in range(world_size)]
    return spark.createDataFrame(none + result.losses, "epoch int, rank int, n bigint, loss double")


def resume_digit_training(spark: SparkSession, folder: str, epochs: int = 3, stop_after: int = 2,
                          state: str | None = None) -> DataFrame:
    """Train in two runs, the second from the state stored by the first; one row per epoch.

    ``state`` is the table of stored states, by default a new one under the
    checkpoint root; training goes on from what it holds.
    """
    images = read_table(spark, folder, "digit_images_full")
    train, test = (images.filter(F.col("split") == name) for name in ("train", "test"))
    state = state or scratch_path(spark, "digit-training")
    accuracy: dict[int, float] = {}

    def evaluate(epoch: int, params: dict) -> None:
        accuracy[epoch] = float(T.accuracy(T.predict(spark, test, params)).first()["accuracy"])

    for until in (stop_after, epochs):
        result = T.train(spark, train, world_size=2, **{**DEFAULTS, "epochs": until}, state=state,
                         after_epoch=evaluate)
    known = spark.createDataFrame(list(accuracy.items()), "epoch int, accuracy double")
    whole = T.epoch_loss(loss_parts(spark, result, accuracy, 1).withColumn("rank", F.lit(0)))
    return whole.join(known, "epoch").select(
        "epoch", (F.col("epoch") > stop_after).alias("resumed"), "samples", "loss", "accuracy")


def predict_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Ten logits and the predicted digit for every test image."""
    result = train_model(spark, folder, world_size=1)
    scored = T.predict(spark, _split(spark, folder, "test"), result.params)
    return scored.select("image_id", "label", "logits", "prediction")


def evaluate_digit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Correct predictions, test images and accuracy of the trained classifier."""
    result = train_model(spark, folder, world_size=1)
    return T.accuracy(T.predict(spark, _split(spark, folder, "test"), result.params))


def digit_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Test images per (true label, predicted digit)."""
    result = train_model(spark, folder, world_size=1)
    return T.confusion_counts(T.predict(spark, _split(spark, folder, "test"), result.params))


def export_model_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The trained classifier's parameters, one row per tensor."""
    result = train_model(spark, folder, world_size=1)
    return T.weights_table(spark, result.params)


def score_with_stored_weights(spark: SparkSession, folder: str, weights: str | None = None
                              ) -> DataFrame:
    """Logits and prediction for every test image from stored weights.

    ``weights`` is a table written by an earlier run; without it the classifier
    is trained once and its weights are stored under the scratch folder.
    """
    if weights is None:
        weights = scratch_path(spark, "digit-weights")
        export_model_weights(spark, folder).write.parquet(weights)
    params = T.params_from_table(spark.read.parquet(weights).collect())
    scored = T.predict(spark, _split(spark, folder, "test"), params)
    log.info("score_with_stored_weights: weights in %s, %s", weights,
             T.accuracy(scored).first().asDict())
    return scored.select("image_id", "label", "logits", "prediction")


# --- results as DuckDB SQL over ``digit_images`` -------------------------------

LOAD_IMAGE_SPLIT_SQL = "SELECT image_id, label, pixels FROM digit_images WHERE split = 'train'"

NORMALIZE_PIXELS_SQL = """
SELECT image_id, label, list_transform(pixels, lambda p: (p / 255.0 - 0.1307) / 0.3081) AS values
FROM digit_images WHERE split = 'train'
"""

FIRST_N_IMAGES_SQL = """
SELECT image_id, label, pixels FROM digit_images WHERE split = 'train' ORDER BY image_id LIMIT 1000
"""

VALIDATE_DIGIT_IMAGES_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY image_id) AS copies FROM digit_images)
SELECT image_id, CASE
    WHEN pixels IS NULL OR len(pixels) <> 784 THEN 'pixels_shape'
    WHEN list_bool_or(list_transform(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) THEN 'pixel_range'
    WHEN label IS NULL OR label < 0 OR label > 9 THEN 'label_range'
    WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'split_value'
    WHEN copies > 1 THEN 'duplicate_id' END AS reason
FROM r WHERE reason IS NOT NULL
"""

LABEL_DISTRIBUTION_SQL = """
SELECT split, label, count(*) AS images,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM digit_images GROUP BY split, label
"""

PIXEL_MEAN_STD_SQL = """
WITH p AS (SELECT unnest(pixels) / 255.0 AS v, image_id FROM digit_images WHERE split = 'train')
SELECT (SELECT count(*) FROM digit_images WHERE split = 'train') AS images,
       count(v) AS pixel_values, avg(v) AS mean, stddev_pop(v) AS std FROM p
"""
