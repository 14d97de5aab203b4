"""The classifier jobs on the image table, checked against their stated laws."""

import math

import pytest

from quarry.plans import digits
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_confusion_counts_add_up(spark, folder):
    confusion = digits.digit_confusion_counts(spark, folder).collect()
    test = digits.load_image_split(spark, folder, "test")
    per_label = {r.label: r["count"] for r in test.groupBy("label").count().collect()}
    summed = {}
    for r in confusion:
        summed[r.label] = summed.get(r.label, 0) + r.images
    assert summed == per_label
    evaluated = digits.evaluate_digit_classifier(spark, folder).first()
    assert sum(r.images for r in confusion if r.label == r.prediction) == evaluated.correct
    assert evaluated.total == test.count()
    assert evaluated.accuracy == pytest.approx(evaluated.correct / evaluated.total)


def test_data_parallel_rows(spark, folder):
    rows = sorted(digits.train_digits_data_parallel(spark, folder).collect(), key=lambda r: r.rank)
    n = digits.load_image_split(spark, folder).count()
    assert [r.rank for r in rows] == [0, 1]
    assert rows[0].accuracy is not None and rows[1].accuracy is None
    assert all(r.train_samples == n and r.world_size == 2 and r.epochs == 1
               and r.per_worker_batch_size == 128 and math.isfinite(r.final_loss) for r in rows)


def test_scaling_benchmark_steps(spark, folder):
    n = digits.load_image_split(spark, folder).count()
    rows = {r.world_size: r for r in digits.training_scaling_benchmark(spark, folder).collect()}
    for w in (1, 2):
        assert rows[w].steps_per_epoch == math.ceil(math.ceil(n / w) / 128)
        assert rows[w].train_seconds > 0 and 0.0 <= rows[w].accuracy <= 1.0


def test_epoch_loss_history_rows(spark, folder):
    n = digits.load_image_split(spark, folder).count()
    rows = digits.epoch_loss_history(spark, folder).collect()
    assert sorted((r.epoch, r.rank) for r in rows) == [(e, k) for e in (1, 2, 3) for k in (0, 1)]
    assert all(r.samples == math.ceil(n / 2) and math.isfinite(r.loss) and r.loss > 0
               for r in rows)


def test_predictions_are_the_largest_logit(spark, folder):
    rows = digits.predict_digits(spark, folder).collect()
    assert len(rows) == digits.load_image_split(spark, folder, "test").count()
    for r in rows:
        assert len(r.logits) == 10
        assert r.prediction == max(range(10), key=lambda i: (r.logits[i], -i))
