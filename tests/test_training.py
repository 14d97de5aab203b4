"""Batch dealing and data-parallel training on small image tables built here."""

import numpy as np
import pandas as pd
import pytest
from quarry.operators import images as I
from quarry.plans import digits
from tests.conftest import data_dir


def _images(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, int(i % 10), rng.integers(0, 256, 784).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "image_id long, label int, pixels array<int>")


def test_five_images_two_shards(spark):
    dealt = I.assign_batches(_images(spark, 5).select("image_id"), 2, 2, seed=7, epoch=1)
    rows = dealt.collect()
    assert len(rows) == 6
    ids = [r.image_id for r in rows]
    assert len(set(ids)) == 5
    for rank in (0, 1):
        mine = sorted((r.position, r.step) for r in rows if r.rank == rank)
        assert [p for p, _ in mine] == [0, 1, 2]
        assert [s for _, s in mine] == [0, 0, 1]
    again = sorted((r.rank, r.position, r.image_id) for r in dealt.collect())
    assert again == sorted((r.rank, r.position, r.image_id) for r in rows)
    other = I.assign_batches(_images(spark, 5).select("image_id"), 2, 2, seed=7, epoch=2)
    assert sorted((r.rank, r.position, r.image_id) for r in other.collect()) != again


def _bars(spark, n, seed):
    # Made-up pictures: noise plus a bright band whose rows encode the label.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 10
        px = rng.integers(0, 40, 784)
        px[(label + 2) * 56:(label + 3) * 56] += 200
        rows.append((seed * 100_000 + i, label, np.minimum(px, 255).tolist()))
    return spark.createDataFrame(rows, "image_id long, label int, pixels array<int>")


def test_single_worker_job_reports_the_whole_split(spark):
    folder = data_dir("sf0.001")
    row = digits.train_digits_single(spark, folder).first()
    assert row.train_samples == digits.load_image_split(spark, folder, "train").count()
    assert row.test_samples == digits.load_image_split(spark, folder, "test").count()
    assert row.world_size == 1 and row.final_loss > 0 and 0 <= row.accuracy <= 1
    assert digits.train_model(spark, folder, max_rows=5).train_samples == 5
