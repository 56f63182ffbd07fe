"""Files of every format held in a table decode to the pixels they were made from."""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import numpy as np
from galette.sources import images as src
from tests.images import png_bytes

RNG = np.random.default_rng(11)


def pixels(row) -> np.ndarray:
    return np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, row.n_channels)


def _jvm_image(jvm, px, kind):
    image = jvm.java.awt.image.BufferedImage(px.shape[1], px.shape[0], kind)
    for y, x in np.ndindex(*px.shape[:2]):
        r, g, b = (int(v) for v in px[y, x])
        image.setRGB(x, y, (r << 16) | (g << 8) | b)
    return image


def _jvm_write(spark, path, px, fmt):
    jvm = spark.sparkContext._jvm
    jvm.javax.imageio.ImageIO.write(_jvm_image(jvm, px, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB), fmt, jvm.java.io.File(str(path)))


def test_a_task_reads_many_small_files_in_small_batches(spark, tmp_path):
    for k in range(200):
        (tmp_path / f"{k}.png").write_bytes(png_bytes(np.full((2, 2, 3), k, np.uint8)))
    before = {key: spark.conf.get(key) for key in src.SMALL_FILES}
    with src.small_files(spark):
        rasters = src.image_folder_rasters(spark, str(tmp_path))
        assert rasters.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
        assert rasters.filter("width = 2").count() == 200
    assert {key: spark.conf.get(key) for key in src.SMALL_FILES} == before
