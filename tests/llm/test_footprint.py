"""Saved results leave nothing behind but themselves."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from cranklog.llm.shared import saved, saved_table


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_shuffle_files_go_once_a_result_is_saved(spark):
    before = shuffle_files(spark)
    results = [save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()) for save in (saved, saved_table)]
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert [r.count() for r in results] == [7, 7]
