"""Tests for the array helpers against a pure Python reference."""

import random
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql import functions as F

from tunemart.functions.arrays import exclusive_scan


@pytest.mark.parametrize(("combine", "plain"), [(add, add), (F.greatest, max)])
def test_exclusive_scan_across_array_lengths(spark, combine, plain):
    rng = random.Random(7)
    arrays = [[rng.randrange(100) for _ in range(size)] for size in [*range(30), 5000]]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    for values, actual in df.select(
        "values", exclusive_scan(F.col("values"), combine)
    ).collect():
        assert actual == list(accumulate(values, plain, initial=0))[:-1]
