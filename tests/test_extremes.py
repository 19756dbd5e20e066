"""Accepted messages with extreme values: no job may stop on them, and no sum may lose them."""

import datetime as dt
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from acctflow.functions import money
from acctflow.operators.features import enrich_in_event_order

DAY = dt.datetime(2026, 1, 5)
HISTORY = "id string, montant double, sign string, accountNumber string, libelle string, date timestamp, seq long, fraude boolean"
MESSAGES = "partition int, offset long, timestamp timestamp, id string, montant double, sign string, accountNumber string, libelle string, date timestamp, fraude boolean"


def test_random_amounts_of_all_sizes_are_summed_exactly(spark):
    random = np.random.default_rng(5)
    amounts = [(int(k), float(random.normal() * 10.0 ** random.integers(-60, 60))) for k in random.integers(0, 40, 300)]
    frame = spark.createDataFrame([*amounts, (40, float("inf")), (40, 1e30), (41, float("nan")), (41, 1e30)], "k int, x double")
    got = dict(frame.groupBy("k").agg(money.exact_sum(F.col("x"), money.rare_groups(frame.select("x")))).collect())
    assert got.pop(40) == float("inf") and np.isnan(got.pop(41))
    assert got == {k: float(sum(Fraction(repr(x)) for j, x in amounts if j == k)) for k in got}
