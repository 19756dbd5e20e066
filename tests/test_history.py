"""Arrival-order enrichment: the golden sequence and a brute-force replay of the store."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from acctflow import schemas as S
from acctflow.plans import operations as ops
from acctflow.testing import compare_frames

T0 = dt.datetime(2024, 7, 1, 12, 0, 0)
CLOCK = dt.datetime(2024, 7, 1, 12, 2, 0)

# seq, id, account, sign, amount, seconds after 12:00:00
GOLDEN = [(1, "a1", "A", "DEBIT", 100.0, 0), (2, "a2", "A", "CREDIT", 50.0, 30), (3, "a3", "A", "DEBIT", 25.5, 60),
          (4, "a4", "A", "DEBIT", 10.0, 60), (5, "a5", "A", "DEBIT", 1.0, 61), (6, "a6", "A", "debit", 7.0, 70),
          (7, "a7", "A", "CREDIT", 5.0, 80), (8, "b1", "B", "DEBIT", 9.0, 80), (9, "n1", None, "DEBIT", 3.0, 80),
          (10, "a8", "A", "DEBIT", 2.0, 10), (11, "a3", "A", "DEBIT", 30.0, 85), (12, "a9", "A", "DEBIT", 4.0, 86)]
# total, debits, credits, debitSum for 1 minute and 5 minutes at the row's date, and 1 minute at 12:02:00
EXPECTED = {
    1: ((1, 1, 0, 100.0), (1, 1, 0, 100.0), (1, 1, 0, 100.0)),
    2: ((2, 1, 1, 0.0), (2, 1, 1, 0.0), (1, 0, 1, 0.0)),
    3: ((3, 2, 1, 125.5), (3, 2, 1, 125.5), (1, 1, 0, 25.5)),
    4: ((4, 3, 1, 135.5), (4, 3, 1, 135.5), (2, 2, 0, 35.5)),
    5: ((4, 3, 1, 36.5), (5, 4, 1, 136.5), (3, 3, 0, 36.5)),
    6: ((4, 3, 1, 0.0), (5, 4, 1, 0.0), (3, 3, 0, 0.0)),
    7: ((6, 3, 2, 0.0), (7, 4, 2, 0.0), (5, 3, 1, 0.0)),
    8: ((1, 1, 0, 9.0), (1, 1, 0, 9.0), (1, 1, 0, 9.0)),
    9: ((0, 0, 0, 0.0), (0, 0, 0, 0.0), (0, 0, 0, 0.0)),
    10: ((2, 2, 0, 102.0), (2, 2, 0, 102.0), (6, 4, 1, 38.5)),
    11: ((7, 4, 2, 66.5), (9, 6, 2, 168.5), (6, 4, 1, 66.5)),
    12: ((7, 4, 2, 45.0), (9, 6, 2, 147.0), (6, 4, 1, 45.0)),
}


def golden_frames(spark):
    msgs = spark.createDataFrame(
        [(0, seq, CLOCK, i, a, sign, acct, "label", T0 + dt.timedelta(seconds=s), False)
         for seq, i, acct, sign, a, s in GOLDEN],
        "partition int, offset long, timestamp timestamp, id string, montant double, sign string, "
        "accountNumber string, libelle string, date timestamp, fraude boolean")
    empty = spark.createDataFrame([], S.OPERATION_HISTORY_SCHEMA)
    return empty, msgs


def pick(r, h):
    return (r[S.total_count_col(h)], r[S.debit_count_col(h)], r[S.credit_count_col(h)], r[S.debit_sum_col(h)])


def replay(stored: pd.DataFrame, accepted: pd.DataFrame):
    """Brute force: store documents one at a time and search the store for every message."""
    store, nulls = {}, 0
    for r in stored.sort_values("seq").itertuples():
        key = r.id if r.id is not None else ("null", nulls)
        nulls += r.id is None
        store[key] = (r.id, r.accountNumber, r.sign, r.montant, None if pd.isna(r.date) else pd.Timestamp(r.date).floor("s"))
    out = {}
    for r in accepted.sort_values(["timestamp", "partition", "offset"]).itertuples():
        d_e = pd.Timestamp(r.date).floor("s")
        feats = {}
        for name, sec in S.HORIZONS:
            lo = d_e - pd.Timedelta(seconds=sec)
            docs = [d for d in store.values() if r.accountNumber is not None and d[1] == r.accountNumber
                    and d[4] is not None and lo <= d[4] <= d_e]
            known = r.sign in (S.DEBIT, S.CREDIT)
            cnt = sum(d[0] is not None for d in docs) + known
            deb = sum(d[0] is not None and d[2] == S.DEBIT for d in docs) + (r.sign == S.DEBIT)
            cred = sum(d[0] is not None and d[2] == S.CREDIT for d in docs) + (r.sign == S.CREDIT)
            if r.accountNumber is None:
                cnt = deb = cred = 0
            total = 0.0
            if r.sign == S.DEBIT and r.accountNumber is not None:
                vals = [d[3] for d in docs if d[2] == S.DEBIT] + [r.montant]
                if any(math.isnan(v) for v in vals) or (math.inf in vals and -math.inf in vals):
                    total = math.nan
                elif math.inf in vals or -math.inf in vals:
                    total = math.inf if math.inf in vals else -math.inf
                else:
                    total = float(sum(Decimal(repr(v)) for v in vals))
            feats[name] = (cnt, deb, cred, total)
        out[(r.partition, r.offset)] = feats
        key = r.id if r.id is not None else ("null", nulls)
        nulls += r.id is None
        store[key] = (r.id, r.accountNumber, r.sign, r.montant, d_e)
    return out


def test_matches_brute_force_replay(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r["partition"], r["offset"]): r for r in ops.history_lookup(spark, folder).collect()}
    expected = replay(ops.op_history(spark, folder).toPandas(), ops.accepted(spark, folder).toPandas())
    assert set(got) == set(expected)
    for key, feats in expected.items():
        for name, (cnt, deb, cred, total) in feats.items():
            r = got[key]
            assert (r[S.total_count_col(name)], r[S.debit_count_col(name)], r[S.credit_count_col(name)]) == \
                (cnt, deb, cred), (key, name)
            got_sum = r[S.debit_sum_col(name)]
            assert (math.isnan(total) and math.isnan(got_sum)) or math.isclose(got_sum, total, rel_tol=1e-12), \
                (key, name)


def test_feature_store_totals_do_not_depend_on_batches(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = ops.operation_feature_store(spark, folder).toPandas()
    assert compare_frames(ops.operation_feature_store(spark, folder, max_messages=700).toPandas(), whole) == []
    docs = ops.merged_documents(spark, folder, "id", "montant", "sign", "accountNumber", "date").toPandas()
    docs = docs[docs["accountNumber"].notna() & docs["date"].notna()]
    want = {}
    for d in docs.itertuples():
        row = want.setdefault((d.accountNumber, d.date.date()), [0, 0, 0, []])
        has_id = d.id is not None
        row[0] += has_id
        row[1] += has_id and d.sign == S.DEBIT
        row[2] += has_id and d.sign == S.CREDIT
        row[3] += [d.montant] if d.sign == S.DEBIT else []
    got = {(r.accountNumber, r.day): r for r in whole.itertuples()}
    assert set(got) == set(want)
    for key, (n, debits, credits, amounts) in want.items():
        r = got[key]
        assert (r.n_operations, r.n_debits, r.n_credits) == (n, debits, credits), key
        finite = all(math.isfinite(a) for a in amounts)
        assert not finite or r.debit_sum == float(sum(Decimal(repr(a)) for a in amounts)), key
