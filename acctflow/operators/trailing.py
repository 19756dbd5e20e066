"""Trailing sums per key over time horizons, computed as differences of prefix sums.

For a query row ``e`` and a horizon ``h`` the operator returns, for every measure,

    sum of m(r) over member rows r with key(r) = key(e),
                  time(e) - h <= time(r) <= time(e)  and  (time(r), order(r)) < (time(e), order(e))

Most keys are small: their whole history sits in one partition, and every horizon is a
difference of two running sums over it (rows before ``e``, minus rows at or before
``time(e) - h - 1``).  But a single key can hold a large share of all rows (an internal
settlement account, a busy merchant), and a window partitioned by the key alone would
send all of it to one task.  Keys above a row threshold (:func:`hot_keys`, a bounded set
found by a partial aggregation and broadcast) are therefore partitioned by ``(key,
chunk)`` with ``chunk = floor(time / chunk_size)``, so a hot key is split into as many
tasks as it has active chunks.  For those keys the history that lies in earlier chunks
is recovered exactly from two small ingredients:

* ``T(key, c)`` - per-chunk totals (a partial aggregate, so it never gathers a key), and
  their sums over the ``k`` previous chunks ``S_k(key, c) = P(c-1) - P(c-k-1)`` with ``P``
  a running total over chunks; its partitions hold one row per active chunk of a key;
* copies of member rows into later chunks: into chunk ``c + 1`` unshifted (for horizons
  no longer than a chunk) and into chunk ``c + k`` shifted by ``k`` chunks for every
  horizon ``h = k * chunk_size``.  A running sum over the shifted copies tells how many
  rows of chunk ``c - k`` fall before the horizon's lower bound.

With ``before(e)`` the local running sum of the rows before ``e`` in its own chunk:

    h <= chunk_size:      history = T(c-1) + before(e) - sum(own and previous-chunk rows, time <= time(e) - h - 1)
    h  = k * chunk_size:  history = S_k(c) + before(e) - sum(copies from chunk c-k, time + k*chunk_size <= time(e) - 1)

Every horizon must therefore be at most one chunk or a whole number of chunks.  All
frames start at the partition's first row, so Spark grows them incrementally instead of
re-aggregating a sliding frame.  Data moves through one hash exchange on ``(key, chunk)``
(all rows, plus narrow copies of hot keys' rows only) and one sort; no Python code runs
on the executors.
Expressions are generated as SQL text so that a plan with hundreds of window
expressions is built with a handful of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.session import materialize

KIND = "_tw_kind"
CHUNK = "_tw_chunk"
TAL = "_tw_time"
OWN, PREV = 0, 1
# Keys above this many rows (or above total / MAX_HOT_KEYS, whichever is larger) are split.
MIN_HOT_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000


def _lag_kind(i: int) -> int:
    return 2 + i


def result_col(measure: str, horizon_index: int) -> str:
    return f"{measure}__h{horizon_index}"


def plan_horizons(horizons: Sequence[int], chunk_size: int) -> tuple[list[int], list[int]]:
    """Split horizons into those within one chunk and the distinct chunk multiples."""
    near, lags = [], []
    for h in horizons:
        if h <= chunk_size:
            if h not in near:
                near.append(h)
        elif h % chunk_size == 0:
            k = h // chunk_size
            if k not in lags:
                lags.append(k)
        else:
            raise ValueError(f"horizon {h} is neither <= chunk size {chunk_size} nor a multiple of it")
    return near, lags


def q(name: str) -> str:
    return f"`{name}`"


def hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding more than ``max(min_rows, total / max_keys)`` rows.

    Counting is a partial aggregation.  Because the threshold is at least the total
    divided by ``max_keys``, at most ``max_keys`` keys can pass it: the result has a
    proven size bound and may be broadcast.
    """
    total = rows.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(min_rows).cast("double"), total / F.lit(float(max_keys)))
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_tw_n"))
            .filter(F.col("_tw_n") > threshold).select(key, F.lit(True).alias("_tw_hot")))


def trailing_sums(rows: DataFrame, *, key: str, time: str, order: str,
                  measures: Mapping[str, Column], horizons: Sequence[int], chunk_size: int,
                  member: Column | None = None, query: Column | None = None,
                  min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Attach ``measure__h<i>`` history sums for every horizon ``i`` to each query row.

    ``rows`` needs non-null ``key`` and ``time`` (a long in the horizons' unit) and an
    ``order`` column that breaks ties at equal times (unique among members).  Rows where
    ``member`` holds contribute to others' history; rows where ``query`` holds are
    returned with their original columns plus the sums (longs or decimals, never null).
    Both default to every row.  Keys with more than ``min_hot_rows`` rows (see
    :func:`hot_keys`) are split into chunks; every other key is one partition.
    """
    member = F.lit(True) if member is None else member
    query = F.lit(True) if query is None else query
    near, lags = plan_horizons(horizons, chunk_size)
    names = list(measures)
    K, T, O = q(key), q(time), q(order)

    flagged = rows.select("*", F.coalesce(member, F.lit(False)).alias("_tw_member"),
                          F.coalesce(query, F.lit(False)).alias("_tw_query"),
                          *[expr.alias(f"_tw_raw_{n}") for n, expr in measures.items()])
    # The hot set is bounded by construction (see hot_keys), so broadcasting it is safe; it
    # is computed once and shared by the branches below instead of being re-derived in each.
    hot = F.broadcast(materialize(hot_keys(rows.select(key), key, min_rows=min_hot_rows)))
    flagged = flagged.join(hot, key, "left")
    base = flagged.selectExpr(
        *[q(c) for c in rows.columns], "_tw_member", "_tw_query", "coalesce(_tw_hot, false) AS _tw_hot",
        *[f"CASE WHEN _tw_member THEN _tw_raw_{n} END AS {n}" for n in names])
    keep = [q(c) for c in rows.columns]
    cold = _whole_key_sums(base.where("NOT _tw_hot"), keep, K, T, O, names, horizons)
    hot = _chunked_sums(base.where("_tw_hot"), keep, key, K, T, O, names, horizons, near, lags, chunk_size)
    return cold.unionByName(hot)


def _whole_key_sums(base: DataFrame, keep, K, T, O, names, horizons) -> DataFrame:
    """Keys small enough for one partition: every horizon from two running sums."""
    part = f"PARTITION BY {K}"
    win = []
    for n in names:
        win.append(f"sum({n}) OVER ({part} ORDER BY {T}, {O} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
                   f" AS _tw_b_{n}")
        for h in sorted(set(horizons)):
            win.append(f"sum({n}) OVER ({part} ORDER BY {T} RANGE BETWEEN UNBOUNDED PRECEDING AND {h + 1} PRECEDING)"
                       f" AS _tw_n{h}_{n}")
    out = [f"coalesce(_tw_b_{n}, 0) - coalesce(_tw_n{h}_{n}, 0) AS {result_col(n, i)}"
           for n in names for i, h in enumerate(horizons)]
    return base.selectExpr("*", *win).where("_tw_query").selectExpr(*keep, *out)


def _chunked_sums(base: DataFrame, keep, key, K, T, O, names, horizons, near, lags, chunk_size) -> DataFrame:
    """Hot keys: partitions of (key, chunk), earlier chunks through totals and shifted copies."""
    base = base.selectExpr("*", f"CAST(floor({T} / {chunk_size}) AS BIGINT) AS {CHUNK}")

    # Per-chunk totals over every chunk that holds a member or a query row, then the sums
    # over the k previous chunks as differences of two growing running totals.
    totals = base.groupBy(key, CHUNK).agg(*[F.expr(f"sum({n}) AS {n}") for n in names])
    by_chunk = f"PARTITION BY {K} ORDER BY {CHUNK}"
    running = [
        f"coalesce(sum({n}) OVER ({by_chunk} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _tw_p_{n}"
        for n in names]
    prior_exprs = [K, CHUNK]
    for k in sorted({1, *lags}):
        for n in names:
            prior_exprs.append(
                f"_tw_p_{n} - coalesce(sum({n}) OVER ({by_chunk} RANGE BETWEEN UNBOUNDED PRECEDING AND "
                f"{k + 1} PRECEDING), 0) AS _tw_s{k}_{n}")
    prior = totals.selectExpr("*", *running).selectExpr(*prior_exprs)

    # Own rows keep every column; copies carry only what the sums need.
    own = base.where("_tw_member OR _tw_query").selectExpr("*", f"{OWN} AS {KIND}", f"{T} AS {TAL}")
    specs = [f"named_struct('k', {PREV}, 'dc', CAST(1 AS BIGINT))"]
    specs += [f"named_struct('k', {_lag_kind(i)}, 'dc', CAST({k} AS BIGINT))" for i, k in enumerate(lags)]
    copies = (base.where("_tw_member")
              .selectExpr(K, CHUNK, T, O, *names, f"explode(array({', '.join(specs)})) AS _tw_spec")
              .selectExpr(K, f"{CHUNK} + _tw_spec.dc AS {CHUNK}", O, *names,
                          f"_tw_spec.k AS {KIND}",
                          f"CASE WHEN _tw_spec.k = {PREV} THEN {T} ELSE {T} + _tw_spec.dc * {chunk_size} END AS {TAL}",
                          "false AS _tw_member", "false AS _tw_query", "true AS _tw_hot"))
    both = own.unionByName(copies, allowMissingColumns=True)

    part = f"PARTITION BY {K}, {CHUNK}"
    # Most copies land in chunks where their key has nothing to look up; drop those groups
    # before the sums.  The whole-group frame shares the sort of the windows below.
    both = both.selectExpr(
        "*", f"max(CAST(_tw_query AS INT)) OVER ({part} ORDER BY {TAL}, {O} "
             f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _tw_used") \
        .where("_tw_used = 1")
    win = []
    for n in names:
        win.append(f"sum(CASE WHEN {KIND} = {OWN} THEN {n} END) OVER ({part} ORDER BY {TAL}, {O} "
                   f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _tw_b_{n}")
        for h in near:
            win.append(f"sum(CASE WHEN {KIND} <= {PREV} THEN {n} END) OVER ({part} ORDER BY {TAL} "
                       f"RANGE BETWEEN UNBOUNDED PRECEDING AND {h + 1} PRECEDING) AS _tw_n{h}_{n}")
        for i, k in enumerate(lags):
            win.append(f"sum(CASE WHEN {KIND} = {_lag_kind(i)} THEN {n} END) OVER ({part} ORDER BY {TAL} "
                       f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _tw_l{k}_{n}")
    windowed = both.selectExpr("*", *win).where(f"{KIND} = {OWN} AND _tw_query")

    joined = windowed.join(prior, [key, CHUNK], "left")
    out = []
    for n in names:
        before = f"coalesce(_tw_b_{n}, 0)"
        for i, h in enumerate(horizons):
            if h <= chunk_size:
                v = f"coalesce(_tw_s1_{n}, 0) + {before} - coalesce(_tw_n{h}_{n}, 0)"
            else:
                k = h // chunk_size
                v = f"coalesce(_tw_s{k}_{n}, 0) + {before} - coalesce(_tw_l{k}_{n}, 0)"
            out.append(f"{v} AS {result_col(n, i)}")
    return joined.selectExpr(*keep, *out)
