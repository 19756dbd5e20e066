"""Operation jobs over a folder of landed tables.

Every function takes a SparkSession and the folder holding ``op_messages`` (the landed
operations topic) and ``op_history`` (the stored operation documents), and returns a
DataFrame; nothing is collected.  Jobs that maintain tables also write them, under a
fresh folder below the cluster's checkpoint root unless a folder is given.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions import money
from acctflow.functions.time import truncate_to_second as trunc_second
from acctflow.operators import decode, encode, features, filters, history, reports, sketches, upsert
from acctflow.operators.feature_store import FeatureStore
from acctflow.operators.trailing import result_col, trailing_sums
from acctflow.session import materialize, new_work_dir, written
from acctflow.sinks.bulk import write_bulk_file
from acctflow.sinks.keyed_table import KeyedTable
from acctflow.sources.tables import read_table
from acctflow.sources.topic import dedupe_messages, raw_topic_view

DEFAULT_ACCOUNT = "900-0000001-68"
ARRIVAL = ("timestamp", "partition", "offset")
DECODED = ["partition", "offset", "timestamp", "id", "montant", "sign", "accountNumber", "libelle", "date", "fraude"]
# History (source 0) by seq, then messages (source 1) by timestamp, partition and offset.
ARRIVAL_KEYS = ("_src", "_a1", "_a2", "_a3")


# ---------------------------------------------------------------- inputs

def op_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "op_history")


def op_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The operations topic, each message once."""
    return dedupe_messages(read_table(spark, folder, "op_messages"))


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode.parse_operation_messages(op_messages(spark, folder))


def accepted(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    """Decoded accepted messages (dates as decoded, not yet truncated).

    With ``once`` the decoded rows are materialized, for jobs that read them in several
    branches (the enrichment reads them four times).
    """
    ops = decode.accepted_operations(parsed_messages(spark, folder)).select(*DECODED)
    return materialize(ops) if once else ops


# ---------------------------------------------------------------- topic, decoding, encoding

def read_operation_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic from the earliest offset as raw messages, each message once."""
    return raw_topic_view(op_messages(spark, folder))


def decode_operations(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_operations(read_table(spark, folder, "op_messages"))


def validate_payloads(spark: SparkSession, folder: str, out_dir: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Write the rejected messages to the table ``quarantine``; with ``fail_fast``, stop at the first."""
    if fail_fast:
        decode.fail_on_rejection(parsed_messages(spark, folder)).write.format("noop").mode("overwrite").save()
    return written(decode.validate_payloads(read_table(spark, folder, "op_messages")), "quarantine", out_dir)


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return decode.parse_event_time(read_table(spark, folder, "op_messages"))


def decode_nonfinite(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_nonfinite(read_table(spark, folder, "op_messages"))


def truncate_to_second(spark: SparkSession, folder: str) -> DataFrame:
    return op_history(spark, folder).select("seq", "id", F.date_trunc("second", "date").alias("date"))


def horizon_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Nine rows per message: each horizon's closed range ending at the message's clock."""
    horizons = F.array(*[F.struct(F.lit(n).alias("horizon"), F.lit(s).cast("long").alias("seconds"))
                         for n, s in S.HORIZONS])
    return (op_messages(spark, folder)
            .select("partition", "offset", "timestamp", F.inline(horizons))
            .select("partition", "offset", "horizon", "seconds",
                    F.timestamp_micros(F.unix_micros("timestamp") - F.col("seconds") * 1000000).alias("lower"),
                    F.col("timestamp").alias("upper")))


def _accepted_with_supplied(spark: SparkSession, folder: str) -> DataFrame:
    return _with_supplied(parsed_messages(spark, folder))


def _with_supplied(parsed: DataFrame) -> DataFrame:
    parsed = decode.accepted_operations(parsed)
    return decode.supplied_features(parsed, DECODED)


def plain_projection(spark: SparkSession, folder: str) -> DataFrame:
    return encode.plain_projection(_accepted_with_supplied(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_documents(plain_projection(spark, folder))


def console_tap(spark: SparkSession, folder: str) -> DataFrame:
    return encode.console_lines(_accepted_with_supplied(spark, folder))


# ---------------------------------------------------------------- stored history

def upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.upsert_by_id(op_history(spark, folder))


def filter_account(spark: SparkSession, folder: str, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    return filters.filter_account(op_history(spark, folder), account)


def filter_sign(spark: SparkSession, folder: str, sign: str = S.DEBIT) -> DataFrame:
    return filters.filter_sign(op_history(spark, folder), sign).select("seq", "id", "sign", "montant")


def filter_time_range(spark: SparkSession, folder: str, lo: str = "2025-12-01T00:00:00",
                      hi: str = "2025-12-01T23:59:59") -> DataFrame:
    return filters.filter_time_range(op_history(spark, folder), lo, hi).select("seq", "id", "accountNumber", "date")


def account_window_aggregate(spark: SparkSession, folder: str, account: str = DEFAULT_ACCOUNT,
                             sign: str | None = S.DEBIT, lo: str = "2025-12-01T00:00:00",
                             hi: str = "2025-12-31T23:59:59") -> DataFrame:
    return filters.account_window_aggregate(op_history(spark, folder), account, sign, lo, hi)


# ---------------------------------------------------------------- features in event order

def enrich_operations(spark: SparkSession, folder: str) -> DataFrame:
    """All 36 features of every stored operation, in (date, seq) order."""
    return features.enrich_in_event_order(op_history(spark, folder)).select(
        "seq", "id", "montant", "sign", "accountNumber", "libelle", "date", "fraude", *S.FEATURE_COLS)


def trailing_operation_count(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_operations(spark, folder).select("seq", *S.TOTAL_COUNT_COLS)


def trailing_debit_count(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_operations(spark, folder).select("seq", *S.DEBIT_COUNT_COLS)


def trailing_credit_count(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_operations(spark, folder).select("seq", *S.CREDIT_COUNT_COLS)


def trailing_debit_sum(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_operations(spark, folder).select("seq", *S.DEBIT_SUM_COLS)


def debit_sum_own_amount(spark: SparkSession, folder: str) -> DataFrame:
    h = op_history(spark, folder)
    return h.select("seq", *features.debit_sums_own_amount(h))


def debit_sum_24h_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.debit_sum_24h_all_rows(op_history(spark, folder)).select("seq", "debitSumLast24h")


def enrichment_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Operations without an account, emitted with zeroed features instead of being lost."""
    h = op_history(spark, folder).filter(F.col("accountNumber").isNull())
    return h.selectExpr("seq", "id", "montant", "sign", "accountNumber", "libelle",
                        "date_trunc('second', date) AS date", "fraude", *features.zero_features())


def horizon_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    h = op_history(spark, folder).withColumn("date", trunc_second(F.col("date")))
    ok = h.filter(F.col("accountNumber").isNotNull() & F.col("date").isNotNull()) \
        .withColumn("_t", F.unix_seconds("date"))
    cnt = {"_m_cnt": F.when(F.col("id").isNotNull(), 1).otherwise(0).cast("long")}
    sums = trailing_sums(ok, key="accountNumber", time="_t", order="seq", measures=cnt,
                         horizons=S.HORIZON_SECONDS, chunk_size=features.DEFAULT_CHUNK_SECONDS)
    own = F.when(F.col("sign").isin(S.DEBIT, S.CREDIT), 1).otherwise(0)
    counts = sums.select(own.alias("own"), *[F.col(result_col("_m_cnt", i)).alias(f"hist_{i}")
                                             for i in range(len(S.HORIZONS))])
    return reports.horizon_activity_profile(counts)


# ---------------------------------------------------------------- arrival order (the streaming semantics)

# Messages that a feature store takes in one batch.
MAX_MESSAGES_PER_SLICE = 20_000_000


def arrival_slices(messages: DataFrame, max_messages: int) -> list[tuple[int, int]]:
    """Contiguous ranges of arrival minutes holding at most ``max_messages`` messages each.

    Planned from per-minute message counts (one small row per minute of broker time);
    a single minute with more messages than the limit forms a slice of its own.
    """
    minute = F.floor(F.unix_micros("timestamp") / F.lit(60_000_000)).cast("long")
    counts = messages.groupBy(minute.alias("m")).count().orderBy("m").collect()
    slices, start, size = [], None, 0
    for row in counts:
        if start is not None and size + row["count"] > max_messages:
            slices.append((start, prev))
            start, size = None, 0
        if start is None:
            start = row["m"]
        size += row["count"]
        prev = row["m"]
    if start is not None:
        slices.append((start, prev))
    return slices


def enrich_in_arrival_order(history_rows: DataFrame, messages: DataFrame, *, anchor: str = "date",
                            own_amount_sums: bool = False) -> DataFrame:
    """The arrival-order features of every message, as the streaming job computes them."""
    return history.resolved_lookup(history_rows, messages, anchor=anchor, own_amount_sums=own_amount_sums)


def through_store(store: FeatureStore, messages: DataFrame, slices: list[tuple[int, int]], **options) -> list[DataFrame]:
    """Enrich each slice of arrival minutes against the store, then add it to the store."""
    minute, done = F.floor(F.unix_micros("timestamp") / F.lit(60_000_000)).cast("long"), []
    for batch, (first, last) in enumerate(slices, 1):
        part = messages.filter(minute.between(first, last))
        done.append(materialize(store.lookup(batch, part, **options)))
        store.add(batch, history.store_from_messages(history.prepare_messages(part)))
    return done


def operation_feature_store(spark: SparkSession, folder: str, out_dir: str | None = None,
                            max_messages: int = MAX_MESSAGES_PER_SLICE) -> DataFrame:
    """Keep history and topic in a feature store, and return its totals per account and day.

    Each batch of messages is first enriched from the store; the features are written beside it.
    """
    root = out_dir or new_work_dir(spark, "feature-store")
    store = FeatureStore(spark, root)
    store.add(0, history.store_from_history(history.prepare_history(op_history(spark, folder))))
    messages = accepted(spark, folder, once=True)
    slices = arrival_slices(messages, max_messages)
    for batch, rows in enumerate(through_store(store, messages, slices), 1):
        rows.select("partition", "offset", "id", "accountNumber", *S.FEATURE_COLS).write.mode("overwrite").parquet(f"{root}/features/batch={batch}")
    return store.daily_totals(len(slices) + 1)


def history_lookup(spark: SparkSession, folder: str) -> DataFrame:
    out = enrich_in_arrival_order(op_history(spark, folder), accepted(spark, folder, once=True))
    return out.select("partition", "offset", "id", "accountNumber", *S.FEATURE_COLS)


def reference_mode_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Features as the original job computed them: anchored at the arrival clock, and
    debit sums equal to the row's own amount."""
    out = enrich_in_arrival_order(op_history(spark, folder), accepted(spark, folder, once=True), anchor="clock",
                                  own_amount_sums=True)
    return out.select("partition", "offset", "id", "accountNumber", *S.FEATURE_COLS)


def enriched_rows(spark: SparkSession, folder: str, messages: DataFrame | None = None) -> DataFrame:
    """The enriched document of every accepted message; ``messages`` are those, if they are decoded already."""
    out = enrich_in_arrival_order(op_history(spark, folder), accepted(spark, folder, once=True) if messages is None else messages)
    return out.select("partition", "offset", "timestamp", "id", "montant", "sign", "accountNumber", "libelle",
                      "date", *S.FEATURE_COLS, "fraude")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """The table a stream of rows upserted by id leaves behind (arrival order wins)."""
    return upsert.latest_by_key(rows, "id", list(ARRIVAL))


def document_table(spark: SparkSession, name: str, out_dir: str | None = None) -> KeyedTable:
    """The table ``name`` below ``out_dir``, or below a fresh folder, keyed by operation id."""
    return KeyedTable(spark, f"{out_dir or new_work_dir(spark, 'tables')}/{name}", order=ARRIVAL)


def write_enriched_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the enriched document of every message into the table ``enriched`` and return the table."""
    table = document_table(spark, "enriched", out_dir)
    table.upsert(enriched_rows(spark, folder))
    return table.read().drop("timestamp")


def write_plain_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the document of every message, as received, into the table ``plain`` and return the table."""
    table = document_table(spark, "plain", out_dir)
    table.upsert(encode.plain_projection(_accepted_with_supplied(spark, folder), keep=("partition", "offset", "timestamp")))
    return table.read().drop("timestamp")


def quarantine_replay_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge rejected messages again, forgiving faults that lose no meaning.

    Writes ``plain``, the plain table with the recovered operations at their place in arrival
    order, ``quarantine`` with what stays rejected, and ``replayed``, which is returned: one
    row for each rejected message.
    """
    out = out_dir or new_work_dir(spark, "replay")
    # Payloads are parsed once, for what is accepted and what is not.
    parsed = parsed_messages(spark, folder).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value_text").cast("binary")))
    parsed = materialize(decode.supplied_features(parsed, ["topic", "key", "value", "reason", *DECODED]))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "key", "value")
    again = decode.parse_operation_messages(rejected, forgiving=True)
    rows = [encode.plain_projection(p, keep=("partition", "offset", "timestamp")) for p in (decode.accepted_operations(parsed), _with_supplied(again))]
    written(latest_per_id(rows[0].unionByName(rows[1])).drop("timestamp"), "plain", out)
    written(decode.rejected_messages(again), "quarantine", out)
    recovered = F.col("reason").isNull()
    fields = {c: F.col(c) for c in ("id", "montant", "sign", "accountNumber", "libelle")} | {"date": trunc_second(F.col("date")), "fraude": F.col("fraude")}
    return written(again.select("partition", "offset", recovered.alias("recovered"), "reason",
                                *[F.when(recovered, v).alias(c) for c, v in fields.items()]), "replayed", out)


def feature_restatement_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compute the enriched table's features anew from all documents, late and corrected ones included.

    Restates the rows of the table ``enriched`` in place; ``stale`` tells which had other features
    before.  Where ``out_dir`` has no such table yet, it is first written with the features as of arrival.
    """
    table = document_table(spark, "enriched", out_dir)
    if not table.exists():
        table.upsert(enriched_rows(spark, folder))
    stored = table.read()
    docs = arrived_documents(spark, folder, "id", "montant", "sign", "accountNumber", "date")
    docs = materialize(docs.withColumn("_arrival", F.struct(*ARRIVAL_KEYS)))
    restated = features.enrich_in_event_order(docs.drop(*ARRIVAL_KEYS), order="_arrival").filter("_arrival._src = 1").select(
        F.col("_arrival._a2").cast("int").alias("partition"), F.col("_arrival._a3").alias("offset"),
        *[F.col(c).alias(f"_new_{c}") for c in S.FEATURE_COLS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in S.FEATURE_COLS])
    rows = stored.join(restated, ["partition", "offset"])
    rows = materialize(rows.select(*[F.col(f"_new_{c}").alias(c) if c in S.FEATURE_COLS else c for c in stored.columns], (~same).alias("stale")))
    table.upsert(rows.where("stale").drop("stale"), restate=True)
    return rows.select("partition", "offset", "id", "accountNumber", "date", *S.FEATURE_COLS, "stale")


def newest_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of the plain table's documents; no other column is moved."""
    return latest_per_id(accepted(spark, folder).select("id", *ARRIVAL, *columns))


def late_rows_kept(spark: SparkSession, folder: str) -> DataFrame:
    late = event_time_watermark(spark, folder).filter("is_late").select("partition", "offset")
    return history_lookup(spark, folder).join(late, ["partition", "offset"], "left_semi")


def event_time_watermark(spark: SparkSession, folder: str, block_seconds: int = 60) -> DataFrame:
    """Watermark before each message: the greatest date among earlier arrivals, minus 1 ms.

    A global running maximum in arrival order, computed in two levels so that no task
    sees the whole topic: a running maximum inside each block of arrival time, and a
    running maximum over the per-block maxima (one row per block).
    """
    ops = accepted(spark, folder).select("partition", "offset", "timestamp", "date") \
        .withColumn("_blk", F.floor(F.unix_micros("timestamp") / F.lit(block_seconds * 1000000)).cast("long"))
    from pyspark.sql import Window
    inner = Window.partitionBy("_blk").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    local = ops.withColumn("_local", F.max("date").over(inner))
    blocks = ops.groupBy("_blk").agg(F.max("date").alias("_bmax"))
    outer = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_blk", F.max("_bmax").over(outer).alias("_carry"))
    best = F.greatest(F.col("_local"), F.col("_carry"))
    wm = F.timestamp_micros(F.unix_micros(best) - 1000)
    return (local.join(carried, "_blk", "left")
            .select("partition", "offset", "date", wm.alias("watermark"),
                    F.coalesce(F.col("date") <= wm, F.lit(False)).alias("is_late")))


def account_snapshot_as_of(spark: SparkSession, folder: str, clock: str = "2026-02-01T00:00:00") -> DataFrame:
    """Every account's 36 activity features as of one clock reading (no row adds itself)."""
    docs = merged_documents(spark, folder, "id", "montant", "sign", "accountNumber", "date")
    c = F.lit(dt.datetime.fromisoformat(clock).isoformat(sep=" ")).cast("timestamp")
    docs = docs.filter(F.col("accountNumber").isNotNull() & F.col("date").isNotNull() & (F.col("date") <= c)) \
        .withColumn("_age", (F.unix_micros(c) - F.unix_micros("date")) / F.lit(1000000.0))
    longest = max(S.HORIZON_SECONDS)
    docs = materialize(docs.filter(F.col("_age") <= longest))
    deb, cred = features.is_debit(F.col("sign")), features.is_credit(F.col("sign"))
    has_id = F.col("id").isNotNull()
    groups = money.rare_groups(docs.where(deb).select("montant"))
    aggs = []
    for name, sec in S.HORIZONS:
        aggs.append(F.count(F.when(has_id & (F.col("_age") <= sec), 1)).alias(S.total_count_col(name)))
    for name, sec in S.HORIZONS:
        aggs.append(F.count(F.when(has_id & deb & (F.col("_age") <= sec), 1)).alias(S.debit_count_col(name)))
    for name, sec in S.HORIZONS:
        aggs.append(F.count(F.when(has_id & cred & (F.col("_age") <= sec), 1)).alias(S.credit_count_col(name)))
    for name, sec in S.HORIZONS:
        aggs.append(money.exact_sum(F.when(deb & (F.col("_age") <= sec), F.col("montant")), groups)
                    .alias(S.debit_sum_col(name)))
    return docs.groupBy("accountNumber").agg(*aggs)


def arrived_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The newest version of each id over stored history and accepted messages, with its ARRIVAL_KEYS."""
    h = op_history(spark, folder).withColumn("origin", F.lit("history"))
    m = accepted(spark, folder).withColumn("origin", F.lit("message"))
    arrival = dict(zip(ARRIVAL_KEYS, ((F.lit(0), F.lit(1)), (F.col("seq"), F.unix_micros("timestamp")),
                                      (F.lit(0), F.col("partition")), (F.lit(0), F.col("offset")))))
    both = [rows.withColumn("date", trunc_second(F.col("date")))
            .select(*columns, *[order[i].cast("long").alias(name) for name, order in arrival.items()])
            for i, rows in enumerate((h, m))]
    return upsert.latest_by_key(both[0].unionByName(both[1]), "id", list(arrival))


def merged_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return arrived_documents(spark, folder, *columns).drop(*ARRIVAL_KEYS)


def merge_messages_into_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the plain table after upserting the accepted messages into the stored history."""
    docs = merged_documents(spark, folder, "id", "montant", "sign", "accountNumber", "libelle", "date", "fraude", "origin")
    return written(docs, "merged", out_dir)


# ---------------------------------------------------------------- reports and sketches

def account_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_daily_activity(newest_documents(spark, folder, "accountNumber", "date", "sign", "montant"))


def top_accounts_by_activity(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.top_accounts(newest_documents(spark, folder, "accountNumber"), k)


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_ids(op_history(spark, folder), accepted(spark, folder))


def topic_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, copies, retries, rejections and arrival delay of the operations topic."""
    judged = parsed_messages(spark, folder).select("timestamp", "reason", "date")
    return reports.topic_health(read_table(spark, folder, "op_messages"), materialize(judged))


def approx_distinct_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_accounts_per_day(accepted(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_quantiles(accepted(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_accounts(accepted(spark, folder))


# ---------------------------------------------------------------- bulk export

def index_export(spark: SparkSession, folder: str, bulk_path: str | None = None) -> DataFrame:
    """Two bulk index actions per accepted message: plain document and enriched document.

    The actions are also written as bulk NDJSON files, to ``bulk_path`` or a fresh folder.
    """
    supplied = materialize(_accepted_with_supplied(spark, folder))
    plain = encode.plain_projection(supplied)
    enriched = enriched_rows(spark, folder, supplied.drop(*S.FEATURE_COLS)).drop("timestamp")
    actions = encode.bulk_actions(plain, S.PLAIN_INDEX).unionByName(encode.bulk_actions(enriched, S.ENRICHED_INDEX))
    actions = written(actions, "actions")
    write_bulk_file(actions, bulk_path or f"{new_work_dir(spark, 'bulk')}/actions")
    return actions
