"""Reports over stored documents: daily account activity, top accounts, duplicate ids,
and the activity profile of the trailing horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions import money
from acctflow.functions.running import running_sums
from acctflow.functions.time import truncate_to_second
from acctflow.operators.features import is_credit, is_debit
from acctflow.session import materialize


def account_daily_activity(docs: DataFrame) -> DataFrame:
    """Per account and UTC day: documents, debits, credits and the exact debit sum."""
    deb = is_debit(F.col("sign"))
    docs = materialize(docs.select("accountNumber", "date", "sign", "montant"))
    groups = money.rare_groups(docs.where(deb).select("montant"))
    return (docs.filter(F.col("accountNumber").isNotNull() & F.col("date").isNotNull())
            .groupBy("accountNumber", F.to_date(truncate_to_second(F.col("date"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_operations"),
                 F.count(F.when(deb, 1)).alias("n_debits"),
                 F.count(F.when(is_credit(F.col("sign")), 1)).alias("n_credits"),
                 money.exact_sum(F.when(deb, F.col("montant")), groups).alias("debit_sum")))


def top_accounts(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most documents, ranked 1..k (ties by account, code-point order).

    Counting is a partial aggregation; the top ``k`` is taken per partition and merged
    (``TakeOrderedAndProject``), so only ``k`` rows per partition travel.
    """
    counts = (docs.filter(F.col("accountNumber").isNotNull())
              .groupBy("accountNumber").agg(F.count(F.lit(1)).alias("n_documents")))
    top = counts.orderBy(F.col("n_documents").desc(), F.col("accountNumber").asc()).limit(k)
    w = Window.orderBy(F.col("n_documents").desc(), F.col("accountNumber").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "accountNumber", "n_documents")


def duplicate_ids(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Ids with two or more versions across stored history and accepted messages.

    ``n_accounts`` counts distinct non-null accounts among the versions, ``n_amounts``
    distinct amounts (NaN equal to NaN, as Spark compares doubles).
    """
    versions = (history.select("id", "accountNumber", "montant", F.lit(1).alias("h"), F.lit(0).alias("m"))
                .unionByName(messages.select("id", "accountNumber", "montant", F.lit(0).alias("h"),
                                             F.lit(1).alias("m")))
                .filter(F.col("id").isNotNull()))
    return (versions.groupBy("id")
            .agg(F.sum("h").cast("long").alias("n_history"), F.sum("m").cast("long").alias("n_messages"),
                 F.countDistinct("accountNumber").alias("n_accounts"),
                 F.countDistinct("montant").alias("n_amounts"))
            .filter(F.col("n_history") + F.col("n_messages") >= 2))


def horizon_activity_profile(history_counts: DataFrame) -> DataFrame:
    """Nine rows, one per horizon: rows with prior activity and the mean trailing count.

    ``history_counts`` holds, per operation with an account and a date, ``hist_<i>`` (the
    number of prior documents with an id in horizon ``i``) and ``own`` (1 when the
    operation counts itself).
    """
    aggs = []
    for i in range(len(S.HORIZONS)):
        aggs.append(F.count(F.when(F.col(f"hist_{i}") > 0, 1)).alias(f"r{i}"))
        aggs.append(F.avg(F.col(f"hist_{i}") + F.col("own")).alias(f"m{i}"))
    one = history_counts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("horizon"), F.lit(s).cast("long").alias("seconds"),
                              F.col(f"r{i}").cast("long").alias("rows_with_history"),
                              F.col(f"m{i}").alias("mean_total"))
                     for i, (n, s) in enumerate(S.HORIZONS)])
    return one.select(F.inline(rows))


def topic_health(landed: DataFrame, judged: DataFrame) -> DataFrame:
    """Per UTC day of arrival: messages, landed copies, retries, rejections and arrival delay.

    ``landed`` has the topic's rows as landed; ``judged`` each message once with ``reason``
    (null when accepted) and ``date``.  A retry has the key and value of an earlier message.
    A delay is arrival minus date in milliseconds, rounded down; the percentiles are exact.
    """
    arrival = ["timestamp", "partition", "offset"]
    slim = landed.select("topic", *arrival, F.to_date("timestamp").alias("day"), "key", F.sha2("value", 256).alias("_value"))
    messages = (slim.groupBy("topic", "partition", "offset")
                .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct("timestamp", "day", "key", "_value")).alias("_m"))
                .select("partition", "offset", "_rows", "_m.*"))
    # Equal messages are counted by day first, so a payload sent very often stays a few rows.
    daily = (messages.groupBy("key", "_value", "day")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("_rows").alias("_rows"), F.min(F.struct(*arrival)).alias("_first")))
    in_turn = F.row_number().over(Window.partitionBy("key", "_value").orderBy("_first"))
    volume = (daily.where("_value IS NOT NULL").withColumn("_again", F.col("_n") - F.when(in_turn == 1, 1).otherwise(0))
              .unionByName(daily.where("_value IS NULL").withColumn("_again", F.lit(0).cast("long")))
              .groupBy("day").agg(F.sum("_n").alias("n_messages"), (F.sum("_rows") - F.sum("_n")).alias("n_copies"),
                                  F.sum("_again").alias("n_retries")))

    late = F.unix_micros("timestamp") - F.unix_micros("date")
    delays = (judged.select(F.to_date("timestamp").alias("day"), "reason",
                            F.when(F.col("reason").isNull(), F.floor(late / 1000)).alias("delay"))
              .groupBy("day", "delay").agg(F.count(F.lit(1)).alias("_n"), F.count("reason").alias("_rejected")))
    accepted = delays.where("delay IS NOT NULL").select("day", "delay", F.floor(F.col("delay") / 60_000).alias("_minute"), F.col("_n").alias("_up_to"))
    all_of_day = accepted.groupBy("day").agg(F.sum("_up_to").alias("_all"))
    ranked = running_sums(accepted, ["day"], "_minute", [F.col("delay")], ["_up_to"]).join(all_of_day, "day")
    p = lambda percent: F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("delay")))
    spread = ranked.groupBy("day").agg(p(50).alias("p50_delay_ms"), p(99).alias("p99_delay_ms"), F.max("delay").alias("max_delay_ms"))
    rejected = delays.groupBy("day").agg(F.sum("_rejected").alias("n_rejected"))
    return (volume.join(rejected, "day", "left").join(spread, "day", "left")
            .select("day", "n_messages", "n_copies", "n_retries", "n_rejected", "p50_delay_ms", "p99_delay_ms", "max_delay_ms"))
