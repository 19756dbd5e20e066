"""Quality rules: fixed limits on a text's statistics, then robust outliers by language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import SPACE_RUN, SPACES, null_safe_key, stored, words_of

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Fewest words, and most of them in repeated windows, in percent.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Share of a group's documents that the estimate of its centre and spread is made from.  Junk
#: can't bend the estimate until it is nearly as much as the rest.
CORE_SHARE = 0.5
#: Refinements of the estimate; each one keeps the documents nearest to the last.
REFINEMENTS = 3
#: Documents' worth of weight that the estimate over all groups has in each group's own.
COMMON_WEIGHT = 200.0
#: Quantile of the chi-squared distribution with four degrees of freedom at CORE_SHARE.
CORE_RADIUS = 3.357
#: Rejected from this squared distance on.  A normal vector gets there once in 10 ** 9 times.
MAX_DISTANCE = 50.0

#: Transformed statistics, and the least standard deviation assumed for each.
FEATURES = {"f_length": 0.06, "f_symbols": 0.08, "f_capitals": 0.08, "f_repeats": 0.08}


def text_statistics(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text, in one pass and without a shuffle.

    Returns id, the ``keep`` columns, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and n_capitals (A-Z).  Windows of five words are compared by 64-bit
    hashes within a document.  A null text counts as empty.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), *[F.col(c).alias(f"_keep_{c}") for c in keep], F.col(text_col).alias("_text"))
    rows = rows.withColumn("_words", words_of(text))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    rows = rows.select(
        "_id", *[f"_keep_{c}" for c in keep], "_words", lines.alias("_lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.select(
        "_id", *[f"_keep_{c}" for c in keep], "n_symbols", "n_capitals",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, hashes).alias("_windows"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    alike = lambda at, i: (F.get("_placed", i - 1)["h"] == at["h"]) | (F.get("_placed", i + 1)["h"] == at["h"])
    starts = F.sort_array(F.transform(F.filter("_placed", lambda at, i: F.coalesce(alike(at, i), F.lit(False))), lambda at: at["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, start: F.struct(
            (start + WINDOW).alias("end"), (seen["n"] + WINDOW - F.greatest(seen["end"] - start, F.lit(0))).alias("n")
        ),
    )
    return rows.select(
        F.col("_id").alias(id_col), *[F.col(f"_keep_{c}").alias(c) for c in keep], "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_repeat_words"), "n_capitals",
    )


def features() -> dict[str, Column]:
    """Rates with steadied variance.  Ten words are added to each text, so that a short one isn't
    an outlier by chance."""
    words, chars = F.col("n_words") + 10, F.col("word_chars") + 50
    return {
        "f_length": F.log(chars / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / words),
        "f_capitals": F.sqrt(F.col("n_capitals") / chars),
        "f_repeats": F.col("n_repeat_words") / words,
    }


NAMES = list(FEATURES)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def moments() -> list[Column]:
    """Row count, sums and sums of products: what a mean and a covariance are made of."""
    return [
        F.count("*").cast("double").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(NAMES)],
        *[F.sum(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"p{i}{j}") for i, j in PAIRS],
    ]


def shapes(core: DataFrame) -> DataFrame:
    """Each group's centre m and the Cholesky factor l of its covariance, from its core rows.

    The estimate over all groups joins in with a fixed weight, which decides for small groups
    and fades in large ones.  Its covariance is that within groups.  The least deviations keep
    every covariance regular.
    """
    sums = core.groupBy("_group").agg(*moments())
    mean = {i: F.col(f"s{i}") / F.col("n") for i in range(len(NAMES))}
    own = sums.select("_group", "n", *[m.alias(f"m{i}") for i, m in mean.items()], *[(F.col(f"p{i}{j}") / F.col("n") - mean[i] * mean[j]).alias(f"v{i}{j}") for i, j in PAIRS])
    total = own.agg(*[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(f"all_{c}") for c in own.columns[2:]])
    mixed = own.crossJoin(F.broadcast(total))  # a single row
    weight = F.col("n") / (F.col("n") + COMMON_WEIGHT)
    blend = lambda c: weight * F.col(c) + (1 - weight) * F.col(f"all_{c}")
    mixed = mixed.select(
        "_group", *[blend(f"m{i}").alias(f"m{i}") for i in range(len(NAMES))],
        *[(blend(f"v{i}{j}") + (FEATURES[NAMES[i]] ** 2 if i == j else 0.0)).alias(f"v{i}{j}") for i, j in PAIRS],
    )
    for i, j in PAIRS:
        rest = F.col(f"v{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        mixed = mixed.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return mixed.select("_group", *[f"m{i}" for i in range(len(NAMES))], *[f"l{i}{j}" for i, j in PAIRS])


def with_distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Add d2, the squared Mahalanobis distance from the row's group."""
    rows = rows.join(shape, "_group", "left")
    for i, c in enumerate(NAMES):
        rest = F.col(c) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("d2", sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(NAMES)))).drop(*shape.columns[1:], *[f"y{i}" for i in range(len(NAMES))])


def judge(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Return each document's statistics, base_failed, distance and kept.

    A document fails the base rules if it has under ten words or over a fifth of them in
    repeated windows.  Of the others, those far from their language's and source's centre
    are rejected.  Centre and covariance are minimum-covariance-determinant estimates: they
    start from medians and then rest on the half nearest to the last estimate.
    Null languages and sources are groups of their own; a null text is empty and fails.
    """
    stats = text_statistics(docs, id_col, text_col, (lang_col, source_col))
    rows = stored(
        stats.withColumn("_group", null_safe_key(lang_col, source_col)).drop(lang_col, source_col)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumns(features()),
        "quality-statistics",
    )
    fit = rows.where(~F.col("base_failed")).select("_group", *NAMES)
    middle = fit.groupBy("_group").agg(*[F.percentile_approx(c, 0.5, 10000).alias(f"m{i}") for i, c in enumerate(NAMES)])
    start = {f"l{i}{j}": F.lit(FEATURES[NAMES[i]] if i == j else 0.0) for i, j in PAIRS}
    shape = stored(middle.withColumns(start), "quality-shape")
    for _ in range(REFINEMENTS):
        near = with_distance(fit, shape)
        # Written, so that Spark sees how small it is and sends it to the rows instead of dealing these by group.
        limit = stored(near.groupBy("_group").agg(F.percentile_approx("d2", CORE_SHARE, 10000).alias("_limit")), "quality-limits")
        core = near.join(limit, "_group").where(F.col("d2") <= F.col("_limit"))
        shape = stored(shapes(core), "quality-shape")
    # The core's covariance is too small by a factor that its own radius shows.
    factor = F.greatest(F.percentile_approx("d2", CORE_SHARE, 10000) / CORE_RADIUS, F.lit(1.0))
    limit = stored(with_distance(fit, shape).groupBy("_group").agg(factor.alias("_factor")), "quality-limits")
    judged = with_distance(rows, shape).join(limit, "_group", "left").withColumn("distance", F.col("d2") / F.col("_factor"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).drop("_group", "_factor", "d2", *NAMES)
