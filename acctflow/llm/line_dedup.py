"""Removal of passages of several lines that earlier documents already hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import stored, words_of

#: Fewest words of a passage that is removed.
MIN_WORDS = 50


def word_lines(text: str) -> Column:
    """The lines of a text that have words, as structs: at (number of the line, from 0), text, words (how many)."""
    numbered = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("text"), F.size(words_of(line)).alias("words")))
    return F.filter(numbered, lambda line: line["words"] > 0)


def chunk_length(counts: Column, min_words: int) -> Column:
    """How many of the first ``counts`` of words it takes to have ``min_words``; null if all aren't enough."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
    end = F.aggregate(counts, none, lambda sum_, w: F.when(sum_["words"] >= min_words, sum_).otherwise(F.struct((sum_["n"] + 1).alias("n"), (sum_["words"] + w).alias("words"))))
    return F.when(end["words"] >= min_words, end["n"])


def chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """Cut ``texts`` (_id, _text) into chunks: _id, first (number of a line among those with words), n (lines), h.

    Content alone sets the boundaries: a chunk runs from any line to where ``min_words`` are full, or
    back from any line in the same way.  Its hash is taken over the hashes of its lines.  So a passage of
    ``min_words`` or more is made up of the same chunks wherever it stands.
    """
    lines = texts.select("_id", word_lines("_text").alias("_lines"))
    lines = lines.select("_id", F.transform("_lines", lambda line: F.xxhash64(line["text"])).alias("_hashes"), F.col("_lines.words").alias("_words"))

    # No chunk is longer than min_words lines, as each line has a word.
    def onward(_: Column, i: Column) -> Column:
        return F.struct(i.alias("first"), chunk_length(F.slice("_words", i + 1, F.lit(min_words)), min_words).alias("n"))

    def back(_: Column, i: Column) -> Column:
        start = F.greatest(i + 2 - min_words, F.lit(1))
        n = chunk_length(F.reverse(F.slice("_words", start, i + 2 - start)), min_words)
        return F.struct((i + 1 - n).alias("first"), n.alias("n"))

    spans = F.array_distinct(F.filter(F.concat(F.transform("_words", onward), F.transform("_words", back)), lambda span: span["n"].isNotNull()))
    cut = lines.select("_id", "_hashes", F.explode(spans).alias("_span")).select("_id", "_hashes", "_span.*")
    return cut.select("_id", "first", "n", F.xxhash64(F.slice("_hashes", F.col("first") + 1, F.col("n"))).alias("h"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Find what ``docs`` (_id, _text) share with earlier ones: _id, and _runs (first, n, text there)."""
    texts = docs.where("_id is not null and _text is not null")
    spans = stored(chunks(texts, min_words), "line-chunks")
    earliest = spans.groupBy("h").agg(F.min("_id").alias("_source"), F.min_by("first", "_id").alias("_from"), F.max("_id").alias("_last"))
    earliest = stored(earliest.where("_source < _last").drop("_last"), "line-sources")

    # Chunks that follow one another in both documents make up a run.
    found = spans.join(earliest, "h").where("_id > _source").withColumn("_shift", F.col("_from") - F.col("first"))
    along = Window.partitionBy("_id", "_source", "_shift").orderBy("first", "n")
    reached = F.max(F.col("first") + F.col("n")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("_new", F.when(F.col("first") <= reached, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = found.groupBy("_id", "_source", "_shift", "_run").agg(F.min("first").alias("first"), F.max(F.col("first") + F.col("n")).alias("_end"))
    runs = stored(runs.select("_id", "_source", "first", (F.col("first") + F.col("_shift")).alias("_from"), (F.col("_end") - F.col("first")).alias("n")), "line-runs")

    # The hashes only pick; the runs' bytes in the earlier document go along to be compared.
    wanted = runs.groupBy(F.col("_source").alias("_id")).agg(F.collect_set(F.struct("_from", "n")).alias("_spans"))
    sources = texts.join(stored(wanted, "line-wanted"), "_id").select(F.col("_id").alias("_source"), "_spans", F.col("_text"))
    sources = sources.withColumn("_lines", word_lines("_text")["text"]).select("_source", "_lines", F.explode("_spans").alias("_span"))
    sources = sources.select("_source", "_span.*", F.array_join(F.slice("_lines", F.col("_span._from") + 1, F.col("_span.n")), "\n").alias("text"))
    return runs.join(sources, ["_source", "_from", "n"]).groupBy("_id").agg(F.collect_list(F.struct("first", "n", "text")).alias("_runs"))


def remove_repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``docs`` without passages that an earlier document has, and removed_lines (long) as a last column.

    A line goes if it lies in whole lines of together ``min_words`` or more that stand, one after
    another, in one document of a smaller id.  Lines without words don't count there; they go if the
    lines with words around them both do.  Every row stays, if need be with an empty text.
    Null texts and rows without an id stay as they are.  Rows that share an id aren't earlier
    than one another.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.struct("*").alias("_row"))
    rows = rows.join(repeated_runs(rows.select("_id", "_text"), min_words), "_id", "left").withColumn("_lines", F.when(F.col("_runs").isNotNull(), word_lines("_text")))
    same = F.filter("_runs", lambda run: F.array_join(F.slice(F.col("_lines.text"), run["first"] + 1, run["n"]), "\n") == run["text"])
    gone = F.array_distinct(F.flatten(F.transform(same, lambda run: F.sequence(run["first"], run["first"] + run["n"] - 1))))
    rows = rows.withColumn("_gone", gone)
    # From one removed line to the next, lines without words go as well.
    follows = F.array_intersect("_gone", F.transform("_gone", lambda i: i + 1))
    between = F.flatten(F.transform(follows, lambda i: F.sequence(F.get("_lines", i - 1)["at"], F.get("_lines", i)["at"])))
    rows = rows.withColumn("_gone", F.array_union(F.transform("_gone", lambda i: F.get("_lines", i)["at"]), between))
    every = F.split("_text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "_gone")
    rows = rows.withColumn("_left", F.when(F.size("_gone") > 0, F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n")).otherwise(F.col("_text")))
    return rows.select(
        *[F.col("_left").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("removed_lines"),
    )
