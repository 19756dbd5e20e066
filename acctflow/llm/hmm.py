"""A hidden Markov language model: trained over all partitions, it scores whole texts exactly."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import stored

STATES = 8
ITERATIONS = 3

#: At most so many of the most frequent words have their counts sent to every task.  Rarer ones
#: are joined.
FREQUENT = 150_000
#: Of these, so many are symbols of their own while the states are learnt; all other words then
#: go by a class of their last letters.  In the end, each state has its own share for every word.
SYMBOLS = 12_000
CLASSES = 1_000
#: A word's states are estimated as if it had been seen so many times more, as its class is.
LIKE_CLASS = 5.0

#: Marks the end of a text; no word can hold it.
END = b"\n"
#: Training cuts texts into runs of so many symbols.
RUN = 64
#: Words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def word_number(word: bytes) -> int:
    """The number by which a rare word is known where it is shuffled."""
    return int.from_bytes(xxhash.xxh64_digest(word, 42), "big", signed=True)


def tokens_of(text: str | None) -> list[bytes]:
    """A-Z in lower case, split at ASCII white space, with one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """Return _word, _class and _n over all rows of ``texts`` (one text column)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(word_class, words), pa.int32()), pa.array(seen.values(), pa.int64())], names=["_word", "_class", "_n"]
            )

        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens_of(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return texts.mapInArrow(run, "_word binary, _class int, _n long").groupBy("_word", "_class").agg(F.sum("_n").alias("_n"))


@dataclass
class Vocabulary:
    """What every task knows of the words; its size doesn't grow with the corpus."""

    index: dict[bytes, int]  # of the frequent words
    count: np.ndarray
    symbol: np.ndarray
    symbol_count: np.ndarray
    words: int
    tokens: int

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    # Eighths of powers of two: a few hundred steps tell from which count on words are frequent.
    step = F.floor(8 * F.log2("_n"))
    frequent, least = 0, 1 << 30
    for at, more in sorted(counts.groupBy(step).count().collect(), reverse=True):
        frequent += more
        if frequent > FREQUENT:
            break
        least = at
    top = counts.where(step >= least).toPandas().sort_values(["_n", "_word"], ascending=[False, True])
    words = [bytes(w) for w in top["_word"]]
    count, classes = top["_n"].to_numpy(dtype=np.int64), top["_class"].to_numpy(dtype=np.int64)
    by_class = counts.groupBy("_class").agg(F.sum("_n").alias("n")).toPandas()
    class_count = np.zeros(CLASSES, dtype=np.int64)
    class_count[by_class["_class"]] = by_class["n"]
    np.subtract.at(class_count, classes[:SYMBOLS], count[:SYMBOLS])
    symbol = np.where(np.arange(len(words)) < SYMBOLS, np.arange(len(words)), SYMBOLS + classes)
    own = np.zeros(SYMBOLS, dtype=np.int64)
    own[:len(count[:SYMBOLS])] = count[:SYMBOLS]
    return Vocabulary({w: i for i, w in enumerate(words)}, count, symbol, np.concatenate([own, class_count]), int(total[0]), int(total[1]))


SUMS = "_id long, _row long, _train boolean, n_tokens long, known long, base double"
ENCODED = f"{SUMS}, symbols binary, others binary, rare array<struct<word: long, class: int, n: int>>"


def encode(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Turn texts into symbols, with the sums that frequent words have in the scores.

    ``rows`` has _id, _row, _train and _text.  Words beyond the frequent ones are listed as rare.
    ``others`` tells which words stand behind the classes in ``symbols``: the number of a frequent
    one, or -1 and less for those listed.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocab)
    kind = pa.schema([
        ("_id", pa.int64()), ("_row", pa.int64()), ("_train", pa.bool_()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
        ("symbols", pa.binary()), ("others", pa.binary()), ("rare", pa.list_(pa.struct([("word", pa.int64()), ("class", pa.int32()), ("n", pa.int32())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        base, find = vocab.base(vocab.count), vocab.index.get
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            out = []
            for *row, text in zip(*[batch.column(i).to_pylist() for i in range(3)], batch.column(3)):
                words = tokens_of(text.as_py())
                at = np.fromiter((find(w, -1) for w in words), dtype=np.int64, count=len(words))
                symbols = vocab.symbol[at] if len(vocab.symbol) else np.zeros(len(at), dtype=np.int64)
                missing = np.flatnonzero(at < 0)
                rare = Counter(words[i] for i in missing.tolist())
                classes = {w: word_class(w) for w in rare}
                symbols[missing] = [SYMBOLS + classes[words[i]] for i in missing.tolist()]
                known, listed_at = at[at >= 0], {w: -1 - i for i, w in enumerate(rare)}
                at[missing] = [listed_at[words[i]] for i in missing.tolist()]
                listed = [{"word": word_number(w), "class": classes[w], "n": n} for w, n in rare.items()]
                out.append((*row, len(words), len(known), base[known].sum(), symbols.astype("<u2").tobytes(), at[symbols >= SYMBOLS].astype("<i4").tobytes(), listed))
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*out), kind)], schema=kind)

    return rows.mapInArrow(run, ENCODED)


@dataclass
class Model:
    start: np.ndarray  # of a text
    inside: np.ndarray  # anywhere in a text
    move: np.ndarray
    emit: np.ndarray  # symbols x states


def first_model(symbol_count: np.ndarray, states: int) -> Model:
    """States that differ a little, at random but always alike."""
    random = np.random.default_rng(7)
    emit = (symbol_count[:, None] + 0.01) * np.exp(random.normal(size=(len(symbol_count), states)))
    even = np.full(states, 1 / states)
    return Model(even, even, 0.5 * np.eye(states) + 0.5 / states, emit / emit.sum(axis=0))


def state_shares(model: Model, runs: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """One pass forward and one back over ``runs`` (padded, longest first): each step's states, and moves."""
    width = runs.shape[1]
    live = [int((lengths > t).sum()) for t in range(width)]
    emitted = [model.emit[runs[:live[t], t]] for t in range(width)]
    ahead: list[np.ndarray] = []
    scale: list[np.ndarray] = []
    for t in range(width):
        now = np.where(first[:, None], model.start, model.inside) if t == 0 else ahead[-1][:live[t]] @ model.move
        now = now[:live[t]] * emitted[t]
        scale.append(now.sum(axis=1, keepdims=True))
        ahead.append(now / scale[-1])
    move = np.zeros_like(model.move)
    back, shares = np.ones((live[-1], len(model.start))), [None] * width
    for t in range(width - 1, -1, -1):
        if t < width - 1:
            weighed = back * emitted[t + 1] / scale[t + 1]
            move += ahead[t][:live[t + 1]].T @ weighed
            back = np.ones((live[t], len(model.start)))
            back[:live[t + 1]] = weighed @ model.move.T
        shares[t] = ahead[t] * back
    return shares, move * model.move


def expected_counts(model: Model, runs: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, all states, moves and emissions that ``model`` expects in ``runs`` (padded, longest first)."""
    shares, move = state_shares(model, runs, lengths, first)
    share = np.concatenate(shares)
    symbols = np.concatenate([runs[:len(some), t] for t, some in enumerate(shares)])
    emit = np.stack([np.bincount(symbols, weights=share[:, k], minlength=len(model.emit)) for k in range(share.shape[1])], axis=1)
    return shares[0][first].sum(axis=0), share.sum(axis=0), move, emit


def padded_runs(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into runs, longest first: symbols, lengths, whether a text starts there, and each symbol's place in all texts."""
    flat, ends = np.concatenate(texts).astype(np.int64), np.cumsum([len(t) for t in texts])
    begins = np.concatenate([np.arange(end - len(t), end, RUN) for t, end in zip(texts, ends)])
    size = np.minimum(RUN, ends[np.searchsorted(ends, begins, side="right")] - begins)
    first = np.isin(begins, ends - [len(t) for t in texts])
    order = np.argsort(-size, kind="stable")
    for at in range(0, len(order), 2048):
        some = order[at:at + 2048]
        place = begins[some, None] + np.arange(size[some[0]])
        inside = np.arange(place.shape[1]) < size[some, None]
        yield np.where(inside, flat[np.where(inside, place, 0)], 0), size[some], first[some], place


def train_step(texts: DataFrame, model: Model) -> Model:
    """Baum-Welch: add up what all partitions expect under ``model`` and estimate it anew."""
    states, shared = len(model.start), texts.sparkSession.sparkContext.broadcast(model)
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        # Rows: symbols, then moves by state, then starts and all states.
        total = np.zeros((len(model.emit) + states + 2, states))
        for batch in batches:
            for padded, lengths, first, _ in padded_runs([np.frombuffer(data, dtype="<u2") for data in batch["symbols"]]):
                start, inside, move, emit = expected_counts(model, padded, lengths, first)
                total += np.concatenate([emit, move, [start, inside]])
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[used], columns=names).assign(part=used)

    parts = texts.select("symbols").mapInPandas(run, ", ".join(f"{c} double" for c in names) + ", part long")
    sums = parts.groupBy("part").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    total = np.zeros((len(model.emit) + states + 2, states))
    total[sums["part"].to_numpy(dtype=np.int64)] = sums[names].to_numpy()
    emit, move, start, inside = total[:-states - 2], total[-states - 2:-2] + 1.0, total[-2] + 1.0, total[-1] + 1.0
    everywhere = emit.sum(axis=1, keepdims=True) + 0.5
    emit = emit + 100.0 * everywhere / everywhere.sum()
    return Model(start / start.sum(), inside / inside.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def packed(share: np.ndarray) -> np.ndarray:
    """Rows of shares as longs, in 255ths: eight states to a long, which shuffles at an eighth of the size."""
    places = np.zeros((len(share), -(-share.shape[1] // 8) * 8), dtype=np.uint8)
    places[:, :share.shape[1]] = np.rint(255 * share)
    return places.view("<i8")


def unpacked(longs: np.ndarray, states: int) -> np.ndarray:
    return np.ascontiguousarray(longs, dtype="<i8").view(np.uint8)[:, :states] / 255


def packs(states: int) -> list[str]:
    return [f"p{i}" for i in range(-(-states // 8))]


def share_of(state: int) -> Column:
    """The share of a state, from the packed columns."""
    return F.shiftright(f"p{state // 8}", 8 * (state % 8)).bitwiseAND(F.lit(255)) / 255


def word_states(texts: DataFrame, model: Model, vocab: Vocabulary) -> DataFrame:
    """Return _word, _class, _at (number of a frequent word, else -1), _n (how often it was seen) and the share of
    these that each state is expected to emit, packed, for all words that aren't symbols of their own."""
    context, states = texts.sparkSession.sparkContext, len(model.start)
    shared, names = context.broadcast((model, len(vocab.index), vocab.symbol)), packs(states)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, symbol = shared.value

        def rows(words: list[int] | np.ndarray, classes: list[int] | np.ndarray, at: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            count = sums.sum(axis=1)
            longs = packed(sums / np.maximum(count, 1e-9)[:, None])
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.int64()), pa.array(classes, pa.int32()), pa.array(at, pa.int32()), pa.array(np.rint(count).astype(np.int64)), *map(pa.array, longs.T.copy())],
                names=["_word", "_class", "_at", "_n", *names],
            )

        total = np.zeros((frequent, states))
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, whole.num_rows, 2000)):
            symbols = [np.frombuffer(data.as_buffer(), dtype="<u2") for data in batch.column(0)]
            rare: dict[int, int] = {}
            classes, behind = [], []
            for data, listed in zip(batch.column(1), batch.column(2).to_pylist()):
                for r in listed:
                    if r["word"] not in rare:
                        rare[r["word"]] = len(rare)
                        classes.append(r["class"])
                at, numbers = np.frombuffer(data.as_buffer(), dtype="<i4"), np.array([rare[r["word"]] for r in listed], dtype=np.int64)
                behind.append(np.where(at >= 0, at, frequent + numbers[np.where(at < 0, -1 - at, 0)]) if len(numbers) else at)
            flat = np.concatenate(symbols)
            word = np.full(len(flat), -1, dtype=np.int64)
            word[flat >= SYMBOLS] = np.concatenate(behind)
            sums = np.zeros((frequent + len(rare), states))
            for padded, lengths, first, place in padded_runs(symbols):
                shares, _ = state_shares(model, padded, lengths, first)
                words, share = np.concatenate([word[place[:len(some), t]] for t, some in enumerate(shares)]), np.concatenate(shares)
                for k in range(states):
                    sums[:, k] += np.bincount(words[words >= 0], weights=share[words >= 0, k], minlength=len(sums))
            total += sums[:frequent]
            yield rows(list(rare), classes, np.full(len(rare), -1), sums[frequent:])
        used = np.flatnonzero(total.any(axis=1))
        yield rows(used, symbol[used] - SYMBOLS, used, total[used])

    kind = "_word long, _class int, _at int, _n long, " + ", ".join(f"{c} long" for c in names)
    # Rows are dealt by word while they are small, and summed only then.
    parts = texts.select("symbols", "others", "rare").mapInArrow(run, kind).repartition("_word")
    sums = parts.groupBy("_word", "_class", "_at").agg(F.sum("_n").alias("_n"), *[F.sum(F.col("_n") * share_of(k)).alias(f"s{k}") for k in range(states)])
    eighths = [F.shiftleft(F.round(255 * F.col(f"s{k}") / F.greatest("_n", F.lit(1))).cast("long"), 8 * (k % 8)) for k in range(states)]
    return sums.select("_word", "_class", "_at", "_n", *[reduce(Column.bitwiseOR, eighths[8 * i:8 * i + 8]).alias(c) for i, c in enumerate(names)])


@dataclass
class ClassShares:
    """What share of its class a word has in each state; with all unseen words of a class, they add up to 1."""

    like: np.ndarray  # classes x states: how a class is spread over states
    total: np.ndarray

    def of(self, classes: np.ndarray, count: np.ndarray, share: np.ndarray) -> np.ndarray:
        """``share`` has the states' shares in the ``count`` times that words were seen; all unseen words of a class together are half a word."""
        count = count[:, None]
        seen = count * share
        return (count + 0.5) * (seen + LIKE_CLASS * self.like[classes]) / (count + LIKE_CLASS) / self.total[classes]


def class_shares(words: DataFrame, states: int) -> ClassShares:
    names, count = [f"s{k}" for k in range(states)], F.col("_n")
    weight = (count + 0.5) / (count + LIKE_CLASS)
    seen = {c: count * share_of(k) for k, c in enumerate(names)}
    sums = words.groupBy("_class").agg(F.sum(weight).alias("w"), *[F.sum(s).alias(c) for c, s in seen.items()], *[F.sum(weight * s).alias(f"w{c}") for c, s in seen.items()]).toPandas()
    seen, weighed, weights = np.zeros((CLASSES, states)), np.zeros((CLASSES, states)), np.zeros((CLASSES, 1))
    at = sums["_class"].to_numpy(dtype=np.int64)
    seen[at], weighed[at], weights[at] = sums[names], sums[[f"w{c}" for c in names]], sums[["w"]]
    like = (seen + 0.01) / (seen + 0.01).sum(axis=1, keepdims=True)
    return ClassShares(like, weighed + like * (LIKE_CLASS * weights + 0.5))


def log_likelihoods(model: Model, texts: list[np.ndarray], shares: list[np.ndarray] | None = None) -> np.ndarray:
    """log10 of each symbol sequence's probability, by the forward recursion scaled at each step.

    ``shares`` has, for each symbol of a text that is a class, the word's share of it by state.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    begins, flat = np.cumsum(lengths) - lengths, np.concatenate([texts[i] for i in order]).astype(np.int64)
    emitted = model.emit[flat]
    if shares is not None:
        emitted[flat >= SYMBOLS] *= np.concatenate([shares[i] for i in order])
    total, now = np.zeros(len(texts)), np.tile(model.start, (len(texts), 1))
    live = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    for t, n in enumerate(live.tolist()):
        if t:
            now = now[:n] @ model.move
        now = now * emitted[begins[:n] + t]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def score_texts(docs: DataFrame, id_col: str, text_col: str, train: Column, states: int = STATES, iterations: int = ITERATIONS) -> DataFrame:
    """Train on the rows where ``train`` holds and score every row.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (of single words) and
    score (of the model), both log10.  A null text is empty: its end alone.  A null in ``train``
    counts as held out.  Repeated rows are scored one by one.  With no row to learn from, all
    words are equally unknown.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(train, F.lit(False)).alias("_train"), F.col(text_col).alias("_text"))
    counts = stored(word_counts(rows.where("_train").select("_text")), "lm-words")
    vocab = vocabulary(counts)
    # Numbers tell repeated ids apart; they are written with their rows and so stay.
    texts = stored(encode(rows.select("_id", F.monotonically_increasing_id().alias("_row"), "_train", "_text"), vocab), "lm-symbols")

    model = first_model(vocab.symbol_count, states)
    for _ in range(iterations):
        model = train_step(texts.where("_train"), model)

    # How often states emit the words behind the classes: few are sent to every task, the others joined.
    words, names = stored(word_states(texts.where("_train"), model, vocab), "lm-states"), packs(states)
    within, frequent = class_shares(words, states), words.where("_at >= 0").select("_class", "_at", "_n", *names).toPandas()
    known = np.ones((len(vocab.count), states), dtype=np.float32)
    known[frequent["_at"].to_numpy(dtype=np.int64)] = within.of(*(frequent[c].to_numpy(dtype=np.int64) for c in ("_class", "_n")), unpacked(frequent[names].to_numpy(), states))

    rare = texts.select("_row", F.posexplode("rare").alias("place", "r")).select("_row", "place", "r.*")
    rare = rare.select("_row", "word", F.struct(F.col("place"), "class", "n").alias("r")).join(words.where("_at < 0").select(F.col("_word").alias("word"), F.col("_n").alias("seen"), *names), "word", "left")
    rare = rare.groupBy("_row").agg(F.collect_list(F.struct("r.place", "r.class", "r.n", "seen", *names)).alias("rare"))
    scored = sequence_scores(texts.drop("rare").join(rare, "_row", "left"), model, vocab, within, known)
    return scored.select(
        F.col("_id").alias(id_col), (~F.col("_train")).alias("held_out"), "n_tokens", F.col("known").alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("sequence").alias("score"),
    )


def sequence_scores(texts: DataFrame, model: Model, vocab: Vocabulary, within: ClassShares, known: np.ndarray) -> DataFrame:
    """Add sequence, the log10 probability of a text's words, and what its rare words add to known and base.

    ``known`` has the frequent words' shares of their classes.
    """
    states = len(model.start)
    few = Vocabulary({}, *[np.zeros(0)] * 3, vocab.words, vocab.tokens)
    shared, columns = texts.sparkSession.sparkContext.broadcast((model, few, within, known)), [c.split()[0] for c in SUMS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocab, within, frequent = shared.value
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            symbols, others = ([np.frombuffer(data.as_buffer(), dtype=kind) for data in batch.column(len(columns) + i)] for i, kind in enumerate(("<u2", "<i4")))
            # All rare words of the batch in one go; ``begins`` tells where a text's words are.
            lists = batch.column(len(columns) + 2)
            rare, sizes = lists.flatten(), np.array(lists.value_lengths().fill_null(0))
            place, classes, n, count, *longs = (np.asarray(rare.field(i).fill_null(0)).astype(np.int64) for i in range(rare.type.num_fields))
            row, begins = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            share = np.empty((len(rare), states))
            share[begins[row] + place] = within.of(classes, count, unpacked(np.stack(longs, axis=1), states))
            shares = []
            for at, begin in zip(others, begins):
                shares.append(np.empty((len(at), states)))
                shares[-1][at >= 0] = frequent[at[at >= 0]]
                shares[-1][at < 0] = share[begin - 1 - at[at < 0]]
            more = np.bincount(row, weights=n * (count > 0), minlength=len(sizes)).astype(np.int64), np.bincount(row, weights=n * vocab.base(count), minlength=len(sizes))
            sums = [np.asarray(batch.column(columns.index(c))) + m for c, m in zip(("known", "base"), more)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, sums), pa.array(log_likelihoods(model, symbols, shares))], names=[*columns, "sequence"])

    return texts.select(*columns, "symbols", "others", "rare").mapInArrow(run, f"{SUMS}, sequence double")
