"""License texts in documents, found by fingerprints and measured by alignment."""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a shingle, and shingles of a window from which one is kept.
SHINGLE = 5
WINDOW = 4
#: Templates of up to so many words keep all their shingles, which may be shorter.
SHORT = 60
#: Words that may be put in before the first shingle found of a template, or after the last; no
#: more than the template has.
MARGIN = 16
#: Least share of a template's words for a match.
COVERAGE = 0.8

WORD = re.compile("[A-Za-z0-9]+")
NEEDED = re.compile("{(.*?)}", re.DOTALL)
FOUND = "_id long, license string, coverage double, matched_words int, template_words int, start_char int, end_char int"


def words_in(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


@dataclass
class TemplateIndex:
    """Templates as word numbers, and where each kept shingle stands in them."""

    numbers: dict[str, int]
    names: list[str]
    words: list[np.ndarray]
    needed: list[list[int]]
    counts: list[np.ndarray]  # of each word number
    size: list[int]  # of a template's shingles
    places: dict[int, dict[int, list[tuple[int, int]]]]  # by size and code


def shingle_codes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A code for each shingle, -1 where it has a word that no template has (number 0)."""
    count = max(0, len(numbers) - size + 1)
    codes, known = np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
    for k in range(size):
        part = numbers[k:k + count]
        codes, known = codes * 6007 + part, known & (part > 0)
    return np.where(known, codes & 0x7FFFFFFFFFFFFFFF, -1)


def build_index(templates: dict[str, str | tuple[str, ...]], coverage: float = COVERAGE) -> TemplateIndex:
    """Keep the shingle of the smallest checksum in each window: any run of words as long as a
    window that a text shares with a template has a kept shingle.

    Short templates keep all shingles of the length that some run of words still has when as
    many words as ``coverage`` allows are changed or left out, wherever they stand.
    """
    wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts) if words_in(text)]
    numbers = {word: n for n, word in enumerate(sorted({w for _, text in wordings for w in words_in(text)}), 1)}
    index = TemplateIndex(numbers, [name for name, _ in wordings], [], [], [], [], defaultdict(lambda: defaultdict(list)))
    for t, (_, text) in enumerate(wordings):
        words = np.array([numbers[w] for w in words_in(text)], dtype=np.int64)
        size, window = SHINGLE, WINDOW
        if len(words) <= SHORT:
            least = math.ceil(coverage * len(words) - 1e-9)
            size, window = max(1, min(SHINGLE, math.ceil(least / (len(words) - least + 1)))), 1
        index.words.append(words)
        index.needed.append([numbers[w] for part in NEEDED.findall(text) for w in words_in(part)])
        index.counts.append(np.bincount(words, minlength=len(numbers) + 1))
        index.size.append(size)
        codes = shingle_codes(words, size).tolist()
        rank = [(zlib.crc32(code.to_bytes(8, "little")), at) for at, code in enumerate(codes)]
        kept = {min(rank[at:at + window])[1] for at in range(max(1, len(rank) - window + 1)) if rank}
        for at in kept:
            index.places[size][codes[at]].append((t, at))
    return index


def common_words(template: list[int], text: list[int], path: list[tuple[int, int]] | None = None, band: int = 0) -> tuple[int, int]:
    """The most template words that the text has in the same order, and how far into the text they reach.

    ``path`` holds places in the text, from its start to its end, with their places in the template.
    A word between two of them is compared with the template words between them and ``band`` more on
    either side; without a path, with all.

    A bit of ``row`` is 0 where one more template word can be matched, for all lengths at once.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(template):
        places[word] |= 1 << i
    full = row = (1 << len(template)) - 1
    most = reach = 0
    for (start, low), (end, high) in pairwise(path or [(0, 0), (len(text), len(template))]):
        near = full & ((1 << high + band) - (1 << max(0, low - band)))
        for n, word in enumerate(text[start:end], start + 1):
            if here := row & near & places.get(word, 0):
                row = ((row + here) | (row - here)) & full
                if (count := len(template) - row.bit_count()) > most:
                    most, reach = count, n
    return most, reach


def words_beyond(template: list[int], text: list[int], band: int) -> tuple[int, int]:
    """:func:`common_words` where both go on side by side from the end of a chain."""
    step = max(1, band)
    return common_words(template, text, [(n, n) for n in range(0, len(text) + step, step)], band)


def chains(hits: list[tuple[int, int]], size: int) -> Iterator[list[tuple[int, int]]]:
    """Each chain of shingles that a text has in a template's order, longest first.

    A hit is a place in the text and one in the template of ``size`` words.  Between two hits,
    any number of words may be left out, and half the template's length put in: a copy that
    follows another one starts a chain of its own.
    """
    hits = sorted(hits)
    at, place = np.array(hits).T
    put_in = max(min(MARGIN, size), size // 2)
    score, before = np.ones(len(hits)), np.full(len(hits), -1)
    for k in range(1, len(hits)):
        low = int(np.searchsorted(at[:k], at[k] - size - put_in))
        more = (at[k] - at[low:k]) - (place[k] - place[low:k])
        fits = (at[low:k] < at[k]) & (place[low:k] < place[k]) & (more <= put_in)
        if fits.any():
            # Of equally long chains, the one with the fewest words put in or left out.
            value = np.where(fits, score[low:k] + 1 - np.abs(more) / (2 * size + put_in), 0.0)
            best = int(value.argmax())
            if value[best] > 1:
                score[k], before[k] = value[best], low + best
    used = np.zeros(len(hits), dtype=bool)
    for last in np.argsort(-score, kind="stable").tolist():
        k, chain = last, []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(hits[k])
            k = int(before[k])
        if chain:
            yield chain[::-1]


def licenses_in(text: str, index: TemplateIndex, coverage: float) -> list[tuple[str, float, int, int, int, int]]:
    """Matches as name, coverage, matched words, template words, first character and end.

    Of matches that share most of a span, the one with the most words of its template, less
    those it lacks, is listed.
    """
    numbers = np.fromiter((index.numbers.get(w.lower(), 0) for w in WORD.findall(text)), dtype=np.int64)
    hits = defaultdict(list)
    for size, places in index.places.items():
        codes = shingle_codes(numbers, size)
        known = np.flatnonzero(codes >= 0)
        for at, code in zip(known.tolist(), codes[known].tolist()):
            for template, place in places.get(code, ()):
                hits[template].append((at, place))
    found, text_words = [], numbers.tolist()
    for template, places in hits.items():
        words, needed, counts = index.words[template].tolist(), index.needed[template], index.counts[template]
        margin, settled = min(MARGIN, len(words)), []
        # As far as a match may stray from its chain: by the words it may lack, or those put in.
        band = margin + len(words) - math.ceil(coverage * len(words) - 1e-9)
        for chain in chains(places, len(words)):
            (at, place), (last_at, last_place) = chain[0], chain[-1]
            end, last_end = last_at + index.size[template], last_place + index.size[template]
            low, high = max(0, at - place - margin), end + len(words) - last_end + margin
            if any(a <= low and high <= b or c <= at and end <= d for a, b, c, d in settled):
                continue
            # No more words can match than both have, in whatever order.
            if np.minimum(np.bincount(numbers[low:high], minlength=len(counts)), counts).sum() < coverage * len(words):
                continue
            path = [(a - at, p - place) for a, p in [*chain, (end, last_end)]]
            inside, _ = common_words(words[place:last_end], text_words[at:end], path, band)
            ahead, back = words_beyond(words[:place][::-1], text_words[low:at][::-1], band)
            behind, on = words_beyond(words[last_end:], text_words[end:high], band)
            matched, first, last = ahead + inside + behind, at - back, end + on
            if matched >= coverage * len(words) and common_words(needed, text_words[first:last])[0] == len(needed):
                found.append((2 * matched - len(words), matched, first, last - 1, template))
                settled.append((0, 0, first, last))
            else:
                # Where a wider part of the text has too few words in order, no other chain needs a look.
                low, high = max(0, low - len(words)), high + len(words)
                if common_words(words, text_words[low:high])[0] < coverage * len(words):
                    settled.append((low, high, 0, 0))
    if not found:
        return []
    spans, out = [m.span() for m in WORD.finditer(text)], []
    for _, matched, first, last, template in sorted(found, reverse=True):
        start, end, size = spans[first][0], spans[last][1], len(index.words[template])
        if not any(2 * (min(end, b) - max(start, a)) > end - start for *_, a, b in out):
            out.append((index.names[template], matched / size, matched, size, start, end))
    return out


def scan_licenses(docs: DataFrame, id_col: str, text_col: str, templates: dict[str, str | tuple[str, ...]], coverage: float = COVERAGE) -> DataFrame:
    """Return a row for each license text or notice in a document.

    Shingles of a text look up the kept shingles of the templates.  Those found of a template
    are chained in its order, across words put in or left out, and text and template are aligned
    in a band along each chain.
    Matches of at least ``coverage`` are returned: id, license, coverage, matched_words,
    template_words and the span from start_char to end_char.  Words are runs of ASCII letters
    and digits, whatever their case.  Null and empty texts have no match, nor has an empty
    template.  A template may have several wordings, and words in braces that a match must
    have, such as the license's name.  Ids are integers; repeated rows are reported as often
    as they come.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = build_index(templates, coverage)
        for batch in batches:
            rows = [(doc, *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for match in licenses_in(text.as_py() or "", index, coverage)]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.float64(), *[pa.int32()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=[f.split()[0] for f in FOUND.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInArrow(run, FOUND).withColumnRenamed("_id", id_col)
