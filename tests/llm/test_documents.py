"""Operators on documents against plain Python on the same small texts."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from made_up import prose, texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctflow.llm import hmm
from acctflow.llm.hmm import score_texts
from acctflow.llm.license_texts import TEMPLATES
from acctflow.llm.licenses import build_index, common_words, licenses_in, scan_licenses
from acctflow.llm.line_dedup import remove_repeated_lines
from acctflow.llm.mixing import mix_sources, training_rows
from acctflow.llm.packing import best_fit, fewest_bins, pack, pack_documents
from acctflow.llm.quality import judge
from acctflow.llm.sharding import shard_rows, write_shards
from acctflow.llm.simhash import near_duplicates, near_links, offsets, shared_neighbours

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = texts()


def words(text):
    return WORD.findall(text or "")


def test_statistics_and_verdicts(documents, no_documents):
    rows = {r["doc_id"]: r for r in judge(documents, "doc_id", "text", "lang", "source").collect()}
    assert set(rows) == set(TEXTS)
    for i, text in TEXTS.items():
        w, seen = words(text), collections.Counter(tuple(words(text)[k:k + 5]) for k in range(len(words(text)) - 4))
        covered = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert all(rows[i]["kept"] for i in range(40)) and not rows[110]["kept"] and not rows[100]["kept"]
    assert judge(no_documents, "doc_id", "text", "lang", "source").count() == 0


def test_a_source_may_be_full_of_junk(spark):
    # Junk made up for the test: signs between the words and some words in capitals, in 35% of the texts.
    def junk(i):
        random = np.random.default_rng(i)
        return " ".join(w.upper() if random.random() < 0.3 else w + " |" * int(random.random() < 0.5) for w in prose(i, 80).split())

    rows = [(i, junk(i) if i % 20 < 7 else prose(i, 80), "en", "web") for i in range(1000)]
    out = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "doc_id", "text", "lang", "source").collect()
    assert not any(r["base_failed"] for r in out)
    kept = collections.Counter(r["doc_id"] % 20 < 7 for r in out if r["kept"])
    assert kept == {False: 650}


def test_shared_passages_stay_once(documents, no_documents):
    rows = {r["doc_id"]: r for r in remove_repeated_lines(documents, "doc_id", "text").collect()}
    passage = prose(999, 70)
    assert rows[111]["text"] == TEXTS[111] and passage not in rows[112]["text"] and passage not in rows[113]["text"]
    assert rows[112]["text"] == prose(51, 30) and rows[113]["text"] == prose(52, 24) + "\n" + prose(53, 24)
    assert rows[3]["text"] == TEXTS[3] == TEXTS[105] and rows[105]["text"] == rows[106]["text"] == ""
    changed = {i for i, r in rows.items() if r["text"] != TEXTS[i]}
    assert changed == {105, 106, 112, 113} and rows[100]["text"] is None and rows[5]["size"] == "z"
    assert remove_repeated_lines(no_documents, "doc_id", "text").count() == 0


@pytest.mark.parametrize("blank", [0, 1, 3, 6])
def test_blank_lines_do_not_split_a_passage(spark, blank):
    passage = ("\n" * (blank + 1)).join(prose(200 + i, 40, per_line=40) for i in range(5))
    rows = spark.createDataFrame([(1, prose(60, 30) + "\n" + passage), (2, passage + "\n" + prose(61, 30))], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in remove_repeated_lines(rows, "doc_id", "text").collect()}
    assert out == {1: prose(60, 30) + "\n" + passage, 2: prose(61, 30)}


def fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """The smallest id that each id reaches, by trying all pairs."""
    ids, root = sorted(prints), {i: i for i in prints}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def without_passages(docs, min_words):
    """Lines go if they are in a run of lines with words that an earlier document has as well."""
    split = {i: (text or "").split("\n") for i, text in docs.items()}
    full = {i: [k for k, line in enumerate(lines) if words(line)] for i, lines in split.items()}
    out = {}
    for i, lines in split.items():
        gone = set()
        for j in (j for j in docs if j < i):
            for a in range(len(full[i])):
                for b in range(len(full[j])):
                    n = 0
                    while a + n < len(full[i]) and b + n < len(full[j]) and lines[full[i][a + n]] == split[j][full[j][b + n]]:
                        n += 1
                    if sum(len(words(lines[k])) for k in full[i][a:a + n]) >= min_words:
                        gone |= set(range(a, a + n))
        at = {full[i][k] for k in gone} | {k for a in gone if a + 1 in gone for k in range(full[i][a], full[i][a + 1])}
        out[i] = docs[i] if docs[i] is None else "\n".join(line for k, line in enumerate(lines) if k not in at)
    return out


def test_passages_found_by_comparing_all_lines(spark):
    # Made up of few different lines, so that documents share many runs, some of them short, some only in part.
    random = np.random.default_rng(5)
    lines = [prose(i, int(n), 100) for i, n in enumerate(random.integers(1, 30, 12))] + ["", " "]
    docs = {i: "\n".join(lines[min(k, 13)] for k in random.integers(0, 16, random.integers(0, 25))) for i in range(80)}
    docs |= {100: docs[50], 101: docs[50], 102: None, 103: "\n".join(docs[i] for i in range(20, 30)), 104: prose(1, 70, 100) + "\n" + docs[3], 105: prose(1, 70, 100)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(7)
    out = {r["doc_id"]: r["text"] for r in remove_repeated_lines(rows, "doc_id", "text").collect()}
    wanted = without_passages(docs, 50)
    assert out == wanted and sum(wanted[i] != docs[i] for i in docs) > 20


def test_text_that_stands_nowhere_else_as_a_whole_stays(spark):
    a, b, c, d = (prose(i, 20, 100) for i in range(4))
    docs = {1: f"{a}\n{b}", 2: f"{b}\n{c}", 3: f"{c}\n{d}", 4: f"{a}\n{b}\n{c}\n{d}"}
    out = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), "doc_id", "text")
    assert {r["doc_id"]: r["text"] for r in out.collect()} == docs


def test_near_duplicates(documents, no_documents):
    rows = near_duplicates(documents, "doc_id", "text", 3, 2).collect()
    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(prints, 2)
    assert near_duplicates(no_documents, "doc_id", "text", 3, 2).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("many", [0, 64])
def test_links_join_the_same_groups(spark, max_bits, many):
    random = np.random.default_rng(max_bits)
    values = set()
    for center in random.integers(0, 2**64, 6, dtype=np.uint64).tolist() + [0, 2**64 - 1]:
        for _ in range(8):
            values.add(center)
            center ^= 1 << int(random.integers(64))
            center ^= 1 << int(random.integers(64))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "_print long")
    links = [(r["a"], r["b"]) for r in near_links(frame, max_bits, many).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= max_bits for a, b in links)
    root = {v: v for v in signed}
    for _ in signed:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = components({v: v % 2**64 for v in signed}, max_bits)
    assert root == want
    assert len(offsets(max_bits)) > 0 and shared_neighbours(frame.limit(0), max_bits).count() == 0


def test_mix_meets_its_targets(documents, no_documents):
    mixed = mix_sources(documents, "doc_id", "text", "source")
    rows = mixed.collect()
    size = {i: len(words(t)) for i, t in TEXTS.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    source = lambda i: [None, "s1", "s2", "é"][i % 4]
    by, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        by[source(r["doc_id"])] += r["size"]
        taken[source(r["doc_id"])] += r["taken"]
        target[source(r["doc_id"])] = r["target"]
        assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(c["words"] for c in r["copies"])
    weights, fixed = {"s1": 5, "s2": 2, "é": 1, None: 5}, {}
    while True:
        free = [s for s in weights if s not in fixed]
        level = (sum(by.values()) - sum(fixed.values())) / sum(weights[s] for s in free)
        over = [s for s in free if level * weights[s] > 3 * by[s]]
        if not over:
            break
        fixed |= {s: 3 * by[s] for s in over}
    for s in weights:
        assert target[s] == pytest.approx(fixed.get(s, level * weights[s])) and abs(taken[s] - target[s]) <= 1
    again = mix_sources(documents, "doc_id", "text", "source").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    due = training_rows(documents, mixed, "doc_id")
    assert due.columns == documents.columns and due.count() > 0
    assert mix_sources(no_documents, "doc_id", "text", "source").count() == 0


def test_packing(documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(documents, "doc_id", "text", path, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 512)) and own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + 512].tobytes()) for a in range(0, len(ids), 512)]
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum().tolist()[:-1]] and bin_["length"].sum() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1
    assert pack_documents(no_documents, "doc_id", "text", path).count() == 0


def test_ids_and_special_tokens_stay_as_they_are(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up: names of special tokens within texts, ids that a double can't hold, and rows without an id.
    docs = [(2 ** 60 + 1, "a <|endoftext|> b"), (2 ** 60 + 3, "x<|startoftext|>y\t<|ENDOFTEXT|>"), *[(None, "same text")] * 50, (None, None)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text", path, capacity=16).collect()
    tokenizer = Tokenizer.from_file(path)
    want = [(i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes())) for i, t in docs]
    assert collections.Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == collections.Counter(want)


def test_rows_without_ids_spread_over_groups(spark):
    rows = spark.createDataFrame([(None, 0, 0, 60, 0)] * 400, "_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(rows, capacity=100, group_pieces=50).toPandas()
    assert len(packed) == 400 and packed["sequence_id"].nunique() == 400
    groups = packed["sequence_id"][packed["sequence_id"] < 2 ** 56] // 2 ** 24
    assert groups.nunique() == 8


def test_exchange_between_groups(spark):
    random = np.random.default_rng(2)
    lengths = random.integers(1, 101, 600)
    rows = spark.createDataFrame([(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)], "_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(rows, capacity=100, group_pieces=60).toPandas()
    assert sorted(packed["length"]) == sorted(lengths) and packed.groupby("sequence_id")["length"].sum().max() <= 100
    bound = fewest_bins(lengths, 100)
    assert bound <= len(best_fit(lengths, 100)[2]) and bound <= packed["sequence_id"].nunique() <= bound * 1.06
    assert fewest_bins(np.array([51, 51, 51, 49]), 100) == 3


def test_shards(documents, no_documents, tmp_path):
    out = shard_rows(documents, "doc_id", "text", 7)
    rows = out.collect()
    for r in rows:
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data)) and r["grown_shard"] in (r["shard"], 7)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(TEXTS)
    write_shards(documents.select("doc_id", "text"), out, "doc_id", str(tmp_path / "shards"))
    assert documents.sparkSession.read.parquet(str(tmp_path / "shards")).count() == len(TEXTS)
    assert shard_rows(no_documents, "doc_id", "text", 7).count() == 0


def test_shards_grow_evenly(spark):
    keys = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    out = shard_rows(keys, "doc_id", "text", 9).toPandas()
    assert out.groupby("shard").size().between(2000, 2450).all()
    assert 0.08 < (out["shard"] != out["grown_shard"]).mean() < 0.12
    assert (out["grown_shard"] == shard_rows(keys, "doc_id", "text", 10).toPandas().set_index("doc_id").loc[out["doc_id"], "shard"].to_numpy()).all()


def test_licenses(spark, documents, no_documents):
    found = scan_licenses(documents, "doc_id", "text", TEMPLATES).collect()
    assert [(r["doc_id"], r["license"], TEXTS[122][r["start_char"]:r["end_char"]]) for r in found] == [(122, "MIT notice", "Released under the MIT License")]
    changed = "Intro words.\n" + TEMPLATES["MIT"].replace("merge, publish", "merge, print and publish").replace("ANY CLAIM", "CLAIM") + "\nmore"
    cut = TEMPLATES["MIT"][:500]
    rows = spark.createDataFrame([(1, changed), (2, cut), (3, prose(1, 500) + TEMPLATES["ISC"])], "doc_id long, text string")
    out = {(r["doc_id"], r["license"]): r for r in scan_licenses(rows, "doc_id", "text", TEMPLATES).collect()}
    assert set(out) == {(1, "MIT"), (3, "ISC")} and out[1, "MIT"]["matched_words"] == out[1, "MIT"]["template_words"] - 1
    assert changed[out[1, "MIT"]["start_char"]:].startswith("Permission is hereby") and out[3, "ISC"]["coverage"] == 1.0
    assert scan_licenses(no_documents, "doc_id", "text", TEMPLATES).count() == 0


def test_alignment_stays_in_its_band():
    random = np.random.default_rng(4)
    for _ in range(300):
        template, text = (random.integers(1, 5, size=random.integers(1, 30)).tolist() for _ in range(2))
        inner = sorted(set(random.integers(1, len(text) + 1, size=3).tolist()) - {len(text)})
        path = [(0, 0), *zip(inner, sorted(random.integers(0, len(template) + 1, size=len(inner)).tolist())), (len(text), len(template))]
        for band in (0, 2, 50):
            best = [[0] * (len(template) + 1)]
            for n, word in enumerate(text):
                k = max(i for i, (at, _) in enumerate(path[:-1]) if at <= n)
                low, high, row = path[k][1] - band, path[k + 1][1] + band, [0]
                for place, other in enumerate(template):
                    row.append(max(best[-1][place + 1], row[-1], best[-1][place] + (word == other and low <= place < high)))
                best.append(row)
            most = best[-1][-1]
            assert common_words(template, text, path, band) == (most, next(n for n, row in enumerate(best) if row[-1] == most))
        assert common_words(template, text, path, 50) == common_words(template, text)


def test_licenses_with_words_put_in():
    index = build_index(TEMPLATES)
    for name in ("MIT", "ISC", "Apache-2.0 header"):
        words = TEMPLATES[name].split()
        for share in (0.3, 0.5, 0.7):
            at = int(share * len(words))
            text = " ".join([*words[:at], *prose(4, 20).split(), *words[at:]])
            (found,) = licenses_in(f"Intro. {text} {text} more", index, 0.8)[:1]
            assert found[0] == name and found[1] == 1.0
            assert [m[4:] for m in sorted(licenses_in(f"{text}\n{text}", index, 0.8), key=lambda m: m[4]) if m[0] == name] == [
                (0, len(text.rstrip("."))), (len(text) + 1, 2 * len(text) + 1 - text.endswith("."))]


def test_usual_wordings_and_full_texts_of_licenses():
    index = build_index(TEMPLATES)
    found = lambda text: [m[0] for m in licenses_in(text, index, 0.8)]
    for text, name in {
        "Licensed under the MIT License.": "MIT notice", "It is distributed under the terms of the MIT license": "MIT notice", "Released under the BSD License": "BSD notice",
        "Licensed under the Apache License 2.0": "Apache-2.0 notice", "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0 notice",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0 notice",
        "Licensed under CC BY 3.0": "CC-BY-3.0 notice", "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0 identifier",
    }.items():
        assert found(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}") == [name], text
    assert found("Released under the Moon License. Released under the new law, it is a licence.") == []
    for name, wordings in TEMPLATES.items():
        for text in [wordings] if isinstance(wordings, str) else wordings:
            assert found(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}") == [name], text[:200]


def test_any_words_of_a_short_notice_may_be_changed():
    for n in range(5, 31):
        words = [f"w{i}" for i in range(n)]
        index = build_index({"made up": " ".join(words)})
        lost = n - math.ceil(0.8 * n - 1e-9)
        for first in range(n):
            changed = {(first + k * n // lost) % n for k in range(lost)}
            text = " ".join("other" if i in changed else w for i, w in enumerate(words))
            assert [m[2] for m in licenses_in(text, index, 0.8)] == [n - lost]


def test_language_model(documents, no_documents, monkeypatch):
    train = F.col("doc_id") % 5 != 1
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in TEXTS.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    monkeypatch.setattr(hmm, "FREQUENT", 100)  # most words then take the way of rare ones
    rows = {r["doc_id"]: r for r in score_texts(documents, "doc_id", "text", train, states=3).collect()}
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i % 5 == 1, len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws))
        assert np.isfinite(r["score"]) and r["score"] < 0
    assert score_texts(no_documents, "doc_id", "text", train).count() == 0


def test_rare_words_have_states_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 30)
    # Made-up words: "redabc" and "wetabc" end alike and are equally frequent, but keep to texts of their own kind.
    kinds = [([f"{c}{i}" for i in range(12)], word) for c, word in (("p", "redabc"), ("q", "wetabc"))]
    random = np.random.default_rng(3)
    rows = [(i, " ".join([*random.choice(kinds[i % 2][0], 15), *[kinds[i % 2][1]] * (i % 20 < 2), *random.choice(kinds[i % 2][0], 15)])) for i in range(400)]
    rows += [(1000 + i, " ".join([*kinds[0][0], word, *kinds[0][0]])) for i, (_, word) in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r for r in score_texts(docs, "doc_id", "text", F.col("doc_id") < 1000, iterations=10).collect()}
    assert out[1000]["base_score"] == pytest.approx(out[1001]["base_score"]) and out[1000]["score"] > out[1001]["score"] + 0.1


def test_forward_recursion_sums_over_all_state_paths():
    random = np.random.default_rng(4)
    share = lambda *shape: (x := random.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hmm.Model(share(2), share(2), share(2, 2), share(2, 5).T)
    texts_ = [np.array(t) for t in ([1, 4, 2, 0], [3], [2, 2])]

    def paths(text, state=None):
        if len(text) == 0:
            return 1.0
        return sum((model.start[s] if state is None else model.move[state, s]) * model.emit[text[0], s] * paths(text[1:], s) for s in range(2))

    assert hmm.log_likelihoods(model, texts_) == pytest.approx(np.log10([paths(t) for t in texts_]))
    # Expected counts add up to the symbols seen, and another step never lowers the likelihood.
    runs, lengths = np.array([[1, 4, 2, 0], [2, 2, 0, 0], [3, 0, 0, 0]]), np.array([4, 2, 1])
    before = hmm.log_likelihoods(model, texts_).sum()
    for _ in range(5):
        start, inside, move, emit = hmm.expected_counts(model, runs, lengths, np.array([True, True, True]))
        assert emit.sum() == pytest.approx(7) and move.sum() == pytest.approx(4) and start.sum() == pytest.approx(3)
        model = hmm.Model(start / start.sum(), inside / inside.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
        after = hmm.log_likelihoods(model, texts_).sum()
        assert after >= before - 1e-9
        before = after
