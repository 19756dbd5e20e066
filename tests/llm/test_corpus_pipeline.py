"""The stages from raw documents to packed sequences."""

import collections
import os

from made_up import prose
from tokenizers import Tokenizer

import corpus_pipeline


def test_repeated_and_missing_ids(spark):
    # Row 7 is in the table twice, and three documents have no id.
    rows = [(i, prose(i, 80), "en", "web", 0) for i in range(40)] + [(7, prose(7, 80), "en", "web", 0)]
    rows += [(None, prose(i, 80), "en", "web", 0) for i in range(90, 93)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    texts = collections.Counter(r["text"] for r in docs.collect())
    assert docs.columns == columns and texts == {prose(i, 80): 1 for i in [*range(40), 90, 91, 92]}
    packed = corpus_pipeline.STAGES[4][1](spark, docs, "").collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in packed if r["doc_id"] is not None) == [(False, i) for i in range(40)]
    assert sum(r["doc_id"] is None for r in packed) == 3


def test_a_whole_run(spark, tmp_path):
    """Clean text comes out packed once; junk, copies and copied passages don't."""
    passage = prose(999, 70)
    texts = {i: prose(i, 80) for i in range(40)}
    # Made-up faults: a whole copy, a text of signs, too few words, a null, and a passage that document 3 has.
    texts |= {3: prose(3, 80) + "\n" + passage, 50: prose(5, 80), 51: "# $ % " * 40, 52: "few words", 53: None, 54: passage + "\n" + prose(54, 80)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    length = lambda text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1
    wanted = {i: length(texts[i]) for i in range(40)} | {54: length(prose(54, 80))}
    found = collections.Counter()
    for r in packed:
        found[r["doc_id"]] += r["length"]
    assert dict(found) == wanted
