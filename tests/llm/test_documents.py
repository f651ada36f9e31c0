"""Every document operator on small texts, written for these tests, against a plain computation."""

import hashlib
import os
import random
import re
import time
import tracemalloc
from datetime import date
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwise.llm import language, quality, toxicity
from stepwise.llm.decontaminate import contamination
from stepwise.llm.exact_duplicates import exact_duplicates
from stepwise.llm.id_files import ChunkEncoder, id_checksums, read_ids, write_ids
from stepwise.llm.jobs import piece_model
from stepwise.llm.near_duplicates import frequencies, near_duplicate_classes
from stepwise.llm.pieces import PieceCodec, encode_pieces
from stepwise.llm.repeated_passages import repeated_passages
from stepwise.llm.url_lists import judge_captures

SCHEMA = "doc_id long, text string, id string, label string, n long"
ODD = [None, "", " \n", "one", "One", "two words", "...", "a\tb\tc", "é ü", "x" * 50_000]


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    near = []
    for t in base[:25]:
        words = t.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        near.append(" ".join(words))
    return [*ODD, *base, *near, *base[:5], *ODD]


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (2, 60)])
def test_near_duplicates_equal_all_pairs(spark, texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = rows(near_duplicate_classes(frame(spark, texts), size, percent, block_sets=7))
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_exact_duplicates_keep_the_largest_id(spark, texts):
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(t or "", []).append(i)
    got = rows(exact_duplicates(frame(spark, texts)))
    for t, ids in same.items():
        for i in ids:
            assert got[i] == (ids[-1], len(ids), i == ids[-1], hashlib.sha256(t.encode()).hexdigest())


def test_contamination_equals_search_for_every_window(spark):
    rng = random.Random(3)
    items = [prose(rng, 30), prose(rng, 13), "Short item, three", "", None, "w1"]
    texts = [*ODD, prose(rng, 40) + " " + items[0] + " " + prose(rng, 9), items[1].upper(), items[1][3:], "a short: item THREE b", prose(rng, 300)]
    cut = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    expected = {}
    for i, w in enumerate(cut):
        hit, found = set(), set()
        for k, item in enumerate(items):
            own = re.findall("[a-z0-9]+", (item or "").lower())
            for j in range(max(1, len(own) - 12)) if own else ():
                window = own[j : j + 13]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(k))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert rows(contamination(frame(spark, texts), benchmark)) == expected


def test_piece_ids_are_the_library_s_and_decode_with_dropout(spark):
    from sentencepiece import SentencePieceProcessor

    model = piece_model()
    library, plain, varied = SentencePieceProcessor(model_proto=model), PieceCodec(model), PieceCodec(model, 0.3, 1)
    texts = [t for t in ODD if t] + ["  spaces   between\n\nlines ", "漢字 and 🙂", "encoding and decoding of words"]
    assert [plain.encode(t) for t in texts] == library.encode(texts)
    assert all(plain._merge_short(t, 0) == plain._merge_long(t, 0) for t in texts)
    texts.append("a ▁ b")
    assert all(varied.decode(varied.encode(t, v)) == t for t in texts for v in range(3))
    assert len({tuple(varied.encode(texts[-2], v)) for v in range(9)}) > 1
    assert encode_pieces(frame(spark, ODD), model).where("lossless").count() == len(ODD)


def test_every_occurrence_of_a_word_draws_its_own_skipped_merges(spark):
    model = piece_model()
    plain, varied = PieceCodec(model), PieceCodec(model, 0.1, 3)
    for t in ("information", "aaaaaaaaa", "x" * 90, "of words and letters" * 9):
        for skips in (0, 1, 0b10110, 0b1001001):
            assert plain._merge_short(t, skips) == plain._merge_long(t, skips)
    word, n = " information", 20_000
    rng = random.Random(1)
    drawn = [plain._merge_short(word, sum((rng.random() < 0.1) << i for i in range(40)))[0] for _ in range(n)]
    ids = encode_pieces(frame(spark, [(word * n)[1:], (word * n)[1:]]), model).orderBy("doc_id").collect()
    assert ids[0].lossless and ids[0].ids != ids[1].ids
    whole = plain.encode(word[1:])
    assert len(whole) == 1 and abs(ids[0].ids.count(whole[0]) - drawn.count([word])) < 0.02 * n
    assert abs(len(ids[0].ids) - sum(map(len, drawn))) < 0.04 * n
    assert len({tuple(varied.encode(word[1:], key)) for key in range(500)}) > 9
    long = "information" * 20
    assert len({tuple(varied.encode(long, key)) for key in range(20)}) == 20


def seconds(run) -> float:
    start = time.process_time()
    run()
    return time.process_time() - start


def test_skipping_merges_costs_little_more_than_plain_encoding():
    rng, model = random.Random(4), piece_model()
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 12))) for _ in range(400)) for _ in range(400)]
    plain, varied = PieceCodec(model).library, PieceCodec(model, 0.1)
    assert seconds(lambda: [varied.encode(t, i) for i, t in enumerate(texts)]) < 4 * seconds(lambda: [plain.encode(t) for t in texts])


def test_chunks_keep_their_own_ids_when_encoded_together():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    texts = [None, "", " ", *ODD, "don't  stop\n\nnow", "a\tb\u00a0c\r\nd", "e\u0301 \u0301x", "\u0130stanbul", *(f"w{i} x" for i in range(700))]
    library = Tokenizer.from_str(tokenizer)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in ChunkEncoder(tokenizer).encode(pa.array(texts, pa.string()))] == expected


def test_encoded_ids_take_four_bytes_each():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = ChunkEncoder(f.read())
    assert [(ids.itemsize, len(ids) > 0) for ids in encoder.encode(pa.array(["one two one", None]))] == [(4, True), (4, False)]


def test_word_counts_take_little_memory_on_the_driver(spark):
    docs = frame(spark, [" ".join(f"w{i}" for i in range(k, 300_000, 10)) for k in range(10)]).withColumnRenamed("doc_id", "id")
    tracemalloc.start()
    try:
        frequencies(docs, 3)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_id_files_hold_the_tokenizer_s_ids_in_order(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    write_ids(frame(spark, texts).repartition(5), tokenizer, 2, str(tmp_path / "ids"))
    start, library, sums = 0, Tokenizer.from_str(tokenizer), {}
    for r in sorted(read_ids(spark, str(tmp_path / "ids")).collect()):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)
        sums[r.doc_id] = (r.start, r.n_tokens, crc32(np.array(ids, "<u4").tobytes()))
    assert r.doc_id == len(texts) - 1 and rows(id_checksums(spark, str(tmp_path / "ids"))) == sums


def test_repeated_passages_are_found_behind_insertions(spark):
    rng = random.Random(8)
    passage = prose(rng, 60, 10_000)
    texts = [*ODD, prose(rng, 50, 10_000) + passage, "inserted " + passage + prose(rng, 70, 10_000), prose(rng, 200, 10_000)]
    found = repeated_passages(frame(spark, texts[:-4] + texts[-3:])).collect()
    assert {r.doc_id for r in found} == {9, 10}
    shown = texts[:-4] + texts[-3:]
    assert all(shown[r.doc_id][r.start + 40 : r.end - 40] in passage for r in found)


def test_repeated_passages_equal_search_for_every_window(spark):
    rng, size = random.Random(12), 60
    one, two, three = (prose(rng, 14, 10_000) for _ in range(3))
    joined = [one + two, "a " + two, one + " b", "c " + one + two + three, three[:70], "-" * 300, "=" + "-" * 200, "ab" * 90, "cab" + "ab" * 70, one[:59]]
    parts = [one, two, three, one[:30], "-" * 90, "no " * 40, "é" * 50]
    texts = [*ODD, *joined, *("".join(rng.choice([*parts, prose(rng, 9)]) for _ in range(5)) for _ in range(30))]
    data = [(t or "").encode() for t in texts]
    holders = {}
    for i, d in enumerate(data):
        for at in range(len(d) - size + 1):
            holders.setdefault(d[at : at + size], set()).add(i)
    expected = [bytearray(len(d)) for d in data]  # 1: others have it first, 2: first here
    for i, d in enumerate(data):
        for at in range(len(d) - size + 1):
            if len(held := holders[d[at : at + size]]) > 1:
                rank = 2 if min(held) == i else 1
                expected[i][at : at + size] = bytes(max(rank, b) for b in expected[i][at : at + size])
    got = [bytearray(len(d)) for d in data]
    for r in repeated_passages(frame(spark, texts).repartition(3), size).collect():
        assert r.start < r.end and not any(got[r.doc_id][r.start : r.end])
        got[r.doc_id][r.start : r.end] = bytes([2 if r.first_id == r.doc_id else 1]) * (r.end - r.start)
    assert got == expected
    left = [bytes(0 if m == 1 else b for b, m in zip(d, marks, strict=True)) for d, marks in zip(data, got, strict=True)]
    assert all(window in left[min(held)] for window, held in holders.items() if len(held) > 1)


def test_repeated_passages_of_fifty_words_are_found_whatever_the_words(spark):
    rng = random.Random(6)
    passages = [prose(rng, rng.randrange(51, 60), 10_000) for _ in range(40)]
    passages += [" ".join(rng.choices(["never", "again", "and"][:n], k=rng.randrange(51, 60))) for n in [1, 2, 3] * 10]
    texts = [f"{prose(rng, 40, 10_000)} <{i}> {p} <{i + k}/> {prose(rng, 40, 10_000)}" for k in (100, 200) for i, p in enumerate(passages)]
    found = {}
    for r in repeated_passages(frame(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    for i, t in enumerate(texts):
        at = t.index(passages[i % len(passages)])
        covered = {b for start, end in found[i] for b in range(start, end)}
        assert covered.issuperset(range(at, at + len(passages[i % len(passages)])))


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    entries = [("bad.com", date(2025, 1, 5), "block"), ("bad.com", date(2025, 3, 1), "allow"), ("ok.bad.com", date(2025, 1, 1), "allow"), (None, None, "block")]
    captures = [
        (1, "http://bad.com/x", date(2025, 1, 4)), (2, "https://u@WWW.bad.com:80/", date(2025, 2, 28)), (3, "http://bad.com", date(2025, 3, 1)),
        (4, "http://ok.bad.com", date(2025, 2, 1)), (5, "no url", date(2025, 2, 1)), (6, None, None), (7, "http://notbad.com", date(2025, 2, 1)),
    ]
    judged = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_on date"),
        spark.createDataFrame(entries, "host string, listed_on date, action string"),
    )
    assert {r.page_id for r in judged.where("blocked").collect()} == {2}
    assert judged.count() == 7


def test_classifiers_learn_and_score_every_document(spark):
    rng = random.Random(4)
    good = [prose(rng, 60) for _ in range(60)]
    bad = ["BUY NOW!! " * 20 + prose(rng, 5) for _ in range(40)]
    toxic = [prose(rng, 50) + " nastyword vileword" * 4 for _ in range(40)]  # made-up stand-ins for abusive words

    def labelled(*groups):
        return spark.createDataFrame([(t, y) for y, g in enumerate(groups) for t in g], "text string, label int")

    docs = frame(spark, [*ODD, bad[0], good[0], toxic[0]])
    n = len(ODD)
    scores = rows(quality.score_quality(docs, quality.fit_quality(labelled(bad, good))).select("doc_id", "score", "predicted"))
    assert len(scores) == n + 3 and scores[n][1] == 0 and scores[n + 1][1] == 1
    scores = rows(toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled(good, toxic))).select("doc_id", "score", "predicted"))
    assert len(scores) == n + 3 and scores[n + 2][1] == 1 and scores[n + 1][1] == 0
    speech = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de")] * 20, "text string, label string")
    found = rows(language.identify_language(frame(spark, [*ODD, "und der hund", "the dog and"]), language.fit_language(speech)))
    assert (found[n][0], found[n + 1][0]) == ("de", "en")
    assert [found[i] for i in (0, 1, 2, 6)] == [("und", 0.0)] * 4


def test_classifiers_without_labels_give_one_score_to_all(spark):
    docs = frame(spark, [*ODD, "some text"])
    none = spark.createDataFrame([], "text string, label int")
    harmless = spark.createDataFrame([("a b c", 0), ("d e", 0)], "text string, label int")
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(none)).collect()} == {0.5}
    for examples in (none, harmless):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples)).collect()
        assert len(scored) == len(ODD) + 1 and {(r.score, r.predicted) for r in scored} == {(0.0, 0)}
    found = language.identify_language(docs, language.fit_language(none.withColumn("label", F.lit("en")))).collect()
    assert len(found) == len(ODD) + 1 and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["x"]).where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (near_duplicate_classes(none, 3, 90), exact_duplicates(none), contamination(none, items), repeated_passages(none)):
        assert df.count() == 0
    assert contamination(frame(spark, ODD), items).where("n_hit > 0").count() == 0
