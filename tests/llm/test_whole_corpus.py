"""Search, resampling and repeated strings on small texts, written for these tests, against a plain computation."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwise.llm import ranked_search, repeated_strings, resampling
from stepwise.llm.marks import mark
from stepwise.llm.words import LETTERS_AND_DIGITS, text_parts, words
from tests.llm.test_documents import ODD, frame, prose, rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    base = [prose(rng, rng.randrange(1, 300), 60) for _ in range(50)]
    return [*ODD, *base, *base[:9], *(f"{a} Ärger {b}" for a, b in zip(base[::2], base[1::2], strict=True))]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "w1 W2 w2 w59"), (2, None), (3, "nothing-shared"), (4, "é ärger one"), (5, "w7 " * 40)], "item_id long, text string")


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def test_search_equals_scores_of_all_documents(spark, texts, items, tmp_path, monkeypatch):
    cut = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))) for t in texts]
    n = sum(map(bool, cut))
    total = sum(c.total() for c in cut)
    expected = set()
    for item, text in items.collect():
        scores = Counter()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in cut) + 1)))
            for i, c in enumerate(cut):
                if term in c:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s)[:20]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    ranked_search.write_index(frame(spark, texts).repartition(3), str(tmp_path / "index"))
    assert set(map(tuple, ranked_search.search_index(spark, str(tmp_path / "index"), items).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    assert set(map(tuple, ranked_search.search_index(spark, str(tmp_path / "index"), items).collect())) == expected


def test_weights_and_draw_equal_counts_of_all_word_runs(spark, texts, items):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(w), [crc32(" ".join(w[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    ours = [features(t) for t in texts]
    s = Counter(b for _, f in ours for b in f)
    t = Counter(b for r in items.collect() for b in features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    docs = frame(spark, texts)
    gains = resampling.bucket_gains(docs, items)
    assert gains.tolist() == gain
    expected = {}
    for i, (n, f) in enumerate(ours):
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in f)
        expected[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))]
    able = sorted((-score, i) for i, (n, *_, score) in expected.items() if n >= 20)
    rank = {i: place for place, (_, i) in enumerate(able[: len(able) * 30 // 100], 1)}
    got = rows(resampling.draw_similar(docs, gains, percent=30))
    assert got == {i: (*e[1:], rank.get(i)) for i, e in expected.items()}


def test_long_texts_are_counted_the_same_in_parts():
    rng = random.Random(3)
    column = pa.array([prose(rng, 900), None, "x" * 5000 + " end", "", "a b"])
    whole, parts = (Counter() for _ in range(2))
    for size, out in ((1 << 20, whole), (300, parts)):
        for found in resampling.joined_words(column, size):
            for last, bucket in resampling.run_buckets(found):
                out.update(bucket.tolist())
                assert (np.diff(last) > 0).all()
    assert whole == parts
    keys = [np.concatenate([words(d, o, LETTERS_AND_DIGITS).keys for _, d, o in text_parts(column, LETTERS_AND_DIGITS, size)]) for size in (1 << 20, 300)]
    assert (keys[0] == keys[1]).all()


@pytest.mark.parametrize("common", [1000, 1])
def test_cut_leaves_only_the_first_of_equal_strings(spark, texts, monkeypatch, common):
    monkeypatch.setattr(repeated_strings, "COMMON", common)
    monkeypatch.setattr(repeated_strings, "PIECE_BYTES", 20_000)
    rng, size = random.Random(2), 100
    passages = [prose(rng, 40, 9000) for _ in range(5)]
    texts = [*texts, "-" * 400, "ab" * 200, *(prose(rng, 9, 9000) + rng.choice(passages)[rng.randrange(60) :] + rng.choice(passages) for _ in range(30))]
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - size + 1):
            string = data[at : at + size]
            if string in seen:
                removed[at : at + size] = b"\1" * size
            seen.add(string)
        kept = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        expected[i] = (len(data), sum(removed), len(re.findall(b"\1+", bytes(removed))), kept)
    docs = frame(spark, texts).repartition(4)
    got = rows(repeated_strings.cut_parts(docs, repeated_strings.repeated_strings(docs, size)))
    assert {i: (*r[:3], bytes(r[3])) for i, r in got.items()} == expected


def test_empty_tables(spark, items, tmp_path):
    none = frame(spark, ["x"]).where(F.lit(False))
    assert repeated_strings.cut_parts(none, repeated_strings.repeated_strings(none)).count() == 0
    assert resampling.draw_similar(none, resampling.bucket_gains(none, items)).count() == 0
    ranked_search.write_index(none, str(tmp_path / "index"))
    assert ranked_search.search_index(spark, str(tmp_path / "index"), items).count() == 0
    docs = frame(spark, ODD)
    assert resampling.draw_similar(docs, resampling.bucket_gains(docs, items.where("false"))).count() == len(ODD)


def test_bitmap_costs_the_driver_little_more_than_its_bytes(spark):
    keys = spark.range(300_000).select(F.xxhash64("id").alias("key"))
    tracemalloc.start()
    try:
        bitmap = mark(keys)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * bitmap.nbytes
    expected = np.zeros(1 << 24, np.uint8)
    expected[keys.toPandas()["key"].to_numpy() & ((1 << 24) - 1)] = 1
    assert (np.unpackbits(bitmap.view(np.uint8), bitorder="little") == expected).all()
    assert not mark(keys.limit(0), 1 << 16).any()


def test_bitmaps_are_released_before_repeated_strings_are_joined(spark, monkeypatch):
    made, share = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: made.append(share(value)) or made[-1])
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, "x" + text)], "doc_id long, text string")
    parts = repeated_strings.repeated_strings(docs)
    assert made and not any(b._jbroadcast.isValid() for b in made)
    assert {p.doc_id for p in parts.collect()} == {2}
