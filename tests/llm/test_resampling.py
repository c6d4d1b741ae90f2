"""Importance resampling against a plain version with zlib's checksums, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.resampling import crc_of_spans, importance_weights, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % 10_000 for f in features]


def test_checksums_of_spans_match_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    start = rng.integers(0, 4900, 400)
    end = start + rng.integers(0, 100, 400)
    assert crc_of_spans(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_draw_matches_a_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["Über", "naïve", "Rome", "42", "x", "paper", "İstanbul", "日本", "the", "OF"]
    texts = [None, "", " .,;\n", "one", "x " * 30_000, *(" - ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60))]
    texts += texts[-5:]  # exact copies
    wanted = ["The paper of Rome, 42 the paper", None, "naïve paper\tof Rome"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score long").repartition(4)
    target = spark.createDataFrame([(t,) for t in wanted], "text string")

    features = [buckets_of(t) for t in texts]
    raw, aim = Counter(b for f in features for b in f), Counter(b for t in wanted for b in buckets_of(t))
    S, T = sum(raw.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (S + 10_000) / ((raw[b] + 1) * (T + 10_000))))
    weights = [sum(map(gain, f)) // len(f) if f else 0 for f in features]
    scores = []
    for i, weight in enumerate(weights):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores.append(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-scores[i], i) for i, f in enumerate(features) if (len(f) + 1) // 2 >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[: len(able) * 25 // 100])}

    found = {r["doc_id"]: r for r in resample(docs, target).collect()}
    assert len(found) == len(texts) and len(ranks) > 5
    for i in range(len(texts)):
        r = found[i]
        assert (r["n_features"], r["weight"], r["score"], r["rank"]) == (len(features[i]), weights[i], scores[i], ranks.get(i))


def test_empty_tables_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (4, "a b", 2), (4, "c", 3)], "id long, body string, text long")
    nothing = docs.limit(0)
    assert resample(nothing, docs, id_col="id", text_col="body").count() == 0
    found = importance_weights(docs, nothing, id_col="id", text_col="body")
    assert sorted(r["n_features"] for r in found.collect()) == [1, 3, 5]
    drawn = resample(docs, docs, percent=100, min_words=1, id_col="id", text_col="body")
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]
    assert drawn.where(F.col("id").isNull()).count() == 1
