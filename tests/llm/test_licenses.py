"""Licence scans against a plain search for phrases, and notices with changed wording, in made-up texts."""

from __future__ import annotations

import random
import re

from cartwheel.llm.license_texts import NOTICES, PHRASES
from cartwheel.llm.licenses import license_scan, license_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def filler(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(["the", "license", "of", "version", "a", "été", "work", "mit", "under", "cc", "by"], k=n))


def test_phrases_are_found_at_every_place(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "cc by", "CC BY-NC", "Under the MIT  License\nunder the mit license.", "under the mit-licenses", "x " * 50_000 + "cc by nc"]
    for i in range(60):
        parts = [filler(rng.randint(0, 30), i), rng.choice([*PHRASES, ""]), filler(rng.randint(0, 3), i + 99), rng.choice([*PHRASES, ""])]
        texts.append(", ".join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in license_scan(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        at = {p: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p in PHRASES}
        base = {p: at[p] for p in ("under the mit license", "apache license version 2", "cc by nc") if at[p]}
        places = sorted(k for ks in base.values() for k in ks)
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({PHRASES[p] for p in base}))
        assert r["labels"] == ",".join(sorted({PHRASES[p] for p in at if at[p]}))
        assert r["score"] == float(any(at.values()))


def test_notices_are_found_in_changed_wording(spark):
    rows, expected = [], {}
    for i, (label, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        words[6:6] = ["some", "added"]  # moves all that follows by two words
        del words[-3]
        rows += [(2 * i, f"{filler(40, i)} {' '.join(words)} {filler(40, -i)}"), (2 * i + 1, " ".join(words[: len(words) // 2]))]
        expected[2 * i] = (label, 40)
    rows += [(None, NOTICES["isc"]), (900, NOTICES["isc"]), (900, NOTICES["isc"]), (900, filler(50, 4))]
    found = license_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("phrase is null").collect()
    spans = [(r["doc_id"], (r["label"], r["first_word"])) for r in found]
    for i, (label, start) in expected.items():
        own = [s for d, s in spans if d == i]
        assert [s[0] for s in own] == [label] and abs(own[0][1] - start) <= 3, (label, own)
    assert sorted((d for d, s in spans if d is None or d % 2 or d == 900), key=str) == [900, None]


def test_no_documents_give_no_licences(spark):
    assert license_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
