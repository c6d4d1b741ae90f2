"""Corpus operators against plain versions of themselves, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import cleaning, contexttree, lines, mixing, neardups, packing, pages, quality, repeats, vectors
from cartwheel.llm.words import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(words: int, seed: int) -> str:
    """Invented prose: made-up words of two to four syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ré", "tu", "sen"], k=rng.randint(2, 4))) for _ in range(words))


COMMON = "This line stands in many of the made-up documents."
BASE = invented(300, 1)
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    BASE,
    BASE,  # an exact copy
    BASE.replace(" ", "  ", 5) + " end",  # a near copy
    invented(20, 2) + " " + " ".join(BASE.split()[40:60]) + " " + invented(20, 3),
    "la " * 40 + invented(60, 4),
    invented(60_000, 5),  # a very long text
    *(f"{invented(30, 10 + i)}\n  {COMMON.upper() if i % 2 else COMMON}\n{invented(30, 30 + i)}" for i in range(6)),
]
ROWS = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_go_except_in_the_last_document(docs, empty):
    found = {r["doc_id"]: r for r in lines.drop_common_lines(docs.withColumn("_x", F.lit(1))).collect()}
    for i, text in enumerate(TEXTS):
        common = COMMON.lower() in (text or "").lower() and i != len(TEXTS) - 1
        kept = [x for x in (text or "").split("\n") if not (common and x.strip().lower() == COMMON.lower())]
        assert (found[i]["text"], found[i]["n_dropped"]) == ("\n".join(kept), int(common))
    assert lines.drop_common_lines(empty).count() == 0


def test_repeated_passages_go_except_in_the_first_document(docs, empty):
    first: dict[tuple, int] = {}
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates_share_a_class(docs, empty):
    found = dict(map(tuple, neardups.near_duplicate_classes(docs).collect()))
    assert found == {i: 4 if i in (4, 5, 6) else i for i in range(len(TEXTS))}
    assert neardups.near_duplicate_classes(empty).count() == 0


def test_members_that_do_not_resemble_the_smallest_id_find_each_other(spark, monkeypatch):
    monkeypatch.setattr(neardups, "BLOCK_MEMBERS", 5)
    rng = random.Random(6)
    texts = []
    for _ in range(60):  # made-up copies with up to five changed words, so that many pairs lie just above or below 0.8
        text = BASE.split()[:200]
        for k in rng.sample(range(200), rng.randint(1, 5)):
            text[k] = f"changed{rng.random()}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for t in texts]
    expected = list(range(60))
    for _ in range(60):
        expected = [min(expected[j] for j in range(60) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, neardups.near_duplicate_classes(docs).collect()))
    assert len(set(expected)) > 1 and [found[i] for i in range(60)] == expected


def test_common_counts_match_set_intersections(monkeypatch):
    monkeypatch.setattr(neardups, "CHUNK", 7)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint32) for n in (0, 1, 20, 40, 90)]
    found = neardups.common_counts(sets, np.array([1, 3]), np.arange(5))
    assert found.tolist() == [[len(np.intersect1d(sets[i], x)) for x in sets] for i in (1, 3)]


def test_dart_signatures_agree_as_often_as_weights_overlap():
    elements = np.arange(1, 301, dtype=np.uint64)
    a, b = np.ones(300), np.where(np.arange(300) < 100, 0.25, 1.5)
    signs = neardups.dart_signatures(np.tile(elements, 2), np.append(a, b), np.repeat([0, 1], 300), 2, 4096)
    assert (signs[0] == signs[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_mix_meets_its_targets_and_repeats_itself(docs, empty):
    sized = docs.withColumn("n", word_count("text"))
    rows = mixing.mix_sources(sized, F.col("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert all(0 <= r["times"] <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(sized.repartition(5), F.col("n")).collect()))
    assert mixing.mix_sources(empty.withColumn("n", F.lit(0)), F.col("n")).count() == 0


def test_budget_is_filled_by_whole_documents():
    rng = np.random.default_rng(3)
    sizes = np.unique(rng.integers(1, 3000, 400))
    counts = rng.integers(1, 9, len(sizes))
    for share in (0.001, 0.3, 0.998):
        budget = int((sizes * counts).sum() * share)
        take = mixing.fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all() and (take * sizes).sum() == budget


def test_targets_share_out_what_full_sources_leave():
    targets = mixing.share_out({"a": 10, "b": 90, None: 0}, {"a": 3, "b": 1, None: 2}, 100)
    assert targets == {"a": 30.0, "b": 70.0, None: 0.0}


def test_packing_places_every_token_once(docs, empty):
    tokenizer = packing.read_tokenizer()
    from tokenizers import Tokenizer

    length = [len(e.ids) + 1 for e in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    places, spans = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        spans[r["doc_id"]].append((r["start"], r["length"]))
    for runs, total in [*((p, None) for p in places.values()), *((spans[i], n) for i, n in enumerate(length))]:
        end = 0
        for start, size in sorted(runs):
            assert start == end
            end += size
        assert end <= 2048 if total is None else end == total
    assert len(places) <= -(-sum(length) // 2048) + 1
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_context_tree_scores_counts_and_probabilities(docs, empty):
    rows = {r["doc_id"]: r for r in contexttree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = [[*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for t in TEXTS]
    seen = Counter(w for i, t in enumerate(tokens) if i % 2 == 0 for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0
    assert contexttree.score_texts(empty, F.lit(True)).count() == 0


def test_context_tree_probabilities_add_up_to_one():
    rng = np.random.default_rng(5)
    context = np.repeat(rng.integers(0, 3, 40), 256) * (1 << 8) + (7 << 40)
    grams, counts = np.unique(context.astype(np.uint64) + np.tile(np.arange(256), 40).astype(np.uint64), return_counts=True)
    chance = np.exp(contexttree.code_lengths(grams, rng.integers(0, 4, len(grams)) * (counts > 12)))
    assert chance.reshape(-1, 256).sum(axis=1) == pytest.approx(1)


def test_context_tree_mixes_contexts_of_all_lengths(spark):
    texts = [invented(12, i) for i in range(6)] + ["xq zé", invented(4, 9) + " qx"]  # the last two have contexts that training lacks
    steps = []
    for text in texts:
        data = b"\n" * 5 + b"".join(w.encode() + b" " for w in text.split()) + b"\n"
        steps.append([(bytes(reversed(data[k - 5 : k])), (256 | data[k]) >> (8 - bit), data[k] >> (7 - bit) & 1) for k in range(5, len(data)) for bit in range(8)])
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for context, prefix, bit in (s for text in steps[:6] for s in text):
        for n in range(6):
            counts[prefix, context[:n]][bit] += 1
            longer[prefix, context[:n]].add((prefix, context[: n + 1]))

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(node):
        return own(node) if len(node[1]) == 5 else float(np.logaddexp(own(node), sum(map(weighted, longer[node])))) - math.log(2)

    def chance(context, prefix, n=0):
        node = prefix, context[:n]
        if node not in counts:
            return None if n else 0.5
        here = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        deeper = chance(context, prefix, n + 1) if n < 5 else None
        share = math.exp(own(node) - math.log(2) - weighted(node)) if n < 5 else 1
        return here if deeper is None else share * here + (1 - share) * deeper

    expected = [sum(math.log10(p if bit else 1 - p) for context, prefix, bit in text for p in [chance(context, prefix)]) for text in steps]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(contexttree.score_texts(docs, F.col("doc_id") < 6).select("doc_id", "score").collect())
    assert [found[i] for i in range(8)] == pytest.approx(expected, rel=1e-5)


def test_line_rules_keep_prose_and_reject_junk(spark, docs, empty):
    prose = ". ".join(invented(12, i).capitalize() for i in range(9)) + "."
    junk = "\n".join("home | news | about | help | login | cart" for _ in range(3)) + "\n" + "\n".join(f"{w}!! {w}ka!! x{w}!!" for w in invented(40, 8).split())
    rows = spark.createDataFrame([(1, prose), (2, junk), (2, None)], "doc_id long, text string")
    found = [(r["kept"], r["base_failed"]) for r in cleaning.clean_lines(rows).orderBy("doc_id", F.desc("n_words")).collect()]
    assert found == [(True, False), (False, False), (False, True)]
    for r in cleaning.clean_lines(docs).collect():
        words = WORD.findall(TEXTS[r["doc_id"]] or "")
        at = defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        twice = {k + i for v in at.values() if len(v) > 1 for k in v for i in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
    assert cleaning.clean_lines(empty).count() == 0


def test_classifier_learns_and_scores_every_text(spark, docs, empty):
    good = [(i, invented(80, 100 + i), 1) for i in range(60)]
    bad = [(100 + i, " ".join(f"{w}###" for w in invented(80, 300 + i).split()), 0) for i in range(60)]
    net = quality.train(spark.createDataFrame(good + bad, "doc_id long, text string, quality int").where("doc_id % 3 > 0"))
    held = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").where("doc_id % 3 = 0")
    scored = held.withColumn("score", quality.quality_score(net, F.col("text"))).collect()
    assert all((r["score"] >= 0.7) == (r["quality"] == 1) for r in scored)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(net, F.col("text"))).collect())
    copies = [(i, "one text", 0) for i in range(50)] + [(50 + i, f"text {i}", i % 2) for i in range(20)] + [(70, None, 1), (71, "x" * 99, 1), (71, "y", 1)]
    rows = spark.createDataFrame(copies, "doc_id long, text string, quality int")
    drawn = quality.training_texts(rows.drop("quality"), rows.select("doc_id", "quality").distinct(), per_label=30, longest=50).collect()
    assert sorted((r["text"], r["quality"]) for r in drawn) == sorted({(t, q) for _, t, q in copies if t and len(t) <= 50})
    assert len(quality.training_texts(rows.drop("quality"), rows.select("doc_id", "quality"), per_label=3).collect()) == 6
    untaught = quality.train(empty.withColumn("quality", F.lit(None).cast("int")))
    assert docs.select(quality.quality_score(untaught, F.col("text")).alias("s")).where("s <> 0.5").count() == 0


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    rows = [(i, (centres[i % 30] + rng.normal(size=64) * 0.2).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(3)]  # copies
    rows += [(400, None, 0), (401, [0.0] * 64, 0), (402, [math.nan] * 64, 0), (403, rows[0][1], None), (404, [], 0), (405, [1.0, None], 0)]
    found = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    ids = np.array([r[0] for r in rows[:303]])
    x = np.array([r[1] for r in rows[:303]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:303]])
    links = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    n = np.array([found[i]["n_links"] for i in ids])
    assert (n <= links).all() and n.sum() >= 0.9 * links.sum() and found[302]["component_id"] == 0
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(400, 406))


def test_pages_give_their_article(spark):
    page = """<html><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
        <div class="content-{}"><h1>Title &amp; more</h1><p>First <b>bold</b>
        text.<p>Second&nbsp;one.<script>var a = "</p>";</script></div><div class="comments"><p>{}</p></div><footer>End</footer></body></html>"""
    rows = [(i, f"http://a.example/{i}", page.format(i, "A long remark. " * (i + 1))) for i in range(5)]
    rows += [(5, None, None), (6, "no url", ""), (7, "http://a.example/x", "<div class='content'>Short")]
    found = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(5), "Title & more\nFirst bold text.\nSecond one."), 5: "", 6: "", 7: "Short"}


def test_names_of_wrappers_do_not_drop_articles():
    body = "<h1>Title</h1><p>A long text about many things.</p>"
    for wrapped in (
        f"<div class='content-sidebar-wrap'>{body}</div>",
        f"<article class='post category-social tag-related no-comments'>{body}</article>",
        f"<main class='sidebar'>{body}</main>",
        f"<div class='right-sidebar'>{body}</div>",
    ):
        page = pages.Page(f"<html><body>{wrapped}<div class='widget-area'>About</div><div class='ad'>Buy</div></body></html>")
        assert [text for _, text, _ in page.blocks] == ["Title", "A long text about many things."]
    page = pages.Page(f"<body><div class='sidebar'>{body}<div id='comments'>{'<p>A remark, longer than the text.</p>' * 9}</div></div></body>")
    assert len(page.blocks) == 2


def test_long_articles_keep_their_headings_and_closing_blocks(spark):
    prose = invented(900, 3)
    links = "".join(f"<li><a href='/{i}'>Another page</a></li>" for i in range(9))
    html = f"<body><div><ul>{links}</ul><article><h1>Title</h1><div class='entry'><p>{prose}</p></div><p>The end.</p></article></div></body>"
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", html) for i in range(3)], "page_id long, url string, html string")
    assert {r["text"] for r in pages.extract_pages(rows).collect()} == {f"Title\n{prose}\nThe end."}
