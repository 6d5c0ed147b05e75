"""Each corpus operator on small tables, against plain versions and the tokenizer libraries.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import os
import random
import re
import resource
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adfunnel.llm import bpe_codec, components, decontamination, fingerprints, jaccard_join, jobs, language_id, line_dedup, pii, quality, token_counts, url_filter
from tests.llm import brute

# Absent, empty, blank, repeated and long texts, and text without blanks.
ODD = [None, "", " ", "\n\n", "\t a \x0b", "x" * 30_000, "é́ ﬁ Σ İ 語 😀 \x85 \xa0 <|endoftext|> <s>", "word " * 3_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, kept string, n_tokens int"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "web", len(t or ""), "own", "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "re", "Mo", "li", "ne", "su"]) for _ in range(r.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = "A line that is shared by many of the documents here."
    base = prose(1, 400)
    near = [base.replace(w, "edited", k) for k, w in enumerate(base.split()[5:25], 1)]
    lines = [f"{prose(i, 20)}\n{'  ' if i % 2 else ''}{shared.upper() if i % 3 else shared}\n{prose(i + 99, 8)}" for i in range(9)]
    return [*ODD, base, base, *near, *lines, "one two", "One  TWO", "a b c d e"]


def test_line_dedup(spark, texts):
    found = line_dedup.without_repeated_lines(table(spark, texts)).select("doc.*", "text", "n_lines", "n_dropped").collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, brute.sha256(r.text)) for r in found} == brute.kept_lines(dict(enumerate(texts)))


def test_line_dedup_key_over_many_partitions(spark):
    docs = dict(enumerate(["the same line, which is longer than forty characters"] * 500))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = line_dedup.without_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc.doc_id for r in found if not r.n_dropped} == {499}


def test_token_counts(spark, texts):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(table(spark, texts), path).collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_bpe_codec(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    library = bpe_codec.load_tokenizer(path)
    found = {r.doc_id: (r.ids, r.text) for r in bpe_codec.decode(bpe_codec.encode(table(spark, texts), path), path).collect()}
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert found == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(want)}
    assert found == {r.doc_id: (r.ids, r.text) for r in bpe_codec.round_trip(table(spark, texts), path).collect()}


def test_personal_data_matches_plain_patterns():
    r = random.Random(5)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda t: re.sub(r"\D", "", t)
    passes = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 13 <= len(digits(t)) <= 19 and pii.luhn(digits(t)),
        "phone": lambda t: 9 <= len(digits(t)) <= 15,
    }
    for _ in range(3_000):
        text = "".join(r.choice(["a", "@", ".", "b.c", "+", "1", "23", "4539578763621486", " ", "-", "(", "256", "7.8", "é"]) for _ in range(r.randint(0, 30)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if passes[k](m[0])]
        assert [s[:3] for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == want, text


def test_personal_data_checks_and_context(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00", "IBAN DE88 3704 0044 0532 0130 00", "call 030 555 0199 now", "lot 030 555 0199 now", None]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.personal_data(table(spark, texts)).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["local_phone"], 3: [], 4: []}


def test_fingerprints(spark, texts):
    found = fingerprints.with_next_text(table(spark, texts))
    keys = found.select("doc_id", *[fingerprints.sketch(fingerprints.digests(found[c])).alias(c) for c in ("text", "next")])
    rows = keys.select("doc_id", fingerprints.fingerprint(keys["text"]).alias("own"), fingerprints.likeness(keys["text"], keys["next"]).alias("near")).collect()
    parts = [set(re.findall(fingerprints.PIECE, t or "", re.ASCII)) for t in texts]
    pairs = {i: (parts[i], parts[(i + 1) % len(parts)]) for i in range(len(parts))}
    assert {r.doc_id: round(r.near, 9) for r in rows} == {i: round(len(a & b) / len(a | b), 9) if a | b else 1.0 for i, (a, b) in pairs.items()}
    own = {r.doc_id: r.own for r in rows}
    assert own[len(ODD)] == own[len(ODD) + 1] != own[len(ODD) + 2]


def test_next_text_with_uneven_ids(spark, monkeypatch):
    """Ids that lie dense, far apart, below zero, twice and beyond all others; and one that is missing."""
    monkeypatch.setattr(fingerprints, "BUCKET", 5)
    monkeypatch.setattr(fingerprints, "RANGES", 7)
    ids = [None, -(2**62), 2**62, *range(100), *range(10**6, 10**9, 10**7), 5, 5]
    rows = [(i, f"text {k}") for k, i in enumerate(ids)]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.text: r.next for r in found} == {a[1]: b[1] for a, b in zip(rows, [*rows[1:], rows[0]], strict=True)}


def test_fingerprints_job(spark, texts, tmp_path):
    """The edited text is exact, and equal texts have equal fingerprints."""
    folder = tmp_path.as_uri()
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in jobs.compare_fingerprints(spark, folder).collect()}
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + whole[(i + 1) % len(whole)][:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), brute.sha256(edited)), i
        assert 0 <= found[i].near_next <= 1 and (found[i].near_edited == 1) == (found[i].fingerprint == found[i].edited_fingerprint)
    assert jobs.compare_fingerprints(spark, folder).where("doc_id < 0").count() == 0


def test_fingerprints_of_edited_paragraphs(spark):
    """One changed place leaves most of a text's digests as they were, however its paragraphs are laid out."""
    unbroken = "".join(random.Random(4).choices("abcdefghij", k=3_000))
    sentences = ". ".join(prose(i, 6) for i in range(9))
    pairs = [(sentences, sentences[: len(sentences) * 3 // 4] + " Other end"), *[(t[:5] + "#" + t[5:], t) for t in (sentences, prose(8, 500), unbroken)]]
    keys = spark.createDataFrame(pairs, "a string, b string").select(*[fingerprints.sketch(fingerprints.digests(F.col(c))).alias(c) for c in ("a", "b")])
    assert all(r.near > 0.5 for r in keys.select(fingerprints.likeness(keys["a"], keys["b"]).alias("near")).collect())


def test_url_filter(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = ["http://x.a.NET/en/1?q", "https://b.net/1", "b.net/1", "http://b.net", None, "", "http://notnet/", "ftp://u@c.org:1/p#f"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("b.net", "/1", "net/"), ("", "", None), ("b.net", "", None),
        ("", "", None), ("", "", None), ("notnet", "/", None), ("u@c.org:1", "/p", None),
    ]
    assert {r.verdict for r in found} <= {"allow", "block"}


def test_url_models_learn(spark):
    """Unruled hosts are judged by what they have in common with the examples."""
    rules = [url_filter.Rule("block", "bad.net", "/"), url_filter.Rule("allow", "good.net", "/")]
    urls = [f"http://{h}.net/{w}/{i}" for i in range(200) for h, w in (("bad", "casino-bonus"), ("good", "daily-news"))]
    asked = ["http://other.org/casino-bonus/7", "http://other.org/daily-news/7"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string"), rules)
    assert [r.verdict for r in found.where("page_id >= 400").orderBy("page_id").collect()] == ["block", "allow"]


def test_language(spark):
    words = {"en": "the house and that with from there", "de": "das haus und nicht auch mit werden", "fr": "la maison et pas avec dans être"}
    r = random.Random(2)
    say = lambda x, n: " ".join(r.choice(words[x].split()) for _ in range(n))
    rows = [(i, say(x, 30), x, None, f"{x}.example.com") for i, x in enumerate(list(words) * 30)]
    rows += [(100, say("de", 30), "en", None, None), (101, None, "en", "fr", None), (102, "\x01\x02~^~^|\x03" * 9, None, None, None), (103, say("fr", 9), None, None, None)]
    found = {r.id: r.language for r in language_id.identify(spark.createDataFrame(rows, "id long, text string, declared string, address string, host string")).collect()}
    assert all(found[i] == rows[i][2] for i in range(90))
    assert [found[i] for i in range(100, 104)] == ["de", None, None, "fr"]


def test_url_models_grow(spark):
    """Many different URLs don't blur what the long contexts tell: each kind has its own words of the same letters."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    words = {h: [word() for _ in range(12_000)] for h in ("bad", "good")}
    urls = [f"http://{h}.net/{w}" for h in words for w in words[h]]
    asked = [f"http://other.org/{w}" for h in words for w in words[h][:1_000]]
    rules = [url_filter.Rule("block", "bad.net", "/"), url_filter.Rule("allow", "good.net", "/")]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string"), rules)
    right = found.where("page_id < 2000 and (verdict = 'allow') = (page_id >= 1000)").count()
    assert right > 1_700  # a fifth of the words is kept out of the models


EVIDENCE = "id long, text string, declared string, address string, host string"


def test_rare_languages(spark):
    """A language is known by its own text, however many rows the others have."""
    greek = lambda seed, n: prose(seed, n).lower().translate(str.maketrans("taremolinsu", "ταρεμολινσυ"))
    rows = [(i, prose(i, 5), "en", None, None) for i in range(4_000)]
    rows += [(4_000, greek(1, 300), "el", None, None), (4_001, greek(2, 30), None, None, None), (4_002, "ыъэ щюя жшц " * 5, "ru", None, None)]
    found = {r.id: (r.language, r.accepted) for r in language_id.identify(spark.createDataFrame(rows, EVIDENCE)).where("id >= 3999").collect()}
    assert found == {3_999: ("en", True), 4_000: ("el", True), 4_001: ("el", True), 4_002: ("ru", True)}


def test_made_up_codes_add_no_model(spark):
    """Only real language codes have a model, so their number is bounded."""
    rows = [(i, prose(i, 300), "en" if i < 3 else f"code{i}", None, None) for i in range(60)]
    evidence = spark.createDataFrame(rows, EVIDENCE)
    assert language_id.text_models(evidence)[0] == ["en"]


def test_no_declared_language(spark):
    """Without models nothing is known about a text, so it stays; one without content goes."""
    rows = [(0, prose(1, 90), None, None, None), (1, " ", None, None, "a.org"), (2, None, None, "en", None)]
    found = language_id.identify(spark.createDataFrame(rows, EVIDENCE)).orderBy("id").collect()
    assert [(r.language, r.confidence, r.accepted) for r in found] == [(None, 0, None), (None, 0, False), (None, 0, False)]
    docs = table(spark, [prose(1, 90), "", None]).selectExpr("doc_id", "text", "cast(null as string) lang", "source")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [0]


def test_quality(spark):
    good = [". ".join(prose(i * 9 + k, 8).capitalize() for k in range(5)) + ".\n" + prose(i, 30) + "." for i in range(60)]
    bad = [("BUY NOW!! " * 9 + "\n") * (i % 4 + 1) for i in range(60)]
    docs = table(spark, [x for pair in zip(good, bad, strict=True) for x in pair] + ODD)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120))
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.train(docs, labels.limit(0)).offset == 0


def test_line_probabilities_match_all_labelings():
    r = np.random.default_rng(1)
    scores, follow = r.normal(size=7), r.normal(size=(2, 2))
    ways = list(itertools.product([0, 1], repeat=7))
    weight = np.array([np.exp(scores @ w + sum(follow[a, b] for a, b in itertools.pairwise(w))) for w in ways])
    want = weight @ np.array(ways) / weight.sum()
    assert np.allclose(quality.marginals(scores[None], np.array([7]), follow)[0][0], want)


def test_parts_of_a_long_text_give_what_the_whole_does(monkeypatch):
    r = np.random.default_rng(2)
    text, weights, follow = "\n".join(prose(i, i % 9) for i in range(900)), r.normal(size=4 * quality.FEATURES + 1), r.normal(size=(2, 2))
    whole = quality.raw_quality([quality.line_scores(text, weights)] * 2, follow)
    monkeypatch.setattr(quality, "PART", 100)
    monkeypatch.setattr(quality, "OVERLAP", 80)
    monkeypatch.setattr(quality, "CELLS", 1)
    assert np.allclose(quality.raw_quality([quality.line_scores(text, weights)] * 2, follow), whole)


def test_a_text_of_many_lines_beside_short_ones():
    """The work space doesn't grow with the longest text times the number of texts."""
    model = quality.Model(np.zeros(4 * quality.FEATURES + 1), np.zeros((2, 2)), 1.0, 0.0)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss  # in KB
    found = quality.raw_quality([quality.line_scores(t, model.weights) for t in ["short"] * 255 + ["x\n" * 150_000]], model.follow)
    assert np.allclose(found, 0.5) and resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000


def test_personal_data_in_a_text_of_many_numbers():
    """The time grows with the text, not with the square of its numbers."""
    started = time.monotonic()
    found = pii.find_spans("call 030 555 0199 now, " * 100_000)
    assert len(found) == 100_000 and time.monotonic() - started < 30


def test_similar_documents(spark, texts):
    found = jaccard_join.similar_documents(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.linked_groups(dict(enumerate(texts)))


def test_similar_documents_at_the_threshold(spark):
    """Sets of every size, each beside versions with more and more words changed."""
    docs = []
    for n in (4, 5, 8, 13, 20, 33, 60, 150):
        words = [f"w{n}x{i}" for i in range(n)]
        docs += [" ".join(words[:-k] + [f"v{k}x{i}" for i in range(k)]) if k else " ".join(words) for k in range(n // 6 + 2)]
    found = jaccard_join.similar_documents(table(spark, docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.linked_groups(dict(enumerate(docs)))


def test_links_between_blocks():
    """Two sets of one block link there, and not again beside an empty block."""
    row = {"family": 1, "size_class": 1, "i": 0, "j": 0, "copies": 1, "side": False, "guest": False, "text": prose(1, 50)}
    rows = [row | {"j": j, "doc_id": i} for j in (0, 1) for i in (5, 6)]
    found = list(jaccard_join.compare_families(iter([pa.RecordBatch.from_pylist(rows)]), 5, 80))
    assert [b["links"].to_pylist() for b in found] == [[1, 1], [0, 0]]


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(101, 100), (102, 100)}


def test_contained_items(spark, texts):
    items = [prose(7, 30), "short item", prose(1, 400)[200:420], None, "", prose(7, 30)]
    docs = [*texts, f"{prose(3, 900)} {items[0]} {prose(4, 900)}", "a Short ITEM here", " ".join(items[0].split()[:27])]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(table(spark, docs), rows).collect()}
    assert found == brute.contained(dict(enumerate(docs)), dict(enumerate(items)))


def test_pipeline(spark, texts, tmp_path):
    folder = tmp_path.as_uri()
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, prose(7, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(ODD) in left and len(ODD) + 1 not in left  # one of two copies stays
    assert 0 not in left and len(texts) - 5 not in left  # no text; a test item


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages_take_empty_tables_and_null_ids(spark, tmp_path, stage):
    folder = tmp_path.as_uri()
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = table(spark, ["some text of no more than ten words in all"] * 2)
    assert stage(spark, docs.limit(0), folder).count() == 0
    odd = docs.selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text", "lang", "source", "n_chars")
    assert stage(spark, odd.union(odd), folder).count() >= 2
