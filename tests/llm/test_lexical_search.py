"""Ranked search, against scoring every document. All texts are made up for the tests."""

from collections import Counter

import numpy as np

from adfunnel.llm import jobs, lexical_search
from tests.llm import brute
from tests.llm.test_operators import ODD, prose, table

ITEMS = "item_id long, text string, score string, rank string"


def item_table(spark, items):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(items)], ITEMS)


def test_search(spark, tmp_path):
    docs = [*ODD, *[prose(i, 20 + 7 * (i % 50)) for i in range(400)], *[prose(3, 50)] * 12, prose(3, 20_000)]
    items = [prose(3, 30), prose(900, 12), "tare", "TARE  tare, mo-mo", "nowhere", "", None, prose(3, 3_000), docs[60]]
    folder = tmp_path.as_uri()
    table(spark, docs).write.parquet(f"{folder}/documents.parquet")
    item_table(spark, items).write.parquet(f"{folder}/benchmark.parquet")
    found = {(r.item_id, r["rank"], r.doc_id, r.score) for r in jobs.search_benchmark_items(spark, folder).collect()}
    assert found == brute.ranked(dict(enumerate(docs)), dict(enumerate(items)))


def test_bounds_are_never_below_the_score():
    docs = [Counter(lexical_search.terms_of(prose(i, 200).encode())) for i in range(40)]
    corpus = lexical_search.Corpus(40, sum(c.total() for c in docs))
    terms = sorted(set().union(*docs))
    weights = np.array([corpus.weight(sum(t in c for c in docs)) for t in terms])
    queries = lexical_search.Queries(terms, weights, [np.arange(i, len(terms), 9) for i in range(9)])
    hashes = np.array([lexical_search.term_hashes()[t] for t in terms], np.uint64)
    signed = [lexical_search.signature(c) for c in docs]
    for size in {len(s) for s in signed}:
        at = [i for i, s in enumerate(signed) if len(s) == size]
        bounds = lexical_search.bounds([signed[i] for i in at], [docs[i].total() for i in at], [max(docs[i].values()) for i in at], corpus, queries, hashes)
        for row, places in zip(bounds, queries.at, strict=True):
            for bound, i in zip(row, at, strict=True):
                exact = sum(int(weights[p]) * lexical_search.gain(docs[i][terms[p]], corpus.spread(docs[i].total())) for p in places if docs[i][terms[p]])
                assert exact <= bound


def test_blocks_of_queries_and_repeated_rows(spark, monkeypatch):
    """Equal rows of an item count once; each row of a document is ranked."""
    docs = table(spark, [prose(i, 40) for i in range(30)])
    docs = docs.union(docs.where("doc_id = 3")).selectExpr("if(doc_id = 5, null, doc_id) doc_id", "text")
    items = item_table(spark, [prose(i, 40) for i in range(9)])
    whole = sorted(map(tuple, lexical_search.search(docs, items.union(items)).collect()), key=repr)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect()), key=repr) == whole
    first = {r[0]: r[2] for r in whole if r[1] == 1}
    assert first == {i: None if i == 5 else i for i in range(9)} and [r[2] for r in whole if r[0] == 3 and r[1] < 3] == [3, 3]


def test_no_documents_or_items(spark):
    docs, items = table(spark, [prose(1, 9), None]), item_table(spark, ["a b", None])
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
