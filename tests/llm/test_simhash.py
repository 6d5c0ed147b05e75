"""Groups of near copies by fingerprint, against a plain version. All texts are made up for the tests."""

import random

from adfunnel.llm import jobs, simhash
from tests.llm import brute
from tests.llm.test_operators import ODD, prose, table


def near_texts():
    base = prose(1, 300).split()
    edits = [" ".join([*base[:k], "edited", *base[k + 1 :]]) for k in range(0, 60, 3)]
    return [*ODD, *edits, edits[0].upper(), " \t ".join(base), *[prose(i, 3) for i in range(30)], "a b", "A\nb"]


def test_near_copies(spark, tmp_path):
    texts, folder = near_texts(), tmp_path.as_uri()
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.group_near_copies(spark, folder).collect()}
    want = brute.near_fingerprints(dict(enumerate(texts)))
    assert found == want and len({c for _, c in want.values()}) < len({f for f, _ in want.values()})


def test_links_are_those_of_two_bits(spark):
    """Values around a few centres, so that chains of links form: all links are found, and no other."""
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    values = {c for c in centres} | {c ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))) for c in centres for _ in range(40)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    classes = spark.createDataFrame([(v,) for v in signed], "bits long")
    near = {(a, b) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= 2}
    kept = {x.bits for x in simhash.with_company(classes).collect()}
    assert {a for a, _ in near} <= kept
    group = {v: v for v in signed}
    for a, b in [*near, *near, *near, *near]:
        group[a] = group[b] = min(group[a], group[b])
    edges = {tuple(e) for e in simhash.links(simhash.with_company(classes)).collect()}
    assert edges <= near and {a for a, _ in edges} | {b for _, b in edges} == {a for a, _ in near}
    found = dict(simhash.components(simhash.links(classes)).collect())
    assert all(found.get(a, a) == found.get(b, b) for a, b in near)


def test_repeated_missing_and_no_rows(spark):
    """Rows without an id rank before all others; rows of one id are told apart by their texts."""
    docs = table(spark, ["one two three four", "one two three four", None, "x y z"])
    docs = docs.selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text").union(docs.where("doc_id = 3").selectExpr("doc_id", "'' text"))
    found = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in simhash.near_copies(docs).collect())
    assert found == [(False, 0, None), (False, 2, 2), (False, 3, 2), (False, 3, 3), (True, 0, None)]
    assert simhash.near_copies(docs.limit(0)).count() == 0
