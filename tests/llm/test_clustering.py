"""Clusters of vectors, against a plain version. All vectors are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from adfunnel.llm import clustering, jobs
from tests.llm import brute

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, vector string, dots int"


def table(spark, vectors):
    """Vectors with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "own", "own", "own", 7) for i, v in vectors], SCHEMA).repartition(3)


def vectors(n, seed=1):
    r = random.Random(seed)
    centres = [[r.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    return [(i, [x + r.gauss(0, 0.1) for x in r.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("n", [3, 16, 300])
def test_clusters_match_a_plain_version(spark, n):
    given = vectors(n)
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    given += [(n + i, v) for i, v in enumerate(odd)] + [(n + 10, given[0][1]), (n + 11, [0.0] * 64)]
    given = [(r.vec_id, r.embedding) for r in table(spark, given).collect()]  # as 32-bit numbers
    members, clusters = clustering.cluster_vectors(table(spark, given))
    want, centroids = brute.clustered(given)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == want
    found = {r.cluster: (r.centroid, r.inertia) for r in clusters.collect()}
    assert found == {k: (centroids[k], sum(d for c, d in want.values() if c == k)) for k in {c for c, _ in want.values()}}


def test_repeated_and_large_vectors(spark):
    """Rows of one id are vectors of their own. Components beyond the largest count as that."""
    given = [(1, [0.0] * 64)] * 3 + [(None, [3e38] * 64), (2, [-3e38] * 64)]
    members, clusters = clustering.cluster_vectors(table(spark, given), clusters=2, rounds=1)
    assert members.count() == 5 and members.where("distance < 0").count() == 0
    assert clusters.agg(F.count("*")).first()[0] <= 2


def test_no_vectors(spark):
    members, clusters = clustering.cluster_vectors(table(spark, [(1, None)]))
    assert members.count() == clusters.count() == 0


def test_job_over_a_table(spark, tmp_path):
    folder = tmp_path.as_uri()
    table(spark, vectors(80)).write.parquet(f"{folder}/embeddings.parquet")
    given = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, centroids = brute.clustered(given)
    total = lambda k: sum(d for c, d in want.values() if k in (c, None))
    digest = lambda k: brute.sha256(",".join(map(str, centroids[k])))
    found = jobs.cluster_embeddings(spark, folder).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == {i: (k, d, total(k), total(None), digest(k)) for i, (k, d) in want.items()}
