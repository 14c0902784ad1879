"""Term shares of sources and centroid clusters against plain versions."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from vigil.llm import clusters, divergence, queries


def plain_divergence(rows, least, top):
    uses, holders, found = {}, {}, set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        uses.setdefault((lang, source), Counter()).update(terms)
        holders.setdefault(lang, Counter()).update(set(terms))
    for lang, source in uses:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = [s for other, s in uses if other == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, usual = shares(uses[lang, source]), shares(sum((uses[lang, s] for s in sources), Counter()))
        pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s in sources if s != source for other in [shares(uses[lang, s])]]
        marked = sorted((usual[t] - own[t], t.encode()) for t in kept if uses[lang, source][t] and own[t] > usual[t])[:top]
        for part, items in ("pair", sorted(pairs)), ("term", marked):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = ["the", "Été", "x1y", "日本", "no-one", "River", "sun", "dawn", "a"]
    rows = [(["en", "fr"][int(i % 5 == 0)], f"s{rng.integers(6)}", " ".join(words[j] for j in rng.integers(len(words), size=rng.integers(40)))) for i in range(120)]
    return rows + [("de", "s1", None), ("de", "s2", "  "), (None, None, "the sun"), ("en", None, "the"), ("en", "empty", ""), *rows[:9], ("en", "long", "dawn ÉTÉ " * 20_000)]


@pytest.mark.parametrize("nodes", [3, 200_000])
def test_divergence_equals_plain_version(spark, texts, monkeypatch, nodes):
    monkeypatch.setattr(divergence, "TREE_NODES", nodes)
    df = spark.createDataFrame([(*row, "z") for row in texts], "lang string, source string, text string, value string")
    got = [tuple(r) for r in divergence.source_divergence(df, min_documents=4, top=3).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(texts, 4, 3)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def plain_clusters(vectors, k, rounds):
    centroids = [v for _, v in sorted((hashlib.sha256(b"1:%d" % i).hexdigest(), v) for i, v in vectors)[:k]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        found = nearest()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(vectors, found) if at == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, j, d) for (i, _), (d, j) in zip(vectors, nearest())), centroids


@pytest.mark.parametrize("n", [1, 9, 400])
def test_clusters_equal_plain_version(spark, n):
    rng = np.random.default_rng(n)
    vectors = [(int(i), rng.integers(-3, 4, size=3).tolist()) for i in range(n)]  # few values, so many ties
    vectors += vectors[:5] + [(n + 1, [10**8, -10**8, 0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<long>, cluster int").repartition(3)
    found = clusters.cluster_vectors(df, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), k=12)
    rows, centroids = plain_clusters(vectors, 12, 3)
    assert sorted(tuple(r) for r in found.rows.collect()) == rows and found.centroids == centroids
    assert clusters.cluster_vectors(df.limit(0), F.lit(0)).rows.count() == 0


def test_registered_clusters_skip_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    good = [(i, (rng.random(64) - 0.5).tolist(), 0) for i in range(60)]
    bad = [(100, None, 0), (101, [], 0), (102, [0.5] * 63, 0), (103, [None] + [0.5] * 63, 0), (104, [math.nan] * 64, 0), (105, [math.inf] * 64, 0)]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_clusters(spark, str(tmp_path)).collect()
    vectors = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in good]
    rows, centroids = plain_clusters(vectors, 16, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == rows
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, j, d in rows if j == r["cluster"]) and r["inertia"] == sum(d for _, _, d in rows)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
