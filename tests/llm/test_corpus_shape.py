"""Filter overlap, exact clusters and source mixtures against brute force."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, awkward, documents, prose
from voxdesk.llm.centroid_clusters import cluster_vectors
from voxdesk.llm.filter_audit import audit_filters, failing_documents
from voxdesk.llm.source_mix import deal, mix_sources, target_words, write_mixture

LABELS = "doc_id long, quality int, toxic int"


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def fails(rows, i, text):
    text, words = text or "", split(text)
    return [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)),
            i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in rows)]


def brute_force_audit(rows, labels):
    good = {i for i, q, t in labels if q == 1 and i is not None}
    toxic = {i for i, q, t in labels if t == 1 and i is not None}
    flagged = [(part or "", i, dict(zip("ABCDE", fails(rows, i, text)))) for i, text, part in rows]
    table = {}
    for part in {p for p, _, _ in flagged}:
        mine = [(i, f) for p, i, f in flagged if p == part]
        over_orders = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                over_orders[name] += len(gone)
                table[part, order, step] = [len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                                            sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                                            sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), cells in table.items():
            if p == part:
                cells.append(over_orders[order[step - 1]])
    return table


def audited(spark, rows, labels):
    found = audit_filters(failing_documents(documents(spark, rows), spark.createDataFrame(labels, LABELS)))
    return {(r.part, r.filter_order, r.step): list(r[3:]) for r in found.collect()}


def test_filter_audit_equals_running_every_order(spark):
    rows = [(i, prose(60 + 7 * i, i) + (" #" if i % 3 == 0 else "") + (" ABC DEF" * 40 if i % 4 == 0 else ""), ["en", "fr", None][i % 3])
            for i in range(24)]
    rows += [(100 + i, rows[i % 5][1], "en") for i in range(12)]
    rows += [(3, rows[3][1], "fr"), (200, None, "en"), (201, "", "de"), (202, " \t", ""), (None, rows[0][1], "en"), (203, "word " * 300, "de")]
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 120, 2)] + [(4, 0, 1), (None, 1, 1), (6, None, None)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    found = audited(spark, rows, labels)
    assert found == brute_force_audit(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_filter_audit_of_awkward_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(failing_documents(awkward(spark), labels)).count() == 3 * 600  # en, fr and none
    assert audit_filters(failing_documents(documents(spark, []), labels)).count() == 0


def brute_force_clusters(rows, k, rounds):
    kept = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    centroids = [x for _, x in sorted(kept, key=lambda r: (digest(r[0]), r[1].tolist()))[:k]]
    for last in [False] * rounds + [True]:
        distance = np.array([[((x - c) ** 2).sum() for c in centroids] for _, x in kept])
        nearest = distance.argmin(1)
        if not last:
            centroids = [sum(x for (_, x), n in zip(kept, nearest) if n == j) // (nearest == j).sum() if (nearest == j).any() else c
                         for j, c in enumerate(centroids)]
    near = distance.min(1)
    return sorted(((i, int(n), int(d), int(near[nearest == n].sum()), int(near.sum()),
                    hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), n, d in zip(kept, nearest, near)), key=repr)


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 5)).tolist()) for i in range(700)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (801, None), (802, [1.0] * 63), (803, [float("nan")] * 64), (804, [None] + [0.5] * 63),
             (805, [float("inf")] + [0.5] * 63), (806, [0.0] * 64), (807, [-0.001] * 64)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(3)
    found = cluster_vectors(vectors, clusters=12, rounds=4).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force_clusters(rows, 12, 4)


@pytest.mark.parametrize("n", [0, 3])
def test_fewer_vectors_than_clusters(spark, n):
    rows = [(i, [float(i)] * 64) for i in range(n)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force_clusters(rows, 40, 5) if n else not found


def test_target_words():
    assert target_words([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert target_words([0, 10], [5, 2], 1.5, 2) == pytest.approx([0, 15])
    assert target_words([], [], 1.5, 2) == []


def test_dealt_blocks_add_up():
    blocks = np.array([5_000_000_000, 70, 0, 12_345])
    dealt = deal(blocks, 7, np.random.default_rng(1))
    assert (dealt >= 0).all() and (dealt.sum(1) == blocks).all()
    assert dealt.sum(0).max() - dealt.sum(0).min() <= 7


def with_sources(spark, rows):
    full = [(i, text, "en", 0.5, "x", "y", 1, True, source) for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA + ", source string")


def test_mixture_meets_its_targets(spark, tmp_path):
    rows = [(i, prose(5 + 37 * (i % 40), i), ["b", "a", None, "c", "é"][i % 5]) for i in range(200)]
    rows += [(7, rows[7][1], "c"), (None, "one  two", "a"), (300, None, "b"), (301, " \n", None), (302, prose(9000, 5), "b")]
    mixed = mix_sources(with_sources(spark, rows), shards=5, keep=("text",))
    found = mixed.collect()
    names = ["a", "b", "c", "é", None]
    sizes = {s: sum(len(split(t)) for _, t, source in rows if source == s) for s in names}
    targets = dict(zip(names, target_words(list(sizes.values()), [5, 2, 1, 5, 2], 1.5, 2)))
    taken, places = Counter(), defaultdict(list)
    for r in found:
        assert (r.size, r.source_size, r.target) == (len(split(r.text)), sizes[r.source], pytest.approx(targets[r.source]))
        assert r.taken == sum(p.words for p in r.parts) <= 2 * r.size
        taken[r.source] += r.taken
        times = Counter(w for p in r.parts for w in range(p.first, p.first + p.words))
        assert all(w < r.size and n <= 2 for w, n in times.items())
    assert len(found) == len(rows) and all(taken[s] == round(targets[s]) for s in names)
    again = mix_sources(with_sources(spark, rows[::-1]).repartition(7), shards=5, keep=("text",)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))

    write_mixture(mixed, f"{tmp_path}/mix")
    written = spark.read.parquet(f"{tmp_path}/mix").collect()
    passages = Counter((p.shard, " ".join(split(r.text)[p.first : p.first + p.words])) for r in found for p in r.parts)
    assert Counter((r.shard, " ".join(split(r.text))) for r in written) == passages
    blocks = Counter(r.shard for r in written)
    assert len(blocks) == 5 and max(blocks.values()) - min(blocks.values()) <= 5


def test_mixture_of_one_round_keeps_whole_texts(spark):
    rows = [(i, prose(900, i) + "\n\n" + prose(300, i + 50), "a") for i in range(4)]
    mixed = mix_sources(with_sources(spark, rows), shards=3, share=1.0, keep=("text",))
    assert all(r.taken == r.size and [p.first for p in sorted(r.parts, key=lambda p: p.first)] == [0, 400, 800] for r in mixed.collect())


def test_mixture_of_awkward_and_empty_tables(spark):
    assert mix_sources(awkward(spark), source="lang").count() == awkward(spark).count()
    assert mix_sources(documents(spark, []), source="lang").count() == 0
