"""Near-duplicates, components, and vectors against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import awkward, documents, prose
from voxdesk.llm import vector_search
from voxdesk.llm.graphs import connected_components
from voxdesk.llm.near_duplicates import find_near_duplicates
from voxdesk.llm.vector_links import link_vectors
from voxdesk.llm.vector_search import nearest_vectors


def components(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_random_links(spark):
    draw = random.Random(8)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1060)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({n for link in links for n in link}, links)
    assert found == {n: r for n, r in want.items() if n in found}
    assert all(n in found for a, b in links if a != b for n in (a, b))


def test_groups_equal_pairwise_comparison(spark):
    draw = random.Random(6)
    rows = []
    for base in range(25):
        words = prose(120, base).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy * 2 // 3):
                changed[draw.randrange(120)] = prose(1, draw.randrange(10**6))
            rows.append((len(rows), " ".join(changed)))
    rows.append((len(rows), rows[0][1].upper() + "  "))
    found = {r.doc_id: r.group_id for r in find_near_duplicates(documents(spark, rows)).select("document.doc_id", "group_id").collect()}
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.lower().split()) for i, t in rows)}
    close = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert found == components(sets, close)


def test_a_repeated_passage_does_not_hide_a_near_duplicate(spark):
    rows = []
    for pair in range(30):
        page, passage = prose(304, 1000 + pair), prose(56, 2000 + pair)
        rows += [(2 * pair, page), (2 * pair + 1, " ".join([page] + [passage] * 30))]
    found = find_near_duplicates(documents(spark, rows)).select("document.doc_id", "group_id").collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(60)}


def test_one_of_each_group_stays(spark):
    docs = awkward(spark)
    found = find_near_duplicates(docs)
    kept = sorted(r.doc_id for r in found.where("kept").select("document.doc_id").collect())
    assert kept == [1, 2, 3, 4, 5, 6, 7, 8]
    assert found.count() == docs.count() and found.select("document.*").columns == docs.columns
    assert find_near_duplicates(docs.limit(0)).count() == 0


def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + rng.normal(size=12) * 0.12).tolist(), i % 3) for i in range(700)]
    rows += [(700 + i, rows[0][1], 0) for i in range(20)]
    rows += [(800, None, 1), (801, [0.0] * 12, 1), (802, [float("nan")] * 12, 1), (803, [None] * 12, 1), (804, rows[1][1], None),
             (805, [1.0, 2.0], 1), (806, [2.0, 4.0], 1), (807, [], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("root", F.lit("x"))


def cosines(rows):
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    return x @ x.T


def test_links_equal_pairwise_comparison(spark):
    rows, table = vectors(spark)
    plain = rows[:720]
    close = cosines(plain) >= 0.98
    pairs = [(i, j) for i, j in zip(*np.nonzero(close)) if i < j and plain[i][2] == plain[j][2]]
    assert len(pairs) > 300
    links = np.bincount(np.array(pairs).ravel(), minlength=720)
    roots = components(range(720), pairs)
    want = {i: (links[i], roots[i]) for i in range(720)} | {i: (0, i) for i in (800, 801, 802, 803, 804, 807)} | {805: (1, 805), 806: (1, 805)}
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert found == want
    assert link_vectors(table.limit(0)).count() == 0


def test_search_recall_and_ties(spark):
    rows, table = vectors(spark)
    plain = rows[:720]
    near = cosines(plain)
    np.fill_diagonal(near, -9)
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, members in found.groupby("query_id"):
        order = np.lexsort((np.arange(720), -near[query].round(12)))[:5]
        hits += len(set(order) & set(members.vec_id))
        assert members["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(members.score, near[query][members.vec_id])
    assert found.query_id.nunique() == 72 and hits >= 0.9 * 5 * 72
    assert found[found.query_id == 0].vec_id.tolist() == [700, 701, 702, 703, 704]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_search_among_tiny_leaves_finds_enough(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 10)
    monkeypatch.setattr(vector_search, "LEAF_SAMPLE", 1)
    rows, _ = vectors(spark)
    same_id = [(900, [x + i / 1000 for x in rows[5][1]], 0) for i in range(12)]
    table = spark.createDataFrame(rows[:700] + same_id, "vec_id long, embedding array<float>, label int")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, recall=0.01).toPandas()
    assert found.query_id.nunique() == 71
    assert (found.groupby("query_id").size() == 5).all()


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.schema == docs.schema, name
        assert 0.8 * count <= result.count() <= count


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_pipeline_stages_take_awkward_rows(spark, small_dir, stage):
    docs = awkward(spark)
    assert stage(spark, docs, small_dir).columns == docs.columns
    assert stage(spark, docs.limit(0), small_dir).count() == 0
