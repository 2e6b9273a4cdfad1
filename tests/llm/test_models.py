"""Learned operators: brute-force counts and accuracy on texts not learned from.  All texts are made up."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import awkward, documents, prose
from voxdesk.llm.chains import STRETCH, ChainField, Features, forward_backward
from voxdesk.llm.language_id import identify_languages
from voxdesk.llm.language_model import Model, expected_counts, forward_scores, score_texts
from voxdesk.llm.toxicity import score_toxicity
from voxdesk.llm.words import inner_keys, split_words

NORTH, SOUTH = "ka lo mi ter un sol dri pa ne vo", "cho esa ria que don lla mente izo uba osa"


def two_languages(spark, n=120):
    return documents(spark, [(i, prose(30 + i % 40, i, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south") for i in range(n)])


def all_paths(model, sequence):
    """Likelihood by adding up every path of states."""
    total = 0.0
    states = range(len(model.start))
    def walk(at, state, p):
        nonlocal total
        p *= model.emit[sequence[at], state]
        if at + 1 == len(sequence):
            total += p
            return
        for s in states:
            walk(at + 1, s, p * model.move[state, s])
    for s in states:
        walk(0, s, model.start[s])
    return total


def test_forward_recursion_adds_up_all_paths():
    rng = np.random.default_rng(0)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = Model(share(3), share(3, 3), share(3, 5).T)
    sequences = [[0, 1, 2, 3, 4], [4], [2, 2, 0]]
    bounds = np.cumsum([0, *map(len, sequences)])
    scores = forward_scores(model, np.concatenate(sequences), bounds)
    assert np.allclose(scores, [math.log10(all_paths(model, s)) for s in sequences])
    counts, fit = expected_counts(model, np.concatenate(sequences), bounds)
    assert fit == pytest.approx(scores.sum() * math.log(10), rel=1e-5)
    assert counts.emit.sum() == pytest.approx(9, rel=1e-4) and counts.move.sum() == pytest.approx(6, rel=1e-4)
    assert counts.start.sum() == pytest.approx(3, rel=1e-4)


def test_long_texts_are_judged_as_if_uncut():
    rng = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape) ** 3)
    start, emit = share(4), share(4, 50).T
    move = 0.8 * np.eye(4) + 0.2 * share(4, 4)
    sequence, bounds = rng.integers(0, 50, 1_900), np.array([0, 1_000, 1_000, 1_007, 1_900])

    def judged(stretch):
        posterior, pairs, fit = np.zeros((1_900, 4)), 0, 0
        for block in forward_backward(bounds, start, move, lambda places: emit[sequence[places]], stretch):
            posterior[block.places] = block.posterior
            pairs, fit = pairs + block.pairs, fit + block.fit
        return posterior, pairs, fit

    cut, whole = judged(STRETCH), judged(10_000)
    assert np.allclose(whole[0].sum(1), 1) and whole[1].sum() == pytest.approx(1_897)
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(cut, whole))


def test_word_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    kinds, more, cuts = rng.integers(0, 30, (7, 2)).astype(np.int32), rng.integers(0, 30, 12).astype(np.int32), np.array([0, 1, 3, 4, 6, 9, 11, 12])
    field = ChainField(rng.normal(size=(30, 3)).astype(np.float32), rng.normal(size=3), rng.normal(size=(3, 3)))
    bounds = np.array([0, 4, 4, 7])
    want = np.zeros((7, 3))
    for a, b in zip(bounds[:-1], bounds[1:]):
        for labels in itertools.product(range(3), repeat=b - a):
            energy = sum(field.weights[[*kinds[a + i], *more[cuts[a + i] : cuts[a + i + 1]]], y].sum() for i, y in enumerate(labels))
            energy += sum(field.move[y, z] for y, z in itertools.pairwise(labels)) + (field.start[labels[0]] if labels else 0)
            want[range(a, b), labels] += np.exp(energy)
    want /= want.sum(1, keepdims=True)
    assert np.allclose(field.posteriors(Features(kinds, more, cuts), bounds), want, atol=1e-5)


def test_words_end_at_marks_and_in_scripts_without_spaces():
    texts = ['("Idiot")!', "¿qué? «oui»—non", "你好,世界", "a-b  c", None, "", "สวัส x"]
    words = split_words(pa.array(texts), at_marks=True)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert [found[a:b] for a, b in itertools.pairwise(words.bounds)] == [
        ["idiot"], ["qué", "oui", "non"], list("你好世界"), ["a", "b", "c"], [], [], [*"สวัส", "x"]]
    keys, cuts = inner_keys(split_words(pa.array(["abcd bcde ab"])), 3)
    assert cuts.tolist() == [0, 2, 4, 5] and keys[1] == keys[2] and len(set(keys.tolist())) == 4


def brute_base(rows):
    words = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [None] for r in rows]
    counts = Counter(w for ws, r in zip(words, rows) if not r.held_out for w in ws)
    n, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    return sorted((len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(math.log10((counts[w] + 1) / room) for w in ws), 6)) for ws in words)


def test_base_scores_equal_counts_and_states_help(spark):
    docs = two_languages(spark).unionByName(awkward(spark)).withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False)))
    found = score_texts(docs, "held_out").toPandas()
    got = sorted((a, b, c, round(d, 6)) for a, b, c, d in zip(found.n_tokens, found.n_known, found.train_tokens, found.base_score))
    assert np.allclose(got, brute_base(docs.select("text", "held_out").collect()), atol=2e-6)
    held = found[found.held_out & (found.n_tokens > 20)]
    assert held.score.sum() > held.base_score.sum() + 0.1 * held.n_tokens.sum()


def test_scores_without_training_rows(spark):
    docs = awkward(spark)
    found = score_texts(docs.withColumn("held_out", F.lit(True)), "held_out").toPandas()
    assert len(found) == docs.count() and (found.n_known == 0).all() and np.isfinite(found.score).all()
    assert score_texts(docs.limit(0).withColumn("held_out", F.lit(True)), "held_out").count() == 0


def test_languages_of_unseen_and_mixed_texts(spark):
    docs = two_languages(spark).withColumn("learn", F.col("doc_id") % 3 > 0)
    found = identify_languages(docs, "learn").join(docs.select("doc_id", "lang"), "doc_id").where("NOT learn").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    mixed = documents(spark, [(900, prose(30, 901, NORTH) + " " + prose(30, 902, SOUTH))]).withColumn("learn", F.lit(False))
    words = identify_languages(docs.unionByName(mixed), "learn", per_word=True).where("doc_id = 900").first().word_langs
    assert words[:30].count("north") > 26 and words[30:].count("south") > 26


def test_languages_of_awkward_rows(spark):
    docs = awkward(spark).withColumn("learn", F.lit(True))
    found = {r.doc_id: r for r in identify_languages(docs, "learn").collect()}
    assert [found[i].lang_pred for i in (2, 3, 4, 6)] == ["und"] * 4 and found[5].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = identify_languages(docs.withColumn("learn", F.lit(False)), "learn").collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
    assert identify_languages(docs.limit(0), "learn").count() == 0


def test_toxic_texts_not_learned_from(spark):
    draw = random.Random(5)
    insults = ["blorgface", "snivelwit", "gutterlump", "dimbulbo"]
    rows, labels = [], []
    for i in range(400):
        words = prose(30 + i % 50, i).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, rows).withColumn("learn", F.col("doc_id") % 3 > 0)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = score_toxicity(docs, labels, "learn", spans=True).toPandas()
    toxic = found.doc_id % 4 == 0
    assert ((found.score >= 0.3) == toxic).mean() > 0.98
    texts = dict(rows)
    for r in found[toxic].itertuples():
        assert {texts[r.doc_id].encode()[s["start"] : s["end"]].decode() for s in r.toxic_spans} <= set(insults)
    odd = awkward(spark).withColumn("learn", F.lit(True))
    mixed = score_toxicity(docs.unionByName(odd), labels, "learn").toPandas()
    assert len(mixed) == 410 and mixed.score.between(0, 1).all()
    assert (score_toxicity(odd, labels.limit(0), "learn").toPandas().score == 0).all()
    assert score_toxicity(docs.limit(0), labels, "learn").count() == 0
