"""Toxic spans by a linear-chain conditional random field over words.

Labels say which documents are toxic, not where.  Words that occur in toxic
documents and hardly ever in clean ones, or begin like such words, are taken
as the toxic ones; the field learns from documents labelled word by word that
way.  Its marginal probabilities give the spans.  A document's score follows
from its most toxic words: one alone may be there by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from voxdesk.llm.chains import ChainField, Features, fit_field, fit_on_sample, hashed, thinned
from voxdesk.llm.words import Words, beginning_keys, ending_keys, portions, split_words

# Texts to learn from: so many toxic and so many clean ones, none longer than this.
TEXTS_PER_LABEL, LONGEST = 4_000, 20_000
# A word marks toxicity if its share of the toxic texts is this many times its
# share of the clean ones, and so many of the texts that hold it are toxic that
# chance would bring about fewer than this many such words among all.
LEAST_RATIO, BY_CHANCE = 4.0, 0.5
# A text is judged by its most toxic words, so many of them.
TOP_WORDS = 3
SPAN_PROBABILITY = 0.5


def spelling(words: Words) -> Features:
    return Features.joined([hashed(w.keys, *(beginning_keys(w, n) for n in (4, 5, 6)), ending_keys(w, 4)) for w in words.parts()])


def mark_words(words: Words, toxic: np.ndarray) -> np.ndarray:
    """1 for each word of a toxic text that marks toxicity, else 0."""
    marked = np.zeros(len(words.keys), bool)
    by_word = toxic[words.owners]
    for keys in (words.keys, *(beginning_keys(words, n) for n in (4, 5, 6))):
        kinds, kind = np.unique(keys, return_inverse=True)
        once = np.unique(kind.astype(np.int64) * len(toxic) + words.owners)
        bad = toxic[once % len(toxic)] if len(toxic) else np.zeros(0, bool)
        inside = np.bincount(once[bad] // max(len(toxic), 1), minlength=len(kinds))
        outside = np.bincount(once[~bad] // max(len(toxic), 1), minlength=len(kinds))
        ratio = inside / max(toxic.sum(), 1) / ((outside + 0.1) / max((~toxic).sum(), 1))
        # Chernoff's bound on drawing so many toxic texts among those that hold the word.
        share, among = toxic.mean().clip(1e-9, 1 - 1e-9) if len(toxic) else 0.5, inside / np.maximum(inside + outside, 1)
        surprise = inside * np.log(among.clip(1e-9) / share) + outside * np.log((1 - among).clip(1e-9) / (1 - share))
        marked |= ((surprise >= np.log(max(len(kinds), 1) / BY_CHANCE)) & (ratio >= LEAST_RATIO))[kind]
    return (marked & by_word).astype(int)


def evidence(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Per text: log odds of its TOP_WORDS most toxic words, falling."""
    texts = len(words.bounds) - 1
    order = np.lexsort((-toxic, words.owners))  # each text's words by falling toxicity
    most = np.full((texts, TOP_WORDS), 1e-6)
    for i in range(TOP_WORDS):
        some = words.counts > i
        most[some, i] = toxic[order[words.bounds[:-1][some] + i]]
    most = most.clip(1e-6, 1 - 1e-6)
    return np.log(most / (1 - most))


def fit_scale(signs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the evidence (Newton steps)."""
    x, y = np.column_stack([signs, np.ones(len(signs))]), toxic.astype(float)
    w, prior = np.zeros(x.shape[1]), np.diag([0.5] * signs.shape[1] + [0.05])
    for _ in range(25 if len(x) else 0):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior, x.T @ (y - p) - prior @ w)
    return w


def learn(sample: pd.DataFrame) -> tuple[ChainField, np.ndarray, bool]:
    """The field, the scale of its evidence, and whether there was anything to learn.

    The scale is fitted to texts that the field did not see: each half of the
    sample is judged by a field learned from the other half."""

    def described(texts: pd.DataFrame) -> tuple[Words, Features, np.ndarray]:
        words = split_words(pa.array(texts["text"], pa.string()), at_marks=True)
        return words, spelling(words), texts["label"].to_numpy(dtype=int) == 1

    def fitted(words: Words, features: Features, toxic: np.ndarray) -> ChainField:
        return fit_field(features, mark_words(words, toxic), words.bounds, 2)

    def scale() -> tuple[np.ndarray, bool]:
        halves = [described(sample[part::2]) for part in (0, 1)]
        signs = [evidence(words, fitted(*other).posteriors(features, words.bounds)[:, 1])
                 for (words, features, _), other in zip(halves, reversed(halves))]
        labels = np.concatenate([toxic for _, _, toxic in halves])
        return fit_scale(np.concatenate(signs), labels), bool(labels.any() and not labels.all())

    sample = sample.sample(frac=1.0, random_state=1)
    found = scale()  # the halves are let go before the whole sample is described
    return fitted(*described(sample)), *found


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: str, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", spans: bool = False, whole_rows: bool = False) -> DataFrame:
    """Score every whole text for toxicity, from 0 to 1.

    `labels` has the document ids and 0/1 in `label`.  The model learns from a
    bounded sample (TEXTS_PER_LABEL of each) of the labelled rows where
    `learn_from` holds.  Returns doc_id, learn_from and score; with `spans`
    also toxic_spans, (start, end, probability) of each toxic word in bytes of
    the text's UTF-8; with `whole_rows`, also document, the row itself.

    An empty or null text scores like a text without any toxic word.  Without
    labels of both kinds all texts score 0.  Labels that are null or belong to
    no document are ignored; an id labelled both ways counts as toxic.
    Repeated rows are scored each on its own; an empty table gives an empty
    result, and other columns are ignored."""
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.col(learn_from).alias(learn_from),
                       *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole_rows else []))
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("label")))
    # Labels are thinned before they meet the texts, to a number that the sample's size bounds.
    few = F.broadcast(thinned(known, "_id", 2 * TEXTS_PER_LABEL))
    labelled = rows.where(F.col(learn_from)).join(few, F.col("doc_id") == F.col("_id")).select("text", "label")
    model = docs.sparkSession.sparkContext.broadcast(fit_on_sample(labelled, TEXTS_PER_LABEL, LONGEST, learn))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, scale, usable = model.value
        for batch in portions(batches):
            words = split_words(batch.column(0), at_marks=True)
            found = field.posteriors(spelling(words), words.bounds)[:, 1]
            odds = evidence(words, found) @ scale[:-1] + scale[-1]
            columns = [batch.column(1), batch.column(2), pa.array(usable / (1 + np.exp(-odds.clip(-30, 30))))]
            if spans:
                hit = np.flatnonzero(found >= SPAN_PROBABILITY)
                offset = words.texts[words.owners[hit]]
                each = pa.StructArray.from_arrays(
                    [pa.array(words.starts[hit] - offset), pa.array(words.ends[hit] - offset), pa.array(found[hit].astype(float))],
                    names=["start", "end", "probability"])
                columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words.bounds), pa.int32()), each))
            yield pa.RecordBatch.from_arrays(columns + batch.columns[3:], names=names_out)

    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField(learn_from, BooleanType()),
                         StructField("score", DoubleType())])
    if spans:
        span = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("probability", DoubleType())])
        schema.add("toxic_spans", ArrayType(span))
    schema = StructType(schema.fields + rows.schema.fields[3:])
    names_out = schema.names
    return rows.mapInArrow(score, schema)
