"""Chains over the words of many texts at once: forward-backward, and linear-
chain conditional random fields (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts are cut into stretches of so many words, each judged together
# with so many words before and after it, so that the cuts do not show.
STRETCH, OVERLAP = 256, 64
CHAINS_AT_A_TIME = 2_048
WORDS_AT_A_TIME = 65_536
FEATURE_BITS = 18


@dataclass
class Block:
    """Posteriors of a block of stretches."""

    places: np.ndarray  # of each word in the flat sequence
    posterior: np.ndarray  # word by state
    opening: np.ndarray  # posterior of each text's first word
    pairs: np.ndarray  # summed posteriors of neighbouring states
    fit: float  # log of the words' likelihood, each given the words before it


def forward_backward(bounds: np.ndarray, start: np.ndarray, move: np.ndarray, potential, stretch: int = STRETCH) -> Iterator[Block]:
    """Scaled forward-backward over all texts, in blocks of stretches of like length.

    `bounds` are the texts' places in the flat sequence, `potential(places)`
    gives the positive weights of the states at some places."""
    lengths = np.diff(bounds)
    per_text = -(-lengths // stretch)
    owner = np.repeat(np.arange(len(lengths)), per_text)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    own = bounds[owner] + index * stretch
    own_end = np.minimum(own + stretch, bounds[owner + 1])
    begin = np.maximum(own - OVERLAP, bounds[owner])
    size = np.minimum(own_end + OVERLAP, bounds[owner + 1]) - begin
    order = np.argsort(-size, kind="stable")
    for block in np.array_split(order, max(1, -(-len(order) // CHAINS_AT_A_TIME))):
        if not len(block):
            continue
        b, n, first = begin[block], size[block], index[block] == 0
        lead, stop = own[block] - b, own_end[block] - b
        steps = int(n[0])
        active = np.searchsorted(-n, -np.arange(steps), "left")  # stretches longer than t
        places, inside, weights, forward, scale, fit = [], [], [], [], [], 0.0
        state = np.where(first[:, None], start, np.ones_like(start) / len(start))
        for t in range(steps):
            m = active[t]
            places.append(b[:m] + t)
            inside.append((lead[:m] <= t) & (t < stop[:m]))
            weights.append(potential(places[t]))
            state = (state[:m] if t == 0 else state[:m] @ move) * weights[t]
            s = state.sum(1, keepdims=True)
            state = state / s
            forward.append(state)
            scale.append(s)
            fit += float(np.log(s[inside[t]]).sum())
        pairs, back = np.zeros(move.shape), None
        posterior: list[np.ndarray] = [None] * steps
        for t in range(steps - 1, -1, -1):
            here = np.ones_like(forward[t])
            if back is not None:
                counted = back * inside[t + 1][:, None]
                pairs += (forward[t][: len(back)].T @ counted) * move
                here[: len(back)] = back @ move.T
            posterior[t] = forward[t] * here
            back = here * weights[t] / scale[t]
        opening = posterior[0][first]
        pick = np.concatenate(inside)
        yield Block(np.concatenate(places)[pick], np.concatenate(posterior)[pick], opening, pairs, fit)


@dataclass
class Features:
    """Hashed features of words: one of each kind, and any number of further ones."""

    kinds: np.ndarray  # word by kind
    more: np.ndarray  # further features, word after word
    bounds: np.ndarray  # where each word's further features begin and end; each has one at least

    def __len__(self) -> int:
        return len(self.kinds)

    @staticmethod
    def joined(parts: list["Features"]) -> "Features":
        counts = np.concatenate([np.diff(p.bounds) for p in parts])
        return Features(np.concatenate([p.kinds for p in parts]), np.concatenate([p.more for p in parts]), np.concatenate([[0], np.cumsum(counts)]))

    def of(self, rows: np.ndarray) -> "Features":
        if not len(self.more):
            return Features(self.kinds[rows], self.more, self.bounds)
        counts = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return Features(self.kinds[rows], self.more[np.repeat(self.bounds[rows] - bounds[:-1], counts) + np.arange(bounds[-1])], bounds)

    def energy(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features."""
        total = np.zeros((len(self), weights.shape[1]), np.float32)
        for column in self.kinds.T:
            total += weights[column]
        for i in range(0, len(self) if len(self.more) else 0, WORDS_AT_A_TIME):
            bounds = self.bounds[i : i + WORDS_AT_A_TIME + 1]
            total[i : i + WORDS_AT_A_TIME] += np.add.reduceat(weights[self.more[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0])
        return total

    def slopes(self, slope: np.ndarray, size: int) -> np.ndarray:
        """Sum of the words' slopes by feature."""
        total = sum(np.bincount(column, slope, size) for column in self.kinds.T)
        return total + np.bincount(self.more, np.repeat(slope, np.diff(self.bounds)), size) if len(self.more) else total


@dataclass
class ChainField:
    """A linear-chain conditional random field over hashed word features."""

    weights: np.ndarray  # feature by label
    start: np.ndarray
    move: np.ndarray  # label by next label

    def posteriors(self, features: Features, bounds: np.ndarray) -> np.ndarray:
        """Probability of each label at each word."""
        result = np.empty((len(features), self.weights.shape[1]), np.float32)
        for block in self._blocks(features, bounds):
            result[block.places] = block.posterior
        return result

    def _blocks(self, features: Features, bounds: np.ndarray) -> Iterator[Block]:
        energy = features.energy(self.weights)
        energy = np.exp(energy - energy.max(1, keepdims=True)) + np.float32(1e-30)
        start, move = np.exp(self.start).astype(np.float32), np.exp(self.move).astype(np.float32)
        return forward_backward(bounds, start, move, energy.__getitem__)


def fit_field(features: Features, labels: np.ndarray, bounds: np.ndarray, label_count: int,
              rounds: int = 4, rate: float = 0.3, batches: int = 24, decay: float = 1e-6) -> ChainField:
    """Raise the likelihood of the labels by adaptive gradient steps over batches of texts."""
    size = 1 << FEATURE_BITS
    field = ChainField(np.zeros((size, label_count), np.float32), np.zeros(label_count), np.zeros((label_count, label_count)))
    squares = [np.full_like(x, 1e-4) for x in (field.weights, field.start, field.move)]
    texts = len(bounds) - 1
    rng = np.random.default_rng(11)
    for _ in range(rounds if texts else 0):
        for chosen in np.array_split(rng.permutation(texts), min(batches, texts)):
            lengths = np.diff(bounds)[chosen]
            inner = np.concatenate([[0], np.cumsum(lengths)])
            rows = np.repeat(bounds[chosen] - inner[:-1], lengths) + np.arange(inner[-1])
            if not len(rows):
                continue
            f, y = features.of(rows), labels[rows]
            slope = np.zeros((len(rows), label_count))
            slope[np.arange(len(rows)), y] = 1
            start, move = np.zeros(label_count), np.zeros((label_count, label_count))
            for block in field._blocks(f, inner):
                slope[block.places] -= block.posterior
                start -= block.opening.sum(0)
                move -= block.pairs
            opens = inner[:-1][lengths > 0]
            start += np.bincount(y[opens], minlength=label_count)
            inside = np.ones(len(rows), bool)
            inside[opens] = False
            np.add.at(move, (y[:-1][inside[1:]], y[1:][inside[1:]]), 1)
            weights = np.stack([f.slopes(slope[:, k], size) for k in range(label_count)], 1)
            for x, grade, square in zip((field.weights, field.start, field.move), (weights, start, move), squares):
                grade = grade - decay * len(rows) * x
                square += grade * grade
                x += rate * grade / np.sqrt(square)
    return field


def hashed(*keys: np.ndarray, more: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(1, np.int64))) -> Features:
    """Features from one or several keys per word, and from `more` keys with
    their bounds; each kind of key counts apart."""
    odd = np.uint64(0xD6E8FEB86659FD93)
    number = lambda k, i: (((k + np.uint64(i)) * odd) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return Features(np.stack([number(k, i + 1) for i, k in enumerate(keys)], 1), number(more[0], 0), more[1])


def thinned(rows: DataFrame, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each `label`, chosen by the hash of `key`; all
    where there are fewer."""
    spot = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000.0
    keep = F.lit(False)
    for r in rows.where(F.col("label").isNotNull()).groupBy("label").count().collect():
        keep |= (F.col("label") == F.lit(r["label"])) & (spot < per_label / r["count"])
    return rows.where(keep)


def fit_on_sample(rows: DataFrame, per_label: int, longest: int, fit):
    """What `fit` makes of at most `per_label` different texts of each label.

    `rows` has text and label; texts longer than `longest` characters are left
    out, and copies count once.  The sample goes to one task, which calls `fit`
    with it as pandas and returns the model; the driver holds no text."""
    rows = rows.where(F.col("text").isNotNull() & (F.length("text") <= longest))
    few = thinned(rows, "text", int(1.2 * per_label)).groupBy("text").agg(F.max("label").alias("label"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches) or [pd.DataFrame({"text": [], "label": []})])
        sample = sample.sort_values(["label", "text"]).groupby("label").head(per_label).reset_index(drop=True)
        yield pd.DataFrame({"model": [pickle.dumps(fit(sample))]})

    made = few.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(made["model"]) if made else fit(pd.DataFrame({"text": [], "label": []}))
