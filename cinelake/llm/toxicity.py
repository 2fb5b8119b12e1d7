"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network reads overlapping windows of words.
Each word comes in as a vector of its own, if the training texts had it often
enough, and as the mean of vectors of its three-character pieces.  Attention
pools a window into one score, and a document has the score of its worst window.
The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import documents

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 64, 48
WORD_DIM, PIECE_DIM, HIDDEN = 8, 8, 8
#: Buckets of three-character pieces.
PIECES = 4096
#: A word of at least so many training documents has a vector of its own.
LEAST_DOCUMENTS = 4
#: Labelled documents of either class to train on, at most.
TRAIN_EACH = 2000
#: How far each training step draws weights to zero.
DECAY = 0.005
#: Windows that are scored at once.
CHUNK = 4096
_GAP = re.compile(r"[^0-9a-zÀ-\U0010ffff]+")


def split_words(text: str | None) -> list[str]:
    """Lower-case words; marks and spaces part them."""
    return _GAP.sub(" ", (text or "").lower()).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def piece_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-character pieces of each word, and where each word's begin."""
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 2)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    inside = np.ones(len(mixed), dtype=bool)
    inside[ends[:-1] - 1] = inside[ends[:-1] - 2] = False
    return ((mixed[inside] >> np.uint64(7)) % np.uint64(PIECES)).astype(np.int64), np.cumsum(sizes) - sizes


@dataclass
class Model:
    """Weights by name, and the words that have vectors of their own (from 1 on; 0 stands for all others)."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]

    def inputs(self, words: list[str]) -> np.ndarray:
        """The input vector of each word."""
        w = self.weights
        own = w["word"][[self.vocabulary.get(x, 0) for x in words]]
        pieces, starts = piece_ids(words)
        sums = np.add.reduceat(w["piece"][pieces], starts, axis=0)
        return np.concatenate([own, sums / np.diff([*starts, len(pieces)])[:, None].astype(np.float32)], axis=1)

    def logits(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest window logit, and the start of that window; texts come as lists of words."""
        distinct = dict.fromkeys(chain.from_iterable(split))
        known = dict(zip(distinct, range(1, len(distinct) + 1), strict=True))
        best, at = np.full(len(split), -np.inf, np.float32), np.zeros(len(split), np.int64)
        table = np.zeros((len(known) + 1, 6 * HIDDEN), np.float32)
        if known:
            table[1:] = self.inputs(list(known)) @ self.weights["input"] + self.weights["input_bias"]
        ids = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int32)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        n_windows = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
        owner = np.repeat(np.arange(len(split)), n_windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        first = np.repeat(np.cumsum(sizes) - sizes, n_windows) + STRIDE * nth
        length = np.clip(np.repeat(sizes, n_windows) - STRIDE * nth, 0, WINDOW)
        order = np.argsort(length, kind="stable")
        scores = np.empty(len(owner), np.float32)
        for low in range(0, len(order), CHUNK):
            part = order[low : low + CHUNK]
            steps = np.arange(max(1, int(length[part].max())))
            inside = steps < length[part][:, None]
            window = np.where(inside, ids[np.minimum(first[part][:, None] + steps, max(0, len(ids) - 1))] if len(ids) else 0, 0)
            scores[part] = _forward(self.weights, table, window.T, inside.T)[0]
        np.maximum.at(best, owner, scores)
        hits = scores == best[owner]
        at[owner[hits][::-1]] = (STRIDE * nth)[hits][::-1]
        return best, at


def _forward(w: dict[str, np.ndarray], table: np.ndarray, window: np.ndarray, inside: np.ndarray, keep: bool = False):
    """Logits of windows (steps by rows) of ids in ``table``, which has each word's part of both directions' gates."""
    steps, rows = window.shape
    states, saved = np.zeros((steps, rows, 2 * HIDDEN), np.float32), []
    for side, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
        h = np.zeros((rows, HIDDEN), np.float32)
        gates, recur = table[:, 3 * HIDDEN * side : 3 * HIDDEN * (side + 1)], w["recur"][side]
        for t in order:
            x, u = gates[window[t]], h @ recur
            zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            new = np.where(inside[t][:, None], n + z * (h - n), h)
            if keep:
                saved.append((h, z, r, n, u[:, 2 * HIDDEN :]))
            h = new
            states[t, :, HIDDEN * side : HIDDEN * (side + 1)] = h
    weight = np.where(inside, states @ w["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0)) * inside
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    return pooled @ w["out"] + w["out_bias"][0], states, saved, weight, pooled


def _gradients(w: dict[str, np.ndarray], table: np.ndarray, window: np.ndarray, inside: np.ndarray, labels: np.ndarray):
    """Gradients of the mean log loss: of the weights after the inputs, and of ``table``."""
    logits, states, saved, weight, pooled = _forward(w, table, window, inside, keep=True)
    steps, rows = window.shape
    error = ((_sigmoid(logits) - labels) / rows).astype(np.float32)
    grads = {"out": pooled.T @ error, "out_bias": np.array([error.sum()], np.float32), "recur": np.zeros_like(w["recur"])}
    d_pooled = error[:, None] * w["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attend"] = np.einsum("tr,trh->h", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
    d_table = np.zeros_like(table)
    for side in (0, 1):
        order = list(range(steps)) if side == 0 else list(range(steps - 1, -1, -1))
        recur, dh = w["recur"][side], np.zeros((rows, HIDDEN), np.float32)
        for i in range(steps - 1, -1, -1):
            t, (h, z, r, n, un) = order[i], saved[side * steps + i]
            dh = dh + d_states[t, :, HIDDEN * side : HIDDEN * (side + 1)]
            live = inside[t][:, None]
            dn = np.where(live, dh * (1 - z) * (1 - n * n), 0)
            dz = np.where(live, dh * (h - n) * z * (1 - z), 0)
            dr = dn * un * r * (1 - r)
            du = np.concatenate([dz, dr, dn * r], axis=1)
            grads["recur"][side] += h.T @ du
            np.add.at(d_table, (window[t], slice(3 * HIDDEN * side, 3 * HIDDEN * (side + 1))), np.concatenate([dz, dr, dn], axis=1))
            dh = np.where(live, dh * z, dh) + du @ recur.T
    return grads, d_table


def train(texts: list[str | None], labels: list[int], steps: int = 200, batch: int = 96, rate: float = 0.02, seed: int = 7) -> Model:
    """Train on labelled texts, for at least ``steps`` batches and three passes.

    Both classes come equally often.  The first passes, and some later ones, find every text's worst window with
    the weights so far, and all learn from that window alone, so a long text with one toxic passage teaches
    the passage, and a clean one what looks most like toxicity but is not.
    """
    rng = np.random.default_rng(seed)
    split = [split_words(t) for t in texts]
    counts = Counter(w for words in split for w in set(words))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= LEAST_DOCUMENTS), 1)}
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {
        "word": normal(len(vocabulary) + 1, WORD_DIM), "piece": normal(PIECES, PIECE_DIM), "input": normal(WORD_DIM + PIECE_DIM, 6 * HIDDEN),
        "input_bias": np.zeros(6 * HIDDEN, np.float32), "recur": normal(2, HIDDEN, 3 * HIDDEN), "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "out_bias": np.zeros(1, np.float32),
    }
    model, labels = Model(vocabulary, weights), np.asarray(labels, np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    even = np.concatenate([np.resize(k, max(len(toxic), len(clean))) for k in (toxic, clean) if len(k)] or [toxic])
    for turn in range(max(4, -(-steps * batch // len(even))) if len(even) else 0):
        if turn < 3 or turn % 8 == 0:
            starts = np.concatenate([model.logits(split[i : i + 512])[1] for i in range(0, len(split), 512)])
        order = rng.permutation(even)
        for low in range(0, len(order), batch):
            part = order[low : low + batch]
            windows = [split[i][starts[i] : starts[i] + WINDOW] for i in part]
            known = {w: i for i, w in enumerate(dict.fromkeys(w for words in windows for w in words), 1)}
            if not known:
                continue
            longest = max(map(len, windows))
            window = np.array([[known[w] for w in words] + [0] * (longest - len(words)) for words in windows]).T
            inside = window > 0
            distinct = list(known)
            x = model.inputs(distinct)
            table = np.concatenate([np.zeros((1, 6 * HIDDEN), np.float32), x @ weights["input"] + weights["input_bias"]])
            grads, d_table = _gradients(weights, table, window, inside, labels[part])
            grads["input"], grads["input_bias"] = x.T @ d_table[1:], d_table[1:].sum(axis=0)
            dx = d_table[1:] @ weights["input"].T
            grads["word"] = np.zeros_like(weights["word"])
            np.add.at(grads["word"], [vocabulary.get(w, 0) for w in distinct], dx[:, :WORD_DIM])
            pieces, first = piece_ids(distinct)
            sizes = np.diff([*first, len(pieces)])
            grads["piece"] = np.zeros_like(weights["piece"])
            np.add.at(grads["piece"], pieces, np.repeat(dx[:, WORD_DIM:] / sizes[:, None], sizes, axis=0))
            step += 1
            for k, g in grads.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                weights[k] -= rate * DECAY * weights[k] + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def held_out(doc_id):
    """Documents that are never trained on: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, each: int = TRAIN_EACH) -> Model:
    """Train on up to ``each`` toxic and ``each`` clean documents that are not held out, drawn by a hash of their id.

    Labels other than 0 and 1 and labels without a document are ignored.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sorted(sample.select("doc_id", "text", "toxic").collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def _scores(model: Model, texts: pa.Array, at_once: int = 512) -> np.ndarray:
    parts = [model.logits([split_words(t) for t in texts.slice(i, at_once).to_pylist()])[0] for i in range(0, len(texts), at_once)]
    return _sigmoid(np.concatenate([np.zeros(0), *parts]).astype(np.float64))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id, score``.  Null and texts without words have the score of an empty window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(_scores(shared.value, b.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without rows that score at least ``threshold``; all columns stay as they are.

    Only ids and texts go to the network, and only what it rejects comes back.
    Rows that share an id are told apart by their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def reject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.select(["_id", "_hash"]).filter(pa.array(_scores(shared.value, b.column(2)) >= threshold))

    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), F.col("text").alias("_text"))
    rejected = texts.mapInArrow(reject, f"_id {docs.schema['doc_id'].dataType.simpleString()}, _hash bigint").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_anti")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    scored = score_documents(docs, train_on(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
