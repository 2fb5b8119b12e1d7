"""Masked pseudo-likelihood of documents.

A small network predicts the class of every word from the two words on either
side.  A word's probability is that of its class times its share of the class,
which comes from counts of all words of the corpus, and a document's score is
the sum of the log probabilities of its words.  Texts are split into words and
looked up once; training and scoring read the words' classes, a byte each.
Training runs where the data is: every task starts from the same weights, learns
from its own texts, and the tasks' weights are averaged by Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.storage import Workspace, documents

#: Classes of words: 0 stands for the edges of a text, then the commonest words, then other words by their last two characters.
COMMON, ENDINGS = 159, 96
CLASSES = 1 + COMMON + ENDINGS
SIDE, WORD_DIM, HIDDEN = 2, 12, 24
#: Rounds of training, each over every word.
ROUNDS = 2
AT_ONCE, TEXTS_AT_ONCE = 8192, 256
#: Words that make up at least one in so many of the corpus go to every task with their counts; the others' counts are joined.
KNOWN_FROM = 1_000_000
#: Different words that a task counts before it passes the counts on.
MOST_COUNTED = 500_000


def _ending(word: str) -> int:
    """The class of a word that is not common."""
    ending = word[-2:]
    return 1 + COMMON + (ord(ending[0]) * 31 + ord(ending[-1])) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: every word of the corpus, its class if it is not common, and how often it occurs."""

    def passed_on(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(map(_ending, words), pa.int32()), pa.array(counts.values(), pa.int64())], ["word", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for split in _split(batch.column(0)):
                counts.update(chain.from_iterable(split))
                if len(counts) > MOST_COUNTED:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    counted = docs.select("text").mapInArrow(count, "word string, ending int, n bigint")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The words that every task knows by number, and the size of each class.

    ``classes`` and ``logs`` hold each known word's class and the log of one more
    than its count, and a last place for all other words.  A common word is the
    only one of its class.  Every other class keeps a count of one for words that
    the corpus does not have; ``totals`` are the logs of the classes' counts.
    """

    known: dict[str, int]
    classes: np.ndarray
    logs: np.ndarray
    totals: np.ndarray


def vocabulary(counts: DataFrame, known_from: int = KNOWN_FROM) -> Vocabulary:
    common = [r["word"] for r in counts.orderBy(F.col("n").desc(), "word").limit(COMMON).collect()]
    others = counts.where(~F.col("word").isin(common))
    totals = np.zeros(CLASSES)
    for r in others.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[r["ending"]] = np.log(r["n"] + 1)
    size = counts.agg(F.sum("n")).first()[0] or 0
    known = others.where(F.col("n") * known_from >= size).select("word", "ending", "n").collect()
    return Vocabulary(
        {word: i for i, word in enumerate([*common, *[r["word"] for r in known]])},
        np.array([*range(1, len(common) + 1), *[r["ending"] for r in known], 0], np.uint8),
        np.array([*[0.0] * len(common), *[np.log(r["n"] + 1) for r in known], 0.0]),
        totals,
    )


@dataclass
class Model:
    vocabulary: Vocabulary
    #: The table of all words' counts.
    counts: DataFrame
    weights: dict[str, np.ndarray]


def new_model(words: Vocabulary, counts: DataFrame, seed: int = 5) -> Model:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return Model(words, counts, {"word": normal(CLASSES, WORD_DIM), "hidden": normal(2 * SIDE * WORD_DIM, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, CLASSES), "out_bias": np.zeros(CLASSES, np.float32)})


def _split(texts: pa.Array, at_once: int = TEXTS_AT_ONCE) -> Iterator[list[list[str]]]:
    for low in range(0, len(texts), at_once):
        yield [(t or "").lower().split() for t in texts.slice(low, at_once).to_pylist()]


def encode(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """The columns of ``docs`` with its texts replaced by ``n_words, share, rest, classes``.

    ``classes`` has a byte for each word, ``share`` is the sum of the log shares
    that the words have of their classes, but for the counts of the words in ``rest``.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(words), docs.drop("text").schema.fields
    names = [*[f.name for f in kept], "n_words", "share", "rest", "classes"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for low, split in enumerate(_split(batch.column(len(kept)))):
                flat, ends = list(chain.from_iterable(split)), np.cumsum([0, *map(len, split)])
                known = np.fromiter(map(words.known.get, flat, repeat(-1)), np.int64, len(flat))
                classes, rare = words.classes[known], np.flatnonzero(known < 0)
                rest = [flat[i] for i in rare]
                classes[rare] = np.fromiter(map(_ending, rest), np.uint8, len(rest))
                share = np.cumsum(np.concatenate([np.zeros(1), words.logs[known] - words.totals[classes]]))[ends]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i).slice(low * TEXTS_AT_ONCE, TEXTS_AT_ONCE) for i in range(len(kept))],
                        pa.array(np.diff(ends)), pa.array(np.diff(share)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), pa.array(rest, pa.string())),
                        pa.Array.from_buffers(pa.binary(), len(split), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(classes)]),
                    ],
                    names,
                )

    added = T.StructType.fromDDL("n_words bigint, share double, rest array<string>, classes binary")
    return docs.select(*[f.name for f in kept], "text").mapInArrow(look_up, T.StructType([*kept, *added.fields]))


def _windows(classes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the classes of all words with edges between texts, the places of the words, and how many each text has."""
    for low in range(0, len(classes), TEXTS_AT_ONCE):
        texts = classes.slice(low, TEXTS_AT_ONCE).to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        edge = bytes(SIDE)
        ids = np.frombuffer(edge + b"".join(chain.from_iterable(zip(texts, repeat(edge)))), np.uint8).astype(np.int64)
        yield ids, np.arange(int(sizes.sum())) + np.repeat(SIDE * np.arange(1, len(texts) + 1), sizes), sizes


_AROUND = np.array([d for d in range(-SIDE, SIDE + 1) if d])


def _layers(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden weights and biases with one more hidden value, which is always one, and the output weights with the biases for it."""
    return np.pad(w["hidden"], ((0, 0), (0, 1))), np.append(w["hidden_bias"], np.float32(np.inf)), np.vstack([w["out"], w["out_bias"]])


def _inputs(vectors: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes around each place, one place after another, and their vectors, one row for each place."""
    around = ids.take(at[:, None] + _AROUND).ravel()
    return around, vectors.take(around, axis=0).reshape(len(at), -1)


def _activate(x: np.ndarray, hidden: np.ndarray, bias: np.ndarray) -> np.ndarray:
    h = x @ hidden
    h += bias
    return np.tanh(h, out=h)


def _outputs(h: np.ndarray, out: np.ndarray) -> np.ndarray:
    """The outputs of all classes as exponents of two, whose powers take less time than those of e."""
    outputs = (h * np.float32(np.log2(np.e))) @ out
    # No hidden value is above one, so only large weights can leave the range of a float.
    if np.abs(out).sum(axis=0).max() > 60:
        outputs -= outputs.max(axis=1, keepdims=True)
    return outputs


def log_probabilities(w: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log probability of the class at each place."""
    hidden, bias, out = _layers(w)
    outputs = _outputs(_activate(_inputs(w["word"], ids, at)[1], hidden, bias), out)
    own = outputs[np.arange(len(at)), ids[at]]
    return (own - np.log2(np.exp2(outputs, out=outputs) @ np.ones(CLASSES, np.float32))) * np.log(2)


#: Where the vector of each class is in the flat table of vectors.
_CELLS = np.arange(CLASSES * WORD_DIM).reshape(CLASSES, WORD_DIM)


def learn(w: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray, rate: float = 0.3, batch: int = 512) -> None:
    """One pass of gradient descent over the places ``at``, in batches."""
    hidden, bias, out = _layers(w)
    vectors = w["word"].ravel()
    back = np.ones((CLASSES, HIDDEN + 1), np.float32)
    for low in range(0, len(at), batch):
        part = at[low : low + batch]
        own, step = ids[part], np.float32(rate / len(part))
        around, x = _inputs(vectors.reshape(CLASSES, WORD_DIM), ids, part)
        h = _activate(x, hidden, bias)
        exps = _outputs(h, out)
        np.exp2(exps, out=exps)
        # One product gives the sums of the weights that lead to the classes and, in its last column, of the powers.
        back[:, :HIDDEN] = out[:HIDDEN].T
        sums = exps @ back
        total = sums[:, HIDDEN:].copy()
        exps[np.arange(len(part)), own] -= total[:, 0]
        sums /= total
        # What each place adds; the last hidden value has no slope, so it stays one.
        dh = (back.take(own, axis=0) - sums) * (step - step * h * h)
        dx = dh @ hidden.T
        out -= (h * (step / total)).T @ exps
        hidden += x.T @ dh
        bias += dh.sum(axis=0)
        np.add.at(vectors, _CELLS.take(around, axis=0).ravel(), dx.ravel())
    w |= {"word": vectors.reshape(CLASSES, WORD_DIM), "hidden": hidden[:, :HIDDEN], "hidden_bias": bias[:HIDDEN], "out": out[:HIDDEN], "out_bias": out[HIDDEN]}


def _own_copy(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weights for a task to work with.

    Broadcast arrays carry a data type object of their own, with which numpy
    takes several times as long; ``copy`` would keep it.
    """
    return {k: v.astype(np.float32) for k, v in weights.items()}


def train(docs: DataFrame, model: Model) -> Model:
    """One round over texts; see :func:`train_encoded`."""
    return train_encoded(encode(docs.select("text"), model.vocabulary), model)


def train_encoded(encoded: DataFrame, model: Model) -> Model:
    """One round: each task learns from all words of its texts, and the weights are averaged by how much each has seen."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.weights)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, seen = _own_copy(shared.value), 0
        for batch in batches:
            for ids, at, _ in _windows(batch.column(0)):
                learn(w, ids, at)
                seen += len(at)
        if seen:
            flat = np.concatenate([v.ravel() for v in w.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))], ["place", "value", "seen"])

    learnt = encoded.select("classes").mapInArrow(fit, "place bigint, value double, seen double")
    rows = learnt.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
    if not rows:
        return model
    flat = np.empty(len(rows), np.float32)
    flat[[r["place"] for r in rows]] = [r["value"] for r in rows]
    weights, low = {}, 0
    for k, v in model.weights.items():
        weights[k] = flat[low : low + v.size].reshape(v.shape)
        low += v.size
    return Model(model.vocabulary, model.counts, weights)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_probability, per_word``.

    ``log_probability`` is the sum over the document's words; words that the
    model's corpus does not have count as one more word of their class.  Null texts and
    texts without words have 0 words, a sum of 0 and no mean; repeated rows each
    give a row, and other columns are ignored.
    """
    return score_encoded(_stored(encode(docs.select("doc_id", "text"), model.vocabulary)), model)


def _stored(encoded: DataFrame) -> DataFrame:
    """Encoded texts with a number for each row, which stays the same whenever they are read."""
    return Workspace(encoded.sparkSession, "encoded_texts").store(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")


def score_encoded(encoded: DataFrame, model: Model) -> DataFrame:
    """As :func:`score_documents`, for stored encoded texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _own_copy(shared.value)
        for batch in batches:
            logs = []
            for ids, at, sizes in _windows(batch.column("classes")):
                each = [log_probabilities(weights, ids, at[i : i + AT_ONCE]) for i in range(0, len(at), AT_ONCE)]
                upto = np.cumsum(np.concatenate([np.zeros(1), *each]))
                logs.append(np.diff(upto[np.cumsum([0, *sizes])]))
            columns = [batch.column(c) for c in ("row", "doc_id", "n_words", "share")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0), *logs]))], ["row", "doc_id", "n_words", "share", "classes"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    scored = encoded.select("row", "doc_id", "n_words", "share", "classes").mapInArrow(score, f"row bigint, doc_id {kind}, n_words bigint, share double, classes double")
    rest = encoded.select("row", F.explode("rest").alias("word")).join(model.counts.select("word", "n"), "word")
    rest = rest.groupBy("row").agg(F.sum(F.log(F.col("n") + 1)).alias("counted"))
    total = F.col("classes") + F.col("share") + F.coalesce("counted", F.lit(0.0))
    whole = scored.join(rest, "row", "left").select("doc_id", "n_words", total.alias("log_probability"))
    return whole.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def fit_encoded(docs: DataFrame, rounds: int = ROUNDS, known_from: int = KNOWN_FROM) -> tuple[Model, DataFrame]:
    """A model of the texts of ``docs``, and these texts encoded for it."""
    counts = Workspace(docs.sparkSession, "word_counts").store(count_words(docs), "counts")
    model = new_model(vocabulary(counts, known_from), counts)
    encoded = _stored(encode(docs, model.vocabulary))
    for _ in range(rounds):
        model = train_encoded(encoded, model)
    return model, encoded


def fit(docs: DataFrame, rounds: int = ROUNDS, known_from: int = KNOWN_FROM) -> Model:
    return fit_encoded(docs.select("text"), rounds, known_from)[0]


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    model, encoded = fit_encoded(documents(spark, folder).select("doc_id", "text"))
    return score_encoded(encoded, model)
