"""A gated recurrent language model that scores whole documents.

The vocabulary is the corpus's own.  Words fall into classes by frequency: the
commonest words form classes whose members the network tells apart, the next
ones form classes in which a word has its relative frequency, and all rarer
words, unseen ones included, form the last class.  A word's probability is that
of its class, which the network predicts from the words before, times its
probability within the class.  The network learns from all training texts: in
each round every task trains a copy on its own texts, and the copies' weights
are averaged.  So every text has a probability, while the
network and the dictionary sent to the tasks keep a fixed size; counts of rarer
words come from a join with the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored
from loanscope.llm.words import word_chunks

#: Most frequent words that tasks know by heart.
DICTIONARY_WORDS = 1 << 18
#: Classes of common words, and words in each.
CLASSES, CLASS_WORDS = 32, 32
HEAD = CLASSES * CLASS_WORDS
#: Classes of dictionary words behind them, each twice as long as the one before, and one class for all other words.
MIDDLE = 8
ALL_CLASSES = CLASSES + MIDDLE + 1
HIDDEN = 24
#: Texts side by side, words per truncated gradient, and the steps that a task takes at least in each round.
STREAMS, WINDOW, STEPS = 192, 24, 100
#: Rounds of training; each reads as many documents as all before it, so copies are averaged often while they change most.
ROUNDS = 5
#: Tokens that a training task has at least, if there are so many; a smaller corpus is read whole in every round.
TASK_TOKENS = 2_000_000
#: Words scored between two computations of the output layer.
SCORE_WINDOW = 32

END = np.uint64(0xE0D0F7E875000001)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w for _, _, w, _ in word_chunks(batch.column(0))]
        known, n = np.unique(np.concatenate(words) if words else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])


class Dictionary:
    """The commonest words with their counts, and each one's class and place."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """``words`` by falling count, the end mark first."""
        rank = np.arange(len(words))
        middle = np.minimum(np.log2(np.maximum(rank, HEAD) / HEAD).astype(int), MIDDLE - 1)
        classes = np.where(rank < HEAD, rank // CLASS_WORDS, CLASSES + middle)
        mass = np.bincount(classes, counts, ALL_CLASSES)
        inside = np.where(rank < HEAD, 0.0, np.log(counts / np.maximum(mass[classes], 1)))
        order = np.argsort(words)
        self.words = words[order]
        # What the network reads: the word itself if common, else its class.
        self.symbols = np.append(np.where(rank < HEAD, rank, HEAD + classes - CLASSES)[order], HEAD + MIDDLE).astype(np.int32)
        self.inside = np.append(inside[order], 0.0)
        self.log_counts = np.append(np.log10(counts[order] + 1.0), 0.0)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of ``words``; the last place stands for all that are not in the dictionary."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    top = x.max(initial=0)
    if top - x.min(initial=0) > 60:  # under one maximum for all, some rows would vanish
        top = x.max(axis=1, keepdims=True)
    x = x - top
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))  # a product adds short rows up faster than sum


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A layer of gated recurrent units with a softmax over classes and one over the words of each class."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        scale = HIDDEN ** -0.5
        self.p = {name: (rng.normal(size=shape) * scale * (name != "class_bias" and name != "word_bias")).astype(np.float32) for name, shape in {
            "read": (HEAD + MIDDLE + 1, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, ALL_CLASSES), "class_bias": (ALL_CLASSES,),
            "words": (CLASSES, HIDDEN, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS)}.items()}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after reading ``symbols``, with the gates' values."""
        read, carry = self.p["read"][symbols], state @ self.p["carry"]
        gates = _sigmoid(read[:, :2 * HIDDEN] + carry[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        own = carry[:, 2 * HIDDEN:]
        new = np.tanh(read[:, 2 * HIDDEN:] + reset * own)
        return new + keep * (state - new), keep, reset, new, own

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """Natural log probability of each symbol's class, and of the word if common, after ``states``.

        With ``grads``, adds the gradients of the negative sum, and puts that of the states under ``"states"``.
        """
        p, common = self.p, symbols < HEAD
        classes = np.where(common, symbols // CLASS_WORDS, symbols - HEAD + CLASSES)
        level = _log_softmax(states @ p["classes"] + p["class_bias"])
        rows = np.arange(len(symbols))
        value = level[rows, classes]
        if grads is not None:
            error = np.exp(level)
            error[rows, classes] -= 1
            grads["classes"], grads["class_bias"] = states.T @ error, error.sum(axis=0)
            grads["states"] = error @ p["classes"].T
            grads["words"], grads["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        order = order[:edges[-1]]
        sorted_states, places = states[order], symbols[order] % CLASS_WORDS
        inside, back = np.zeros(len(order), value.dtype), np.zeros_like(sorted_states)
        for c in range(CLASSES):
            own = slice(edges[c], edges[c + 1])
            if edges[c] < edges[c + 1]:
                level = _log_softmax(sorted_states[own] @ p["words"][c] + p["word_bias"][c])
                at = rows[:len(level)], places[own]
                inside[own] = level[at]
                if grads is not None:
                    error = np.exp(level)
                    error[at] -= 1
                    grads["words"][c], grads["word_bias"][c] = sorted_states[own].T @ error, error.sum(axis=0)
                    back[own] = error @ p["words"][c].T
        value[order] += inside
        if grads is not None:
            grads["states"][order] += back
        return value

    def gradients(self, symbols: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Gradients over one window of ``symbols[time, stream]``, the state after it, and the mean log probability.

        The gradient stops at the window's first word; the state goes on.
        """
        steps, trail, states = len(symbols) - 1, [], []
        for t in range(steps):
            before = state * (symbols[t] != 0)[:, None]  # a new text starts without memory
            state, *gates = self.step(symbols[t], before)
            trail.append((before, *gates))
            states.append(state)
        grads: dict[str, np.ndarray] = {}
        value = self.log_probabilities(np.concatenate(states), symbols[1:].ravel(), grads)
        out = grads.pop("states").reshape(steps, -1, HIDDEN)
        grads["read"], grads["carry"] = np.zeros_like(self.p["read"]), np.zeros_like(self.p["carry"])
        later, reads = np.zeros_like(state), []
        for t in range(steps - 1, -1, -1):
            before, keep, reset, new, own = trail[t]
            error = out[t] + later
            new_error = error * (1 - keep) * (1 - new * new)
            read = np.concatenate([error * (before - new) * keep * (1 - keep), new_error * own * reset * (1 - reset), new_error], axis=1)
            carry = read.copy()
            carry[:, 2 * HIDDEN:] *= reset
            reads.append(read)
            grads["carry"] += before.T @ carry
            later = (error * keep + carry @ self.p["carry"].T) * (symbols[t] != 0)[:, None]
        inputs = symbols[steps - 1::-1].ravel()
        order = np.argsort(inputs, kind="stable")
        known, first = np.unique(inputs[order], return_index=True)
        grads["read"][known] = np.add.reduceat(np.concatenate(reads)[order], first)
        return grads, state, float(value.mean())

    def train(self, texts: Iterable[np.ndarray], steps: int = STEPS, rate: float = 0.01) -> int:
        """Fit to all of ``texts``, symbol sequences that each end in symbol 0, and return their number of symbols.

        If that takes fewer than ``steps`` steps, the texts are read again.
        """
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        total, n, held = 0, 0, []

        def learn(text: np.ndarray) -> None:
            nonlocal n
            line = np.concatenate([np.zeros(1, np.int32), text])
            streams = min(STREAMS, max(1, (len(line) - 1) // (4 * WINDOW)))
            length = -(-(len(line) - 1) // streams)
            # Every symbol is predicted once; the last stream is filled up with ends.
            line = np.append(line, np.zeros(length * streams + 1 - len(line), np.int32))
            grid = line[np.arange(length + 1)[:, None] + np.arange(streams) * length]
            state = np.zeros((streams, HIDDEN), np.float32)
            for at in range(0, length, WINDOW):
                part = grid[at:at + WINDOW + 1]
                grads, state, _ = self.gradients(part, state)
                n += 1
                size = (len(part) - 1) * streams
                for k, g in grads.items():
                    g = np.clip(g / size, -1, 1)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.p[k] -= (rate * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)).astype(np.float32)

        for text in texts:
            if len(text):
                total += len(text)
                learn(text)
                held = [*held, text] if n < steps else []
        while held and n < steps:
            for text in held:
                learn(text)
        return total

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take over weights from one row."""
        at = 0
        for name, value in self.p.items():
            self.p[name] = flat[at:at + value.size].reshape(value.shape).astype(np.float32)
            at += value.size

    def score(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of each text's symbols, all texts in step; the state is carried from window to window."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        total, state, at = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32), 0
        before = np.zeros(len(order), np.int32)
        while len(order) and at < lengths[0]:
            states, read, owner = [], [], []
            for t in range(at, min(at + SCORE_WINDOW, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -t, side="left"))
                state = self.step(before[:active], state[:active])[0]
                before = symbols[starts[:active] + t]
                states.append(state)
                read.append(before)
                owner.append(np.arange(active))
            total += np.bincount(np.concatenate(owner), self.log_probabilities(np.concatenate(states), np.concatenate(read)), len(total))
            at += SCORE_WINDOW
        out = np.zeros(len(order))
        out[order] = total
        return out


def _with_ends(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the end mark to every text."""
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _trainer(dictionary: Dictionary, weights: np.ndarray, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, _, words, offsets in word_chunks(batch.column(0)):
                    yield dictionary.symbols[dictionary.find(_with_ends(words, offsets)[0])]

        network = Network()
        network.load(weights)
        if tokens := network.train(blocks(), rate=rate):
            yield _weights(tokens, network.flat())

    return run


def _weights(tokens: int, flat: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([flat.astype(np.float32).tobytes()], pa.binary())], names=["tokens", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of the copies' weights, each counted by its tokens."""
    total, flat = 0, 0.0
    for batch in batches:
        for tokens, weights in zip(batch.column(0).to_pylist(), batch.column(1)):
            total, flat = total + tokens, flat + tokens * np.frombuffer(weights.as_py(), np.float32).astype(np.float64)
    if total:
        yield _weights(total, flat / total)


def train_network(training: DataFrame, dictionary: Broadcast, tokens: int) -> Network:
    """A network trained on every text of ``training`` (``doc_id, text``), which has ``tokens`` tokens."""
    spark, network = training.sparkSession, Network()
    tasks = max(1, tokens // TASK_TOKENS)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << ROUNDS - 1))
    for k in range(ROUNDS):
        part = training if tokens < TASK_TOKENS else training.where((place >= (1 << k >> 1)) & (place < 1 << k) if k else place < 1)
        shared, rate = spark.sparkContext.broadcast(network.flat()), 0.01 * (1 - k / ROUNDS)
        copies = part.select("text").coalesce(tasks).mapInArrow(
            lambda rows, shared=shared, rate=rate: _trainer(dictionary.value, shared.value, rate)(rows), "tokens long, weights binary")
        # Averaged in groups first, so that the driver gets few copies however many tasks there are.
        means = copies.repartition(max(1, int(tasks ** 0.5))).mapInArrow(_average, copies.schema).toArrow()
        for mean in _average(iter(means.to_batches())):
            network.load(np.frombuffer(mean.column(1)[0].as_py(), np.float32))
    return network


def _scorer(dictionary: Dictionary, network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, sizes, rare = [], [], []
            for _, _, words, offsets in word_chunks(batch.column(1)):
                words, offsets = _with_ends(words, offsets)
                at = dictionary.find(words)
                unknown = at == len(dictionary.words)
                marks = np.concatenate([[0], np.cumsum(unknown)])[offsets]
                rare.append(pa.ListArray.from_arrays(marks.astype(np.int32), words[unknown].view(np.int64)))
                places.append(at.astype(np.int32))
                sizes.append(np.diff(offsets))
            if not places:
                continue
            at, lengths = np.concatenate(places), np.concatenate(sizes)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            rows = np.repeat(np.arange(len(lengths)), lengths)
            per_text = lambda values: np.bincount(rows, values, len(lengths))
            score = network.score(dictionary.symbols[at], offsets) + per_text(dictionary.inside[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(per_text(dictionary.log_counts[at] > 0).astype(np.int64)), pa.array(per_text(dictionary.log_counts[at])),
                 pa.array(score / np.log(10)), pa.concat_arrays(rare)], names=["doc_id", "n_tokens", "n_known", "log_counts", "score", "rare"])

    return run


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` frequent words of ``counts`` (word, n), ties by word.

    Only words that can be among them are sorted.  The least count that is
    needed comes from the number of words of each count; of the many words that
    may have just that count, their hashes, which are spread evenly, tell which ones come first.
    """
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    above = levels.words.cumsum().to_numpy()
    if not len(levels) or above[-1] <= most:
        return counts.orderBy(F.desc("n"), "word")
    last = int(np.argmax(above > most))
    missing = most - (int(above[last - 1]) if last else 0)
    share = min(1.0, (missing + 10 * missing ** 0.5 + 100) / int(levels.words[last]))
    first_words = F.col("word") <= int(-2 ** 63 + share * (2 ** 64 - 2048))
    least = int(levels.n[last])
    return counts.where((F.col("n") > least) | ((F.col("n") == least) & first_words)).orderBy(F.desc("n"), "word").limit(most)


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every document under the network and under plain word frequencies.

    Documents whose ``crc32(id as text) mod 7`` is 2 are held out; word counts
    come from all others, and so does all that the network learns.  Tokens are the words and one end mark per text.  Columns: ``doc_id,
    held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens,
    base_score`` (frequencies with one added to each count), ``score``.  Null
    texts count as empty; every input row gives a row.
    """
    spark = docs.sparkSession
    split = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(7))
    held_out = F.coalesce(split == 2, F.lit(False))
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    training = plain.where(~F.col("held_out"))
    counts = stored(training.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    texts, all_words, types = training.count(), *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = all_words + texts, types + (texts > 0)

    top = frequent_words(counts, DICTIONARY_WORDS).toArrow()
    words = np.concatenate([[END], top["word"].to_numpy().view(np.uint64)])
    dictionary = Dictionary(words, np.concatenate([[texts], top["n"].to_numpy()]).astype(np.float64))
    shared_words = spark.sparkContext.broadcast(dictionary)
    network = train_network(training, shared_words, tokens)
    shared = spark.sparkContext.broadcast(network)

    scored = stored(plain.select(F.struct("doc_id", "held_out", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text")
                    .mapInArrow(lambda rows: _scorer(shared_words.value, shared.value)(rows),
                                f"doc_id struct<doc_id:{dict(plain.dtypes)['doc_id']},held_out:boolean,row:long>, n_tokens long, n_known long, "
                                "log_counts double, score double, rare array<long>"))
    rare = (scored.select(F.col("doc_id.row").alias("row"), F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_counts"), F.count("*").alias("rare_tokens")))
    known_words = int(sum(top["n"].to_pylist()))
    # The last class: all other words with one added to each count, and one word never seen.
    rest = float(np.log10(all_words - known_words + types - (texts > 0) - top.num_rows + 1))
    base = float(np.log10(tokens + types + 1))
    of = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (scored.drop("rare").withColumn("row", F.col("doc_id.row")).join(rare, "row", "left")
            .select("doc_id.doc_id", "doc_id.held_out", "n_tokens", (F.col("n_known") + of("rare_known")).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + of("rare_counts") - F.col("n_tokens") * base).alias("base_score"),
                    (F.col("score") + of("rare_counts") - of("rare_tokens") * rest).alias("score")))
