"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word class: P(word | history) = P(class | history) * P(word | class).
The most frequent words are classes of their own, other words are classed by their ending. A gated
recurrent network predicts the class; within a class, words keep the shares that they have in
the corpus. So a document's score is its unigram score plus, for each token, the log ratio of the
predicted probability of its class to the class's share of the corpus.

Word counts and network come from all training documents. In each of EPOCHS rounds, every
partition trains the shared network by truncated backpropagation on its own documents, and the
results are averaged by their number of tokens. Scoring starts each document afresh and carries
the state across windows to its end.

Tokens are the words of the text, with A to Z lower-cased, and one end. A NULL text has only the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import cut_lineage, documents, fold
from tidemark.llm.tokens import SPACES, Hasher, text_blocks

#: Classes of single words (the first is the end of a text) and of words by ending.
SINGLE, ENDINGS = 64, 64
CLASSES = SINGLE + ENDINGS
#: Words whose counts go to every task; those of all others are joined.
HEAD = 1 << 18
HIDDEN, WINDOW, STREAMS, EPOCHS, RATE = 32, 32, 64, 2, 0.01
#: Tokens that a partition lays out in parallel streams at a time.
PIECE = 1 << 18
#: Tasks that add up what the partitions learned.
MERGERS = 16
#: Documents that are scored side by side, and states whose errors are computed at a time: few enough for the processor's cache.
GROUP, STATES = 512, 192
#: Steps whose factors are computed at a time when errors are passed back, for the same reason.
STEPS = 4
SMOOTHING = 0.1
END = np.int64(0)
#: A product with it adds up a row over the classes.
ONES = np.ones((CLASSES, 1), np.float32)
HALF = np.float32(0.5)
#: Bytes with A to Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Up to this size, class scores have exponentials that neither overflow nor vanish.
LARGE = 80


def doc_tokens(column: pa.Array, hasher: Hasher) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, endings, bounds) of blocks of documents. Each document's last token is END."""
    for row, data, offsets in text_blocks(column):
        starts, ends, first = hasher.word_bounds(data, offsets)
        words = hasher.ranges(hasher.prefix_sums(data), starts, ends).view(np.int64)
        # Bytes wrap at 256, a multiple of ENDINGS.
        last, before = (LOWER[data[ends - k]] if len(ends) else np.zeros(0, np.uint8) for k in (1, 2))
        endings = (last * np.uint8(31) + before * (ends - starts > 1) * np.uint8(7)) % np.uint8(ENDINGS)
        yield row, np.insert(words, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SPACES)
        for batch in batches:
            parts = [pa.table({"word": w, "ending": e.astype(np.int32)}) for _, w, e, _ in doc_tokens(batch.column(0), hasher)]
            if parts:
                found = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("ending", "min"), ("ending", "count")])
                yield from found.select(["word", "ending_min", "ending_count"]).rename_columns(["word", "ending", "n"]).to_batches()

    return docs.select(text).mapInArrow(run, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their base log10 probabilities and classes, and each class's share of the corpus."""

    def __init__(self, counts: DataFrame):
        totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
        self.tokens, self.size = int(totals["n"] or 0), int(totals["v"])
        # The lowest count that at most HEAD words reach, from the number of words with each count.
        ranks = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
        enough = ranks.loc[ranks["count"].cumsum() <= HEAD, "n"]
        head = counts.where(F.col("n") >= int(enough.min() if len(enough) else ranks["n"].max() + 1 if len(ranks) else 1)).toPandas().sort_values(["n", "word"], ascending=[False, True])
        single = np.array([END, *head.loc[head["word"] != END, "word"][: SINGLE - 1]])
        head = head.sort_values("word")
        self.words, self.n = head["word"].to_numpy(np.int64), head["n"].to_numpy(np.int64)
        order = np.argsort(single)
        self.single, self.single_class = single[order], order
        share = np.full(CLASSES, SMOOTHING)
        for r in counts.where(~F.col("word").isin(single.tolist())).groupBy("ending").agg(F.sum("n").alias("n")).collect():
            share[SINGLE + r["ending"]] += r["n"]
        own = self.counts(single)
        share[: len(single)] += own
        self.share = np.log10(share / share.sum()).astype(np.float32)

    def log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.size + 1)))

    def counts(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for all others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.n[at], 0)

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.single, words), len(self.single) - 1)
        return np.where(self.single[at] == words, self.single_class[at], SINGLE + endings)


def _advance(state: np.ndarray, both: np.ndarray, new: np.ndarray, gates: np.ndarray, turn: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """The next state. ``both`` and ``new`` hold what enters the gates (halved) and the candidate, then their values."""
    both += state @ gates
    np.tanh(both, out=both)
    both *= HALF
    both += HALF
    new += (both[1] * state) @ turn
    np.tanh(new, out=new)
    after = np.subtract(new, state, out=out)
    after *= both[0]
    after += state
    return after


class Network:
    """Gated recurrent network over classes: update gate z, reset gate r and candidate c."""

    def __init__(self, share: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"enter": draw(CLASSES, 3 * HIDDEN), "gates": draw(HIDDEN, 2 * HIDDEN), "turn": draw(HIDDEN, HIDDEN), "out": 0.1 * draw(HIDDEN, CLASSES), "bias": (share * np.log(10)).astype(np.float32)}
        self.m, self.v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        self.t = 0.0

    def values(self) -> np.ndarray:
        """All that training changes, as one vector."""
        return np.concatenate([[self.t], *(x.ravel() for own in (self.p, self.m, self.v) for x in own.values())])

    def set_values(self, values: np.ndarray) -> None:
        self.t = float(values[0])
        self.p, self.m, self.v = map(self.shaped, values[1:].astype(np.float32).reshape(3, -1))

    def shaped(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Views of one vector in the shapes of the parameters."""
        ends = np.cumsum([x.size for x in self.p.values()])
        return {k: own.reshape(x.shape) for (k, x), own in zip(self.p.items(), np.split(values, ends[:-1]))}

    def by_gate(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights with z, r and c apart, so that all later arrays are contiguous. Those of z and r are halved for the tanh that makes them."""
        enter = np.ascontiguousarray(self.p["enter"].reshape(CLASSES, 3, HIDDEN).swapaxes(0, 1))
        gates = np.ascontiguousarray(self.p["gates"].reshape(HIDDEN, 2, HIDDEN).swapaxes(0, 1))
        enter[:2] *= HALF
        gates *= HALF
        return enter, gates, self.p["turn"]

    def step(self, state: np.ndarray, seen: np.ndarray, weights: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The state after one class for each row, and z, r and c."""
        enter, gates, turn = weights or self.by_gate()
        parts = enter.take(seen, axis=1)
        return _advance(state, parts[:2], parts[2], gates, turn), parts

    def log_softmax(self, states: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
        """Log probabilities of all classes, or only of the wanted class of each state."""
        if wanted is None:
            logits = states @ self.p["out"] + self.p["bias"]
            logits -= logits.max(axis=1, keepdims=True)
            return logits - np.log(np.exp(logits) @ ONES)
        found, total = np.empty(len(states), np.float32), np.empty((len(states), 1), np.float32)
        for own, _, logits, aims in self._logits(states, wanted):
            found[own] = logits.take(aims)
            np.matmul(np.exp(logits, out=logits), ONES, out=total[own])
        return found - np.log(total[:, 0])

    def _logits(self, states: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For STATES states at a time: their place, they and a 1, class scores in a reused array, and the wanted ones' places in it."""
        weights, room = np.concatenate([self.p["out"], self.p["bias"][None]]), np.empty((STATES, CLASSES), np.float32)
        known = np.ones((len(states), HIDDEN + 1), np.float32)
        known[:, :HIDDEN] = states
        large = np.abs(weights).sum(axis=0).max() * np.abs(known).max(initial=1) > LARGE
        aims = np.arange(len(states)) % STATES * CLASSES + wanted
        for at in range(0, len(states), STATES):
            own = slice(at, at + STATES)
            logits = np.matmul(known[own], weights, out=room[: len(states) - at])
            if large:
                logits -= logits.max(axis=1, keepdims=True)
            yield own, known[own], logits, aims[own]

    def gradients(self, state: np.ndarray, seen: np.ndarray, wanted: np.ndarray) -> tuple[dict, np.ndarray]:
        """Backpropagation through one window (steps x streams), and the state after it. A text's end resets the state."""
        reset = seen == 0
        resets, going = reset.any(axis=1).tolist(), (~reset).astype(np.float32)[..., None]
        enter, gates, turn = self.by_gate()
        parts = enter.take(seen, axis=1)
        z, r, c = parts
        states = np.empty((len(seen) + 1, *state.shape), np.float32)
        states[0] = state
        for t in range(len(seen)):
            _advance(states[t] * going[t] if resets[t] else states[t], parts[:2, t], c[t], gates, turn, states[t + 1])
        above, out = self._errors(states[1:].reshape(-1, HIDDEN), wanted.ravel())
        above, before = above.reshape(states[1:].shape), states[:-1]
        before[reset] = 0
        back, changes = np.zeros_like(states[0]), parts  # changes take the place of z, r and c
        gates_back, turn_back = np.ascontiguousarray(gates.swapaxes(1, 2)) * np.float32(2), np.ascontiguousarray(turn.T)
        gates_change, turn_change = np.zeros_like(gates), np.zeros_like(turn)
        for stop in range(len(seen), 0, -STEPS):
            own = slice(max(stop - STEPS, 0), stop)
            # How an error passes on to c, z and r, and to the state before; only the error itself depends on later steps.
            past, open_z, open_r, new = before[own], z[own], r[own], c[own]
            kept, turned_by = 1 - open_z, open_r * past
            to_c, to_z, to_r = new * new, new - past, 1 - open_r
            np.subtract(1, to_c, out=to_c)
            to_c *= open_z
            to_z *= open_z
            to_z *= kept
            to_r *= turned_by
            for k in range(stop - own.start - 1, -1, -1):
                t = own.start + k
                back += above[t]
                turned = np.multiply(back, to_c[k], out=changes[2, t]) @ turn_back
                np.multiply(back, to_z[k], out=changes[0, t])
                back *= kept[k]
                back += turned * open_r[k]
                np.multiply(turned, to_r[k], out=changes[1, t])
                by_z, by_r = changes[:2, t] @ gates_back
                back += by_z
                back += by_r
                if resets[t]:
                    back *= going[t]
            change = changes[:, own].reshape(3, -1, HIDDEN)
            gates_change += past.reshape(-1, HIDDEN).T @ change[:2]
            turn_change += turned_by.reshape(-1, HIDDEN).T @ change[2]
        # Each class's row of "enter" changes by the sum over the steps that saw the class.
        order = np.argsort(seen.ravel(), kind="stable")
        by_class, found = changes.reshape(-1, HIDDEN).take(order[:, None] + seen.size * np.arange(3), axis=0), np.bincount(seen.ravel(), minlength=CLASSES)
        entered, starts, own = np.zeros((CLASSES, 3 * HIDDEN), np.float32), np.cumsum(found) - found, found > 0
        # Pairs of columns are added as complex numbers, which takes half as many additions.
        entered[own] = np.add.reduceat(by_class.reshape(-1, 3 * HIDDEN).view(np.complex64), starts[own], axis=0).view(np.float32)
        return {"enter": entered, "gates": gates_change.swapaxes(0, 1).reshape(HIDDEN, -1), "turn": turn_change, "out": out[:HIDDEN], "bias": out[HIDDEN]}, states[-1]

    def _errors(self, states: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the mean loss by each state, and by "out" and "bias"."""
        above, out = np.empty((len(states), HIDDEN), np.float32), np.zeros((HIDDEN + 1, CLASSES), np.float32)
        back, share = np.ascontiguousarray(self.p["out"].T), np.float32(1 / len(states))
        for own, known, error, aims in self._logits(states, wanted):
            # Errors are first times each row's total: the narrower factors are divided by it.
            np.exp(error, out=error)
            total = error @ ONES
            error.reshape(-1)[aims] -= total[:, 0]
            total = share / total
            np.multiply(error @ back, total, out=above[own])
            known *= total
            out += known.T @ error
        return above, out

    def learn(self, classes: np.ndarray) -> None:
        """One pass over the classes of whole texts, laid end to end in up to STREAMS parallel streams (Adam).

        Streams are equally long and may overlap by a few tokens, so that none is left out.
        """
        joined, n = np.concatenate([np.zeros(1, np.uint8), classes]), len(classes)
        streams = min(STREAMS, -(-n // WINDOW))
        steps = -(-n // streams)
        lanes = np.linspace(0, n - steps, streams).astype(np.int64)
        state = np.zeros((streams, HIDDEN), np.float32)
        p, m, v = self.values()[1:].astype(np.float32).reshape(3, -1)
        self.p, self.m, self.v = map(self.shaped, (p, m, v))
        for at in range(0, steps, WINDOW):
            rows = np.arange(at, min(at + WINDOW, steps))[:, None] + lanes
            g, state = self.gradients(state, joined[rows], joined[rows + 1])
            self.t += 1
            own = np.concatenate([g[k].ravel() for k in self.p])
            own = np.minimum(np.maximum(own, np.float32(-0.1)), np.float32(0.1))
            m += 0.1 * (own - m)
            v += 0.01 * (own * own - v)
            p -= np.float32(RATE / (1 + self.t / 300)) * (m / np.float32(1 - 0.9**self.t)) / (np.sqrt(v / np.float32(1 - 0.99**self.t)) + np.float32(1e-6))

    def gains(self, classes: np.ndarray, bounds: np.ndarray, share: np.ndarray) -> np.ndarray:
        """For each document, the sum of log10(P(class | history) / share of the class)."""
        out, sizes, weights = np.zeros(len(bounds) - 1), np.diff(bounds), self.by_gate()
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), GROUP):
            own = order[at: at + GROUP]
            first, size = bounds[own], sizes[own]
            state, seen, gain, places = np.zeros((len(own), HIDDEN), np.float32), np.zeros(len(own), np.int64), np.zeros(len(own)), np.arange(len(own))
            waiting, rows = [], 0
            left = np.searchsorted(-size, -np.arange(size[0]), side="left").tolist()  # documents are sorted by size, longest first
            for step, n in enumerate(left):
                state, _ = self.step(state[:n], seen[:n], weights)
                seen = classes[first[:n] + step]
                waiting.append((state, seen, places[:n]))
                rows += n
                if rows >= GROUP or step + 1 == len(left):
                    states, wanted, docs = map(np.concatenate, zip(*waiting))
                    gain += np.bincount(docs, self.log_softmax(states, wanted) / np.float32(np.log(10)) - share[wanted], minlength=len(gain))
                    waiting, rows = [], 0
            out[own] = gain
        return out


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0.0
    for batch in batches:
        for size, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            n, total = n + size, total + np.frombuffer(values.as_buffer(), np.float64)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()], pa.binary())], ["n", "total"])


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> Network:
    """A network that has learned from every document of ``docs``."""
    context, network = docs.sparkSession.sparkContext, Network(vocabulary.share)
    words = context.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SPACES)
        for batch in batches:
            for _, own, endings, _ in doc_tokens(batch.column(0), hasher):
                yield pa.RecordBatch.from_arrays([pa.array([words.value.classes(own, endings).astype(np.uint8).tobytes()], pa.binary())], ["classes"])

    classes = cut_lineage(docs.select(text).mapInArrow(read, "classes binary"))
    for _ in range(EPOCHS):
        shared = context.broadcast(network)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n, waiting, size = deepcopy(shared.value), 0, [], 0
            for batch in batches:
                for block in batch.column(0):
                    waiting.append(np.frombuffer(block.as_buffer(), np.uint8))
                    size += len(waiting[-1])
                    if size >= PIECE:
                        own.learn(np.concatenate(waiting))
                        n, waiting, size = n + size, [], 0
            if size:
                own.learn(np.concatenate(waiting))
            if n + size:
                yield pa.RecordBatch.from_arrays([pa.array([n + size]), pa.array([((n + size) * own.values()).tobytes()], pa.binary())], ["n", "total"])

        sums = classes.mapInArrow(fit, "n long, total binary").repartition(MERGERS).mapInArrow(_add_up, "n long, total binary").collect()
        if sums:
            network.set_values(sum(np.frombuffer(r["total"], np.float64) for r in sums) / sum(r["n"] for r in sums))
    return network


class Model:
    """Word counts and a trained network."""

    def __init__(self, docs: DataFrame, text: str = "text"):
        self.counts = cut_lineage(count_words(docs, text))
        self.vocabulary = Vocabulary(self.counts)
        self.network = train(docs, self.vocabulary, text)

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``<key>, n_tokens, n_known, train_tokens, base_score, score`` (log10 probabilities) of every document."""
        shared = docs.sparkSession.sparkContext.broadcast((self.vocabulary, self.network))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (vocabulary, network), hasher = shared.value, Hasher(SPACES)
            for batch in batches:
                classes, sizes, base, known, rare, fewer = [], [], [], [], [], []
                for _, words, endings, bounds in doc_tokens(batch.column(1), hasher):
                    counts = vocabulary.counts(words)
                    found = counts > 0
                    classes.append(vocabulary.classes(words, endings).astype(np.uint8))
                    sizes.append(np.diff(bounds))
                    base.append(np.add.reduceat(np.where(found, vocabulary.log10(counts), 0), bounds[:-1]))
                    known.append(np.add.reduceat(found.astype(np.int64), bounds[:-1]))
                    rare.append(words[~found])
                    fewer.append(sizes[-1] - known[-1])
                if not sizes:
                    continue
                sizes, classes = np.concatenate(sizes), np.concatenate(classes)
                gain = network.gains(classes, np.concatenate([[0], np.cumsum(sizes)]), vocabulary.share)
                ends = np.concatenate([[0], np.cumsum(np.concatenate(fewer))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(np.concatenate(known)), pa.array(np.concatenate(base)), pa.array(gain), lists], ["key", "n_tokens", "n_known", "base", "gain", "rare"])

        kind = docs.schema[key].dataType.simpleString()
        found = docs.select(key, text).mapInArrow(run, f"key {kind}, n_tokens long, n_known long, base double, gain double, rare array<long>")
        found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
        total = F.lit(self.vocabulary.tokens + SMOOTHING * (self.vocabulary.size + 1))
        rare = found.select("row", F.explode("rare").alias("word")).join(self.counts.select("word", "n"), "word", "left")
        n = F.coalesce("n", F.lit(0))
        rest = rare.groupBy("row").agg(F.sum(F.log10((n + SMOOTHING) / total)).alias("rest"), F.count("n").alias("more"))
        base = F.col("base") + F.coalesce("rest", F.lit(0.0))
        return found.join(rest, "row", "left").select(F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(self.vocabulary.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those of the held-out fold aren't learned from."""
    docs = documents(spark, folder)
    found = Model(docs.where(fold(F.col("doc_id"), 10) != 0)).score(docs)
    return found.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), *found.columns[1:])
