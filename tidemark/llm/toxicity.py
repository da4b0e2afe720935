"""Toxicity scores from a lexicon trie searched with Levenshtein automata, and the context of each hit.

The lexicon is learned from labelled documents: words, and word stems with many endings, that
toxic documents use far more often than others. It is kept as a trie. An automaton that accepts
everything within one edit of a word walks the trie, so it finds misspelled terms too. Only
words that share the first or the second half of a term can be that close, so only those are
looked up; the halves of all words are compared as hashes.

Each hit gets a score from the words around it: inside quotation marks, or next to a word of
reporting, it counts as quoted rather than abusive. A logistic model turns the hits of a whole
text into a score from 0 to 1. Empty and NULL texts have no hits.

The lexicon and the model are fitted on at most SAMPLE labelled rows, chosen by a hash of their id.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.text import cut_lineage, documents, fold
from tidemark.llm.tokens import NOT_WORD, Hasher, shingles, text_blocks
from tidemark.sources.tables import read_table

SAMPLE = 20_000
#: A term occurs in so many toxic documents of the sample at least, and so much more often (log odds) than in others.
SUPPORT, LOG_ODDS = 5, 3.0
STEMS = range(4, 9)
#: A stem is learned if so many different words begin with it.
ENDINGS = 4
MAX_TERMS = 20_000
#: Terms of fewer letters must match exactly.
FUZZY_LETTERS = 5
WINDOW = 60
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words that report what somebody said, in English, German, French and Spanish.
REPORTING = re.compile(r"\b(?:said|says|wrote|called|quoted?|sagte|schrieb|nannte|zitat|dit|écrit|appelé|cite|dijo|escribió|llamó|cita)\b", re.I)
OPENING, CLOSING = re.compile("[\"“„«]"), re.compile("[\"”“»]")
#: Hits in a text: exact and misspelled, abusive and quoted; weights that hold until labels say otherwise.
PRIOR = np.array([-4.0, 7.0, 5.0, 3.0, 2.0])


class Trie:
    """Terms as nested dicts. A whole word ends in ``""``: True, a stem in ``""``: False."""

    def __init__(self, terms: dict[str, bool]):
        self.root: dict = {}
        for term, whole in terms.items():
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = whole

    def distance(self, word: str, most: int) -> int | None:
        """Fewest edits, up to ``most``, that turn the word (or a beginning of it, for stems) into a term."""
        best, todo = None, [(self.root, {at: at for at in range(most + 1)})]
        while todo:
            node, states = todo.pop()  # states: letters of the word read so far, and the edits made
            for letter, child in node.items():
                if letter == "":
                    ends = [edits + (len(word) - at if child else 0) for at, edits in states.items()]
                    best = min([e for e in ends if e <= most] + ([] if best is None else [best]), default=None)
                    continue
                after: dict[int, int] = {}
                for at, edits in states.items():
                    if at < len(word):
                        same = edits + (word[at] != letter)
                        after[at + 1] = min(after.get(at + 1, 99), same)
                    after[at] = min(after.get(at, 99), edits + 1)
                for at in sorted(after):
                    if at < len(word):
                        after[at + 1] = min(after.get(at + 1, 99), after[at] + 1)
                after = {at: e for at, e in after.items() if e <= most}
                if after:
                    todo.append((child, after))
        return best


def quotation(text: str, start: int, end: int) -> bool:
    """Whether the window around text[start:end] quotes it."""
    before, after = text[max(0, start - WINDOW): start], text[end: end + WINDOW]
    quoted = len(OPENING.findall(before)) % 2 == 1 and CLOSING.search(after)
    return bool(quoted or REPORTING.search(before[-WINDOW // 2:]))


class Lexicon:
    """Finds a lexicon's terms in text columns."""

    def __init__(self, terms: dict[str, bool]):
        self.trie, self.hasher, self.known = Trie(terms), Hasher(NOT_WORD), {}
        # Hashes of term halves, by the bytes of a word where they would stand. One edit moves the
        # second half, and changes a whole word's length, by one character of up to 2 bytes.
        halves: dict[tuple[int, int, bool], set[int]] = {}
        for term, whole in terms.items():
            cut = len(term) // 2 if len(term) >= FUZZY_LETTERS else len(term)
            first, second = term[:cut].encode(), term[cut:].encode()
            places = [(0, first)] + [(len(first) + shift, second) for shift in range(-2, 3) if second and shift + len(first) >= 0]
            for at, part in places:
                own = halves.setdefault((at, len(part), whole), set())
                own.update(self._hash(part) ^ length for length in (range(len(term.encode()) - 2, len(term.encode()) + 3) if whole else (0,)))
        self.halves = {place: np.array(sorted(parts), np.uint64) for place, parts in halves.items()}

    def _hash(self, part: bytes) -> int:
        data = np.frombuffer(part, np.uint8)
        return int(self.hasher.ranges(self.hasher.prefix_sums(data), np.array([0]), np.array([len(data)]))[0])

    def hits(self, column: pa.Array) -> np.ndarray:
        """For each text: exact abusive, misspelled abusive, exact quoted and misspelled quoted hits."""
        out = np.zeros((len(column), 4))
        for row, data, offsets in text_blocks(column):
            starts, ends, first = self.hasher.word_bounds(data, offsets)
            sums = self.hasher.prefix_sums(data)
            near = np.zeros(len(starts), bool)
            length = ends - starts
            for (at, size, whole), hashes in self.halves.items():
                fits = np.flatnonzero(length >= at + size)
                own = self.hasher.ranges(sums, starts[fits] + at, starts[fits] + at + size)
                if whole:
                    own ^= length[fits].astype(np.uint64)
                place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                near[fits[hashes[place] == own]] = True
            for i in np.flatnonzero(near):
                word = data[starts[i]: ends[i]].tobytes().decode("utf-8", "replace").lower()
                if word not in self.known:
                    if len(self.known) > 200_000:
                        self.known.clear()
                    self.known[word] = self.trie.distance(word, int(len(word) >= FUZZY_LETTERS))
                edits = self.known[word]
                if edits is not None:
                    doc = int(np.searchsorted(first, i, side="right")) - 1
                    begin, stop = max(offsets[doc], starts[i] - 4 * WINDOW), min(offsets[doc + 1], ends[i] + 4 * WINDOW)
                    before = data[begin: starts[i]].tobytes().decode("utf-8", "ignore")
                    after = data[ends[i]: stop].tobytes().decode("utf-8", "ignore")
                    quoted = quotation(before + word + after, len(before), len(before) + len(word))
                    out[row + doc, edits + 2 * quoted] += 1
        return out


@F.arrow_udf(LongType())
def _signature(column: pa.Array) -> pa.Array:
    """The smallest hash of a text's 4-word shingles, which near copies mostly share and other texts don't."""
    hasher, out = Hasher(NOT_WORD), np.zeros(len(column), np.int64)
    for row, data, offsets in text_blocks(column):
        hashed, first = shingles(*hasher.words(data, offsets), 4)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            out[row + filled] = np.minimum.reduceat(hashed.view(np.int64), first[:-1][filled])
    return pa.array(out)


def _terms(text: str | None) -> set[tuple[str, bool]]:
    """A text's different words, and their stems."""
    words = set(WORD.findall((text or "").lower()))
    return {(w, True) for w in words if len(w) > 2} | {(w[:n], False) for w in words for n in STEMS if n < len(w)}


def learn_terms(sample: DataFrame) -> dict[str, bool]:
    """Terms of toxic documents from ``sample`` (text, toxic), True for whole words and False for stems."""
    def count(wanted: set | None, toxic: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: Counter = Counter()
            for batch in batches:
                for text in batch["text"]:
                    seen.update(_terms(text) if wanted is None else _terms(text) & wanted)
            yield pd.DataFrame([(t, w, n) for (t, w), n in seen.items()], columns=["term", "whole", "n"])

        rows = sample.where(F.col("toxic") == toxic)
        return rows.mapInPandas(run, "term string, whole boolean, n long").groupBy("term", "whole").agg(F.sum("n").alias("n"))

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    common = count(None, 1).where(F.col("n") >= SUPPORT).orderBy(F.desc("n"), "term", "whole").limit(10 * MAX_TERMS).collect()
    clean = {(r["term"], r["whole"]): r["n"] for r in count({(r["term"], r["whole"]) for r in common}, 0).collect()}
    odds = {(r["term"], r["whole"]): math.log((r["n"] + 0.5) / (sizes.get(1, 0) + 1)) - math.log((clean.get((r["term"], r["whole"]), 0) + 0.5) / (sizes.get(0, 0) + 1)) for r in common}
    strong = {t for t, o in odds.items() if o >= LOG_ODDS}
    terms: dict[str, bool] = {}
    for term, _ in sorted((t for t in strong if not t[1]), key=lambda t: (len(t[0]), t[0])):
        endings = sum(1 for word, whole in strong if whole and word.startswith(term))
        if endings >= ENDINGS and not any(term[:n] in terms for n in STEMS):
            terms[term] = False
    for word, whole in sorted(strong):
        if whole and not any(terms.get(word[:n]) is False for n in STEMS):
            terms[word] = True
    return dict(sorted(terms.items(), key=lambda t: (-odds[t[0], t[1]], t[0]))[:MAX_TERMS])


def fit_weights(hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on log counts of hits, held near PRIOR where the labels say little."""
    x, w = np.column_stack([np.ones(len(hits)), np.log1p(hits) / math.log(2)]), PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(5), x.T @ (toxic - p) - (w - PRIOR))
        w += np.clip(step, -1, 1)
        if abs(step).max() < 1e-6:
            break
    return np.array([w[0], *np.maximum(w[1:], 0)])


class Model:
    """Scores texts; fitted with ``Model.fit``."""

    def __init__(self, terms: dict[str, bool], weights: np.ndarray):
        self.terms, self.weights = terms, weights

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
        """Learn from ``labels`` (key, toxic 0 or 1) of ``docs``; rows beyond SAMPLE are left out by a hash of their key."""
        chosen = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        chosen = chosen.groupBy("_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
        sample = cut_lineage(docs.join(F.broadcast(chosen), F.col(key) == F.col("_id")).select(F.col(text).alias("text"), "toxic"))
        # Words that many copies of one toxic text share say nothing, so terms are learned from one copy.
        model = cls(learn_terms(cut_lineage(sample.dropDuplicates(["toxic", "text"]).withColumn("signature", _signature("text")).dropDuplicates(["toxic", "signature"]))), PRIOR)
        found = sample.select("toxic", model.hits(F.col("text")).alias("hits")).toPandas()
        if len(found):
            model.weights = fit_weights(np.array(found["hits"].tolist()), found["toxic"].to_numpy(float))
        return model

    def _apply(self, text: Column, finish, kind: str) -> Column:
        terms, own = self.terms, {}

        @F.arrow_udf(kind)
        def run(column: pa.Array) -> pa.Array:
            lexicon = own.setdefault("lexicon", None) or Lexicon(terms)
            own["lexicon"] = lexicon
            return finish(lexicon.hits(column))

        return run(text)

    def hits(self, text: Column) -> Column:
        return self._apply(text, lambda hits: pa.array(hits.tolist(), pa.list_(pa.float64())), "array<double>")

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic."""
        w = self.weights
        return self._apply(text, lambda hits: pa.array(1 / (1 + np.exp(-np.clip(w[0] + np.log1p(hits) / math.log(2) @ w[1:], -30, 30)))), "double")


def scored_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``_toxicity``, learned from the labels under ``folder`` outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return docs.withColumn("_toxicity", Model.fit(documents(spark, folder), labels).score(F.col("text")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: ``doc_id, held_out, score, predicted``."""
    found = scored_documents(spark, documents(spark, folder), folder)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("_toxicity").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
