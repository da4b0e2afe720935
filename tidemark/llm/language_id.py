"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of 1 to 3 characters of all labelled texts in a fixed number of
hash buckets per language. The log-probability matrix is small (languages x BUCKETS) and goes to
the tasks as a broadcast. A batch of texts is scored as a sparse product: each n-gram picks its
row of the matrix, and the rows are summed by document.

A NULL text, or one without any letter, is ``und`` with score 0. The score is the posterior
probability of the predicted language; ties go to the first language by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import documents, fold

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
#: Characters handled at a time, so that memory doesn't follow a text's length.
CHUNK = 1 << 18
#: Between texts; as long as an n-gram may reach past its first character.
GAP = " " * SIZES[-1]
#: The matrix has one row per language; more labels than this mean that the column holds something else.
MAX_LANGUAGES = 1000
#: Letters, and number characters such as ² that aren't decimal digits.
LETTER_LIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(found.group().isalpha() for found in LETTER_LIKE.finditer(text or ""))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """For each n-gram size, the hash bucket of the n-gram at every position."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed = np.zeros(len(codes), np.uint32)
    for size in range(1, SIZES[-1] + 1):
        hashed = hashed[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:] + np.uint32(size)
        if size in SIZES:
            yield ((hashed ^ hashed >> np.uint32(15)) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def pieces(texts: list[str]) -> Iterator[tuple[list[int], list[int], list[int], str]]:
    """Lower-case texts, cut and joined to about CHUNK characters: (text numbers, starts, ends, joined text).

    Each text is followed by a gap, so what is counted for it doesn't depend on the next one.
    """
    owners, starts, ends, parts, size = [], [], [], [], 0
    for i, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), CHUNK):
            part = text[at: at + CHUNK]
            if size and size + len(part) > CHUNK:
                yield owners, starts, ends, "".join(parts)
                owners, starts, ends, parts, size = [], [], [], [], 0
            owners.append(i)
            starts.append(size)
            ends.append(size + len(part))
            parts += [part, GAP]
            size += len(part) + len(GAP)
    if size:
        yield owners, starts, ends, "".join(parts)


def count_grams(labelled: DataFrame) -> DataFrame:
    """N-gram counts of all rows of (text, language): ``language, bucket, n``. A task sends at most one row per language and bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for name, texts in frame.groupby("language")["text"]:
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for *_, joined in pieces(list(texts)):
                    for buckets in gram_buckets(joined):
                        own += np.bincount(buckets, minlength=BUCKETS)
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(seen), pa.string()), "bucket": pa.array(seen.astype(np.int32)), "n": pa.array(own[seen])})

    return labelled.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


class Model:
    """Languages and their log-probabilities by n-gram bucket."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5, max_languages: int = MAX_LANGUAGES) -> Model:
        """Count all rows that have a text and a language. Raises ValueError beyond ``max_languages`` languages."""
        rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
        names = sorted(r[0] for r in rows.select("language").distinct().limit(max_languages + 1).collect())
        if len(names) > max_languages:
            raise ValueError(f"more than {max_languages} languages in {language}")
        counts = np.full((len(names), BUCKETS), smoothing)
        found = count_grams(rows).toPandas()
        counts[np.searchsorted(np.array(names, object), found["language"]), found["bucket"].to_numpy(int)] += found["n"]
        return cls(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its posterior probability."""
        known = np.array([has_letter(t) for t in texts], bool) & bool(self.languages)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        for owners, starts, ends, joined in pieces([t if k else "" for t, k in zip(texts, known)]):
            bounds = np.ravel(np.column_stack([starts, ends]))
            for buckets in gram_buckets(joined):
                for k, row in enumerate(self.weights):
                    np.add.at(sums[:, k], owners, np.add.reduceat(row[buckets], bounds, dtype=np.float64)[::2])
        best = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, 1 / odds, 0.0)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (or replace them), from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = shared.value.score(list(texts))
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("_language", predict(text)).select(*(c for c in docs.columns if c not in ("lang_pred", "score")), "_language.lang_pred", "_language.score")


def identify_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``. Held-out documents don't train the model."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 4) == 2
    model = Model.fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
