"""Alignment of two tokenizers over the same text, and how often their tokens meet.

A text is cut twice: by a byte-level BPE vocabulary (A) and by a SentencePiece model (B). Both
cover the same bytes, a space and the text. Tokens that overlap belong together, and where an A
token and a B token end at the same byte, one group ends and the next begins. Groups come from
pointer jumping: every token points to the token of the other side that covers its last byte and
reaches farthest right, or, where both end together, to the A token, which points to itself.
Replacing each pointer by its target's pointer doubles the reach, so a few vectorised steps lead
every token to the last one of its group.

An A token and a B token are linked when their bytes overlap. How many documents hold a pair of
ids linked is counted over the whole corpus.

Neither side joins characters across a single space between words, so each distinct word of a
block of texts is cut and aligned once, and a text takes the results of its words in order.

A NULL or empty text, and one whose tokens don't give back its bytes (a model may normalise
characters), has no tokens: its counts are 0 and ``groups`` is empty. Special tokens' strings
inside a text are plain text. Repeated rows each count as a document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import cut_lineage, documents

#: How byte-level BPE vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 22
ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
#: Ids of linked tokens are packed as a * PACK + b.
PACK = 1 << 32
#: At most so many pairs are looked up in a broadcast table: those that hold more than this share of all links.
FREQUENT = 1 << 17


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 characters stand for themselves, the rest for 256 onward."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Tokenizers:
    """Both tokenizers with the bytes of their tokens, from the contents of their files."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        spec, alphabet = json.loads(byte_bpe), byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"] if t["special"]}
        ids = {bytes(alphabet[c] for c in token): number for token, number in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.a_bytes = dict(zip(ids.values(), ids))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = {i: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)}
        joins = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.gap = re.compile("(?!)" if joins else r"(?<=\S)(?= \S)")
        self.a_length, self.b_length = (np.array([len(side.get(i, b"")) for i in range(max(side) + 1)]) for side in (self.a_bytes, self.b_bytes))
        #: Each id's digits as the bytes of a 64-bit number, the first digit lowest, and how many bits they take.
        digits = np.array([str(i) for i in range(max(len(self.a_length), len(pieces)))], "S8")
        self.digits, self.width = digits.view("<u8"), 8 * np.char.str_len(digits).astype(np.uint64)

    def words(self, text: str | None) -> list[str]:
        """A space and ``text``, cut where neither tokenizer joins."""
        return self.gap.split(" " + text) if text else []

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of both sides for each word, and whether they give back its bytes; where they don't, there are none."""
        a = [self.a.encode_ordinary(word) for word in words]
        b = self.b.encode([word[1:] for word in words], num_threads=1)
        whole = []
        for i, word in enumerate(words):
            data = word.encode()
            whole.append(b"".join(map(self.a_bytes.__getitem__, a[i])) == data == b"".join(map(self.b_bytes.__getitem__, b[i])))
            if not whole[i]:
                a[i] = b[i] = []
        return a, b, whole


def group_numbers(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and every B token, given the bytes at which they end. Both sides end together."""
    partner, own = np.searchsorted(b_ends, a_ends), np.arange(len(a_ends))
    closes = b_ends[partner] == a_ends
    target = np.concatenate([np.where(closes, own, len(own) + partner), np.searchsorted(a_ends, b_ends)])
    while not np.array_equal(farther := target[target], target):
        target = farther
    group = (np.cumsum(closes) - 1)[target]
    return group[: len(own)], group[len(own):]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers (A, B) of all pairs whose bytes overlap, by A token."""
    last = np.searchsorted(b_ends, a_ends)
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends])[:-1], side="right")
    a = np.repeat(np.arange(len(a_ends)), last - first + 1)
    return a, np.arange(len(a)) + np.repeat(last + 1 - np.cumsum(last - first + 1), last - first + 1)


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given slices, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def align_block(tools: Tokenizers, keys: list, texts: list[str | None]) -> pa.RecordBatch:
    """One row of ``ALIGNED`` for each text."""
    cut, number = [tools.words(text) for text in texts], {}
    word = np.array([number.setdefault(w, len(number)) for w in chain.from_iterable(cut)], np.int64)
    text_first = np.cumsum([0, *map(len, cut)])
    a_ids, b_ids, whole = tools.encode(list(number))
    a_first, b_first = np.cumsum([0, *map(len, a_ids)]), np.cumsum([0, *map(len, b_ids)])
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, first[-1]) for ids, first in ((a_ids, a_first), (b_ids, b_first)))
    a_ends, b_ends = np.cumsum(tools.a_length[a]), np.cumsum(tools.b_length[b])
    a_group, b_group = group_numbers(a_ends, b_ends)
    a_token, b_token = links(a_ends, b_ends)
    link_first, pair = np.searchsorted(a_token, a_first), a[a_token] * PACK + b[b_token]

    # The written ids of all distinct words: a group's A tokens, then its B tokens, each with the sign that follows it.
    a_last, b_last = (np.append(np.diff(of) > 0, True)[: len(of)] for of in (a_group, b_group))
    b_before, a_until = np.flatnonzero(np.append(True, b_last)[:-1]), np.flatnonzero(a_last) + 1
    written = np.zeros(len(a) + len(b), np.uint64)
    for ids, place, sign in ((a, np.arange(len(a)) + b_before[a_group], np.where(a_last, ord("|"), ord(","))),
                             (b, np.arange(len(b)) + a_until[b_group], np.where(b_last, ord(";"), ord(",")))):
        written[place] = tools.digits[ids] | sign.astype(np.uint64) << tools.width[ids]
    token_first, token_count = (a_first + b_first)[:-1], np.diff(a_first + b_first)
    group_first = np.concatenate([[0], np.cumsum(a_last)])[a_first]

    # A text with one word that isn't given back has no tokens at all.
    bad = np.diff(np.concatenate([[0], np.cumsum(~np.array(whole, bool)[word])])[text_first]) > 0
    kept = ~np.repeat(bad, np.diff(text_first))
    word, text_first = word[kept], np.concatenate([[0], np.cumsum(kept)])[text_first]
    total = lambda first: pa.array(np.diff(np.concatenate([[0], np.cumsum(np.diff(first)[word])])[text_first]))
    n_links = np.diff(link_first)[word]
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(text_first)), n_links)
    found = pair[slices(link_first[word], n_links)]
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(text) != 0))[: len(found)])
    pair_first = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(keys, pa.int64()), total(a_first), total(b_first), total(group_first), total(link_first),
        pa.array([written[slices(token_first[w], token_count[w])].tobytes().translate(None, b"\0")[:-1].decode() for w in np.split(word, text_first[1:-1])], pa.string()),
        pa.ListArray.from_arrays(pair_first, pa.array(found[new])),
        pa.ListArray.from_arrays(pair_first, pa.array(np.diff(np.append(new, len(found))), pa.int32()))],
        names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align(docs: DataFrame, byte_bpe: str, piece_model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Both tokenizers' groups and links for each document: the columns of ``ALIGNED``.

    ``groups`` lists the ids of each group's A tokens and B tokens, ``a1,a2|b1;a3|b2``. ``pairs``
    holds the distinct linked pairs, ``times`` how many links each has. ``byte_bpe`` and
    ``piece_model`` are the tokenizers' files; their contents are sent to the executors.
    """
    with open(byte_bpe, "rb") as a, open(piece_model, "rb") as b:
        contents = a.read(), b.read()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(*contents)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            ends = np.cumsum(np.array([len(t) if (t := value.as_py()) else 0 for value in texts]))
            start = 0
            while start < len(keys):
                reach = BLOCK_CHARS + (ends[start - 1] if start else 0)
                stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
                yield align_block(tools, keys[start:stop], texts.slice(start, stop - start).to_pylist())
                start = stop

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(blocks, ALIGNED)


def count_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add to each row of ``align`` how common its links are in the corpus.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds the counts
    of all links; ``n_best`` counts the links whose pair has the highest count of all pairs of
    its A id, ties included.

    Pairs that hold more than one in ``frequent`` of all documents' pairs are at most that many.
    They are broadcast, so that no pair found in most documents is shuffled; the others are joined.
    """
    rows = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = cut_lineage(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    a = F.shiftright("pair", 32)
    best = counts.groupBy(a.alias("a")).agg(F.max("n").alias("top"))
    counts = counts.withColumn("a", a).join(best, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * frequent > total
    held = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    held = held.join(F.broadcast(counts.where(common)), "pair", "left")
    rare = held.where("n IS NULL").select("row", "pair", "times").join(counts.where(~common), "pair")
    sums = [part.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
            for part in (held.where("n IS NOT NULL"), rare)]
    sums = sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "row", "left").select(*aligned.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))


def aligned_tokens_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Groups and links of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` for every document.

    The files lie in the folder ``tokenizers``, by default the one that the environment variable
    TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align(documents(spark, folder), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = count_links(aligned.select("id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
