"""Periodic runs, common lines and token alignment against brute force."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, periodic_runs, token_alignment

SPACE = "[\x20\x09-\x0D]"


def by_key(frame, key="id"):
    """Rows in an order that ties in the key don't change."""
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def runs_of(words):
    """All runs by trying every period: (start, period, length)."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if (length := i - start + q) >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, q, n) for (s, n), q in found.items())


def collapsed(words, runs):
    drop = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def periodic_texts():
    """Repeated passages with and without a broken end, runs inside and next to runs, constant texts, and words without any triple repeat."""
    rng = np.random.default_rng(3)
    words = lambda n: [f"w{i}" for i in rng.integers(0, 50, n)]
    thue = ["ab"[bin(i).count("1") % 2] for i in range(5000)]
    texts = [["x"] * n for n in (23, 24, 25, 1000)] + [thue, thue[:300] * 3, []]
    for period in (1, 2, 5, 7, 8, 9, 15, 16, 17, 40, 100):
        base = words(period)
        for times in (2, 3, 4, 11):
            texts.append(words(9) + base * times + base[: period // 2] + words(5))
    texts.append((words(3) * 9 + ["y"]) * 4 + words(2) * 20)
    return [" ".join(t) for t in texts] + [None, "", "  a b\t\n" * 30, "é ü\r" * 12]


@pytest.mark.parametrize("tile", [32, periodic_runs.TILE])
def test_periodic_runs(spark, docs, rows, nothing, tile):
    made = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(periodic_texts())], "doc_id long, text string, runs string, doc int")
    wanted = []
    for i, text in enumerate(periodic_texts()):
        words = re.findall(f"(?:(?!{SPACE}).)+", text or "", re.S)
        runs = runs_of(words)
        wanted.append((i, runs or None, collapsed(words, runs)))
    found = periodic_runs.collapse_runs(made, tile=tile)
    assert sorted((r.id, r.runs and [tuple(x) for x in r.runs], r.text) for r in found.collect()) == sorted(wanted)
    assert sum(bool(w[1]) for w in wanted) > 30
    assert periodic_runs.collapse_runs(docs, tile=tile).count() == len(rows)
    assert periodic_runs.run_report(nothing).count() == 0


def test_strongest_run(spark):
    runs = [(9, 10, 30), (4, 3, 24), (0, 7, 49), (2, 1, 24), (1, 1, 24)]
    row = spark.createDataFrame([(runs, [])], "a array<struct<start: long, period: long, length: long>>, b array<struct<start: long, period: long, length: long>>")
    best = row.select(periodic_runs.strongest(F.col("a")).alias("a"), periodic_runs.strongest(F.col("b")).alias("b")).first()
    assert tuple(best.a) == (1, 1, 24) and best.b is None


@pytest.mark.parametrize("min_docs, min_chars, keys_per_shard, frequent", [(3, 1, 7, 5), (3, 1, 100_000, 50_000), (2, 6, 50, 1)])
def test_common_lines(spark, nothing, min_docs, min_chars, keys_per_shard, frequent):
    """Lines in 1 to 30 documents, with blank lines, other case, spaces at the ends and repeats within a document."""
    rng = np.random.default_rng(1)
    made = [f"line {i}" for i in range(60)] + ["", " ", "É", "é", "x"]
    texts = ["\n".join(made[j] + " \t"[: rng.integers(0, 3)] for j in np.minimum(rng.zipf(1.3, rng.integers(0, 9)) - 1, 64)) for _ in range(60)]
    texts += [None, "", "\n", "LINE 0\n\nline 0\r", "Line 3", "Line 3", " line 1\nown " * 2000]
    frame = spark.createDataFrame([(i % 50 if i % 9 else None, t, 1, "k") for i, t in enumerate(texts)], "doc_id long, text string, n int, common string").repartition(4)
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if len(k) >= min_chars)
    wanted = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < min_docs]
        wanted.append((i % 50 if i % 9 else None, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_common_lines(frame, min_docs, min_chars, keys_per_shard=keys_per_shard, frequent=frequent)
    assert by_key(found) == sorted(wanted, key=repr)
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(0, 1 << 63, 5000, dtype=np.uint64) for _ in range(2))
    a[:50] = a[0]
    shard = line_dedup.Shard(*line_dedup.perfect_hash(a, b))
    assert sorted(shard.slots(a, b)) == list(range(5000))


@pytest.mark.parametrize("frequent", [3, token_alignment.FREQUENT])
def test_token_alignment(spark, rows, nothing, frequent):
    """Against the tokenizers' own libraries and every pair of tokens; texts made up of spaces, control strings, rare characters and repeats."""
    import sentencepiece
    from tokenizers import Tokenizer
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [r[1] for r in rows if len(r[1] or "") < 2000] + [
        "  two  spaces ", "a\n  b \n\n c\t d", "<|endoftext|> <s></s> <0x41>", "▁ sign", "日本語 テキスト 😀 é é", "I'll don't  it's", "x y  z", " ", "\n", "1234567 %%% --", "\x1c a\x00b", None]
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    tools = token_alignment.Tokenizers(*(open(f, "rb").read() for f in files))
    held, best, cut = Counter(), defaultdict(int), []
    for text in texts:
        whole = f" {text}".encode()
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        spans = []
        for ids, names in ((a, tools.a_bytes), (b, tools.b_bytes)):
            ends = np.cumsum([0, *(len(names[i]) for i in ids)]).tolist()
            spans.append(list(zip(ids, ends, ends[1:])))
            if b"".join(names[i] for i in ids) != whole:
                spans = [[], []]
                break
        stops = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans] for low, high in zip([0, *stops], stops)]
        linked = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cut.append((len(spans[0]), len(spans[1]), len(groups), ";".join("|".join(g) for g in groups), linked))
        held.update(set(linked))
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    wanted = [(n, a, b, g, len(linked), text, sum(held[p] == best[p[0]] for p in linked), sum(held[p] for p in linked)) for n, (a, b, g, text, linked) in enumerate(cut)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = token_alignment.count_links(token_alignment.align(frame, *files), frequent).drop("pairs", "times")
    assert sorted(tuple(r) for r in found.collect()) == wanted
    assert wanted[-1][1:] == (0, 0, 0, 0, "", 0, 0) and sum(w[1] == 0 for w in wanted) < 12
    assert token_alignment.count_links(token_alignment.align(nothing, *files)).count() == 0
