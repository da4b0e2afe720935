"""Exact copies, near copies, repeated byte strings and benchmark passages against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, ngram_join, repeated_text
from tidemark.llm.decontamination import contamination, index_runs, proximity_matches, term_hashes, windows


def low(text):
    return (text or "").encode().lower()


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, v) for v in r])


def test_exact_groups(docs, rows, nothing):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[low(text)].append(key)
    found = exact_dedup.exact_groups(docs).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.digest]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_unknown_digests_are_grouped_among_themselves(docs):
    rows = exact_dedup.digests(docs)
    index, buckets = exact_dedup.build_index(rows.where("id % 2 = 0"))
    found = exact_dedup.deduplicate(rows, index, buckets)
    assert found.count() == docs.count()
    assert found.where("kept").count() == rows.select("digest").distinct().count()


def test_near_groups(docs, rows, nothing):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", low(text))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, (key, *_) in zip(group, rows):
        ids[g].append(key)
    wanted = [(r[0], len(s), min((k for k in ids[g] if k is not None), default=None) if s else r[0]) for r, s, g in zip(rows, sets, group)]
    assert ordered(ngram_join.near_groups(docs, words=4, percent=85).collect()) == ordered(wanted)
    assert ngram_join.near_groups(nothing).count() == 0


def test_repeated_strings(docs, rows, nothing):
    size, seen = repeated_text.LENGTH, Counter()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, data in texts:
        seen.update(data[i:i + size] for i in range(len(data) - size + 1))
    wanted = []
    for key, data in texts:
        hit = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i:i + size]] > 1:
                hit[i:i + size] = b"\1" * size
        spans = sum(h and not before for before, h in zip(b"\0" + hit, hit))
        wanted.append((key, len(data), sum(hit), spans, bytes(b for b, h in zip(data, hit) if not h)))
    assert ordered(repeated_text.remove_repeats(docs).collect()) == ordered((*w[:4], bytearray(w[4])) for w in wanted)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_contamination(spark, docs, rows, nothing):
    passage = rows[45][1].split()
    items = [(1, " ".join(passage[:30])), (1, " ".join(passage[:30])), (2, "x"), (3, None), (4, "…!"), (5, "never seen in any text"), (6, rows[0][1].upper())]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = defaultdict(set)
    for key, text in items:
        words = pattern.findall(low(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            cut[tuple(words[i:i + size])].add(str(key))
    wanted = []
    for key, text, *_ in rows:
        words, hit, found = pattern.findall(low(text)), set(), set()
        for size in {len(w) for w in cut}:
            for i in range(len(words) - size + 1):
                if own := cut.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        wanted.append((key, len(words), len(hit), sorted(found)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 100):  # all items at once, and in blocks
        assert ordered(contamination(docs, tests, block_bytes=block_bytes).drop("row").collect()) == ordered(wanted)
    assert contamination(nothing, tests).count() == 0
    assert contamination(docs, tests.limit(0)).where("n_hit > 0").count() == 0


def test_proximity(spark):
    texts = spark.createDataFrame([(1, 1, "a b c d e f"), (2, 2, "a b c x y")], "row long, key long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").select("item_id", term_hashes("text").alias("terms"))
    local = [(2, np.array(r.terms, np.int64).view(np.uint64)) for r in items.collect()]
    tests = windows(items, 2)
    assert {r.row for r in proximity_matches(index_runs(texts, local), tests, 0).collect()} == {1, 2}
    assert proximity_matches(index_runs(texts, local), tests, 0).where(F.col("off") != 0).count() == 0


def test_proximity_of_altered_copies(spark):
    item = [f"w{i}" for i in range(13)]
    copies = [item, item[:6] + ["new"] + item[6:], item[:6] + item[7:], item[:6] + ["new"] + item[7:], item[:1] + ["new"] + item[2:], item[:4] + ["other"] * 9]
    texts = spark.createDataFrame([(i, i, " ".join(["before", *c, "after"])) for i, c in enumerate(copies)], "row long, key long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").select("item_id", term_hashes("text").alias("terms"))
    local = [(13, np.array(r.terms, np.int64).view(np.uint64)) for r in items.collect()]
    for slop, wanted in ((0, {0}), (1, {0, 1, 2, 3, 4}), (2, {0, 1, 2, 3, 4})):
        assert {r.row for r in proximity_matches(index_runs(texts, local, slop), windows(items), slop).collect()} == wanted


def test_sketches_tell_large_sets_apart(spark):
    rng = np.random.default_rng(1)
    whole = rng.integers(-2**63, 2**63 - 1, 2400)
    sets = [whole[:2000], whole[50:2050], whole[400:2400]]  # shares of the first set: 95 % and 67 %
    sketches = ngram_join._sketches(np.concatenate(sets), np.array([0, 2000, 4000, 6000])).to_pylist()
    rows = spark.createDataFrame([(i, sketches[0], s) for i, s in enumerate(sketches)], "i int, x array<long>, y array<long>")
    rows = rows.withColumns({f"short_{c}": ngram_join.short_sketch(c) for c in "xy"})
    bound = ngram_join.may_differ(F.lit(2000), F.lit(2000), 80)
    assert {r.i for r in rows.where(ngram_join.sketches_allow("x", "y", bound)).collect()} == {0, 1}


def test_sets_that_share_many_columns_meet_once(spark):
    held = {1: range(100), 2: range(100), 3: [*range(-40, 0), *range(90, 100)], 4: [99]}  # 3 shares none of its first columns, 4 has too few
    columns = spark.createDataFrame([(i, 100, i, g, 1) for i, grams in held.items() for g in grams], "set_id long, n long, group long, gram long, columns long")
    sketches = spark.createDataFrame([(i, [0] * (ngram_join.SKETCH_BITS // 64)) for i in held], "set_id long, sketch array<long>")
    found = Counter((r.a, r.b, r.once) for r in ngram_join.meetings(columns, sketches, 80).collect())
    assert found == {(1, 2, True): 1, (1, 3, False): 10, (2, 3, False): 10}


def test_long_texts_near_the_bound(spark):
    """Texts of which neighbours share more than 80 % of their n-grams and others less are one group."""
    words = [f"w{i}" for i in range(1200)]
    texts = [words[i * 60: i * 60 + 700] for i in range(8)] + [[f"v{i}" for i in range(700)], words[:400] + [f"u{i}" for i in range(300)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.near_groups(docs).collect()} == {**dict.fromkeys(range(8), 0), 8: 8, 9: 9}
