"""Made-up documents with what corpora hold besides plain text."""

import os
import random
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-corpus-test-")
    s = build_session("tidemark-tests", master="local[8]", shuffle_partitions=8, extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    return s


SCHEMA = "doc_id long, text string, lang string, source string, digest string, row int, shard string, score string"


@pytest.fixture(scope="session")
def rows():
    """Invented words in random order; copies, near copies, a shared passage, periodic, empty, NULL and long texts, a repeated row."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgöé") for _ in range(rng.randint(2, 7))) for _ in range(800)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(60), text(120)
    near = base.split()
    near[50] = "changed"
    texts = [text(rng.randint(1, 90)) for _ in range(40)]
    texts += [base, base, base.upper().replace("Ö", "ö").replace("É", "é"), " ".join(near), text(20) + " " + passage + " " + text(9), passage + " " + text(30), text(5) + "\n" + passage]
    texts += ["ab " * 400, "", None, " \t\n", "x", "x", "123 !?", text(20_000)]
    out = [(i, t, ["de", "fr", None][i % 3], ["b", "a", None][i % 3]) for i, t in enumerate(texts)]
    return out + [out[3], (None, "without an id " + text(8), None, "a")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "d", 1, "s", "t") for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
