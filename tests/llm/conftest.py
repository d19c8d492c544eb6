from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]").appName("corpus-tests")
        .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Worker processes import the library from the repository, as the tests do.
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    session.sparkContext.environment["PYTHONPATH"] = root
    yield session


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences over a small vocabulary, the same in every run."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéfghilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(400)]

    def text(n: int, seed: int) -> str:
        own = random.Random(seed)
        return " ".join(own.choice(words) + own.choice(["", "", "", ",", ".\n", "."]) for _ in range(n))

    return text


ODD_TEXTS = [None, "", " ", "\n\n", "a", "ß İ Σ", "\x1c\x1d x\x00y", "日本語のテキスト", "é ́", "x" * 9000, "!?" * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Documents with null keys and texts, repeated rows, ties and columns named like outputs."""
    rows = [(k, t, "src") for k, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no key", None), (None, None, None), (3, "\n\n", "src"), (50, prose(400, 1), "a"), (51, prose(400, 1), "a")]
    rows += [(100 + k, prose(30 + 13 * k, k), "b") for k in range(12)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS shard", "'x' AS n_words", "2 AS start", "3 AS simhash", "'y' AS secrets", "4 AS n_tokens")


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.limit(0)
