"""Small tables for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                        StructField("lang", StringType()), StructField("source", StringType()),
                        StructField("n_chars", LongType())])


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny and long texts, copies, near copies and a shared passage."""
    base, passage = words(1, 120), words(2, 60)
    near = [*base[:-1], "changed"]
    lines = "\n".join(" ".join(words(s, 6)) for s in range(10, 18))
    return [None, "", "  \n\t ", "one", "One.", " ".join(base), " ".join(base), " ".join(near),
            " ".join(words(3, 40) + passage + words(4, 40)), "\n".join(words(5, 30) + passage),
            " ".join(["again"] * 90), lines, "first line\n" + lines + "\n\nlast line", "é漢字   \U0001f600, it's",
            " ".join(words(6, 6000)), "a  b   c ", "x\x0by\x1cz"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    rows = [(i, t, None, "s", None if t is None else len(t)) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
