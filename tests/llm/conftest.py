"""Small documents made up for these tests, with the odd cases every operator must take."""

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "ti"]


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    shared = prose(99, 40)
    return {
        1: None, 2: "", 3: "   \n\t ", 4: "x", 5: prose(1, 60), 6: prose(1, 60), 7: prose(1, 60) + " end",
        8: f"{prose(2, 20)} {shared} {prose(3, 20)}", 9: f"{shared} {prose(4, 10)}", 10: "ab " * 400,
        11: prose(5, 30000), 12: "É中文 😀 ½ ΟΔΟΣ  a b  \x1c c", 13: "!!! ### 123 456", 14: prose(2, 20).upper(),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names the operators also use."""
    rows = [(i, t, None if i % 3 else "en") for i, t in odd_texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.withColumns({c: F.lit(1) for c in ("key", "doc", "spans", "fingerprint", "n", "contamination", "token_ids", "found")}).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
