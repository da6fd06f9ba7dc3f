"""Small made-up tables with odd rows for the corpus operators."""

import random

import pytest

LETTERS = ["ba", "ko", "ri", "tu", "ne", "sol", "mar", "fin"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(LETTERS, k=pick.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list:
    """(doc_id, text): ordinary, empty, null, repeated, very long and nearly equal texts."""
    plain = [(i, prose(i, 30 + 7 * i)) for i in range(20)]
    long = prose(99, 60_000)
    return plain + [(20, plain[3][1]), (21, plain[3][1] + " end"), (5, plain[5][1]), (22, ""), (23, None),
                    (None, "no id here"), (None, None), (24, long), (25, " \n\t "), (26, "one"),
                    (27, "AÉ ß 日本 <|endoftext|> x  y\n\nz"), (28, long + " more"), (29, "x" * 5000)]


@pytest.fixture()
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, 1, "a", [0], "s" if i else None, *range(6)) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, row string, spans array<int>, "
                                       "source string, id int, junk int, toxic int, count int, kept int, `my-col` int")


@pytest.fixture()
def no_docs(docs):
    return docs.limit(0)
