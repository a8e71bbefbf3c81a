"""Made-up documents for the tests: invented words, personal data and secrets."""

from __future__ import annotations

import random

import pytest

SPICE = ["jo.doe+x@mail.example.com,", "a@b.c@d.ef", "10.0.0.255", "300.1.2.3.4", "1..2.3.4.5",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567.", "+1", "++12345678",
         "password = hunter2secret", 'API_KEY:"abc123"', "token=abc", "AKIA" + "ABCD2345" * 2 + "X",
         "deadbeef" * 4, "é+0123456789 12", "paſſword=longvalue", "https://u:pw@host.example/x"]


def made_up_texts(count: int = 60, seed: int = 1) -> list[str | None]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    shared = " ".join(pick.choices(words, k=120))
    texts: list[str | None] = [None, "", " \n\t", "one", "aa " * 400, "x" * 1500, shared, shared]
    while len(texts) < count:
        parts = pick.choices(words, k=pick.randint(1, 150)) + pick.sample(SPICE, pick.randint(0, 4))
        pick.shuffle(parts)
        text = "".join(p + pick.choice([" ", " ", "  ", "\n", "\u00a0"]) for p in parts)
        if pick.random() < 0.4:
            at = pick.randrange(len(shared) // 2)
            text += shared[at:at + pick.randint(100, 600)]
        if pick.random() < 0.2:
            text += "\n" + text[:700]
        texts.append(text)
    return texts


@pytest.fixture(scope="session")
def docs() -> list[tuple[int, str | None]]:
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def documents(spark, docs):
    """The documents, with columns whose names the operations use themselves."""
    rows = [(d, t, None if d % 7 == 3 else f"s{d % 4}", "part", d) for d, t in docs]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, part string, size long").repartition(3)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids and rows that repeat."""
    text = "word " * 30 + "end"
    rows = [(None, text), (None, text), (1, text), (1, text), (2, None), (2, "other"), (None, None)]
    return spark.createDataFrame([(d, t, "s") for d, t in rows],
                                 "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
