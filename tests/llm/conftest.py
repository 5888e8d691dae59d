import random

import pytest

#: Made-up vocabulary of the made-up documents below.
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("ban", "dor", "fel", "gim", "hus", "jet", "lin")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts with copies, near copies, shared passages, odd spacing, and null, empty, tiny and long ones."""
    passage = prose(999, 60)
    rows = {i: prose(i, 40 + 7 * i) for i in range(30)}
    rows |= {30: rows[5], 31: rows[5], 32: rows[6] + " extra", 33: passage + "\n" + prose(33, 20), 34: prose(34, 20) + "\n" + passage}
    rows |= {35: None, 36: "", 37: " \t\n ", 38: "Éa", 39: "ab " * 300, 40: prose(40, 9_000), 41: "x" * 450, 42: "Ünï\x0bcödé  a\r\nb"}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with one row repeated, a null source and a column whose name an operator uses."""
    rows = [(i, t, None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}", "x") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, score string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
