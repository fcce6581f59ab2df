"""Small invented documents shared by the corpus tests: plain, odd and repeated rows."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, n: int) -> str:
    """Invented prose of ``n`` words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeiou") + r.choice("bdlmnrst") for _ in range(r.randint(1, 4))) for _ in range(n))


#: (doc_id, text): nulls, blanks, one very long text, exact copies, repeated ids and rows.
ODD_ROWS = [(None, None), (None, "a b c"), (1, None), (2, ""), (3, " \t\n\x0b\f\r "), (4, "one"), (4, "one"), (4, "other text"),
            (5, prose(5, 60)), (6, prose(5, 60)), (7, prose(7, 30_000)), (8, "éè 中文 \U0001f600 x"), (9, "x" * 5000)]


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """``ODD_ROWS`` as a stored table, with extra columns named like ones that the jobs add."""
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    rows = [(i, t, "en" if i else None, f"s{i % 2}" if i else None, -k, "extra") for k, (i, t) in enumerate(ODD_ROWS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_address long, size string") \
        .repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id = -1")
