"""Small made-up documents with the odd cases every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, kept string"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """NULL, empty, blank-only, repeated, near-equal, non-ASCII and very long texts."""
    pick = random.Random(7)
    words = ["ant", "Bee", "cat", "dög", "elk,", "fox", "gnu", "hen.", "ibis", "jay", "kea", "lynx", "猫", "𝒳"]
    prose = [" ".join(pick.choice(words) + str(pick.randrange(90)) for _ in range(n)) for n in (3, 60, 60, 120, 400)]
    edited = prose[3].replace(" ", "\n", 5) + " end"
    texts = [None, "", " \t\n", "one", "one two", "one two three", *prose, prose[1], prose[2], prose[2], edited,
             "same line\n" * 40, "A! B! " * 300, "x" * 30_000, prose[4] + "\n" + prose[3], " ".join(prose * 20)]
    return texts


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The texts as a table of documents whose extra columns clash with names in results."""
    rows = [(i * 3, text, None if i % 5 == 0 else "en", [None, "b", "a", "c"][i % 4], None, "size", None)
            for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_docs(docs):
    """Every row twice, and one row without any value."""
    nothing = docs.sparkSession.createDataFrame([(None,) * 7], SCHEMA)
    return docs.unionAll(docs).unionAll(nothing)


def texts_by_id(frame) -> dict:
    return {row["doc_id"]: row["text"] for row in frame.select("doc_id", "text").collect()}
