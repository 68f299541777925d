"""A local Spark session and small tables for the corpus operators."""

from __future__ import annotations

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="quarry-corpus-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with the odd rows that every operator has to take: nulls, blanks, copies, long texts."""
    words = [f"w{i * i % 97}x{i}" for i in range(400)]
    text = " ".join(words[:120]) + ".\n" + " ".join(words[120:200]) + "."
    near = text.replace("w1x1 ", "changed ", 1)
    rows = [
        (1, text, "en", "a"), (2, text, "en", "a"), (3, near, "en", None), (4, None, "en", "b"), (5, "", None, "b"),
        (6, " \n\t", "de", "b"), (7, "Only three Words", "de", "c"), (8, "only three words", "de", "c"),
        (9, " ".join(words[200:]) + " " + "tail " * 9000, "fr", "a"), (10, " ".join(words[250:330]), None, None),
        (11, "a  b   c\n\n é ² <|endoftext|> x y ", "fr", "c"), (11, "the same id again", "fr", "c"), (None, text, "en", "a"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) n_chars", "1 as score", "'x' as size", "2 as component")
