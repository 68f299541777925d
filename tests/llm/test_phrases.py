"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from quarry.llm.phrases import COLLOCATIONS_SQL, collocations


def expected(rows, min_count, max_words=5, top=2000):
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        n = sum(a for phrase, a in seen.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in seen.items() if a >= min_count}
        inside = Counter()
        for phrase, a in frequent.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i : i + k]] = max(inside[phrase[i : i + k]], a)
        found = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and inside[phrase] < a:
                score, _, left, right = min((1000 * a * n // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences of few words, so that many phrases repeat, with odd marks and spaces between them."""
    rng = random.Random(3)
    words = ["a", "b", "Cé", "cé", "the", "The", "x's", "日本", "e-f", "ﬁ"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [("one fixed passage of words", "en")] * 40 + [(None, "en"), ("", None), (" \n ", "fr"), ("word " * 3000, "fr")]


@pytest.mark.parametrize("sample_share", [1, 8, 10**9])
def test_equals_counting_everything(spark, texts, sample_share):
    documents = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, n int, phrase string")
    got = collocations(documents.repartition(3), min_count=12, top=50, sample_share=sample_share)
    assert sorted(tuple(r) for r in got.collect()) == expected(texts, 12, top=50)


def test_no_documents(spark, documents):
    assert collocations(documents.limit(0)).count() == 0
    assert collocations(documents.where("text is null")).count() == 0


def test_statement_of_the_same_result(spark, texts):
    rows = texts * 4
    documents = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    con = duckdb.connect()
    con.register("documents", documents.toArrow())
    assert sorted(con.execute(COLLOCATIONS_SQL).fetchall()) == sorted(tuple(r) for r in collocations(documents).collect())
