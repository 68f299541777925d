"""Prefix token counts against the tokenizers library, which encodes every beginning anew."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.token_counts import PrefixCounter, characters_within, count_tokens
from quarry.llm.tokenization import tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
# made-up fragments that tokenizers cut in unusual places
PARTS = [" ", "  ", "\n", "\t", "\r\n", "　", "\x1c", "the", " then", "'re", "'l", "''s", "é", "日本", "👍🏽", "½", "1234", "!!", "---", "<|endoftext|>", "<|endof", "|>", "x" * 40]


def encoded(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=4))
def test_every_prefix_has_the_count_of_its_own_encoding(texts):
    path = tokenizer_path(None, BYTE_BPE)
    tokenizer, counter = Tokenizer.from_file(path), PrefixCounter(path)
    counts, lengths = counter.prefix_counts(texts)
    expected = [encoded(tokenizer, text[:i]) for text in texts for i in range(len(text) + 1)]
    assert counts.tolist() == expected
    assert lengths.tolist() == [len(text) + 1 for text in texts]


def test_token_counts_of_odd_rows(spark, documents):
    path = tokenizer_path(None, BYTE_BPE)
    tokenizer = Tokenizer.from_file(path)
    kept = F.when(characters_within("prefix_tokens", 7) > 0, characters_within("prefix_tokens", 7)).otherwise(0)
    got = count_tokens(documents, path).select("doc_id", "n_bytes", "n_tokens", kept.alias("kept")).collect()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == sorted((str(r.doc_id), len(r.text.encode()), encoded(tokenizer, r.text)) for r in texts)
    by_id = {r.doc_id: r.text for r in texts if r.doc_id != 11}
    for row in got:
        if row.doc_id in by_id:
            text = by_id[row.doc_id]
            assert encoded(tokenizer, text[: row.kept]) <= 7
            assert all(encoded(tokenizer, text[:i]) > 7 for i in range(row.kept + 1, min(len(text), row.kept + 30) + 1))
    assert count_tokens(documents.limit(0), path).count() == 0
