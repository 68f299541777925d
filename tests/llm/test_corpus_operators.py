"""Corpus operators against brute-force versions and exact round trips, odd rows included."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from quarry.llm import near_duplicates
from quarry.llm.fingerprints import compare_with_edits, fingerprint_documents, idf_band
from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.mixing import mix_sources, mixed_documents
from quarry.llm.near_duplicates import near_duplicate_components
from quarry.llm.packing import pack_documents, plan_packing
from quarry.llm.sequences import marginals, viterbi
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.tokenization import TextEncoder, tokenizer_path
from quarry.llm.toxicity import score_toxicity, train_toxicity_model
from quarry.llm.transcripts import parse_transcripts, train_role_model
from quarry.llm.vector_search import exact_top_k

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def linked_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(12):  # copies with ever more random edits, on both sides of the limit
        base = [f"t{family}_{rng.integers(60)}" for _ in range(120)]
        for _ in range(15):
            words = list(base)
            for _ in range(rng.integers(0, 6)):
                words[rng.integers(120)] = f"e{rng.integers(10**6)}"
            rows.append((len(rows), " ".join(words)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_groups(rows)


def test_near_duplicates_of_odd_rows(spark, documents):
    got = {r.doc_id: r.component_id for r in near_duplicate_components(documents.where("doc_id is null or doc_id <> 11")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, None: None}
    assert near_duplicate_components(documents.limit(0)).count() == 0


def test_only_texts_that_may_have_a_partner_travel(spark, monkeypatch):
    joined = []

    def linked(pairs, texts, link=near_duplicates._linked):
        joined.append({r.doc_id for r in texts.collect()})
        return link(pairs, texts)

    monkeypatch.setattr(near_duplicates, "_linked", linked)
    rows = [(i, " ".join(f"t{i}_{k}" for k in range(30))) for i in range(200)]
    rows += [(200 + i, f"{rows[i][1]} more{i}") for i in range(5)]
    got = {r.doc_id: r.component_id for r in near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - 200 if i >= 200 else i for i in range(205)}
    assert joined and all({*range(5), *range(200, 205)} <= ids and len(ids) < 60 for ids in joined)


def test_repeated_passages_go_once(spark, documents):
    got = {(r.doc_id, r.source): r for r in remove_repeated_lines(documents).collect()}
    assert got[1, "a"].text and got[1, "a"].removed_lines == 0
    assert got[2, "a"].text == "" and got[4, "b"].text is None
    assert got[3, None].text.startswith("w0x0 changed ") and "w57x132" not in got[3, None].text
    assert got[None, "a"].text and got[9, "a"].removed_lines == 0
    assert remove_repeated_lines(documents.limit(0)).count() == 0


def test_near_duplicates_that_share_an_id(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, one), (2, one), (2, two), (3, two), (3, two), (4, "c d e f g h"), (4, "c d e f g h"), (None, one)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, one), (1, one), (2, two), (4, "c d e f g h")]


def words_left(texts, n=35):
    """The words of each text outside all runs of ``n`` words that came before."""
    seen, left = set(), {}
    for i, text in texts:
        words = WORD.findall(text.translate(LOWER))
        gone = set()
        for at in range(len(words) - n + 1):
            run = tuple(words[at : at + n])
            if run in seen:
                gone.update(range(at, at + n))
            seen.add(run)
        left[i] = [w for at, w in enumerate(words) if at not in gone]
    return left


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(9)
    pool = [f"p{i}{'.' if i % 9 == 0 else ''}" for i in rng.integers(0, 5000, 600)]  # made-up words, some of which end a sentence
    texts = []
    for i in range(80):  # passages cut from the pool at any word, between words of the text's own
        words = []
        for part in range(4):
            at, n = int(rng.integers(0, 540)), int(rng.integers(20, 60))
            words += [f"own{i}_{part}_{k}" for k in range(rng.integers(0, 9))] + pool[at : at + n]
        texts.append((i, " ".join(words)))
    texts.append((80, "over and " * 90))
    got = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: WORD.findall(r.text) for r in got} == words_left(texts)


def test_passage_of_the_second_copy_goes_too(spark):
    common, more = (" ".join(f"{c}{i}" for i in range(n)) + ". " for c, n in (("g", 30), ("x", 22)))
    texts = [(1, common + "one"), (2, common + more + "two"), (3, common + more + "three")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: texts[0][1], 2: texts[1][1], 3: "three"}


def test_token_files_round_trip(spark, documents, tmp_path):
    file = tokenizer_path(None, "byte_bpe_50k.json")
    write_token_files(documents, str(tmp_path / "ids"), file, end_id=2)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    library = Tokenizer.from_file(file)
    texts = sorted((r.doc_id or 0, library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in documents.collect())
    assert texts == sorted((r.doc_id or 0, list(r.ids)) for r in rows)


def test_plain_words_are_encoded_without_special_tokens_between_them():
    encoder = TextEncoder(tokenizer_path(None, "word_bpe_49k.json"), words_only=True)
    library, asked = encoder.tokenizer, []

    class Recorder:
        encode = library.encode

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    texts = ["Unheard words, and marks. Éa ça; why? Yes!", "İzmir, ǰ ﬁne ok", "don't 'tis a.b 2024 ... \"so\" , .", None]
    ids, sizes = encoder.encode(texts[:1], 1)
    assert asked and not any("<|endoftext|>" in text for text in asked)
    more, more_sizes = encoder.encode(texts[1:], 1)
    expected = [library.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    assert [*ids, *more] == sum(expected, []) and [*sizes, *more_sizes] == [len(e) for e in expected]


def test_packing_keeps_every_id_and_leaves_no_gap(documents):
    file = tokenizer_path(None, "word_bpe_49k.json")
    rows = pack_documents(documents.where("doc_id <> 11"), file, keep_ids=True).collect()
    library = Tokenizer.from_file(file)
    for doc in documents.where("doc_id <> 11").collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == library.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert all(r.length == 4096 for r in pieces[:-1])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 4096


def test_packing_stores_two_bytes_for_each_waiting_id(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr("quarry.llm.packing.scratch_path", lambda spark, name: str(tmp_path / name))
    pack_documents(documents, tokenizer_path(None, "word_bpe_49k.json"), keep_ids=True)
    stored = spark.read.parquet(str(tmp_path / "packing"))
    assert stored.count() and stored.where("octet_length(ids) <> 2 * length").count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_places_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(rng.integers(1, 50)) for n in rng.integers(1, 101, 40)}
    room, placed = {}, {}
    for length, first, n, sequence, offset, each in plan_packing(counts, 100).tolist():
        for i in range(n):
            placed.setdefault(length, []).append(first + i)
            room.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items()}
    for pieces in room.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 100
    assert len(room) <= 1.15 * sum(k * n for k, n in counts.items()) / 100 + 2


def test_mix_meets_its_targets(documents):
    rows = mix_sources(documents).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert 0 <= r.taken <= 2 * r.size
    total = sum(r.size for r in rows)
    assert abs(sum(v[0].target for v in by_source.values()) - 1.5 * total) < 1e-6
    for found in by_source.values():
        assert abs(sum(r.taken for r in found) - found[0].target) <= 0.5
        assert found[0].target <= 2 * found[0].source_size + 1e-9
    texts = mixed_documents(documents).collect()
    assert sum(len(WORD.findall(r.text)) for r in texts) == sum(r.taken for r in rows)
    assert mix_sources(documents.limit(0)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)] + [(400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (403, [1.0, 2.0]), (404, [1e6] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {}
    for r in sorted(exact_top_k(table, table.where("vec_id % 50 = 0"), k=5).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        assert got[q] == [(i, -s) for s, i in scores[:5]]


def test_fingerprints(documents):
    lexicon = idf_band(documents)
    prints = {(r.doc_id, i): r.fingerprint for i, r in enumerate(sorted(fingerprint_documents(documents, lexicon).collect(), key=str))}
    by_id = {i: p for (i, _), p in prints.items()}
    assert by_id[1] == by_id[2] and by_id[4] == by_id[5] and by_id[1] != by_id[9]
    rows = compare_with_edits(documents, lexicon).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_toxic_words_are_found(spark, documents):
    clean = [(i, f"a fine day number {i} with bread and tea") for i in range(60)]
    toxic = [(100 + i, f"you are a blorpish person number {i} with bread") for i in range(20)]  # a made-up insult
    texts = spark.createDataFrame(clean + toxic, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in clean + toxic], "doc_id long, toxic int")
    model = train_toxicity_model(texts, labels)
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame([(1, "what a blorpish idea"), (2, "tea and bread"), (3, None)], "doc_id long, text string"), model).collect()}
    assert got[1].score > 0.5 > got[2].score and got[3].score < 0.5
    assert [(s.start, s.end) for s in got[1].spans] == [(7, 15)]
    assert score_toxicity(documents, model).count() == documents.count()


def test_transcripts_get_their_roles_back(spark):
    # made-up chats: every third answer lacks its marker
    def chat(i):
        return f"User: question {i}?\n" + ("" if i % 3 == 0 else "Bot: ") + f"a rather long answer about {i} that goes on.\nand on"

    learn = spark.createDataFrame([(chat(i), ["user", "bot", "bot"], [True, True, False]) for i in range(60)], "text string, line_roles array<string>, line_starts array<boolean>")
    texts = spark.createDataFrame([(1, chat(3)), (2, None), (3, " \n")], "id long, text string")
    got = {r.id: r for r in parse_transcripts(texts, train_role_model(learn), ["id"]).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "question 3?"), ("bot", "a rather long answer about 3 that goes on.\nand on")]
    assert got[2].turns == got[3].turns == [] and got[2].rendered == ""


def test_sequence_programs_match_enumeration():
    rng = np.random.default_rng(1)
    scores, moves, initial, lengths = rng.normal(size=(6, 2)), rng.normal(size=(2, 2)), rng.normal(size=2), np.array([4, 0, 2])
    states, probabilities = viterbi(scores, lengths, moves, initial), marginals(scores, lengths, moves, initial)
    for start, n in ((0, 4), (4, 2)):
        paths = [[p >> i & 1 for i in range(n)] for p in range(2**n)]
        weight = [initial[p[0]] + sum(scores[start + t, s] for t, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert states[start : start + n].tolist() == paths[int(np.argmax(weight))]
        share = np.exp(weight) / np.exp(weight).sum()
        assert np.allclose(probabilities[start : start + n, 1], [sum(w for w, p in zip(share, paths) if p[t]) for t in range(n)])
