"""Which signs count as letters, and which rows teach the language and role models."""

from __future__ import annotations

from quarry.llm.language import identify_languages, train_language_model
from quarry.llm.transcripts import parse_transcripts, train_role_model

ENGLISH = "the river runs through the old town and the people walk along it"
GERMAN = "der Fluss läuft durch die alte Stadt und die Leute gehen an ihm entlang"


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    rows = [(i, ENGLISH, "en") for i in range(200)] + [(1000, GERMAN, "de"), (1001, GERMAN, None), (None, GERMAN, "xx"), (1002, None, "yy")]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=5)
    assert model.languages == ["de", "en"]


def test_number_signs_are_no_letters(spark):
    known = spark.createDataFrame([(1, ENGLISH, "en"), (2, GERMAN, "de")], "doc_id long, text string, lang string")
    model = train_language_model(known)
    asked = [(1, "½ ² Ⅷ ① 12"), (2, None), (3, ""), (4, "die Leute½gehen² durch die Stadt"), (5, "the people walk")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model)
    rows = {r.doc_id: (r.lang_pred, r.score, sum(s.n_words for s in r.spans)) for r in found.collect()}
    assert rows == {1: ("und", 0.0, 0), 2: ("und", 0.0, 0), 3: ("und", 0.0, 0), 4: ("de", 1.0, 6), 5: ("en", 1.0, 3)}


def test_roles_are_learned_from_different_transcripts(spark):
    # made-up chat turns
    chat = "User: hello there\nAssistant: hi, how can I help\nUser: tell me a story\nAssistant: once upon a time"
    other = chat.replace("a story", "a joke")
    roles = ["user", "assistant"] * 2
    labelled = spark.createDataFrame([(chat, roles, [True] * 4)] * 50 + [(other, roles, [True] * 4), (None, None, None)], "text string, line_roles array<string>, line_starts array<boolean>")
    model = train_role_model(labelled, sample=2)
    asked = spark.createDataFrame([(None, "User: good morning\nAssistant: good morning to you"), (7, None)], "conv_id long, text string")
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in parse_transcripts(asked, model, ["conv_id"]).collect()}
    assert turns == {None: [("user", "good morning"), ("assistant", "good morning to you")], 7: []}
