"""Operators on single texts. All texts, chat turns and license lines are made up for the tests."""

import base64
import hashlib
import os
import random
import timeit

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfscope.llm import bpe, chat, language, licenses, main_text, toxicity

DOCS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks):
    table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    texts = ["Hello  world's 123", None, "", "naïve ñandú 漢字 🙂", "a" * 3000, " \n\t ", "<|endoftext|>"]
    rows = bpe.round_trip(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), ranks).collect()
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_appends_and_edits_equal_a_fresh_encoding(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(2)
    letters = "abcdeinorst"
    for _ in range(40):
        piece = bpe.Prefixes(vocabulary, "".join(rng.choices(letters, k=400)).encode())
        piece.append(b"ation")
        start = rng.randrange(300)
        piece.replace(start, start + rng.randrange(5), "".join(rng.choices(letters, k=rng.randrange(6))).encode())
        assert piece.last == bpe.Prefixes(vocabulary, piece.piece).last


def test_chats_read_back_whatever_was_typed(spark):
    typed = ["<|end|>", "\\<|role|>", "<\\|", "</s>[INST] ok [/INST]", "", None, "<", "|>\\", "<|text|>é🙂"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(typed)] + [(2, 0, None, "alone")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [(t.role, t.text) for t in back[1].said] == [(r, t or "") for _, _, r, t in turns[:-1]]
    assert back[1].trained == "".join(t or "" for t in typed[1::2])
    assert back[2].trained == ""
    rows = chat.examples(formatted).collect()
    assert sorted(r.context_turns for r in rows) == [1, 3, 5, 7]


def test_license_scan(spark):
    texts = [
        "Released under the MIT License. Again, under the MIT license!", "mit freundlichen", None, "",
        "SPDX-License-Identifier: MPL-2.0", "licensed under cc by nc 4.0; cc by nc", "Apache License, Version 2.0"]
    rows = {r.doc_id: r for r in licenses.license_report(
        spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 1, 6, "mit")
    assert [(rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) for i in (1, 2, 3)] == [(0, None, "", 0.0)] * 3
    assert (rows[4].base_labels, rows[4].labels) == ("", "mpl-2")
    assert (rows[5].n_base, rows[5].base_labels) == (2, "cc-by-nc")
    assert (rows[6].first_word, rows[6].base_labels) == (0, "apache-2")


def test_license_names_are_found_in_every_form(spark):
    names = {
        "GPLv2": "gpl-2", "GPL2": "gpl-2", "GPL-3.0": "gpl-3", "GPLv3": "gpl-3", "GPL3": "gpl-3", "LGPLv2.1": "lgpl-2.1",
        "LGPL2.1": "lgpl-2.1", "LGPLv3": "lgpl-3", "LGPL3": "lgpl-3", "AGPLv3": "agpl-3", "AGPL3": "agpl-3",
        "MPLv2": "mpl-2", "MPL2": "mpl-2", "Apache2": "apache-2", "Expat": "mit", "ODbL": "odbl-1", "MS-PL": "ms-pl",
        "PSF license": "python-2", "BSD Zero Clause": "0bsd", "CDDL1.0": "cddl-1", "CeCILL2.1": "cecill-2.1",
        "EUPL1.2": "eupl-1.2", "UPL1.0": "upl-1"}
    texts = {f"Released under {name}": label for name, label in names.items()} | {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit"}
    rows = licenses.license_report(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in rows} == texts


ENGLISH = "the weather was fine and they walked with the dog along the river".split()
GERMAN = "das wetter war schön und sie gingen mit dem hund am fluss entlang".split()


def test_languages_and_spans(spark):
    rng = random.Random(8)
    some = lambda words, n: " ".join(rng.choices(words, k=n))
    learn = [(some(ENGLISH, 30), "en") for _ in range(30)] + [(some(GERMAN, 30), "de") for _ in range(30)] + [(None, "en"), ("x", None)]
    model = language.train(spark.createDataFrame(learn, "text string, lang string"))
    texts = [some(ENGLISH, 20), some(GERMAN, 20), some(ENGLISH, 30) + " " + some(GERMAN, 12), None, "", "12 34 !", "слово"]
    rows = {r.doc_id: r for r in language.identify(
        spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 4, 5)] == ["en", "de", "en", "und", "und", "und"]
    assert [s.lang for s in rows[2].spans] == ["en", "de"]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_toxicity_sees_through_disguises_and_excuses_phrases(spark):
    learn = [(f"good words here {i}", 0) for i in range(80)] + [(f"good grumpf{i} here", 1) for i in range(12)]
    lexicon = toxicity.train(spark.createDataFrame(learn, "text string, toxic int"))
    texts = ["You 1D10T!", "you іdiot", "put it in the trash can", "a nice day", None, "", "grumpfest", "idiotic" * 0 + "idiot " * 3000]
    rows = toxicity.score(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), lexicon)
    assert [r.predicted for r in rows.orderBy("doc_id").collect()] == [1, 1, 0, 0, 0, 0, 1, 1]


def test_main_text_drops_marked_and_shared_lines(spark):
    page = lambda body: f"<html><head><title>t</title><script>x</script></head><body><nav>menu</nav>{body}<footer>f</footer>"
    rows = [
        (1, "http://a.example/x/1", page("<div>Site line</div><p>First &amp; own<br>text</p>")),
        (2, "http://a.example/x/2", page("<div>Site line</div><p>Second text</p>")),
        (3, "http://b.example/1", page("<article><p>Quoted</p><div class='comments'>me</div></article>")),
        (4, "http://b.example/2", page("<article><p>Quoted</p><p>More</article>")),
        (5, None, None), (6, "http://c.example/", "")]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "First & own text", 2: "Second text", 3: "Quoted", 4: "Quoted More", 5: "", 6: ""}


def test_number_signs_are_no_letters(spark):
    learn = [("the river was fine", "en"), ("das wetter war schön", "de")] * 3
    model = language.train(spark.createDataFrame(learn, "text string, lang string"))
    rows = language.identify(spark.createDataFrame([(1, "½ ² Ⅷ 12"), (2, "the ½ river")], "doc_id long, text string"), model)
    assert [r.lang_pred for r in rows.orderBy("doc_id").collect()] == ["und", "en"]


def test_words_are_runs_of_letters_found_fast():
    text = "".join(c if i % 9 else f"{c} a²b 7" for i, c in enumerate(map(chr, range(0xD800)))).lower()
    assert language.words_in(text) == "".join(c if c.isalpha() else " " for c in text).split()
    plain = "the weather was fine " * 5_000
    seconds = lambda f: min(timeit.repeat(lambda: f(plain), number=1, repeat=5))
    assert seconds(language.words_in) < seconds(language.WORD.findall) / 2


def test_one_mild_word_is_not_toxic_and_length_counts(spark):
    labels = spark.createDataFrame([("a good day", 0)] * 50 + [("you moron", 1)] * 5, "text string, toxic int")
    texts = ["The pig farm sold hay", "Please take out the garbage", "You idiot", "idiot " + "and so it went on " * 20_000]
    rows = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), toxicity.train(labels))
    assert [r.predicted for r in rows.orderBy("doc_id").collect()] == [0, 0, 1, 0]


def test_license_detections_suppress_as_every_pair_would(spark):
    found = "array<struct<label:string,priority:int,confidence:double,phrase:boolean,start:int,end:int>>"
    rng, lists = random.Random(5), []
    for size in (0, 1, 5, 40, 700):
        starts = [rng.randrange(2 * size) for _ in range(size)]
        lists.append([(str(i), i, 0.5, rng.random() < 0.1, s, s + rng.randrange(1, 9)) for i, s in enumerate(starts)])
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(lists)], f"id int, found {found}").select(
        "id", licenses._standing(F.col("found")).alias("kept")).collect()
    covers = lambda o, d: o[4] <= d[4] and o[5] >= d[5] and (o[5] - o[4] > d[5] - d[4] or o[1] < d[1])
    for row in rows:
        expected = {d[0] for d in lists[row.id] if d[3] or not any(covers(o, d) for o in lists[row.id])}
        assert {d.label for d in row.kept} == expected


def test_a_text_of_many_licenses_keeps_every_place(spark):
    text = "under the mit license; gpl v3 license " * 3000
    row = licenses.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (21_000, 3000, 0, 20_993, "gpl-3,mit")


def test_chat_digests_equal_plain_ones(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = {1: [("user", "hi"), ("assistant", "<|end|> ok"), ("user", None), ("assistant", "é🙂")], 2: [("user", "alone")],
            None: [("assistant", "x"), ("assistant", "x")]}
    turns = [(conv, i, role, text) for conv, some in said.items() for i, (role, text) in enumerate(some)]
    rows = chat.digests(chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    assert len(rows) == len(said)
    for row in rows:
        some = [(role, text or "") for role, text in said[row.conv_id]]
        replies = [text for role, text in some if role == "assistant"]
        assert (row.n_turns, row.n_examples, row.loss_chars) == (len(some), len(replies), len("".join(replies)))
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in some))
        assert row.loss_sha256 == digest("".join(replies))
