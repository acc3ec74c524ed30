"""The text operators against plain versions of what they compute, on small made-up tables.

Passwords, keys and damaged texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import (byte_bpe, class_model, decontamination, language_id, licenses, line_rules, secret_scan,
                           token_files, warc)

DOCS = "doc_id long, text string, source string, row_no int, kind string"
ODD = [None, "", " ", "\n\n", "x", "Été à  Paris.\r\nfoo \t bar ", "a" * 3000, "don't 'll 12345 \x01   　 end ", "-" * 200 + "\n" + "ab " * 900]


def table(spark, texts):
    """``texts`` with a null and a repeated id and columns whose names clash with those of the operators."""
    rows = [(i if i else None, t, "host", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


def made_up_texts(n, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioubcdfgé", k=draw.randint(2, 9))) for _ in range(400)]
    return [" ".join(draw.choices(words, k=draw.randint(60, 150))) for _ in range(n)]


def test_byte_bpe_gives_the_ids_of_the_library(spark):
    import tiktoken

    ranks = byte_bpe.rank_file()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.coder(ranks).ranks, special_tokens={})
    docs = table(spark, ODD + made_up_texts(20))
    tokens = byte_bpe.encode(docs, ranks)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.decode(tokens.withColumn("ids", tokens["token_ids"]), ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert r.decoded.decode() == texts[r.doc_id]
    apart = {r.doc_id: bytes(r.token_ids) for r in tokens.collect()}
    for r in byte_bpe.encode_and_decode(docs, ranks).collect():
        assert bytes(r.token_ids) == apart[r.doc_id]
        assert r.decoded.decode() == texts[r.doc_id]


def test_token_files_keep_order_and_find_damage(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = token_files.tokenizer_file()
    library = Tokenizer.from_str(tokenizer)
    texts = ODD + made_up_texts(30)
    docs = table(spark, texts).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = f"{tmp_path}/tokens"
    token_files.write_tokens(docs, tokenizer, path)
    rows = token_files.read_tokens(spark, path).orderBy("part", "number", "position").collect()
    assert [r.doc_id for r in rows] == list(range(1, len(texts)))
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
    assert {r.doc_id for r in token_files.read_tokens(spark, path, [3, 20]).collect()} == {3, 20}
    content = bytearray(token_files.read_files(spark, path).first().content)
    content[20] ^= 255
    with pytest.raises(Exception):
        list(token_files.read_ids(bytes(content)))


def test_word_coder_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer

    coder = token_files.WordCoder(token_files.tokenizer_file())
    library = Tokenizer.from_str(token_files.tokenizer_file())
    draw = random.Random(7)
    pieces = ["İ", "\u0958", "\u0301", "Σ", "ß", "ﬁ", "x", "A", "don't", "'s", "1", "٣", ".", ",", ".,", "=", "_", " ", "\n", "\u3000", "\x85", "中", "\x01", "🙂", "<|", "|>"]
    texts = ["==_İ,", "a<|endoftext|>b.", "<|startoftext|> x", "<|ENDOFTEXT|>", None, ""]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(20_000)]
    for got, text in zip(coder.encode(pa.array(texts)).to_pylist(), texts):
        assert np.frombuffer(got, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_every_labelled_language_can_be_predicted(spark):
    rows = [(f"text number {i} of some language", f"l{i % 230}") for i in range(460)]
    assert len(language_id.fit(spark.createDataFrame(rows, "text string, lang string")).languages) == 230


def test_benchmark_items_are_found_by_exact_containment(spark):
    items = [" ".join(t.split()[:n]) for t, n in zip(made_up_texts(12, 2), range(5, 60, 4))]
    texts = made_up_texts(40, 3)
    for i, item in enumerate(items):
        texts[i] += "\n" + item.upper() + ", and on"
        words = item.split()
        texts[i + 12] += " " + " ".join(words[: len(words) * 2 // 3])
    items += ["Foo, bar!", "x", "", "absent", " ".join(texts[30].split()[-4:]), " ".join(texts[31].split()[7:10])]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None)], "item_id long, text string")

    def shingles(text, length):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}

    docs = table(spark, ODD + texts)
    lengths = [min(5, len(re.findall(r"[^\W_]+", item))) for item in items]
    expected = {(i, k) for i, t in enumerate(ODD + texts) for k, (item, n) in enumerate(zip(items, lengths))
                if n and len(shingles(t, n) & shingles(item, n)) >= 0.8 * len(shingles(item, n))}
    got = decontamination.find_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert {k for _, k in expected} == {*range(len(items))} - {14, 15}  # the empty and the absent one
    assert decontamination.without_items(docs, benchmark).count() == docs.count() - got.select("row_file", "row_no").distinct().count()


def test_line_rules_measure_and_reject(spark):
    texts = made_up_texts(60, 4)
    menu = " ".join(made_up_texts(1, 5)[0].split()[:50])
    menus = [f"{menu}\n{t[:40]}" for t in texts[:30]]  # little but the menu
    copies = ["\n".join(texts[:9])] * 30
    docs = table(spark, ODD + texts + menus + copies)
    got = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    for i, text in enumerate(ODD + texts):
        if not i:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    first = len(ODD)
    assert all(got[i].kept for i in range(first, first + 60))
    assert not any(got[i].kept for i in range(first + 60, first + 90))
    assert all(got[i].kept for i in range(first + 90, first + 120))
    assert line_rules.kept_documents(docs).columns == docs.columns


@pytest.mark.parametrize("sent", [0, 1000])
def test_frequent_lines_leave_kept_texts(spark, monkeypatch, sent):
    monkeypatch.setattr(line_rules, "BROADCAST_ROWS", sent)
    own = made_up_texts(60, 21)
    pages = [f"Home  | News\n\n{t}\r\n home | NEWS\t\nOnly here {i}" for i, t in enumerate(own)]
    others = [None, "", *made_up_texts(20, 22)]
    docs = table(spark, [*pages, *others])
    kept = {r.doc_id: r for r in line_rules.kept_documents(docs).collect()}
    for i, text in enumerate(own):
        if i:
            assert kept[i].text == f"\n{text}\r\nOnly here {i}" and kept[i].source == "host" and kept[i].kind == "k"
    for i, text in enumerate(others, len(pages)):
        assert kept[i].text == text if text else i not in kept


def test_pages_that_are_mostly_a_menu_of_many_lines_are_rejected(spark):
    own = made_up_texts(80, 12)
    menu = [" ".join(t.split()[:8]) for t in made_up_texts(12, 13)]
    pages = ["\n".join([*menu, t[:40], t[40:80]]) for t in own[:40]]
    docs = table(spark, own[40:] + pages + pages[:1] * 200)  # one page is there many times
    got = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    assert not any(r.base_failed for r in got.values())
    assert all(got[i].kept == (i < 40) for i in range(1, 280))


def test_secrets_are_found_and_blanked(spark):
    secret = hashlib.sha256(b"made up").hexdigest()
    texts = [f"é my Password: '{secret[:9]}' and", "token = abc", f"x AKIA{'Q7' * 9} y {secret} z", "an_ordinary_identifier and internationalization", "token=token: abcdefgh"]
    docs = table(spark, ODD + texts + made_up_texts(30, 6))
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    spans = secret_scan.find_secrets(docs, ratios).collect()
    assert {r.doc_id for r in spans if r.doc_id} == set(range(1, docs.count() - 1))
    first = len(ODD)
    kinds = {(r.doc_id - first, r.kind): (r.start, r.end) for r in spans if r.kind and r.doc_id and r.doc_id >= first}
    assert kinds[0, "assign"] == (5, 25) and (2, "access") in kinds and (2, "hex") in kinds and (2, "random") in kinds
    assert not {k for k in kinds if k[0] in (1, 3, 4)}
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, ratios).collect()}
    assert clean[first] == "é my [secret]' and" and clean[first + 2] == "x [secret] y [secret] z" and clean[first + 3] == texts[3]


def test_license_phrases_and_changed_notices(spark):
    texts = ["CC-BY. All rights reserved, all rights reserved", "Licensed under the very Apache License, Version 2.0!", "general public", "by cc by"]
    got = {r.doc_id: r for r in licenses.find_notices(table(spark, ODD + texts)).collect()}
    a, b, c, d = (got[len(ODD) + i] for i in range(4))
    assert (a.n_words, a.n_phrases, a.first_word, a.last_word, a.phrase_labels) == (8, 3, 0, 5, ["cc-by", "reserved"])
    assert c.labels == [] and c.score == 0 and c.first_word is None and (d.first_word, d.n_phrases) == (1, 1)
    assert b.labels == ["apache-2.0"] and 0.8 < b.score < 1
    assert got[1].n_words == 0 and len(got) == len(ODD) + len(texts)


def test_license_notices_with_changed_words(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        "It is licensed under the Apache Licence, Version 2.0.": ["apache-2.0"],
        "Licensed beneath the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "This is released under an MIT license.": ["mit"],
        "released under the BSD license": [],
        mit.replace("hereby", "").replace("this software", "this fine new software"): ["mit"],
        mit.replace("person", "person or organization").replace("this", "the").replace("associated", "accompanying").replace("files", "covered"): [],
        "Licensed under the terms of the GNU General Public License version 3": ["gpl", "gpl-3.0"],
        "Licensed under the GNU Lesser General Public License version 3": ["gpl"],
        "made available under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
        "licensed under CC BY-NC-SA 4.0": ["cc-by"],
        "under the license " * 300 + mit: ["mit"],
    }
    got = {r.doc_id: r.labels for r in licenses.find_notices(table(spark, ["", *texts])).collect()}
    assert [got[i] for i in range(1, len(texts) + 1)] == list(texts.values())


def test_archive_gives_back_every_payload(spark, tmp_path):
    large = "".join(random.Random(8).choices("abc\r\n 0", k=200_000))
    pages = [large, None, "", "é" * 80, "short", "short", large, "é" * 80, "WARC/1.1\r\n\r\n" * 20]
    rows = [(i, f"http://example.org/{i}", html, "x") for i, html in enumerate(pages)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), f"{tmp_path}/warc")
    got = {r.uri: r for r in warc.read_pages(spark, f"{tmp_path}/warc").collect()}
    for i, url, html, _ in rows:
        r = got[url]
        assert r.kind == ("revisit" if i in (6, 7) else "response") and r.payload_bytes == len((html or "").encode())
        if i not in (6, 7):
            assert (r.payload or b"").decode() == (html or "")
    assert got["http://example.org/6"].refers_to == got["http://example.org/0"].record_id
    segments = warc.read_records(spark, f"{tmp_path}/warc", True)
    with pytest.raises(Exception):
        warc.reassembled(segments.filter("segment <> 2")).collect()


def test_language_of_held_out_texts(spark):
    draw = random.Random(9)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text(letters), lang) for i in range(120) for lang, letters in (("a", "abcdefgh"), ("b", "mnopqrst"), ("c", "éèàuvwxy"))]
    network = language_id.fit(spark.createDataFrame([*rows, (0, None, "a"), (1, "x", None)], "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(i, text(letters), lang) for i in range(20) for lang, letters in (("a", "abcdefgh"), ("b", "mnopqrst"), ("c", "éèàuvwxy"))],
                                "doc_id long, text string, lang string")
    got = language_id.identify(new, network).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 57 and all(0 <= r.score <= 1 for r in got)
    odd = language_id.identify(spark.createDataFrame([(1, None), (2, "12 ?"), (3, "")], "doc_id long, text string"), network).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert language_id.fit(new.limit(0)) is None


def test_class_model_scores(spark):
    train, held = made_up_texts(60, 10), made_up_texts(60, 10)[:5] + ["new Words here", None, ""]
    model = class_model.fit(table(spark, train).select("text"))
    counts = Counter(w for t in [*train, train[-1]] for w in [*t.lower().split(), None])
    tokens, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (tokens, distinct)
    for r in class_model.score(table(spark, held), model).collect():
        words = [*(held[r.doc_id or 0] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in words))
        assert r.score < 0


def test_rare_words_take_the_class_of_their_contexts(spark, monkeypatch):
    draw = random.Random(11)
    # All words end alike; those of one kind always follow those of the other.
    kinds = [[f"{letter}{i}xx" for i in range(300)] for letter in "ab"]
    weights = [1 / (i + 1) for i in range(300)]
    train = [" ".join(w for pair in zip(*(draw.choices(k, weights, k=60) for k in kinds)) for w in pair) for _ in range(200)]
    a, b = (k[60:100] for k in kinds)
    held = ["", " ".join(w for pair in zip(a, b) for w in pair), " ".join(a + b)]
    monkeypatch.setattr(class_model, "WORD_ITEMS", 20)
    found = []
    for frequent in (50, 200_000):
        monkeypatch.setattr(class_model, "FREQUENT", frequent)
        model = class_model.fit(table(spark, train).select("text"))
        assert (model.rare.count() > 0) == (frequent == 50)
        found.append({r.doc_id: r.score for r in class_model.score(table(spark, held), model).collect()})
    assert found[0][1] > found[0][2] + 20
    assert all(math.isclose(found[0][i], found[1][i]) for i in (1, 2))


def test_scored_documents_are_classified_once(spark, monkeypatch, tmp_path):
    rows = [(i, t) for i, t in enumerate([*made_up_texts(60, 12), None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(class_model, "WORD_ITEMS", 20)
    calls, classify = [], class_model.classify
    monkeypatch.setattr(class_model, "classify", lambda *given: calls.append(1) or classify(*given))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # so that a word's neighbours come in several batches
    try:
        found = {r.doc_id: r for r in class_model.scored_documents(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(calls) == 1 and len(found) == len(rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    model = class_model.fit(docs.where(docs.doc_id.isin([i for i, r in found.items() if not r.held_out])))
    for r in class_model.score(docs, model).collect():
        assert math.isclose(r.score, found[r.doc_id].score) and math.isclose(r.base_score, found[r.doc_id].base_score)


def test_exchange_groups_items_that_behave_alike():
    pairs = np.zeros((6, 6))
    pairs[np.ix_([0, 2, 4], [1, 3, 5])] = 50
    pairs[np.ix_([1, 3, 5], [0, 2, 4])] = 50
    own = class_model.exchange(pairs[np.ix_([0, 1, 3, 2, 4, 5], [0, 1, 3, 2, 4, 5])], 2, 5)
    assert len(set(own[[0, 3, 4]])) == 1 and len(set(own[[1, 2, 5]])) == 1 and own[0] != own[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert byte_bpe.encode(docs, byte_bpe.rank_file()).count() == 0
    assert line_rules.judge(docs).count() == 0 and licenses.find_notices(docs).count() == 0
    assert secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs))).count() == 0
    assert decontamination.find_items(docs, docs.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert class_model.score(docs, class_model.fit(docs)).count() == 0
    assert language_id.identify(docs, None).count() == 0
