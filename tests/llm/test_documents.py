"""Text operators on small made-up documents, against brute force and round trips."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerograph.llm import order_minhash, outlier_rules, piece_codec, quality_gam, template_match, token_store, word_memo
from aerograph.llm.text_arrays import Texts

rng = random.Random(5)
WORDS = [f"{a}{b}" for a in "kor mal ten sil ver dun pra lo".split() for b in "an el is um or ta".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice([""] * 9 + [".\n"]) for _ in range(n))


def changed(text: str, n: int) -> str:
    words = text.split(" ")
    for k in range(n):
        words[(k + 1) * len(words) // (n + 1)] = f"new{k}"
    return " ".join(words)


BASE = prose(300)
QUESTION = "Tom has 12 apples and gives Anna 5 of them, how many apples does Tom have left after 3 days?"
TEXTS = [BASE, BASE, changed(BASE, 2), None, "", " \n ", "word", prose(20000), *(prose(120) for _ in range(60)),
         prose(60) + " " + QUESTION.replace("Tom", "Bob").replace("12", "40") + " " + prose(60),
         prose(60) + " " + QUESTION.replace("does Tom", "does Max") + " " + prose(60),
         " ".join(w + "***$$$" for w in prose(200).split()), "same old line here\n" * 100]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[9]], SCHEMA)      # one row twice


def test_statistics_and_outliers(spark, docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    found = outlier_rules.document_verdicts(spark, tmp_folder).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {0, 1, 2, *range(7, 70)}            # neither the symbols nor the repeated line


def test_repeated_lines_alone_can_reject(spark, tmp_folder):
    texts = [prose(120) for _ in range(300)] + [prose(60).replace("\n", " ") + "\nsame old" * 20, "\n".join(
        [a := prose(20).replace("\n", " "), a, *(prose(20).replace("\n", " ") for _ in range(2))])]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{tmp_folder}/documents.parquet")
    found = outlier_rules.document_verdicts(spark, tmp_folder).collect()
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == {300}


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert {i: c for i, c in classes.items() if i != c} == {1: 0, 2: 0, 4: 3, 5: 3}
    kept = order_minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) + 1 - 4
    assert order_minhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_family_of_copies_without_its_source(spark):
    """Copies of a copy are linked to each other although their leader is not similar to them."""
    far = changed(BASE, 12)
    rows = [(i, changed(BASE, 12 + i)) for i in range(8)] + [(20, far + " tail"), (21, far + " tail end")]
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert classes[20] == classes[21]


def test_pair_within_a_longer_family(spark):
    """Two equal beginnings of a text are linked although longer copies of it lead all their buckets."""
    words = BASE.split(" ")
    rows = [(i, " ".join([f"new{i}", *words[1:]])) for i in range(200)]
    rows += [(1000, " ".join(words[:228])), (1001, " ".join([*words[:227], "other"]))]
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert classes[1000] == classes[1001] == 1000 and {classes[i] for i in range(200)} == {0}


def test_text_between_a_family_and_a_shorter_text(spark):
    """A text that is like all its leaders still links a shorter one that is not; the words are made up for the test."""
    words = [f"word0.{i}" for i in range(204)]
    rows = [(i, " ".join([*words, f"new{i}"])) for i in range(30)]
    rows += [(100, " ".join(words[:202])), (101, " ".join(words[:164]))]
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(classes.values()) == {0}


def test_texts_with_only_a_repeated_phrase_in_common_do_not_meet():
    """However often texts repeat one phrase, it does not bring them together; the words are made up for the test."""
    texts = [" ".join([*(f"word{i}.{k}" for k in range(100)), *["same phrase again."] * 300]) for i in range(40)]
    keys = order_minhash._sketch_texts(Texts(pa.array(texts)), None)[1].to_pylist()
    assert not [1 for i, one in enumerate(keys) for two in keys[:i] if len({*one} & {*two}) >= order_minhash.COMMON]


def test_outlines_rule_out_no_similar_pair():
    """Of texts that share sketches, those that align well enough are never rejected by their outlines."""
    for _ in range(100):
        a = np.array([rng.randrange(1000) for _ in range(rng.randint(5, 300))], np.uint64)
        b = np.array([x for x in a.tolist() if rng.random() > 0.15] or [1], np.uint64)
        group = pa.table({"id": [1, 2], "class": [1, 2], "size": [len(a), len(b)], "block": [0, 0],
                          "keys": [[0] * order_minhash.SKETCHES] * 2,
                          "outline": [order_minhash.outlines(x, np.array([0, len(x)]))[0].tobytes() for x in (a, b)]})
        if order_minhash.matching_windows(a, b):
            assert order_minhash.possible_pairs(group).to_pylist() == [{"a": 1, "b": 2}]


def test_alignment_against_dynamic_programming():
    for _ in range(200):
        a = np.array([rng.randrange(40) for _ in range(rng.randint(1, 40))], np.uint64)
        b = np.array([x for x in a.tolist() if rng.random() > 0.08] or [1], np.uint64)
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        longest = int(best[-1, -1])
        enough = longest / (len(a) + len(b) - longest) >= order_minhash.SIMILARITY
        assert order_minhash.matching_windows(a, b) == (longest if enough else 0)


def test_reparameterised_question(spark, docs):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in template_match.contaminated(docs, items).collect() if r.covered == 1] == [(68, 1)]
    kept = template_match.keep_clean(docs, items)
    assert kept.columns == docs.columns and 68 not in {r.doc_id for r in kept.collect()}
    assert template_match.contaminated(docs, items.limit(0)).count() == 0


def test_coinciding_and_conflicting_values(spark):
    """Two values may become one, and a value with two replacements costs only some windows."""
    def question(a, b, c, name="Tom"):
        return f"Tom has {a} apples and gives Anna {b} of them, how many apples does {name} have left after {c} days?"

    items = spark.createDataFrame([(1, question(12, 5, 3)), (2, question(5, 5, 3).replace("apples", "pears"))],
                                  "item_id long, text string")
    texts = [question(9, 3, 3), question(9, 4, 6).replace("apples", "pears"), question(12, 5, 3, "Max")]
    docs = spark.createDataFrame([(i, prose(30) + " " + t + " " + prose(30)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.item_id): round(13 * r.covered) for r in template_match.contaminated(docs, items).collect()}
    assert found == {(0, 1): 13, (1, 2): 10, (2, 1): 12}


def test_parts_of_items_and_dense_values(spark):
    """Thirteen words of a long item in a row are enough, and windows full of values do not count against it."""
    long = [f"{w}x" for w in prose(59).replace(".", "").split()]
    dense = "Add up all of the numbers in this list and halve it: {0} {1} {0} {1} {0} {1} {0} {1} {0} {1} {0} {1} {0} {1} {0} {1}"
    items = spark.createDataFrame([(1, " ".join(long)), (2, dense.format(17, 4))], "item_id long, text string")
    texts = [" ".join(long[20:33]), " ".join(long[20:32]), dense.format(23, 6)]
    docs = spark.createDataFrame([(i, prose(30) + " " + t + " " + prose(30)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in template_match.contaminated(docs, items).collect()} == {(0, 1), (2, 2)}


def test_short_items_inside_documents(spark):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "xyzzy"), (3, "Name the largest moon of Saturn now")],
                                  "item_id long, text string")
    texts = ["a b c who wrote Faust? d e f g h", "who wrote a Faust", prose(40) + " xyzzy, xyzzy", "Who wrote Faust?",
             prose(9) + " name the largest moon of Saturn now", prose(9) + " name the largest moon of Saturn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = template_match.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in found) == [(0, 1, 1), (2, 2, 1), (3, 1, 1), (4, 3, 1)]


def test_quality_learns_and_handles_missing_labels(spark, docs):
    rows = [(i, prose(80) if i % 2 else "BUY!! " * 80) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_gam.train(texts, labels)
    found = quality_gam.score_texts(texts, "text", model).where(quality_gam.held_out()).collect()
    assert len(found) > 30 and all(r.predicted == r.doc_id % 2 for r in found)
    kept = quality_gam.keep_good(docs, quality_gam.train(texts, labels.limit(0)))
    assert kept.columns == docs.columns and kept.count() == 0          # every score is one half


def test_pieces_round_trip(docs):
    codec = piece_codec.load_codec(piece_codec.default_model())
    odd = ["", " ", "  a  b ", "▁x▁\n\n y", "\x00é😀漢字 the house", "a" * 300, "x \ny\n z\r\n"]
    for text in odd + [t for t in TEXTS if t]:
        assert codec.decode(codec.encode(pa.array([text]))[0]) == text
    words = sorted(set(BASE.split()))
    ids, counts = codec.words(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [codec.word(w) for w in words]
    encoded = piece_codec.with_pieces(docs.withColumnRenamed("score", "n_tokens"))
    assert encoded.columns[-3:] == ["n_tokens", "token_ids", "n_tokens_"] and encoded.count() == len(TEXTS) + 1


def test_best_segmentation_by_brute_force():
    codec = piece_codec.load_codec(piece_codec.default_model())
    pieces = {out: i for i, out in enumerate(codec.outputs) if out and i not in codec.byte_ids}

    def best(text: bytes) -> float:
        if not text:
            return 0.0
        return max([codec.missing + best(text[1:])] + [
            codec.scores[pieces[text[:k]]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in pieces])

    for word in ("house", "ñandú", "xqzt"):
        ids = codec.segment(word.encode())
        assert sum(codec.missing if i in codec.byte_ids else codec.scores[i] for i in ids) == pytest.approx(best(word.encode()))


def test_token_ids_of_odd_texts():
    """Odd white space, control strings and text without spaces get the library's own ids; texts made up for the test."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, library = token_store.load_tokenizer(path), Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "<|endoftext|>", " a", "a ", "a  b", "a\n", "\na", "a\n\nb", "a \nb", "a\n b", "a\tb", "a\r\nb", "x\x1f y",
             "x\u00a0 y", "x\u3000y", "x\u2028 y", "don't stop, I'll go.\nWe 've 12 3.5%", "漢字仮名" * 50, "", None, "...,", "a.,b ,c", "é ñandú."]
    column = pa.array(["skipped", *texts])[1:]        # a slice, as a task sees it
    ids, counts = tokenizer.encode(column)
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(x or "", add_special_tokens=False).ids + [token_store.END_ID] for x in texts]


def test_long_words_are_not_remembered():
    codec = piece_codec.load_codec(piece_codec.default_model())
    memo = word_memo.WordMemo()
    for k in range(3):
        texts = [f"short{k} " + "漢字仮名" * 40 + f"{k}", "of words"]
        ids, counts = memo.encode(word_memo.units(pa.array(texts)), codec.new_words)
        assert [codec.decode(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == texts
    assert set(memo) == {"short0", "short1", "short2", "of", "words"} and memo.held > 0


@pytest.mark.parametrize("top", [2, 100, 50257, 2**32])
def test_packing(top):
    for n in (0, 1, 255, 256, 257, 3000):
        ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
        words, offsets = token_store.pack(ids)
        assert np.array_equal(token_store.unpack(words), ids)
        if n == 3000:
            assert np.array_equal(token_store.unpack(words[offsets[3]:offsets[4]]), ids[768:1024])


def test_token_files(spark, docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    found = sorted(token_store.document_tokens(spark, tmp_folder).collect(), key=lambda r: (r.doc_id, r.start))
    library = token_store.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).library
    start = 0
    for row in found:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pipeline_stages(spark, docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(70, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, tmp_folder)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert not {1, 2, 3, 68, 70, 71} & {r.doc_id for r in out.collect()} and out.count() > 50
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tmp_folder).count() == 0
