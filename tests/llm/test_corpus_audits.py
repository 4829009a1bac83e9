"""Repeated passages, source divergence and filter interaction, each against a plain Python version.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from aerograph.llm import filter_audit, repeated_passages, source_divergence
from aerograph.llm.text_arrays import Texts

rng = random.Random(11)
WORDS = [a + b for a in "kor mal ten sil Ver dun pra lo ñu 語".split() for b in "an el is um or ta".split()]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n", "\x85", " "]) for _ in range(n)]


def texts() -> list[str | None]:
    shared, long_one = prose(140), prose(5000)
    found = [None, "", " \n ", "word", " ".join(long_one), " ".join(long_one[:2500] + prose(3) + long_one[2500:])]
    for k in range(60):                      # parts of one passage, just long enough or just too short
        a = rng.randrange(80)
        found.append(" ".join(prose(20) + shared[a:a + rng.choice([49, 50, 51, 60])] + prose(20)))
    found += ["same old line here\n" * n for n in (12, 13, 40, 400)]
    found += [found[10], found[10].replace(" ", "\t"), "A B C $", "A B C $", "x" * 5000 + " y"]
    return found + [" ".join(prose(rng.randrange(150, 320))) for _ in range(60)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "", None]), "x")
             for i, t in enumerate(texts())]
    ids = list(range(len(found)))
    rng.shuffle(ids)
    found = [(i, *row[1:]) for i, row in zip(ids, found)]
    # One row twice, one id with two texts, a row without an id, and a language whose terms are all rare.
    return found + [found[8], (found[9][0], found[20][1], "en", "a", "x"), (None, found[8][1], "en", "a", "x"),
                    (900, "lonely", "fr", "a", "x"), (901, None, "fr", "b", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shared string")


def test_repeated_passages(spark, docs, rows, monkeypatch):
    first, size = {}, repeated_passages.WINDOW
    split = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    for i, words in split:
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    expected = Counter()
    for i, words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if i is not None and first[tuple(words[k:k + size])] < i:
                gone |= set(range(k, k + size))
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = Counter(map(tuple, repeated_passages.without_repeats(docs).collect()))
    assert found == expected and any(n for _, _, n, _ in expected)
    # Many small shards, each copied, give the same.
    monkeypatch.setattr(repeated_passages, "SHARD_WINDOWS", 50)
    monkeypatch.setattr(repeated_passages, "SHARD_DOCUMENTS", 3)
    assert Counter(map(tuple, repeated_passages.without_repeats(docs).collect())) == expected
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_remainders_are_hashed(spark, docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    kept = Counter((r.doc_id, hashlib.sha256(r.text.encode()).hexdigest())
                   for r in repeated_passages.without_repeats(docs).collect())
    found = repeated_passages.document_remainders(spark, tmp_folder).collect()
    assert Counter((r.doc_id, r.kept_sha256) for r in found) == kept


def plain_divergences(rows) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        terms = [t for t, n in documents[lang].items() if n >= 10]

        def share(term, names):
            total = sum(counts[lang, s][t] for s in names for t in terms)
            return 1 + 10**9 * (sum(counts[lang, s][term] for s in names) + 2) // (total + 2 * len(terms))

        q = {t: share(t, sources) for t in terms}
        p = {s: {t: share(t, [s]) for t in terms} for s in sources}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in terms), o) for o in sources - {s}]
            tops = [((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values in (("pair", pairs), ("term", tops)):
                for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode())), 1):
                    if part == "pair" or rank <= 10:
                        found.add((lang, s, part, item, value, rank))
    return found


def test_source_divergence(docs, rows, monkeypatch):
    expected = plain_divergences(rows)
    found = source_divergence.source_divergences(docs).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    monkeypatch.setattr(source_divergence, "TABLE_BYTES", 5000)         # many partial stripes
    assert set(map(tuple, source_divergence.source_divergences(docs).collect())) == expected
    assert source_divergence.source_divergences(docs.limit(0)).count() == 0


def test_shares_are_exact():
    counts = np.array([0, 1, 7, 10**12, 3 * 10**14])
    found = source_divergence.shares(counts, np.int64(4 * 10**14), 123456)
    assert found.tolist() == [1 + 10**9 * (int(c) + 2) // (4 * 10**14 + 2 * 123456) for c in counts]


def plain_interactions(rows, labels) -> set[tuple]:
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, lang, *_ in rows:
        text, words = text or "", WORD.findall(text or "")
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i is not None and first[text] < i}
        own = [x for x in labels if x[0] == i and i is not None]
        fails.append((lang or "", {f for f, bad in failed.items() if bad}, any(x[1] == 1 for x in own),
                      any(x[2] == 1 for x in own)))
    found, shapley = [], Counter()
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            out = []
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                everyone = [f for f in fails if f[0] == part and name in f[1]]
                shapley[part, name] += len(gone)
                found.append((name, part, "".join(order), step, len(left), len(gone), len([f for f in out if name in f[1]]),
                              len([f for f in everyone if len(f[1]) == 1]), sum(f[2] for f in gone), sum(f[3] for f in gone)))
                out += gone
    return {(*row[1:], shapley[row[1], row[0]]) for row in found}


def test_filter_interactions(spark, docs, rows):
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in [*range(100), *range(30), None]]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, table)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    found = found.collect()
    expected = plain_interactions(rows, labels)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert filter_audit.filter_interactions(docs.limit(0), table).count() == 0


def test_hash_table_compares_words():
    """With one hash for all words, only their bytes tell them apart."""
    some = ["a b a ab b", "", "b " * 30 + "c", "y" * 100 + " " + "y" * 99 + "z " + "y" * 100]
    texts = Texts(pa.array(some))
    assert filter_audit.distinct_words(texts, np.zeros(len(texts.starts), np.uint64)).tolist() == [3, 0, 2, 2]
