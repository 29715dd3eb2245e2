"""Spelling variants, repeated lines and the dataset manifest against brute force on small tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltwave.llm import spelling
from siltwave.llm.lines import drop_repeated_lines
from siltwave.llm.manifest import check_claims, content_digest, inclusion_proofs


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary():
    draws = random.Random(1)
    words = {"".join(draws.choices("abcé😀", k=draws.randrange(2, 8))) for _ in range(700)} | {"a" * 40, "a" * 41, "a" * 39 + "b"}
    return {w: max(5, int(5 * 1.9 ** draws.randrange(14))) for w in sorted(words)}


def test_scan_finds_all_pairs_one_edit_apart(vocabulary):
    words = list(vocabulary)
    query, near = spelling.scan(words, words, np.zeros(len(words), int))
    assert sorted(zip(query.tolist(), near.tolist())) == [
        (n, m) for n, a in enumerate(words) for m, b in enumerate(words) if one_edit_apart(a, b)]


@pytest.mark.parametrize("range_words", [20, 5_000])
def test_variants_equal_brute_force(spark, monkeypatch, vocabulary, range_words):
    monkeypatch.setattr(spelling, "RANGE_WORDS", range_words)
    counts = spark.createDataFrame([*vocabulary.items(), ("rare", 4), ("x", 9)], "word string, n long")
    near = {a: [b for b in vocabulary if one_edit_apart(a, b)] for a in vocabulary}
    forms = {}
    for word, n in vocabulary.items():
        best = min(near[word], key=lambda w: (-vocabulary[w], w), default=None)
        forms[word] = best if best and vocabulary[best] >= 5 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(counts).collect()}
    assert got == {w: (forms[w], root(w), n, len(near[w]), vocabulary.get(forms[w])) for w, n in vocabulary.items()}
    assert spelling.spelling_variants(counts.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(texts):
    rows = texts("Straße STRASSE straße-café CAFÉ x1abcdefg", None, "", "straße日本straße", "É" * 7)
    assert {tuple(r) for r in spelling.count_words(rows).collect()} == {("straße", 4), ("strasse", 1), ("abcdefg", 1), ("É" * 7, 1)}


def test_common_lines_go_everywhere(spark):
    draws = random.Random(3)
    pool = ["Menu", " menu\t", "MENU\r", "", "  ", "É", "é", "one line", "One  line", "rare", "\x85", " other"]
    rows = [(n, "\n".join(draws.choices(pool, k=draws.randrange(6)))) for n in range(60)]
    # Repeated rows, ids with different texts, and rows without an id.
    rows += [rows[5], (5, "Menu\nonly here"), (None, "Menu"), (None, "é\nx"), (61, None), (62, "\n" * 3), (63, "rare\n" * 5000)]
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\x0b\x0c\r")
            holders.setdefault("".join(c.lower() if c.isascii() else c for c in key), set()).add(doc_id)
    common = {key for key, docs in holders.items() if key and len(docs) >= 12}
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if "".join(c.lower() if c.isascii() else c for c in x.strip(" \t\n\x0b\x0c\r")) not in common]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, key string")
    got = [tuple(r) for r in drop_repeated_lines(documents, 12).collect()]
    assert common and sorted(got, key=str) == sorted(want, key=str)
    assert drop_repeated_lines(documents.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    paths, under = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        for n, leaves in enumerate(under):
            for leaf in leaves:
                paths[leaf] += nodes[n ^ 1:(n ^ 1) + 1]
        nodes = [digest(*nodes[n:n + 2]) for n in range(0, len(nodes), 2)]
        under = [sum(under[n:n + 2], []) for n in range(0, len(under), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "a": 2, "é": 3, "": 257}, {str(n): 1 + n % 3 for n in range(300)}, {"en": 1100, "de": 256}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(doc_id, lang, f"text {doc_id}" if doc_id % 5 else None) for lang, size in sizes.items()
            for doc_id in random.Random(str(lang)).sample(range(5000), size)]
    rows.append(rows[0])  # a repeated row is a leaf of its own
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = documents.withColumn("leaf", content_digest("doc_id", "lang", "text")).withColumn(
        "claim", F.when(F.col("doc_id") % 3 == 0, content_digest("doc_id", "lang", F.lit("altered for the test"))).otherwise(F.col("leaf")))
    got = sorted(map(tuple, check_claims(inclusion_proofs(leaves)).drop("folded_root").collect()))

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append((row[0], digest(*map(field, row))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [climb([leaf for _, leaf in groups[lang]]) for lang in order]
    root, above = climb([subroot for subroot, _ in trees])
    want = [(doc_id, leaf, subroot, root, digest(*path, *over), doc_id % 3 != 0)
            for lang, (subroot, paths), over in zip(order, trees, above) for (doc_id, leaf), path in zip(groups[lang], paths)]
    assert got == sorted(want)


def test_an_empty_manifest_has_no_rows(spark):
    assert inclusion_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string, claim string")).count() == 0
