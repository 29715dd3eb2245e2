"""Duplicates, passages, toxicity and shards on small tables with planted cases."""

import random

import pytest

from siltwave.llm import near_duplicates
from siltwave.llm.components import connected_components
from siltwave.llm.near_duplicates import near_duplicate_groups
from siltwave.llm.passages import chain_anchors, cut_passages, shared_passages
from siltwave.llm.sharding import kd_tree_shards
from siltwave.llm.toxicity import fit_toxicity, score_toxicity


def words(seed, count):
    draws = random.Random(seed)
    return ["".join(draws.choices("abcdefgh", k=5)) for _ in range(count)]


def test_near_duplicates_equal_brute_force(texts):
    base, rows = words(0, 120), []
    for n in range(30):  # copies of one text, each with some words of its own
        copy = list(base)
        for at in random.Random(n).sample(range(120), n % 9):
            copy[at] = f"new{n}x{at}"
        rows.append(" ".join(copy))
    rows += [" ".join(words(n, 60)) for n in range(1, 10)] + [None, "", " \n", "two words", "Two  WORDS", rows[3]]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in rows]
    smallest = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(texts(*rows), 3, 85).collect()}
    assert got == {n + 1: (len(s), c + 1, n == c) for n, (s, c) in enumerate(zip(sets, smallest))}


def test_variants_that_stay_apart_are_not_compared_as_rows(texts, monkeypatch):
    versions, rows = [[words(2 * n + k, 10) for k in (0, 1)] for n in range(20)], []
    for n in range(400):  # variants of one text, some parts of which have another version
        draws = random.Random(n)
        rows.append(" ".join(w for part in versions for w in part[draws.random() < 0.15]))
    compared, linked = [], near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(texts(*rows), 3, 85).collect()}
    assert sum(compared) <= 10 * len(rows), compared
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, rows)]
    smallest, changed = list(range(1, len(rows) + 1)), True
    near = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if 100 * len(x & y) >= 85 * len(x | y)]
    while changed:
        changed = False
        for a, b in near:
            if smallest[b] < smallest[a]:
                smallest[a], changed = smallest[b], True
    assert got == dict(enumerate(smallest, 1)) and len(set(smallest)) > 10


def test_components_of_a_chain_and_a_pair(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(20)] + [(40, 30), (30, 40)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(n, 0) for n in range(21)} | {(30, 30), (40, 30)}


def test_anchors_chain_in_both_orders():
    chains = chain_anchors([(0, 100), (10, 110), (20, 121), (5, 7), (1000, 130)])
    assert chains[0] == [(0, 100), (10, 110), (20, 121)] and len(chains) == 3


def test_a_shared_passage_is_found_and_cut(texts):
    passage = words(7, 80)
    changed = passage[:40] + ["other"] + passage[41:]
    first, second, clean = words(1, 50) + passage + words(2, 50), words(3, 30) + changed + words(4, 30), words(5, 200)
    documents = texts(" ".join(first), " ".join(second), " ".join(clean), None, "", " ".join(passage))
    found = shared_passages(documents)
    assert {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in found.collect()} == {(2, 30, 110, 1, 50), (6, 0, 80, 1, 50)}
    left = {r.doc_id: r.text for r in cut_passages(documents, found).collect()}
    assert left.keys() == {1, 2, 3, 4, 5} and left[2].split() == words(3, 30) + words(4, 30) and left[3] == " ".join(clean)


def test_a_passage_is_found_whole_although_earlier_texts_hold_parts(texts):
    passage, lines = words(10, 69), [words(20 + n, 12) for n in range(6)]
    rows = [passage[:49], passage[20:], passage, passage, *lines, sum(lines, []), sum(lines, [])]
    found = shared_passages(texts(*[" ".join(words(100 + n, 30) + r + words(200 + n, 30)) for n, r in enumerate(rows)])).collect()
    assert {(4, 30, 99, 3, 30), (12, 30, 102, 11, 30)} <= {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in found}
    assert {r.doc_id for r in found} == {4, 12}


@pytest.mark.parametrize("percent", [10, 15, 20])
def test_passages_with_changed_words_are_found(texts, percent):
    rows, expected = [], set()
    for n in range(200):
        passage, draws = words(1000 + n, 60), random.Random(n)
        changed = list(passage)
        places = range(4, 60, 5) if n % 10 == 0 and percent == 20 else draws.sample(range(1, 59), 60 * percent // 100)
        for at in places:
            changed[at] = f"new{at}"
        rows += [words(3000 + n, 20) + passage + words(4000 + n, 20), words(5000 + n, 20) + changed + words(6000 + n, 20)]
        # Brute force: the longest stretch along the passage with enough equal words.
        equal = [a == b for a, b in zip(passage, changed)]
        if any(sum(equal[a:b]) >= 0.8 * (b - a) for a in range(11) for b in range(a + 50, 61)):
            expected.add((2 * n + 2, 2 * n + 1))
    found = {(r.doc_id, r.first_doc_id) for r in shared_passages(texts(*map(" ".join, rows))).collect()}
    assert found == expected


def test_toxic_texts_score_higher(spark, texts):
    # Made up for the test: "grumblefoot" stands for an insult.
    rows = [" ".join(words(n, 40) + ["grumblefoot"] * (n % 3 == 0)) for n in range(300)]
    labels = spark.createDataFrame([(n + 1, int(n % 3 == 0)) for n in range(200)], "doc_id long, toxic int")
    documents = texts(*rows, None, "")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert all((scores[n + 1] >= 0.5) == (n % 3 == 0) for n in range(200, 300)) and scores[301] == scores[302] < 0.5
    assert score_toxicity(documents, fit_toxicity(documents, labels.limit(0))).count() == 302


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even_and_keep_copies_together(texts, shards):
    rows = [" ".join(words(n % 350, 5 + n % 60)) for n in range(700)] + [None, ""]
    got = kd_tree_shards(texts(*rows), shards).collect()
    slots, place, sizes = {}, {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        place.setdefault(rows[r.doc_id - 1] or "", set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert len(got) == len(rows) and len(sizes) == shards and all(len(p) == 1 for p in place.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 8 * max(r.size for r in got)


def test_empty_tables(texts):
    none = texts("x").limit(0)
    assert near_duplicate_groups(none).count() == shared_passages(none).count() == kd_tree_shards(none).count() == 0
