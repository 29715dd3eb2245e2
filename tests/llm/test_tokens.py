"""Encoding, counting and packing agree with the tokenizer libraries on odd texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from siltwave.llm import chunks
from siltwave.llm.encoding import encode_documents
from siltwave.llm.near_duplicates import near_duplicate_groups
from siltwave.llm.packing import Bins, pack_documents, place_pieces
from siltwave.llm.token_cache import count_tokens

PARTS = ["a", "th", " ", "  ", "\n", "\t", "é", "▁", "中文", "😀", " ", "　", "'s", "123", "<s>", "<|endoftext|>", ".", "The", "\x00"]


@pytest.fixture(scope="module")
def odd_texts():
    draws = random.Random(1)
    return ["".join(draws.choices(PARTS, k=draws.randrange(40))) for _ in range(400)] + [None, "", " ", "x" * 3000, "the " * 5000]


@pytest.fixture(scope="module")
def model(tokenizers_folder):
    return os.path.join(tokenizers_folder, "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(spark, texts, odd_texts, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = encode_documents(texts(*odd_texts), model).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        ids = library.encode(text or "") + [library.eos_id()]
        assert (row.ids, row.decoded, row.n_tokens) == (ids, library.decode(ids), len(ids))
    digests = encode_documents(texts(*odd_texts), model, digests=True).orderBy("doc_id").collect()
    assert [r.ids_sha256 for r in digests] == [hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest() for r in rows]


def test_counts_are_taken_from_the_cache_the_second_time(spark, texts, odd_texts, model, scratch):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    documents = texts(*odd_texts, odd_texts[0])
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, f"{scratch}/cache", model).collect()}
    assert counts == {n: (len((t or "").encode()), len(library.encode(t or ""))) for n, t in enumerate([*odd_texts, odd_texts[0]], 1)}
    stored = spark.read.parquet(f"{scratch}/cache").count()
    assert stored == len({t or "" for t in odd_texts})
    count_tokens(documents, f"{scratch}/cache", model)
    assert spark.read.parquet(f"{scratch}/cache").count() == stored


def test_sequences_hold_every_id_once(texts, odd_texts, tokenizers_folder):
    vocabulary = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    rows = pack_documents(texts(*odd_texts), vocabulary, capacity=64).collect()
    for doc_id, text in enumerate(odd_texts, 1):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def opposite_words(length):
    """Two words, each letter of one being the other letter in the second, in the Thue-Morse order that defeats sums of powers."""
    bits = [bin(n).count("1") % 2 for n in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


@pytest.mark.parametrize("length", [64, 1024, 4096])
def test_long_words_are_told_apart(spark, texts, model, tokenizers_folder, scratch, length):
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model), os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    pair = opposite_words(length)
    documents = texts(*pair).coalesce(1)
    ids = [library.encode(t) for t in pair]
    assert [r.ids[:-1] for r in encode_documents(documents, model).orderBy("doc_id").collect()] == ids
    assert [r.n_tokens for r in count_tokens(documents, f"{scratch}/cache", model).orderBy("doc_id").collect()] == [len(i) for i in ids]
    packed = pack_documents(documents, vocabulary, capacity=4096).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist()[:-1] for r in packed] == [
        e.ids for e in tokenizers.Tokenizer.from_file(vocabulary).encode_batch(list(pair), add_special_tokens=False)]
    assert [r.kept for r in near_duplicate_groups(documents).orderBy("doc_id").collect()] == [True, True]


def test_chunks_of_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(chunks, "span_hashes", lambda data, starts, ends: np.full(len(starts), 7, np.uint64))
    table = chunks.ChunkTable(lambda texts: (np.array([ord(c) for t in texts for c in t], np.int32), np.array([len(t) for t in texts])),
                              chunks.space_split_chunks)
    for text in ("ab cd ab", "cd ef", "a"):
        data = np.frombuffer(text.encode(), np.uint8)
        (ids, places), = table.texts(data, np.array([0, len(data)]))
        assert "".join(map(chr, ids)) == text.replace(" ", "") and places.tolist() == [0, len(ids)]


def test_exchanges_empty_a_bin():
    bins = Bins(np.array([6, 2, 8, 4]), 10)
    bins.items, bins.room = [[0, 1], [2], [3]], [2, 2, 6]
    bins.search()  # 4 changes places with 2, which then fits beside 8
    assert sorted(sorted(b) for b in bins.items if b) == [[0, 3], [1, 2]]


def test_search_never_needs_more_bins():
    sizes = np.random.default_rng(3).integers(1, 100, 500)
    bins = Bins(sizes, 100)
    bins.fit_best()
    before = len(bins.items)
    numbers, _ = place_pieces(sizes, 100)
    assert len(set(numbers)) <= before and np.bincount(numbers, sizes).max() <= 100
