"""Token counts, token alignment and lexical search against brute force. All texts are made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from unfurl.llm import lexical_search, token_alignment, token_counts
from unfurl.llm.pretokens import ByteLevel, Segments, read_file

PARTS = ["a", "The", "ing", " ", "  ", "\n", "\t ", "é", "é", "ﬁ", "中文", "　", "\xa0", "▁", "\0", "\x1c",
         "\x85", "Ａ", "<s>", "</s>", "<0x41>", "😀", "1", "23", "'s", "'", "\r\n", "​", "﻿", "<|endoftext|>",
         "½", "\U0001e4d0", "\U0002ebf0", "౜", "...", "word", " word"]


def table(spark, texts):
    rows = [(i, x, "x", "y", i, None) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, piece string, n long, tokens string")


def odd_texts(n, seed=1, most=14):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(1, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    default, plain = (Tokenizer.from_file(os.path.join(folder, token_counts.TOKENIZER_FILE)) for _ in range(2))
    plain.encode_special_tokens = True
    return default, plain, SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND_FILE))


def test_pretokens_encode_like_the_tokenizers(tokenizers):
    default, plain, pieces = tokenizers
    definition = read_file(token_counts.TOKENIZER_FILE)
    ours = ByteLevel(definition), ByteLevel(definition, True), Segments(read_file(token_alignment.SECOND_FILE))
    for text in odd_texts(6000):
        assert ours[0].encode(text).tolist() == default.encode(text, add_special_tokens=False).ids
        assert ours[1].encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
        if "▁" in text:
            assert (ours[2].encode(" " + text) < 0).any()
        else:
            assert ours[2].encode(" " + text).tolist() == pieces.encode(text)


@pytest.mark.parametrize("room", [token_counts.KNOWN_BYTES, 2000, 0])
def test_token_counts_match_the_tokenizer(spark, tokenizers, room):
    texts = [None, "", "x" * 50_000, " " * 3000, *odd_texts(300, 2), "the the the", "the the the"]
    got = {x.doc_id: x for x in token_counts.count_tokens(table(spark, texts), known_bytes=room).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(tokenizers[0].encode(text or "", add_special_tokens=False).ids)
        assert got[i].n_bytes == len((text or "").encode())


def test_repeated_rows_are_counted_apart(spark):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (7, "three")], "doc_id long, text string")
    got = token_counts.count_tokens(docs, known_bytes=0).collect()
    assert sorted(tuple(x) for x in got) == [(7, 5, 1), (7, 7, 2), (7, 7, 2)]
    assert sorted(x.n_links for x in token_alignment.align_corpus(docs).collect())[1:] == [2, 2]


def aligned(texts, tokenizers):
    """Links and groups of every text by comparing all tokens with each other."""
    _, plain, pieces = tokenizers
    letters = ByteLevel(read_file(token_counts.TOKENIZER_FILE)).spelled
    spelled = Segments(read_file(token_alignment.SECOND_FILE)).spelled
    out = []
    for text in texts:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(letters[x] for x in a) != whole or b"".join(spelled[x] for x in b) != whole:
            a, b = [], []
        ends_a, ends_b = np.cumsum([len(letters[x]) for x in a]), np.cumsum([len(spelled[x]) for x in b])
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends_a[i] - len(letters[x]), ends_b[j] - len(spelled[y])) < min(ends_a[i], ends_b[j])]
        groups, start = [], 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends, strict=True) if start < e <= end)
                                   for ids, ends in ((a, ends_a), (b, ends_b))))
            start = end
        out.append((a, b, links, groups))
    return out


@pytest.mark.parametrize("room", [token_alignment.KNOWN_PAIRS, 20, 0])
def test_alignment_matches_brute_force(spark, tokenizers, monkeypatch, room):
    texts = [None, "", "▁", *odd_texts(150, 3), "Alignment of tokenizers, aligned. " * 40, *odd_texts(5, 4, 400)]
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 2000)
    wanted = aligned(texts, tokenizers)
    counts = Counter(x for row in wanted for x in row[2])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {x.doc_id: x for x in token_alignment.align_corpus(table(spark, texts), known_pairs=room).collect()}
    assert len(got) == len(texts)
    for i, (a, b, links, groups) in enumerate(wanted):
        assert tuple(got[i])[:-1] == (i, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                                      sum(counts[x] for x in links))
        assert got[i].groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")


def test_long_documents_are_merged_in_stretches():
    rng = np.random.default_rng(5)
    ends = [np.unique(np.append(rng.integers(1, 60_000, 20_000), 60_000)) for _ in range(2)]
    link_a, link_b, last_a, last_b = token_alignment.merge(*ends, np.zeros(1, np.int64), np.zeros(1, np.int64))
    wanted, i, j = set(), 0, 0
    while i < len(ends[0]):
        wanted.add((i, j))
        i, j = i + (ends[0][i] <= ends[1][j]), j + (ends[1][j] <= ends[0][i])
    assert len(link_a) == len(wanted) and set(zip(link_a.tolist(), link_b.tolist(), strict=True)) == wanted
    assert ends[0][last_a].tolist() == ends[1][last_b].tolist() == np.intersect1d(*ends).tolist()


def ranked(texts, items, k):
    """Every document's score for every item, then the best k."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    split = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (x or "").translate(lower)) for x in texts]
    n, length = sum(map(bool, split)), sum(map(len, split))
    held = Counter(x for words in split for x in set(words))
    out = set()
    for item, text in items:
        scores = []
        for i, words in enumerate(split):
            often = Counter(words)
            m = 100 - 50 + 50 * len(words) * n // length
            terms = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[x] + 1)))
                                * (10**9 * often[x] // (1000 * often[x] + 20 * m)) for x in terms if x in often), i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]) if score < 0}
    return out


@pytest.mark.parametrize("postings", [lexical_search.INDEX_POSTINGS, 40])
def test_search_matches_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "INDEX_POSTINGS", postings)
    rng, words = random.Random(6), [f"w{i}" for i in range(60)] + ["É", "ÉTÉ", "été", "W1", "x", "中"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ,.\0", *("-".join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(400))]
    texts += texts[10:40]  # ties
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(30)]
    items += [(90, None), (91, "absent"), (92, "w0 w0 w1")]
    got = lexical_search.search(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7, 12)
    assert {tuple(x) for x in got.collect()} == ranked(texts, items, 7)


def test_search_takes_rows_with_one_id_as_one_item(spark):
    docs = table(spark, ["alpha beta", "alpha", "gamma", "delta"])
    items = spark.createDataFrame([(None, "alpha"), (None, "beta"), (3, "gamma"), (3, "gamma")], "item_id int, text string")
    got = {(x.item_id, x["rank"], x.doc_id) for x in lexical_search.search(docs, items).collect()}
    assert got == {(None, 1, 0), (None, 2, 1), (3, 1, 2)}


@pytest.mark.parametrize("job", [token_counts.count_tokens, token_alignment.align_corpus])
def test_empty_table(spark, job):
    assert job(table(spark, ["a"]).limit(0)).count() == 0


def test_search_of_empty_tables(spark):
    docs, items = table(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
