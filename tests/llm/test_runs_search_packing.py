"""Periodic runs, ranked search and packing against brute-force versions on small made-up texts."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dnsrare.llm import packing
from dnsrare.llm.packing import pack_texts, padded, plan_sequences
from dnsrare.llm.periodic_runs import collapse_runs, find_runs
from dnsrare.llm.ranked_search import search_documents
from dnsrare.llm.wordhash import split_words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def all_runs(words):
    """Every stretch that equals itself at some shift, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - begin + period >= max(12, 2 * period):
                found.setdefault((begin, at - begin + period), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_those_of_every_shift():
    rng, texts = random.Random(3), []
    for _ in range(600):
        words = [rng.choice("abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])]) for _ in range(rng.randint(0, 120))]
        if words:
            at = rng.randrange(len(words))
            words[at:at] = words[at:at + rng.randint(1, 40)] * rng.randint(1, 3)
        texts.append(words)
    found = find_runs(split_words(pa.array([" ".join(t) for t in texts])))
    for i, words in enumerate(texts):
        assert [(s, p, n) for _, s, n, p in found[found[:, 0] == i].tolist()] == all_runs(words)


def test_long_periodic_texts_take_few_steps():
    text = "a b c " * 50_000
    assert find_runs(split_words(pa.array([text + "x " + text]))).tolist() == [[0, 0, 150_000, 3], [0, 150_001, 150_000, 3]]


def test_collapse_keeps_one_period(spark):
    docs = spark.createDataFrame([(1, "x " + "a b\n" * 9 + "a y"), (2, None), (3, ""), (1, "a b c")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect())
    assert got == [(1, "a b c", []), (1, "x a b y", [(1, 19, 2)]), (2, "", []), (3, "", [])]
    assert collapse_runs(docs.limit(0)).count() == 0


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def every_score(docs, items, k):
    held = {i: Counter(terms_of(text)) for i, text in docs if terms_of(text)}
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    result = set()
    for item, text in items:
        terms, scores = set(terms_of(text)), {}
        for doc, c in held.items():
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            scores[doc] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        result |= {(item, rank, d, -s) for rank, (s, d) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("query_bytes", [1 << 24, 200])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    from dnsrare.llm import ranked_search

    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    names = [f"T{i}é" if i % 7 == 0 else f"t{i}" for i in range(60)]
    texts = [" ".join(rng.choices(names, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 50))) for _ in range(900)]
    docs = list(enumerate([*texts, *texts[:40], None, "", "--"]))
    items = [(1, "t1 T2, t2 t50"), (2, None), (3, "unknown"), (4, " ".join(names)), (5, "T0é-t3")]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(r) for r in got.collect()} == every_score(docs, items, 10)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_plans_hold_every_piece_with_little_padding():
    rng = np.random.default_rng(4)
    counts = np.bincount(np.minimum(rng.geometric(0.006, 20_000), 512), minlength=1025)
    counts[1024] = 30
    plan = plan_sequences(counts)
    held = np.zeros(1025, np.int64)
    for times, pattern in plan:
        assert sum(pattern) <= 1024
        np.add.at(held, list(pattern), times)
    assert (held == counts).all()
    tokens = (counts * np.arange(1025)).sum()
    assert sum(times * int(padded(sum(pattern), 1024)) for times, pattern in plan) < 1.005 * tokens


def test_new_patterns_lower_the_padding():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 23, 26]] = 60, 60, 60, 120
    used = packing._fractional(counts)
    first, times = packing._first_patterns(counts)
    lengths = [sum(t * int(padded(sum(p), 100)) for t, p in some) for some in (used, zip(times, first))]
    assert lengths[0] <= lengths[1]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, packing.TOKENIZER_FILE)


def test_packed_ids_are_those_of_the_tokenizer(spark, tokenizer_path):
    from tokenizers import Tokenizer

    texts = ["", None, "a  b\n\nc   d  e　 f", " x ", "\n", "<|endoftext|> a<|endoftext|>", "it's  I'll\t\tgo. “q” …  z",
             "\x1c a\x1d\n b.\nC", "e\u0085 u", "one, two; three " * 900, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in pack_texts(docs, tokenizer_path).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        whole[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        found = [n for _, ids, _ in sorted(whole[i]) for n in ids]
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for _, _, n in whole[i]} == {len(found)}
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 1024
    assert pack_texts(docs.limit(0), tokenizer_path).count() == 0
