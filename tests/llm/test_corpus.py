"""Document operators against brute force, on small tables with odd rows."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsrare.llm.decontaminate import Items, find_contaminated, without_contaminated
from dnsrare.llm.licences import KNOWN, TERMS, TEXTS, find_licences, licence_digests
from dnsrare.llm.mixing import mix_sources, mixed_documents
from dnsrare.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from dnsrare.llm.quality_rules import binomial_tail, judge, keep_good, measure
from dnsrare.llm.repeated_spans import remove_repeats

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, lang string, source string, copies int, size string"


def _texts(seed=1, n=60):
    """Invented prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ß,", "x.", "The"]
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, texts = prose(30), []
    for i in range(n):
        words = prose(rng.randint(1, 200))
        if i % 5 == 1:
            words = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "edited"
        if i % 7 == 2:
            at = rng.randint(0, len(words))
            words[at:at] = passage[: rng.choice((19, 20, 30))]
        texts.append(" ".join(words))
    return [*texts, "", " \n\t", "one", "ONE", "a b c d", "again " * 50, "a\x0bb\x1cc  d", None, texts[0], "again " * 3000]


@pytest.fixture(scope="module")
def rows():
    # The columns copies and size carry names that the operators use themselves.
    return [(i, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4 if i % 9 else 0], i, "x") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages_equal_brute_force(spark, rows, docs):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicate_groups_equal_brute_force(rows, docs):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if root(i) == i}


def test_one_row_of_a_repeated_id_stays(spark):
    text, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    table = [(1, text, "en"), (1, text, "en"), (1, text, "de"), (2, other, "en"), (3, other, "en"), (3, "", "en"), (4, None, "en"),
             (4, text + " more", "en"), (5, "", "en"), (5, "", "en"), (6, "z y x", "en"), (6, "a b c", "en"), (6, None, "en"), (None, text, "en"), (None, text, "en")]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string").repartition(4)
    got = sorted(map(tuple, without_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(1, text, "de"), (2, other, "en"), (5, "", "en"), (6, "a b c", "en"), (None, text, "en"), (None, text, "en")], key=repr)


def test_mix_reaches_its_targets(rows, docs):
    got = mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes, target = collections.Counter(), {}
    for r in got:
        assert r["size"] == len(WORD.findall(rows[r.doc_id][1] or "")) and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in got) and len(got) == len(rows)
    # The targets by passing on the excess until none is left.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, open_ = {}, set(order)
    while True:
        rest = sum(sizes.values()) - sum(want.values())
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    want |= {s: weight[s] * level for s in open_}
    assert target == pytest.approx(want)
    largest = max(r["size"] for r in got)
    for s in order:
        assert abs(sum(r.copies * r["size"] for r in got if r.source == s) - want[s]) <= 2 * largest
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(7)).select("row.doc_id", "copies").collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark, rows, docs):
    for r in measure(docs).collect():
        text = rows[r.doc_id][1] or ""
        words, places = WORD.findall(text), collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r.counts)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(covered))
    # Good prose and symbol junk, invented here; a stratum with few labels rejects nothing.
    prose = " ".join(f"word{i}" for i in range(30))
    text = lambda i: f"{prose if i % 4 else prose.replace(' ', ' ## ')} n{i}"
    table = [(i, text(i), "en" if i < 800 else "xx", "s", 0, "") for i in range(820)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(820)] + [(5000, None)], "doc_id long, quality int")
    kept = keep_good(spark.createDataFrame(table, SCHEMA), labels)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(820) if i % 4 or i >= 800}
    # Many copies of a few texts prove no cutoff.
    copies = spark.createDataFrame([(i, text(i % 8), "en", "s", 0, "") for i in range(800)], SCHEMA)
    assert keep_good(copies, labels).count() == 800
    assert keep_good(docs.limit(0), labels).count() == 0
    none = spark.createDataFrame([], "stratum string, cutoff double")
    assert judge(measure(docs), none).filter("kept = failed").count() == 0


def test_binomial_tail_is_exact(spark):
    got = spark.range(1).select(binomial_tail(F.lit(2), F.lit(50), 0.1), binomial_tail(F.lit(0), F.lit(9), 0.5)).first()
    assert tuple(got) == pytest.approx((0.9**50 + 50 * 0.1 * 0.9**49 + 1225 * 0.01 * 0.9**48, 0.5**9))


def test_benchmark_items_are_found_edited_too(spark, rows, docs):
    item = "which of these seven old rivers flows north past the red harbour before it meets the quiet inland sea".split()
    edited = item[:4] + ["very"] + item[4:9] + ["southward"] + item[10:15] + item[16:]
    table = [(100, "so " * 40 + " ".join(item).upper() + "?", None, None, 0, ""), (101, "lead in " + " ".join(edited) + " and out", None, None, 0, ""),
             (102, " ".join(reversed(item)), None, None, 0, ""), (103, " ".join(item[:6]), None, None, 0, "")]
    both = docs.unionByName(spark.createDataFrame(table, SCHEMA))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contaminated(both, items).collect()} == {(100, 1), (101, 1)}
    clean = without_contaminated(both, items)
    assert clean.columns == docs.columns and clean.count() == len(rows) + 2
    assert find_contaminated(both, items.limit(0)).count() == 0


def test_edited_and_partial_copies_are_found_by_what_is_left(spark):
    items = [[f"{name}{i}" for i in range(40)] for name in ("lone", "half", "twice", "stock")]
    edit = lambda words: [w if i % 5 else "changed" for i, w in enumerate(words)]
    # The second half of the last item is a phrase that many documents hold.
    texts = [edit(items[0]), items[1][:20], items[2], edit(items[2]), *[items[3][20:] + [f"more{i}"] for i in range(30)]]
    docs = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in find_contaminated(docs, table).collect()}
    assert got == pytest.approx({(0, 0): 0.7125, (1, 1): 0.5, (2, 2): 1.0, (3, 2): 0.7125} | {(i, 3): 0.5 for i in range(4, 34)})


def _aligned(text, item):
    """Best local alignment by the plain table: 1 for a match, -1/2 for a change or a gap."""
    above, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        row = [0.0]
        for j, other in enumerate(text):
            row.append(max(0.0, above[j] + (1 if word == other else -0.5), above[j + 1] - 0.5, row[j] - 0.5))
        above, best = row, max(best, *row)
    return best


def test_contaminated_documents_equal_brute_force_alignment(spark):
    rng = random.Random(4)
    # Frequent words are far more frequent than others, as in prose, so phrases recur by chance.
    prose = lambda k: [f"w{int(1.02 ** rng.uniform(0, 400))}" for _ in range(k)]
    items, texts = [prose(rng.randint(8, 40)) for _ in range(60)], []
    for i in range(150):
        words = prose(rng.randint(0, 120))
        if i % 3 == 0:
            copy = [w for w in items[rng.randrange(60)] if rng.random() > 0.05]
            for _ in range(len(copy) // 10):
                copy[rng.randrange(len(copy))] = "edited"
            words[len(words) // 2:len(words) // 2] = copy
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    want = {(i, k): _aligned(t, item) / len(item) for i, t in enumerate(texts) for k, item in enumerate(items)}
    got = {(r.doc_id, r.item_id): r.share for r in find_contaminated(docs, table).collect()}
    assert got == pytest.approx({pair: share for pair, share in want.items() if share >= 0.5}) and len(got) >= 50


def test_common_phrases_are_no_seeds():
    items = Items.of(pa.table({"item_id": [1], "text": ["a b c d e f g h i j k l"]}))
    grams = np.sort(items.grams)
    counts = np.where(grams == items.grams[items.place == 3], 1, np.where(grams == items.grams[items.place == 9], 7, 50))
    kept = items.with_rare_seeds(grams, counts)
    assert sorted(kept.place) == [3, 9]
    assert not len(items.with_rare_seeds(grams[:0], counts[:0]).grams)


def test_licences_in_canonical_form(spark):
    mit = KNOWN[0][1]
    table = spark.createDataFrame(
        [(1, "Copyright (c) 2020 A. Author\n\n" + mit.replace(", ", ",\n")), (2, mit.upper()), (3, None), (4, ""),
         (5, "prose\n\nreleased under the MIT licence!!\nmore"), (6, mit.replace("free of charge", "for money"))], "doc_id int, text string")
    got = {r.doc_id: (r.licences, r.whole_text) for r in find_licences(table, licence_digests(spark)).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], True), 5: (["MIT"], False)}


def test_full_licences_are_found_anywhere(spark):
    full = {name: (TEXTS / f"{name}.txt").read_text() for name in TERMS}
    known = dict(reversed(KNOWN[:5]))
    mit, bsd = known["MIT"], known["BSD-3-Clause"]
    own = bsd.replace("the copyright holder nor", "Example Ltd. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE LTD. AND").replace("3. N", "* N")
    texts = {"MIT": [f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{mit}", f"The MIT License (MIT)\n{mit}"],
             "BSD-3-Clause": [f"BSD 3-Clause License\n\n{own}"], "BSD-2-Clause": [known["BSD-2-Clause"]]}
    rows = [(name, text, True) for name, some in texts.items() for text in some] + [(name, text, True) for name, text in full.items()]
    rows += [(name, f"Some prose stands before.\n\n{text}\n\nAnd more prose follows.", False) for name, text, _ in rows]
    rows.append(("Apache-2.0", "/*\n" + "".join(f" * {line}\n" for line in full["Apache-2.0"].split("\n")) + " */\nint main() {}", False))
    table = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(rows)], "doc_id int, text string")
    got = {r.doc_id: (r.licences, r.whole_text) for r in find_licences(table, licence_digests(spark)).collect()}
    assert got == {i: ([name], whole) for i, (name, _, whole) in enumerate(rows)}
