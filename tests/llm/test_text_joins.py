"""Similar documents, spelling variants and reversed search against plain versions on small rows made
for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm import jaccard, search, spelling
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, id string, leader string, term string, word string, rank string"
# The added columns have names that the operators use themselves.
ODD = [None, "", " \n\t", "one", "ONE", "long " * 5000, "Émile’s œuvre, naïve Σ ΑΣ", "x" * 30_000, "a b c d"]


def docs(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, *["own"] * 5) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def variants(rng, count, words, changes):
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    for _ in range(count):
        text = list(base)
        for at in rng.sample(range(words), rng.randrange(changes + 1)):
            text[at] = f"v{rng.randrange(10 ** 6)}"
        yield " ".join(text)


def plain_components(texts, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i]] + [label[j] for j, b in enumerate(sets)
                                   if a and b and 100 * len(a & b) >= percent * len(a | b)])
                 for i, a in enumerate(sets)]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("percent", [80, 60])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard, "FREQUENT", 3)
    monkeypatch.setattr(jaccard, "GROUP_SETS", 8)  # crowded groups are compared in parts
    rng = random.Random(percent)
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [t for changes in (1, 4, 7) for t in variants(rng, 25, 100, changes)]
    texts += [f"{passage} {t}" for t in variants(rng, 12, 40, 40)] + ODD
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"])
                 for r in rows_of(jaccard.cluster(docs(spark, texts), percent=percent)))
    assert got == plain_components(texts, percent)


def test_similar_documents_with_repeated_and_missing_ids(spark):
    text = next(variants(random.Random(1), 1, 50, 0))
    got = rows_of(jaccard.cluster(docs(spark, [text, text + " more", "other", text], [7, 5, 5, None])))
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == [
        ("5", 1, 5), ("5", 47, 5), ("7", 46, 5), ("None", 46, None)]
    assert jaccard.cluster(docs(spark, ["x"]).limit(0)).count() == 0


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("shortest", [1, 2, 6])
def test_near_words_equal_all_pairs(spark, shortest):
    rng = random.Random(shortest)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(shortest, shortest + 4))) for _ in range(150)}
    words |= {"ab" * 3000, "ab" * 3000 + "b", "ab" * 2999 + "b"}
    got = [tuple(sorted(p)) for p in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"),
                                                         shortest).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_variants_lead_to_the_dominant_form(spark):
    counts = {"letters": 700, "leters": 50, "leterz": 5, "lettera": 140, "letterb": 141, "unique": 9, "rare": 99,
              "seldom": 4, "letterss": 700, "lettersss": 700}
    rows = [(w, "own") for w, n in counts.items() for _ in range(n)] + [(None, "own")]
    got = {r["word"]: r for r in rows_of(spelling.group_variants(spark.createDataFrame(rows, "word string, n string")))}
    assert set(got) == set(counts) - {"rare", "seldom"}
    assert {w: r["form"] for w, r in got.items()} == {
        "letters": None, "leters": "letters", "leterz": "leters", "lettera": "letters", "letterb": None,
        "unique": None, "letterss": None, "lettersss": None}
    assert (got["leterz"]["root"], got["leterz"]["form_n"], got["letterb"]["root"]) == ("letters", 50, "letterb")
    assert (got["letters"]["n_near"], got["letters"]["n"], got["unique"]["n_near"]) == (4, 700, 0)
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs_fold_only_ascii(spark):
    got = [r["run"] for r in rows_of(spelling.word_runs(docs(spark, ["Ça va-t-il? École3X", None, ""])))]
    assert got == ["Ça", "va", "t", "il", "École", "x"]


def plain_search(texts, items, count):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    held = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    number = sum(1 for c in held.values() if c)
    total = sum(sum(c.values()) for c in held.values())
    rows = []
    for item, text in items.items():
        found = []
        for doc, counts in held.items():
            norm = 10 + 90 * sum(counts.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for c in held.values()) + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t in set(terms(text)) if counts[t])
            if score:
                found.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:count], 1)]
    return sorted(rows)


def test_search_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 20)  # several blocks of items
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('ABab')}{rng.randrange(20)}" for _ in range(rng.randrange(1, 60)))
             for _ in range(60)]
    texts += texts[:5] + ODD
    items = {i: rng.choice(texts[:60]) for i in range(10)} | {10: None, 11: "?!", 12: "unheard", 13: "Émile’s ONE"}
    table = spark.createDataFrame([(i, t, "own") for i, t in items.items()], "item_id long, text string, doc_id string")
    got = sorted(tuple(r) for r in search.search(docs(spark, texts), table, 4).collect())
    assert got == plain_search(texts, items, 4)
    assert search.search(docs(spark, texts).limit(0), table).count() == 0
    assert search.search(docs(spark, texts), table.limit(0)).count() == 0
