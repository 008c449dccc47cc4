"""Spelling variants: words one edit apart, each led to its dominant form.

Near words are found by composing finite-state machines: the minimal acceptor of the vocabulary, a
transducer that makes exactly one edit, and the acceptor again.  Every path that both ends accept is
a pair of near words.

The composition is cut into parts by the state that its words reach from the initial one.  One edit
leaves the first or the second half of a word as it is, so each pair meets in the part of its first
half, or, spelled backwards, in the part of its second half.  A word lies in at most four parts, and
a part holds only the endings of words that share a half and have nearly the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5  # a word's form occurs at least this many times as often
OUT_ROWS = 50_000


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run): every run of Latin letters in the whole texts, only A-Z lower-cased."""
    small = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(small, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


class Acceptor:
    """The minimal acyclic automaton of sorted distinct words, built in one pass over them.

    State `i` has `arcs[i]`, its (letter, next state) in letter order, and `final[i]`.
    """

    def __init__(self, words: Iterable[str]):
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # the states along the last word, still open
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = known.setdefault((final, tuple(arcs)), len(known))
                path[-1][1].append((letters.pop(), state))

        letters: list[str] = []
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            close(shared)
            for letter in word[shared:]:
                letters.append(letter)
                path.append([False, []])
            path[-1][0], last = True, word
        close(0)
        self.start = known.setdefault((path[0][0], tuple(path[0][1])), len(known))
        self.final = [final for final, _ in known]
        self.arcs = [arcs for _, arcs in known]

    def _both(self, p: int, q: int, left: str, right: str, barred: str = "") -> Iterator[tuple[str, str]]:
        """Pairs that go on from `p` and `q` with the same letters, the first one not `barred`."""
        todo = [(p, q, "", barred)]
        while todo:
            p, q, after, barred = todo.pop()
            if self.final[p] and self.final[q]:
                yield left + after, right + after
            other = dict(self.arcs[q])
            todo += [(state, other[letter], after + letter, "") for letter, state in self.arcs[p]
                     if letter in other and letter != barred]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every unordered pair of accepted words that differ by one letter replaced, or put in or
        left out; the longer word comes first.

        A letter left out of a run of equal ones counts as the last of the run, so that each pair
        comes once.
        """
        todo = [(self.start, "")]
        while todo:
            state, before = todo.pop()
            arcs = self.arcs[state]
            for i, (letter, after) in enumerate(arcs):
                todo.append((after, before + letter))
                yield from self._both(after, state, before + letter, before, barred=letter)
                for other, reached in arcs[i + 1:]:
                    yield from self._both(after, reached, before + letter, before + other)


def _parts(words: DataFrame, min_length: int) -> DataFrame:
    """(backwards, half, ending) of every word in each part it belongs to: as the shorter word of a
    pair, and as the longer one."""
    length = F.char_length("word")
    sides = []
    for backwards, halves in ((False, (length, length - 1)), (True, (length + 1, length))):
        size = F.explode(F.array_distinct(F.array(*(F.floor(h / 2).cast("int") for h in halves))))
        spelled = F.reverse("word") if backwards else F.col("word")
        sides.append(words.select(spelled.alias("spelled"), size.alias("size"))
                     .where(F.col("size") >= (min_length + backwards) // 2)
                     .select(F.lit(backwards).alias("backwards"),
                             F.expr("left(spelled, size)").alias("half"),
                             F.expr("substring(spelled, size + 1)").alias("ending")))
    return sides[0].unionByName(sides[1])


def _pairs(half: str, backwards: bool, endings: Iterable[str]) -> Iterator[tuple[str, str]]:
    """The near words of one part, without those that belong to another part."""
    for long, short in Acceptor(endings).one_edit_apart():
        long, short = half + long, half + short
        length = min(len(long), len(short))
        if (length + backwards) // 2 != len(half):
            continue
        if backwards:
            long, short = long[::-1], short[::-1]
            if long[:length // 2] == short[:length // 2]:
                continue
        yield long, short


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(a, b) once for every two of the distinct `words` (word) that are one edit apart."""
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[str, str]] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, pa.string()) for c in zip(*found)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for (backwards, half), part in groupby(rows, key=lambda row: row[:2]):
            for pair in _pairs(half, backwards, (row[2] for row in part)):
                found.append(pair)
                if len(found) == OUT_ROWS:
                    yield flush()
        if found:
            yield flush()

    part = ["backwards", "half"]
    return (_parts(words, min_length).repartition(*part).sortWithinPartitions(*part, "ending")
            .mapInArrow(compose, "a string, b string"))


def group_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """The form and root of every frequent word, from a table with one row per occurrence (word).

    Words have at least `min_length` code points and `min_count` occurrences.  Returns word, n (its
    occurrences), n_near (how many words are one edit away), form (the most frequent of those, ties
    to the first in code-point order, if at least `dominance` times as frequent; else null), form_n,
    and root, the last word reached by following forms.  Null words and an empty table give nothing.
    """
    words = materialize(
        occurrences.where(F.char_length("word") >= min_length).groupBy("word")
        .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = materialize(near_words(words.select("word"), min_length), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best")))
    led = F.col("best")["b"].isNotNull() & (-F.col("best")["col1"] >= dominance * F.col("n"))
    formed = materialize(
        words.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(led, F.col("best")["b"]).alias("form"),
                F.when(led, -F.col("best")["col1"]).alias("form_n")), "word_forms")
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")),
                        formed.agg(F.max("form_n")).first()[0] or 1, dominance)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame, most: int, dominance: int) -> DataFrame:
    """Follow (word, root) to the end.  Each step multiplies the frequency, which bounds the steps;
    every pass doubles the steps that are behind."""
    steps = max(1, ceil(log(most, max(dominance, 2))) + 1)
    for _ in range(ceil(log2(steps))):
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialize(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word_roots")
    return forms
