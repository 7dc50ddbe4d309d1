"""Toxicity of documents: a learned lexicon, matched through Levenshtein automata over its trie.

The lexicon holds word beginnings that labelled toxic documents use and others do not. A word is
run through the intersection of the lexicon's trie with the automata that accept one edit, so a
misspelled term is found in one pass over its letters. Each match is weighed by its surroundings:
a term inside quotation marks is more likely to be reported than meant, one among further terms
less. A logistic regression turns the weighed matches into a probability.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm import labelled
from adpulse.llm.frames import settled

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(labelled)

#: Labelled documents of each class that the lexicon and the regression learn from, at most.
SAMPLE = 4000
#: Letters of a term, the letters from which on a misspelling counts, and terms at most.
TERM_LETTERS, FUZZY_LETTERS, LEXICON = range(4, 13), 6, 2000
#: Share of the toxic sample that a term must occur in, and its least odds against other documents.
SUPPORT, ODDS = 0.01, 12.0
#: Weight of a quoted match, and characters on each side that make up a match's surroundings.
QUOTED, WINDOW = 0.3, 80

_WORD = re.compile(r"[^\W_]+")
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}


class FuzzyTrie:
    """Deterministic automaton of all words that begin with a term, exactly or with one edit.

    States are built when a word first needs them. A state is a set of (trie node, edits left).
    """

    def __init__(self, terms: Iterable[str], fuzzy_letters: int = FUZZY_LETTERS):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self._number: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        starts = set()
        # Terms too short for an edit have a trie of their own, beside that of the longer ones.
        for edits, own in ((0, [t for t in terms if len(t) < fuzzy_letters]), (1, [t for t in terms if len(t) >= fuzzy_letters])):
            root = self._node()
            starts.add((root, edits))
            for term in own:
                node = root
                for letter in term:
                    node = self.children[node].setdefault(letter, 0) or self._grow(node, letter)
                self.ends[node] = term
        self.start = self._state(starts)

    def _node(self) -> int:
        self.children.append({})
        self.ends.append(None)
        return len(self.children) - 1

    def _grow(self, node: int, letter: str) -> int:
        self.children[node][letter] = new = self._node()
        return new

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing from the word.
        places = places | {(child, 0) for node, left in places if left for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self._number:
            self._number[key] = len(self._states)
            self._states.append(key)
            self.moves.append({})
            hits = [(left, self.ends[node]) for node, left in key if self.ends[node]]
            best = max(hits, default=None)
            self.accepts.append(best and (best[1], 0 if best[0] or len(best[1]) < FUZZY_LETTERS else 1))
        return self._number[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, left in self._states[state]:
            child = self.children[node].get(letter)
            if child:
                after.add((child, left))
            if left:  # another letter in its place, or one too many
                after.add((node, 0))
                after.update((other, 0) for other in self.children[node].values())
        self.moves[state][letter] = to = self._state(after) if after else -1
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the best match that starts the word."""
        state, best = self.start, None
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                break
            hit = self.accepts[state]
            if hit and (best is None or hit[1] < best[1]):
                best = hit
                if not hit[1]:
                    break
        return best


def quoted_spans(text: str, longest: int = 400) -> list[tuple[int, int]]:
    """Stretches between quotation marks on one line, of at most ``longest`` characters."""
    spans, start, closing = [], -1, ""
    for m in re.finditer("[\"“”„«»‘’\n]", text):
        mark, at = m.group(), m.start()
        if start >= 0 and mark == closing and at - start <= longest:
            spans.append((start, at))
            start = -1
        elif mark == "\n":
            start = -1
        elif mark in _QUOTES and (start < 0 or at - start > longest):
            start, closing = at, _QUOTES[mark]
    return spans


class _Matches(dict):
    """The match of each word, remembered."""

    def __init__(self, trie: FuzzyTrie):
        super().__init__()
        self.trie = trie

    def __missing__(self, word: str):
        if len(self) > 500_000:
            self.clear()
        hit = self[word] = self.trie.match(word)
        return hit


def evidence(text: str, matches: _Matches, odds: dict[str, float]) -> list[float]:
    """Weighed exact and misspelled matches of a text, each on a log scale, and the strongest one."""
    low = text.lower()
    words = _WORD.findall(low)
    if not any(map(matches.__getitem__, words)):
        return [0.0, 0.0, 0.0]
    hits = [(m.start(), matches[m.group()]) for m in _WORD.finditer(low)]
    hits = [(at, *hit) for at, hit in hits if hit]
    # Lower case can change a text's length; quotation marks are looked up in the same form.
    spans, places, total, most = quoted_spans(low), [at for at, _, _ in hits], [0.0, 0.0], 0.0
    starts = [s for s, _ in spans]
    for at, term, edits in hits:
        i = bisect_left(starts, at) - 1
        weight = odds[term] * (QUOTED if i >= 0 and at < spans[i][1] else 1.0)
        near = bisect_left(places, at + WINDOW) - bisect_left(places, at - WINDOW) - 1
        weight *= 1 + min(near, 4) / 4
        total[edits] += weight
        most = max(most, weight * (0.5 if edits else 1.0))
    return [float(np.log1p(total[0])), float(np.log1p(total[1])), most]


def _beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word beginning occurs."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            found = (Counter(), Counter())
            for text, label in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                words = set(_WORD.findall((text or "").lower()))
                found[label].update({w[:k] for w in words for k in TERM_LETTERS if k <= len(w)})
            terms = list(found[0].keys() | found[1].keys())
            counts = [pa.array([c[t] for t in terms], pa.int64()) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "other", "toxic"])


def lexicon(sample: DataFrame) -> dict[str, float]:
    """Log odds of the terms that tell toxic texts from others, from (text, label) rows.

    Of beginnings that extend one another only one stays: the one in most toxic texts, and of
    those the longest.
    """
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    counts = sample.select("text", "label").mapInArrow(_beginnings, "term string, other long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    # Two more texts among the others keep terms out that a few toxic texts share by chance.
    odds = F.col("toxic") / (toxic + 1) / ((F.col("other") + 2) / (other + 2))
    rows = counts.where(F.col("toxic") >= max(3, SUPPORT * toxic)).withColumn("odds", odds).where(F.col("odds") >= ODDS)
    order = [F.desc("toxic"), F.desc(F.length("term")), "term"]
    chosen: dict[str, float] = {}
    for r in rows.orderBy(*order).limit(50 * LEXICON).collect():
        shorter = any(r.term[:k] in chosen for k in TERM_LETTERS if k < len(r.term))
        if len(chosen) < LEXICON and not shorter and not any(t.startswith(r.term) for t in chosen):
            chosen[r.term] = float(np.log(r.odds))
    return chosen


def _evident(odds: dict[str, float]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(FuzzyTrie(odds))
        for batch in batches:
            found = [evidence(text.as_py() or "", matches, odds) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["row", "evidence"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with ``score``: the probability that a document is toxic.

    ``labels`` has (id_col, toxic), 1 for toxic and 0 for others; only those for which
    ``training``, a condition on ``id_col``, holds are learned from, at most ``SAMPLE`` of each
    class, chosen by a hash of the id; equal texts count once. Every row of ``docs`` gets a score
    from its whole text, null and empty texts included. Rows with a null id are scored but teach
    nothing; labels other than 0 and 1 are ignored. If the labels give no lexicon, every score is
    the share of toxic labels in the sample, or zero without any.
    """
    row = F.struct(*[c for c in docs.columns if c != text_col])
    shape = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    texts = docs.select(F.col(text_col).cast("string").alias("text"), row.alias("row"))

    known = labels.where(training & F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").cast("int").alias("label"))
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE) for c in (0, 1)]
    drawn = settled(drawn[0].union(drawn[1]))
    # At most 2 * SAMPLE rows of an id and a label.
    sample = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(drawn), id_col)
    sample = settled(sample.select("text", "label").dropDuplicates())
    terms = lexicon(sample)
    if not terms:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return texts.select("row.*", F.lit(float(share)).alias("score"))
    seen = sample.select("text", F.col("label").cast("long").alias("row")).mapInArrow(_evident(terms), "row long, evidence array<double>")
    seen = seen.toPandas()  # three numbers for each row of the sample
    beta = labelled.logistic(np.array(seen["evidence"].tolist()), seen["row"].to_numpy(), np.ones(len(seen)), ridge=0.1)
    found = texts.mapInArrow(_evident(terms), f"row {shape}, evidence array<double>")
    z = sum((F.col("evidence")[i] * float(b) for i, b in enumerate(beta[:-1])), F.lit(float(beta[-1])))
    return found.select("row.*", ((F.tanh(z / 2) + 1) / 2).alias("score"))
