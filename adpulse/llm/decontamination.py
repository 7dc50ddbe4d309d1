"""Training documents that contain benchmark items, by a BM25 index with block-max WAND.

The benchmark is the indexed side, as it is small, and every passage of every training document
is a query. Impacts are BM25 scores divided by what the item scores against itself, so one
threshold suits items of any length. Candidates are verified: the item's question and its answer
must both occur in the passage.
"""

from __future__ import annotations

import pickle
import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

K1, B = 1.2, 0.75
#: Share of its own BM25 score that an item must reach in a passage.
SCORE = 0.6
#: Words in a row that count as shared, and the share of words in such runs that verifies a part.
RUN_WORDS, OVERLAP = 5, 0.8
#: Words of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_WORDS = 1_000_000

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.?!:])\s+(?=\S)")
#: Items in a block of a posting list, and ranges of items with a bound of their own for every term.
_BLOCK, _RANGES = 16, 32


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item before its last sentence, and of the last one; both the whole if it is one."""
    cuts = [m.start() for m in _SENTENCE_END.finditer(text.strip())]
    body = text.strip().lower()
    if not cuts or len(body) != len(text.strip()):
        words = _WORD.findall(body)
        return words, words
    question, answer = _WORD.findall(body[: cuts[-1]]), _WORD.findall(body[cuts[-1] :])
    return question or answer, answer or question


def overlap(part: list[str], passage: list[str], run: int = RUN_WORDS) -> float:
    """Share of the part's words that lie in runs of ``run`` words which the passage has as well."""
    run = min(run, len(part))
    runs = {tuple(passage[i : i + run]) for i in range(len(passage) - run + 1)}
    covered = set()
    for i in range(len(part) - run + 1):
        if tuple(part[i : i + run]) in runs:
            covered.update(range(i, i + run))
    return len(covered) / len(part) if part else 0.0


class Index:
    """Postings by term, in item order, with the largest impact of each block of items.

    ``terms`` numbers the terms of the whole benchmark; terms without a posting here have none.
    """

    def __init__(self, postings, items: list[tuple[int, list[str], list[str]]], terms: dict[str, int], longest: int):
        """``postings`` is a pandas frame of (item_id, term, impact)."""
        self.items, self.longest = sorted(items), longest
        number = {item[0]: i for i, item in enumerate(self.items)}
        postings = postings.assign(item=postings["item_id"].map(number)).sort_values(["term", "item"])
        self.lists: dict[int, tuple[list[int], list[float], dict[int, float]]] = {}
        self.most: dict[int, float] = {}
        # The largest impact of each term within each range of items; the last row is for other words.
        self.span = -(-len(items) // _RANGES)
        self.bounds = np.zeros((len(terms) + 1, _RANGES), np.float32)
        for term, rows in postings.groupby("term", sort=False):
            docs, impacts = rows["item"].tolist(), rows["impact"].tolist()
            blocks: dict[int, float] = {}
            for d, x in zip(docs, impacts):
                blocks[d // _BLOCK] = max(x, blocks.get(d // _BLOCK, 0.0))
            self.lists[terms[term]] = docs, impacts, blocks
            self.most[terms[term]] = max(impacts)
            np.maximum.at(self.bounds[terms[term]], np.array(docs) // self.span, np.array(impacts, np.float32))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """(item number, score) of all items that score at least ``least`` for the distinct terms."""
        # Cursors: [current item, position, term], in order of the current item.
        cursors = [[self.lists[t][0][0], 0, t] for t in terms]
        found, slack = [], least - 1e-9
        while cursors:
            cursors.sort()
            total, pivot = 0.0, None
            for i, (_, _, t) in enumerate(cursors):
                total += self.most[t]
                if total >= slack:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // _BLOCK
            if sum(self.lists[t][2].get(block, 0.0) for _, _, t in cursors[: pivot + 1]) < slack:
                # No item up to the end of this block, or to the next cursor, can reach the threshold.
                target = (block + 1) * _BLOCK
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
            elif cursors[0][0] == item:
                score = sum(self.lists[t][1][p] for _, p, t in cursors[: pivot + 1])
                if score >= slack:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for c in cursors[: pivot + 1]:
                docs = self.lists[c[2]][0]
                if c[0] < target:
                    c[1] = bisect_left(docs, target, c[1])
                    c[0] = docs[c[1]] if c[1] < len(docs) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found


def indexes(postings, items: list[tuple[int, str]]) -> tuple[dict[str, int], list[Index]]:
    """Numbered terms, and an index for items of up to 8 words, up to 16, and so on.

    Items of like length are searched with passages to suit; a long passage would hold by chance
    enough words of a short item.
    """
    terms = {term: i for i, term in enumerate(sorted(set(postings["term"])))}
    classes: dict[int, list] = {}
    for item, text in items:
        longest = 1 << max(3, (max(1, len(_WORD.findall(text.lower()))) - 1).bit_length())
        classes.setdefault(longest, []).append((item, *question_and_answer(text)))
    return terms, [
        Index(postings[postings["item_id"].isin([i[0] for i in own])], own, terms, longest)
        for longest, own in sorted(classes.items())
    ]


def _leaks(shared, score: float, least_overlap: float):
    names = ["id", "item_id", "score", "question_overlap", "answer_overlap", "at_word"]

    def held(index: Index, words: list[str], term: np.ndarray) -> Iterator[tuple]:
        # Passages of one and a half times the longest item, each half an item further, hold every
        # item whole. A passage whose words cannot lift any range of items to the score is passed over.
        step = index.longest // 2
        reach = np.add.reduceat(index.bounds[term], np.arange(0, len(term), step)) if len(term) else np.zeros((0, 1))
        reach = np.concatenate([reach, np.zeros((2, reach.shape[1]))])
        likely = (reach[:-2] + reach[1:-1] + reach[2:]).max(axis=1, initial=0) >= score - 1e-4
        best: dict[int, tuple] = {}
        for start in (np.flatnonzero(likely) * step).tolist():
            own = np.unique(term[start : start + 3 * step])
            bounds = index.bounds[own]
            if bounds.sum(axis=0).max() < score - 1e-4:
                continue
            passage = words[start : start + 3 * step]
            for number, value in index.search(own[bounds.any(axis=1)].tolist(), score):
                item, *parts = index.items[number]
                question, answer = (overlap(part, passage) for part in parts)
                if min(question, answer) >= least_overlap and value > best.get(item, (0.0,))[0]:
                    best[item] = (value, question, answer, start)
        return ((item, *found) for item, found in best.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, parts = pickle.loads(shared.value)
        none = len(terms)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = _WORD.findall((text.as_py() or "").lower())
                term = np.fromiter(map(terms.get, words, repeat(none)), np.int64, len(words))
                for index in parts:
                    rows += [(doc_id.as_py(), *leak) for leak in held(index, words, term)]
            if rows:
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def impacts(items: DataFrame) -> DataFrame:
    """The inverted index of (item_id, text): (item_id, term, impact).

    The impact is the BM25 weight of the term in the item, as a share of the item's total. Words
    end at combining marks, as they do in the passages.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    tokens = items.select("item_id", words.alias("words")).select("item_id", F.size("words").alias("n"), F.explode("words").alias("term"))
    counts = tokens.groupBy("item_id", "n", "term").agg(F.count(F.lit(1)).alias("tf"))
    total = items.agg(F.count(F.lit(1)).alias("items"), F.avg(F.size(words)).alias("mean"))
    known = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(known, "term").join(F.broadcast(total))  # one row
    idf = F.log1p((F.col("items") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n") / F.col("mean")))
    scored = scored.select("item_id", "term", weight.alias("weight"))
    return scored.withColumn("impact", F.col("weight") / F.sum("weight").over(Window.partitionBy("item_id"))).drop("weight")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    score: float = SCORE,
    least_overlap: float = OVERLAP,
) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Columns: (id_col, item_id, score, question_overlap, answer_overlap, at_word). ``at_word`` is
    where the best passage starts. An item's answer is its last sentence and its question all
    before it; an item of one sentence is both. Words are compared in lower case and without
    punctuation. A document that holds no item has no row.

    Null and empty texts hold nothing, and null or wordless items are held by nothing. Rows with a
    null document id are searched too and keep the null; items need an id. An item id that occurs
    again stands for its smallest text.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    items = settled(items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text")))
    index = settled(impacts(items))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * INDEX_WORDS) + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double, at_word long"
    found = None
    for turn in range(passes):
        own = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn
        rows = [(r.item_id, r.text) for r in items.where(own).collect()]
        part = indexes(index.where(own).toPandas(), rows)
        shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(part))
        leaks = texts.mapInArrow(_leaks(shared, score, least_overlap), schema)
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("id", id_col)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows with a null id stay."""
    leaks = settled(contaminated(docs, benchmark, id_col, **options).select(F.col(id_col).alias("leak")).distinct())
    return docs.join(sent(leaks), docs[id_col].cast("long") == leaks["leak"], "left_anti")
