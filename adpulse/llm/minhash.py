"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Each distinct shingle of a document sends out arrivals of a Poisson process whose rate is its
weight; every arrival falls into a random register, and a register keeps the shingle that reached
it first. Two documents agree in a register with the probability Jaccard similarity of their
weighted shingles. A document is done as soon as no later arrival can win a register.

Bands of registers make candidates, which are then verified on their whole shingle sets. In large
groups of copies only those are verified that have one of their rarest shingles in common.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled
from adpulse.llm.groups import ends, linked_groups, shared_keys, with_details

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
#: Greatest ratio of the sizes of two shingle sets in one class.
SIZE_CLASS = 1.05

_WORD = re.compile(r"\w+")
_CHUNK_WORDS = 400_000


class _Codes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _shingles(words: list[str], codes: _Codes, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text is one shingle, no words are none."""
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    if not 0 < len(code) < size:
        n = max(0, len(code) - size + 1)
    else:
        n, size = 1, len(code)
    out = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + code[k : k + n]
    return _mix(out)


def signatures(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """(n_docs, registers) winners; ``doc``, ``item``, ``weight`` list each document's distinct items."""
    first = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    time = np.zeros(len(item))
    turn = 0
    while len(item):
        turn += 1
        draw = _mix(item + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        slot = doc * registers + (_mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = item[won]
        alive = time < first.reshape(n_docs, registers).max(axis=1)[doc]
        doc, item, weight, time = doc[alive], item[alive], weight[alive], time[alive]
    return winner.reshape(n_docs, registers)


def _banded(size: int, bands: int, rows: int):
    """Per document: its id, a code of its word sequence, and one key for each band."""

    def keys_of(sets: list[np.ndarray]) -> np.ndarray:
        lengths = np.array([len(s) for s in sets])
        doc = np.repeat(np.arange(len(sets)), lengths)
        item = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.lexsort((item, doc))
        doc, item = doc[order], item[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, len(item)))
        won = signatures(doc[start], item[start], 1 + np.log(count), len(sets), bands * rows)
        won = won.reshape(len(sets), bands, rows)
        key = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
        for r in range(rows):
            key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + won[:, :, r])
        return key.view(np.int64)

    def packed(ids: list[int], codes: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        key = keys_of(sets)
        # A document without words has no shingle and so no key.
        counts = np.where([len(s) > 0 for s in sets], bands, 0)
        flat = key[counts > 0].ravel()
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.binary()), keys], ["id", "code", "keys"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Codes()
        for batch in batches:
            ids, codes, sets, load = [], [], [], 0
            for i, text in zip(batch.column(0), batch.column(1)):
                words = _WORD.findall((text.as_py() or "").lower())
                ids.append(i.as_py())
                codes.append(xxhash.xxh3_128_digest(" ".join(words)))
                sets.append(_shingles(words, memo, size))
                load += len(words)
                if load > _CHUNK_WORDS:
                    yield packed(ids, codes, sets)
                    ids, codes, sets, load = [], [], [], 0
            if ids:
                yield packed(ids, codes, sets)

    return run


def _shingle_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Codes()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = part.column(1).to_pylist()
                sets = [np.unique(_shingles(_WORD.findall((t or "").lower()), memo, size)).view(np.int64) for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = pa.array(np.concatenate(sets), pa.int64())
                lists = pa.ListArray.from_arrays(pa.array(offsets), flat)
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "detail"])

    return run


def _sharing_rare_shingles(sets: DataFrame, members: DataFrame, outside: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of an id of ``outside`` and a member of another component, among them all that are similar enough.

    Similar sets of x and y shingles have at least ``similarity / (1 + similarity) * (x + y)`` in common.
    With all shingles in one order, the first one in common then lies so far ahead in both that
    as many can follow. Rare shingles come first, so near copies of one text meet only if they share
    changes. How far ahead depends on both sizes, so each set is laid out for every class of sizes that it can be similar to.

    ``sets`` (id, detail) is a settled frame; an id may have several sets. Members are (id, component).
    """
    sets = sets.select(F.monotonically_increasing_id().alias("set"), "id", "detail")
    items = sets.select("set", F.explode("detail").alias("item"))
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    shared = items.join(uses, "item").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("uses", "item")))["item"].alias("items"))

    share = similarity / (1 + similarity)
    size_class = lambda n: F.floor(F.log(n) / math.log(SIZE_CLASS)).cast("int")
    least = F.ceil(F.pow(F.lit(SIZE_CLASS), F.col("other")) - 1e-6)
    ahead = F.col("size") - F.ceil(share * (F.col("size") + least) - 1e-6) + 1
    # Shingles of a single set come first of all; none can be shared.
    ahead = F.greatest(F.lit(0), ahead - F.col("size") + F.size("items")).cast("int")
    classes = F.sequence(size_class(F.greatest(F.lit(1.0), similarity * F.col("size"))), size_class(F.col("size") / similarity))
    laid = sets.select("set", "id", F.size("detail").alias("size")).join(shared, "set").join(members, "id")
    laid = laid.select("id", "component", "size", "items", size_class(F.col("size")).alias("own"), F.explode(classes).alias("other"))
    laid = settled(laid.select("id", "component", "own", "other", F.explode(F.slice("items", 1, ahead)).alias("item")))

    a = laid.join(sent(settled(outside)), "id", "left_semi")
    a = a.select("item", F.col("other").alias("own"), F.col("own").alias("other"), F.col("id").alias("a"), F.col("component").alias("ca"))
    b = laid.select("item", "own", "other", F.col("id").alias("b"), F.col("component").alias("cb"))
    return a.join(b, ["item", "own", "other"]).where("ca != cb").select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: (id_col, group_id, exact_id).

    Words are runs of letters, digits and ``_`` in lower case. Two documents are linked when the
    Jaccard similarity of their sets of ``shingle_words`` consecutive words is at least
    ``similarity``; a text with fewer words is one shingle. ``group_id`` is the smallest id that
    links lead to, ``exact_id`` the smallest id with the same words in the same order, both the
    document's own id where there is no other. A pair at the threshold is missed with probability
    ``(1 - similarity ** rows) ** bands``, about 0.0004 by default.

    Null and empty texts have no words and are copies of one another. Rows with a null id are not
    compared and get nulls. Rows that share an id count as one document that has all their texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    named = texts.where("id is not null")
    signed = settled(named.mapInArrow(_banded(shingle_words, bands, rows), "id long, code binary, keys array<long>"))
    copies = settled(signed.groupBy("code").agg(F.min("id").alias("exact_id")))
    exact = settled(signed.select("id", "code").join(copies, "code").select("id", "exact_id"))
    first = signed.join(exact.where("id = exact_id").select("id").distinct(), "id", "left_semi")
    keyed = first.select(F.explode("keys").alias("key"), "id").distinct()

    def shingle_sets(ids: DataFrame) -> DataFrame:
        chosen = named.join(sent(ids), "id", "left_semi")
        return settled(chosen.mapInArrow(_shingle_sets(shingle_words), "id long, detail array<long>"))

    def verified(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("da", "db"))
        similar = both >= similarity * (F.size("da") + F.size("db") - both)
        return with_details(pairs, shingle_sets(ends(pairs))).where(similar).select("a", "b")

    def candidates(members: DataFrame, outside: DataFrame) -> DataFrame:
        members = settled(members)
        return _sharing_rare_shingles(shingle_sets(members.select("id")), members, outside, similarity)

    found = settled(linked_groups(shared_keys(keyed), verified, candidates=candidates))
    # One id may stand for several texts; its smallest copy decides.
    merged = exact.groupBy("id").agg(F.min("exact_id").alias("exact_id"))
    placed = merged.join(found.select(F.col("id").alias("exact_id"), "component"), "exact_id", "left")
    placed = placed.select("id", F.coalesce("component", "exact_id").alias("group_id"), "exact_id")
    nameless = texts.where("id is null").select("id", F.lit(None).cast("long"), F.lit(None).cast("long"))
    return placed.union(nameless).withColumnRenamed("id", id_col)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are. Rows with a null id stay. Rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    gone = settled(groups.where(F.col(id_col) != F.col("group_id")).select(F.col(id_col).alias("gone")))
    return docs.join(sent(gone), docs[id_col].cast("long") == gone["gone"], "left_anti")
