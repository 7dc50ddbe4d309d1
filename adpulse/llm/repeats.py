"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

Every word position starts a suffix. Suffixes are split by their first words: a prefix that too
many suffixes share is made longer until each group fits in a task's memory. A group is a subtree,
built by sorting its suffixes. Nodes at the depth of the window length with leaves from several
documents are repeats, and neighbouring ones join into maximal repeats.

Only the first document of a repeat within one batch of documents sends its suffix to the group.
The others already know of a smaller document, so a passage that a third of all documents share
costs one suffix for each batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 13
#: Suffixes that one subtree holds at most, at about 60 bytes each while it is sorted.
GROUP_SUFFIXES = 3_000_000
#: Prefix lengths in words that may define a group, below the window length.
DEPTHS = (1, 2, 3, 5, 8)

_CHUNK_BYTES = 8_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix_codes(words: np.ndarray, depths: tuple[int, ...]) -> list[np.ndarray]:
    """For each depth, a code of the words at every start of a window of the last depth."""
    n = max(0, len(words) - depths[-1] + 1)
    code, out = np.zeros(n, np.uint64), []
    for k in range(depths[-1]):
        code = (code + words[k : k + n]) * _BASE
        if k + 1 in depths:
            out.append(_mix(code))
    return out


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(ids, UTF-8 texts) of at most some megabytes, or of one longer text."""
    for batch in batches:
        ids, texts, start, load = batch.column(0).to_numpy(), batch.column(1), 0, 0
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset))
        for end, size in enumerate(sizes, 1):
            load += int(size)
            if load > _CHUNK_BYTES or end == len(texts):
                yield ids[start:end], [t or b"" for t in texts.slice(start, end - start).to_pylist()]
                start, load = end, 0


def _joined(texts: list[bytes], memo: _Codes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words of the texts in a row, the words per text, and the starts of whole windows."""
    words = [t.split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.fromiter((memo[w] for ws in words for w in ws), np.uint64, int(lengths.sum()))
    ends = np.repeat(np.cumsum(lengths), lengths)
    return codes, lengths, np.arange(len(codes)) + window <= ends


def _counts(window: int, depths: tuple[int, ...], bins: int):
    """How many suffixes fall into each bin of prefix codes, at each depth."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = _Codes(), np.zeros((len(depths), bins), np.int64)
        for _, texts in _chunks(batches):
            codes, _, whole = _joined(texts, memo, window)
            for i, prefix in enumerate(_prefix_codes(codes, (*depths, window))[:-1]):
                at = (prefix[whole[: len(prefix)]] % np.uint64(bins)).astype(np.int64)
                total[i] += np.bincount(at, minlength=bins)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot])], ["slot", "n"])

    return run


def _narrow(values: np.ndarray) -> bytes:
    """Rising numbers as their differences, in the fewest bytes that hold each, after the first."""
    steps = np.diff(values).astype(np.uint64)
    width = next(w for w in (1, 2, 4, 8) if not len(steps) or int(steps.max()) < 1 << 8 * w)
    return np.int64(values[0]).tobytes() + bytes([width]) + steps.astype(f"<u{width}").tobytes()


def _wide(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, f"<u{data[8]}", offset=9).astype(np.int64)
    return np.frombuffer(data, "<i8", 1) [0] + np.concatenate([[0], np.cumsum(steps)])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _suffixes(window: int, depths: tuple[int, ...], bins: int, group_of: np.ndarray):
    """Suffixes by group: the code of their window and their document, packed.

    ``known`` rows hold suffixes whose batch has the same window in a smaller document.
    """
    names = ["part", "known", "codes", "docs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Codes()
        for ids, texts in _chunks(batches):
            order = np.argsort(ids, kind="stable")
            ids, texts = ids[order], [texts[i] for i in order]
            codes, lengths, whole = _joined(texts, memo, window)
            *prefixes, code = _prefix_codes(codes, (*depths, window))
            whole = whole[: len(code)]
            if not whole.any():
                continue
            # The first depth at which a prefix is rare enough names the group.
            part = np.full(len(code), -1, np.int32)
            for i, prefix in enumerate(prefixes):
                part = np.where(part < 0, group_of[i, (prefix % np.uint64(bins)).astype(np.int64)], part)
            # A longer prefix is the whole window, which is spread by its own code.
            part = np.where(part < 0, (code % np.uint64(group_of.max() + 1)).astype(np.int32), part)
            doc = np.repeat(ids, lengths)[: len(code)]
            part, code, doc = part[whole], code[whole], doc[whole]
            order = np.argsort(code, kind="stable")
            start = _runs(code[order])
            least = np.repeat(doc[order][start], np.diff(np.append(start, len(order))))
            known = np.empty(len(order), bool)
            known[order] = doc[order] > least
            first = np.zeros(len(order), bool)
            first[order[start]] = True
            rows = []
            for flag, chosen in ((False, np.flatnonzero(first)), (True, np.flatnonzero(known))):
                chosen = chosen[np.argsort(part[chosen], kind="stable")]
                starts = _runs(part[chosen]) if len(chosen) else []
                for s in np.split(chosen, starts[1:]) if len(chosen) else []:
                    rows.append((int(part[s[0]]), flag, code[s].tobytes(), _narrow(doc[s])))
            types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _subtree(shelves: int):
    """Windows of one group that start in a smaller document as well, packed by shelf: an equal share of all documents."""

    def run(table: pa.Table) -> pa.Table:
        code = np.concatenate([np.frombuffer(c.as_py(), np.uint64) for c in table["codes"]])
        doc = np.concatenate([_wide(d.as_py()) for d in table["docs"]])
        known = np.repeat(table["known"].to_numpy(), [len(c.as_py()) // 8 for c in table["codes"]])
        order = np.argsort(code, kind="stable")
        code, doc, known = code[order], doc[order], known[order]
        start = _runs(code)
        least = np.repeat(np.minimum.reduceat(doc, start), np.diff(np.append(start, len(code))))
        again = known | (doc > least)
        code, doc = code[again], doc[again]
        shelf = (_mix(doc.view(np.uint64)) % np.uint64(shelves)).astype(np.int32)
        order = np.lexsort((doc, shelf))
        code, doc, shelf = code[order], doc[order], shelf[order]
        start = _runs(shelf) if len(doc) else np.zeros(0, np.int64)
        ends = [*start[1:], len(doc)]
        docs = [_narrow(doc[i:j]) for i, j in zip(start, ends)]
        codes = [code[i:j].tobytes() for i, j in zip(start, ends)]
        columns = [pa.array(shelf[start], pa.int32()), pa.array(docs, pa.binary()), pa.array(codes, pa.binary())]
        return pa.table(columns, names=["shelf", "docs", "codes"])

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """The repeated windows of each document of a shelf."""
    code = np.concatenate([np.frombuffer(c.as_py(), np.uint64) for c in table["codes"]])
    doc = np.concatenate([_wide(d.as_py()) for d in table["docs"]])
    order = np.argsort(doc, kind="stable")
    code, doc = code[order], doc[order]
    start = _runs(doc)
    codes = [code[i:j].tobytes() for i, j in zip(start, [*start[1:], len(doc)])]
    return pa.table([pa.array(doc[start], pa.int64()), pa.array(codes, pa.binary())], names=["id", "codes"])


def _kept(window: int):
    """Per text: its words, those outside repeats, and the repeats as spans of words."""
    names = ["id", "n_words", "kept_text", "starts", "ends"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Codes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text, found in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    words = (text or b"").split()
                    if not found:
                        rows.append((doc_id, len(words), b" ".join(words), [], []))
                        continue
                    codes = np.fromiter((memo[w] for w in words), np.uint64, len(words))
                    repeated = np.isin(_prefix_codes(codes, (window,))[0], np.frombuffer(found, np.uint64))
                    edge = np.zeros(len(words) + 1, np.int64)
                    starts = np.flatnonzero(repeated)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + window, -1)
                    covered = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
                    bounds = np.flatnonzero(covered[1:] != covered[:-1])
                    kept = b" ".join(w for w, c in zip(words, covered[1:-1].tolist()) if not c)
                    rows.append((doc_id, len(words), kept, bounds[::2].tolist(), bounds[1::2].tolist()))
                types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                columns = [pa.array(c, pa.binary() if t == pa.string() else t).cast(t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _groups(texts: DataFrame, window: int, depths: tuple[int, ...], group_suffixes: int) -> tuple[int, np.ndarray]:
    """Bins of prefix codes, and the part of the data that each bin at each depth belongs to.

    -1 stands for bins with too many suffixes, whose prefixes have to be longer. The arrays grow
    with the number of groups, not with the text.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // 4 // group_suffixes + 1)
    bins = 1 << max(12, (8 * parts).bit_length())
    counts = texts.mapInArrow(_counts(window, depths, bins), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total = np.zeros(len(depths) * bins, np.int64)
    found = counts.toPandas()
    total[found["slot"]] = found["n"]
    # A bin of at most a quarter of a part's share lets bins fill the parts evenly.
    most = max(1, min(group_suffixes, int(total[:bins].sum()) // parts) // 4)
    part = (np.arange(len(total)) % parts).astype(np.int32)
    return bins, np.where(total > most, -1, part).reshape(len(depths), bins).astype(np.int32)


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Texts without the passages that a document with a smaller id has as well.

    One row per document: (id_col, n_words, kept_text, starts, ends). Words are runs of characters
    other than ASCII white space. A window is ``window`` consecutive words; each word in a window
    that also starts in a document with a smaller id goes. Windows are judged on the input.
    ``kept_text`` joins the other words by one space; ``starts`` and ``ends`` give the maximal
    repeats as word positions, the end exclusive. Windows are compared by 64-bit codes.

    A null text has no words. A text shorter than a window is kept whole, and so are rows with a
    null id. Rows that share an id are one document and lose the same windows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    named = texts.where("id is not null")
    depths = tuple(d for d in DEPTHS if d < window)
    bins, group_of = _groups(named, window, depths, group_suffixes)
    packed = named.mapInArrow(_suffixes(window, depths, bins, group_of), "part int, known boolean, codes binary, docs binary")
    # A row for each group and shelf, not for each group that a document has windows in.
    shelves = int(group_of.max() + 1) // 4 + 1
    found = packed.groupBy("part").applyInArrow(_subtree(shelves), "shelf int, docs binary, codes binary")
    by_doc = settled(found.groupBy("shelf").applyInArrow(_by_document, "id long, codes binary"))
    # Texts without a repeat stay where they are, as long as the others' ids can be sent around.
    ids = sent(by_doc.select("id"))
    marked = texts.join(ids, "id", "left_semi").join(by_doc.hint("shuffle_hash"), "id", "left")
    marked = marked.select("id", "text", "codes").union(texts.join(ids, "id", "left_anti").withColumn("codes", F.lit(None)))
    schema = "id long, n_words long, kept_text string, starts array<long>, ends array<long>"
    return marked.select("id", "text", "codes").mapInArrow(_kept(window), schema).withColumnRenamed("id", id_col)
