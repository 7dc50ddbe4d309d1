"""Phrases whose words belong together, found best first within each language.

A phrase of two to five words scores ``1000 * a * n / (l * r)``: its uses times all words of the
language over the uses of its two parts, at the cut where that is lowest. The second part is used
at least as often as the whole, so no phrase that begins with a word of f uses scores above
``1000 * n / f``. That bound orders the search: first words are grown from the rarest on, in tiers,
one word at a time and only where the words before are frequent together. A language is settled
once its last wanted score lies above the bound of every first word that is still closed.

Texts are read once and kept as numbers in the shared folder; each step of growth is one pass over
these. Filters of a fixed greatest size tell the tasks which phrases to count. A filter may let
others through, which the joins after the exact counts drop.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled, written

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_USES, LONGEST, BEST = 100, 5, 2000
#: First words of a tier are used up to so many times as often as its rarest.
TIER = 16
#: Texts of so few words are searched in a single tier: starting another takes longer than it can save.
FEW_WORDS = 20_000_000
#: Words that one row of numbers holds about, and bytes of a text that are cut into words at once.
CHUNK_WORDS, SLICE = 1_000_000, 4_000_000
#: A filter has 2 ** bits places, 16 MB at most.
FEWEST_BITS, MOST_BITS = 15, 27
#: Words of the texts, and rows of a settled table, that one task reads.
TASK_WORDS, TASK_ROWS = 2_000_000, 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A-Z become small letters, and whatever ends a piece becomes a full stop.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
_CHUNKS = "lang string, words array<binary>, codes array<long>, uses array<long>, places binary"


class _Places(dict):
    """Words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of many texts of one language as places in a list of the words; place 0 ends a piece."""

    def rows(open_chunks):
        for lang, (places, parts) in open_chunks.items():
            used = np.concatenate(parts)
            seed = xxhash.xxh64_intdigest(lang.encode())
            codes = np.array([xxhash.xxh64_intdigest(word, seed) for word in places], np.uint64)
            codes[0] = 0
            uses = np.bincount(used, minlength=len(places))
            columns = [[lang], [list(places)], [codes.view(np.int64)], [uses], [used.tobytes()]]
            types = [pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "words", "codes", "uses", "places"])

    chunks, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, start = text.as_py().translate(_LOWER), 0
            while start < len(text):
                end = text.find(b".", start + SLICE) + 1 or len(text)
                if lang not in chunks:
                    chunks[lang] = (_Places({b".": 0}), [np.zeros(1, np.int32)])
                places, parts = chunks[lang]
                words = (text[start:end] + b".").replace(b".", b" . ").split()
                parts.append(np.array(list(map(places.__getitem__, words)), np.int32))
                size, start = size + len(words), end
                if size >= CHUNK_WORDS:
                    yield from rows(chunks)
                    chunks, size = {}, 0
    yield from rows(chunks)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once, and read in no more tasks than its rows need."""
    df = settled(df)
    return df.coalesce(df.count() // TASK_ROWS + 1)


def _positions(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter lets each key through."""
    at = _positions(keys, int(len(bitmap) * 8).bit_length() - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 != 0


def _filter(keys: DataFrame) -> Broadcast:
    """A filter for the numbers of a settled frame's only column, in every task; one place in 16 is taken at most."""
    name, count = keys.columns[0], keys.count()
    bits = min(max(math.ceil(math.log2(16 * count + 1)), FEWEST_BITS), MOST_BITS)
    position = F.shiftrightunsigned(name, 64 - bits) + 1
    pages = keys.select(position.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("page"))
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for page, taken in pages.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p"))).collect():
        at = (page - 1) * len(taken)
        bitmap[at : at + len(taken)] = np.frombuffer(taken, np.uint8)[: len(bitmap) - at]
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def _keys(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One number for the phrase of ``length`` words at each start."""
    keys = codes[starts]
    for i in range(1, length):
        keys = keys * _BASE + codes[starts + i]
    return keys


def _starts(frequent: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` frequent words follow each other."""
    if len(frequent) < length:
        return np.zeros(0, np.int64)
    whole = frequent[: len(frequent) - length + 1].copy()
    for i in range(1, length):
        whole &= frequent[i : len(frequent) - length + 1 + i]
    return np.flatnonzero(whole)


def _texts(batches: Iterable[pa.RecordBatch], words: Broadcast) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each row as numbers, and which of them are frequent."""
    for batch in batches:
        for codes, places in zip(*batch.columns):
            known = codes.values.to_numpy().view(np.uint64)
            frequent = _has(words.value, known) & (known != 0)
            used = np.frombuffer(places.as_buffer(), np.int32)
            yield known[used], frequent[used]


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _grown(length: int, words: Broadcast, prefixes: Broadcast):
    """Uses of the phrases of ``length`` words that begin with a known prefix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, frequent in _texts(batches, words):
            starts = _starts(frequent, length)
            before = _keys(codes, starts, length - 1)
            known = _has(prefixes.value, before)
            starts, before = starts[known], before[known]
            last = codes[starts + length - 1]
            keys, first, uses = np.unique(before * _BASE + last, return_index=True, return_counts=True)
            yield _rows([keys, before[first], last[first], uses], ["key", "prefix", "last", "uses"])

    return run


def _neighbours(words: Broadcast, wanted: Broadcast):
    """Uses of the wanted phrases, and the least and greatest word before and after them; 0 where a piece ends."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, frequent in _texts(batches, words):
            for length in range(2, LONGEST):
                starts = _starts(frequent, length)
                keys = _keys(codes, starts, length)
                known = _has(wanted.value, keys)
                starts, keys = starts[known], keys[known]
                if not len(keys):
                    continue
                order = np.argsort(keys, kind="stable")
                starts, keys = starts[order], keys[order]
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                uses = np.diff(np.r_[first, len(keys)])
                # Every text begins and ends with the end of a piece.
                sides = [codes[at].view(np.int64) for at in (starts - 1, starts + length)]
                ends = [f.reduceat(side, first) for side in sides for f in (np.minimum, np.maximum)]
                yield _rows([keys[first], uses, *ends], ["key", "uses", "before", "before2", "after", "after2"])

    return run


def _second_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the numbers of what follows each cut of a phrase."""
    for batch in batches:
        parts = []
        for codes in batch.column("codes"):
            codes = codes.values.to_numpy().view(np.uint64)
            keys = [_keys(codes, np.array([k]), len(codes) - k)[0] for k in range(1, len(codes))]
            parts.append(np.array(keys, np.uint64).view(np.int64))
        yield batch.append_column("rests", pa.array(parts, pa.list_(pa.int64())))


def _phrases(texts: DataFrame, frequent: Broadcast, opened: DataFrame, min_uses: int) -> DataFrame:
    """All frequent phrases that begin with the opened words: lang, n, codes, counts of their first parts, key, rests."""
    level = opened.select("lang", "n", F.array("code").alias("codes"), F.array("uses").alias("counts"), F.col("code").alias("key"))
    level, every = _kept(level), None
    for length in range(2, LONGEST + 1):
        known = _filter(level.select("key"))
        counted = texts.mapInArrow(_grown(length, frequent, known), "key long, prefix long, last long, uses long")
        counted = counted.groupBy("key").agg(F.first("prefix").alias("prefix"), F.first("last").alias("last"), F.sum("uses").alias("uses"))
        counted = counted.where(F.col("uses") >= min_uses)
        level = counted.join(sent(level.withColumnRenamed("key", "prefix")), "prefix")
        codes, counts = F.array_append("codes", F.col("last")), F.array_append("counts", F.col("uses"))
        level = _kept(level.select("lang", "n", codes.alias("codes"), counts.alias("counts"), "key"))
        every = level if every is None else every.union(level)
    schema = "lang string, n long, codes array<long>, counts array<long>, key long, rests array<long>"
    return _kept(every.mapInArrow(_second_parts, schema))


def _scored(texts: DataFrame, words: DataFrame, frequent: Broadcast, phrases: DataFrame) -> DataFrame:
    """The lowest score of every phrase that no longer one covers: lang, codes, a, l, r, n, score."""
    short = phrases.where(F.size("codes") < LONGEST).select("key")
    rests = phrases.where(F.size("rests") > 1).select(F.explode(F.slice("rests", 1, F.size("rests") - 1)).alias("key"))
    wanted = _filter(_kept(short.union(rests).distinct()))
    seen = texts.mapInArrow(
        _neighbours(frequent, wanted), "key long, uses long, before long, before2 long, after long, after2 long"
    )
    low, high = [F.min(c).alias(c) for c in ("before", "after")], [F.max(c).alias(c) for c in ("before2", "after2")]
    seen = _kept(seen.groupBy("key").agg(F.sum("uses").alias("uses"), *low, *high))

    # The same word at every use makes a longer phrase with as many uses.
    def always(side: str) -> Column:
        return (F.col(side) == F.col(side + "2")) & (F.col(side) != 0)

    covered = seen.where(always("before") | always("after")).select("key")
    kept = phrases.join(sent(covered), "key", "left_anti")
    cuts = kept.select("key", "lang", "n", "codes", "counts", F.posexplode("rests").alias("cut", "rest"))
    uses = seen.select(F.col("key").alias("rest"), F.col("uses").alias("r")).union(words.select("code", "uses"))
    cuts = cuts.join(sent(uses), "rest")
    a, left = F.element_at("counts", -1), F.get("counts", F.col("cut"))
    score = F.expr("1000 * cast(a as decimal(15)) * cast(n as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    cuts = cuts.select("key", "lang", "codes", a.alias("a"), left.alias("l"), "r", "n", "cut").withColumn("score", score)
    lowest = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "lang", "codes", "a", "l", "r", "n")).alias("x"))
    return lowest.select("x.lang", "x.codes", "x.a", "x.l", "x.r", "x.n", "x.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", best: int = BEST, min_uses: int = MIN_USES) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and
    tabs; A-Z count as small letters. Candidates are phrases of two to five words within a piece
    with ``min_uses`` uses or more. A phrase that lies inside a longer candidate with as many uses
    is left out. Of equal scores the more frequent phrase comes first, then the smaller in byte
    order. Repeated rows count each time. A null text has no words, a null language is ``und``, and
    an empty table has no phrases. Words and phrases are told apart by 64-bit numbers.
    """
    read = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text"))
    chunks = written(read.where("text is not null").mapInArrow(_read, _CHUNKS))
    total = _kept(chunks.groupBy("lang").agg(F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda s, x: s + x) - F.get("uses", F.lit(0))).alias("n")))
    n_words = total.agg(F.sum("n")).first()[0] or 0
    texts = chunks.select("codes", "places").coalesce(n_words // TASK_WORDS + 1)
    words = chunks.select("lang", F.inline(F.arrays_zip("words", "codes", "uses"))).where("codes != 0")
    words = words.groupBy("lang", F.col("codes").alias("code"), F.col("words").alias("word")).agg(F.sum("uses").alias("uses"))
    words = _kept(words.where(F.col("uses") >= min_uses).join(sent(total), "lang"))
    frequent = _filter(words.select("code"))

    found = docs.sparkSession.createDataFrame([], "lang string, codes array<long>, a long, l long, r long, n long, score long")
    closed, uses = words, min_uses
    while True:
        in_order = Window.partitionBy("lang").orderBy(F.desc("score"))
        last = found.withColumn("at", F.row_number().over(in_order)).where(F.col("at") == best).select("lang", F.col("score").alias("least"))
        bound = F.expr("1000 * cast(n as decimal(18)) div uses")
        closed = _kept(closed.join(last, "lang", "left").where(F.col("least").isNull() | (bound >= F.col("least"))).drop("least"))
        rarest, commonest = closed.agg(F.min("uses"), F.max("uses")).first()
        if rarest is None:
            break
        uses = commonest + 1 if n_words <= FEW_WORDS else max(uses, rarest) * TIER
        opened = closed.where(F.col("uses") < uses)
        phrases = _phrases(texts, frequent, opened, min_uses)
        found = _kept(found.union(_scored(texts, words, frequent, phrases)))
        closed = closed.where(F.col("uses") >= uses)

    # What scores below the last wanted phrase needs no words.
    least = F.coalesce(F.col("least"), F.lit(0))
    top = found.join(last, "lang", "left").where(F.col("score") >= least).drop("least")
    spelled = top.select("*", F.posexplode("codes").alias("at", "code")).join(words.select("code", "word"), "code")
    place = F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))), lambda x: x["word"])
    spelled = spelled.groupBy("lang", "codes", "a", "l", "r", "n", "score").agg(F.array_join(place, " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
