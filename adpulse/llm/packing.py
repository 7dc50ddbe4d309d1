"""Packing of tokenized documents into fixed-length training sequences, online.

Each task keeps an array that counts its open windows by fill level. A document goes to the level
where it makes the sum of the squared counts smallest: that keeps many different levels open, so
that later documents find a window they fill exactly. No row is shuffled, and a lost task is
simply run again on its own part of the input.
"""

from __future__ import annotations

import json
import re
import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_LENGTH = 2048
#: Open windows that a task holds at most; beyond it they are poured together into full ones.
OPEN_WINDOWS = 2048

_SLICE_CHARS = 1_000_000
_OUT_BYTES = 16_000_000
# Split pattern of byte-level tokenizers; a piece never spans a space between two visible characters.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_JOINT = re.compile(r" (?=\S)(?<=\S )")


class _Pieces(dict):
    """Ids of each piece with a space before it, remembered unless the piece is long."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(piece) < 64:
            self[piece] = ids
        return ids


class ByteTokenizer:
    """Ids of texts under a byte-level BPE tokenizer file, as little-endian unsigned 32-bit bytes.

    A text is cut at single spaces between visible characters, where the tokenizer cuts as well,
    and the ids of each piece are remembered. New pieces go through the quick encoder if the
    file's vocabulary is in merge order, and through the tokenizer itself if they hold one of its
    special tokens or if the vocabulary has another order.
    """

    def __init__(self, path: str, memo_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_file(path)
        self._quick = self._quick_encoder(path)
        with open(path, encoding="utf-8") as f:
            special = [t["content"] for t in json.load(f).get("added_tokens", [])]
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        # Only special tokens without spaces stay whole when a text is cut at spaces.
        self._cut = not any(" " in t for t in special)
        self._memo = _Pieces(self._new)
        self._memo_pieces = memo_pieces

    @staticmethod
    def _quick_encoder(path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
        if model.get("type") != "BPE" or not plain or spec.get("normalizer") or model.get("ignore_merges"):
            return None
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        added = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        order = [model["vocab"][m.replace(" ", "", 1)] for m in merges]
        if order != sorted(order) or len(ranks) != 256 + len(merges):
            return None
        return tiktoken.Encoding("pieces", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def _new(self, piece: str) -> bytes:
        if self._quick is None or self._special.search(piece):
            ids = self._exact.encode(piece, add_special_tokens=False).ids
        else:
            ids = self._quick.encode_ordinary(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if not self._cut:
            return self._new(text)
        if len(self._memo) > self._memo_pieces:
            self._memo.clear()
        memo, out, start = self._memo, [], 0
        while start < len(text):
            end = start + _SLICE_CHARS
            if end < len(text):
                joint = _JOINT.search(text, end)
                end = joint.start() if joint else len(text)
            pieces = _JOINT.split(text[start:end])
            # All but the first piece of a slice have lost the space before them.
            out.append(self._new(pieces[0]))
            out.extend(map(memo.__getitem__, pieces[1:]))
            start = end
        return b"".join(out)


class Windows:
    """Open windows of one task, by fill level, and the pieces in them.

    A piece is (document id, the document's number of ids, start in the document, ids as bytes);
    ``close`` takes the pieces of every window that is finished.
    """

    def __init__(self, length: int, close, most_open: int = OPEN_WINDOWS):
        self.length, self.close, self.most_open = length, close, most_open
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]
        self.n_open = 0

    def level_for(self, size: int) -> int:
        """Fill level at which a piece of ``size`` ids raises the sum of squared counts least.

        Level 0 is a new window; full windows do not count. Of equal levels the fullest is taken.
        """
        length, counts = self.length, self.counts
        levels = length - size + 1
        change = 2 * counts[size : length + 1] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * counts[1:levels]
        change[1:][counts[1:levels] == 0] = np.iinfo(np.int64).max
        return levels - 1 - int(np.argmin(change[::-1]))

    def add(self, owner: tuple, ids: bytes) -> None:
        """Place a whole document; what exceeds full windows is placed as one piece."""
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self.close([(*owner, start, ids[4 * start : 4 * (start + self.length)])])
            start += self.length
        size = total - start
        if not size:
            return
        level = self.level_for(size)
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        else:
            window = []
        window.append((*owner, start, ids[4 * start :]))
        self._put(window, level + size)
        if self.n_open > self.most_open:
            self.pour()

    def _put(self, window: list, level: int) -> None:
        if level == self.length:
            self.close(window)
        else:
            self.open[level].append(window)
            self.counts[level] += 1
            self.n_open += 1

    def pour(self) -> None:
        """Cut the emptiest windows' pieces to fill the others; at most one window stays open."""
        left = [w for level in self.open for w in level]
        self.open = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0
        self.n_open = 0
        window, room = [], self.length
        for *owner, start, ids in (piece for w in reversed(left) for piece in w):
            while len(ids) // 4 >= room:
                window.append((*owner, start, ids[: 4 * room]))
                self.close(window)
                start, ids = start + room, ids[4 * room :]
                window, room = [], self.length
            if ids:
                window.append((*owner, start, ids))
                room -= len(ids) // 4
        if window:
            self._put(window, self.length - room)

    def finish(self) -> None:
        """Close what is open; the last window is cut into lengths that are powers of two."""
        self.pour()
        rest = [piece for level in self.open for window in level for piece in window]
        size = sum(len(piece[-1]) for piece in rest) // 4
        window, room = [], _power_of_two_within(size)
        for *owner, start, ids in rest:
            while ids:
                take = min(room, len(ids) // 4)
                window.append((*owner, start, ids[: 4 * take]))
                start, ids, room, size = start + take, ids[4 * take :], room - take, size - take
                if not room:
                    self.close(window)
                    window, room = [], _power_of_two_within(size)


def _power_of_two_within(n: int) -> int:
    return 1 << n.bit_length() - 1 if n else 0


def _packed(tokenizer_file: str, length: int, end_id: int):
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(SparkFiles.get(tokenizer_file))
        out: list[tuple] = []
        # The part of the input names the sequences, so a task that runs again gives the same ids.
        sequence = TaskContext.get().partitionId() << 36
        held = 0

        def close(window: list) -> None:
            nonlocal sequence, held
            at = 0
            for doc_id, tokens, start, ids in window:
                out.append((doc_id, start, ids, tokens, sequence, at))
                at += len(ids) // 4
            held += 4 * at
            sequence += 1

        def flushed() -> pa.RecordBatch:
            nonlocal held
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            out.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names)

        windows = Windows(length, close)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                windows.add((doc_id.as_py(), len(ids) // 4), ids)
                if held > _OUT_BYTES:
                    yield flushed()
        windows.finish()
        if out:
            yield flushed()

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``length`` ids.

    One row per piece: (id_col, start, ids, doc_tokens, sequence_id, offset). ``ids`` holds
    little-endian unsigned 32-bit ids; ``start`` counts the document's ids before the piece,
    ``offset`` those of the sequence before it, ``doc_tokens`` the document's ids with the final
    ``end_id``. Documents longer than a sequence fill whole sequences first. A document is cut only
    there and where a task pours its last windows together. A task's last ids go into sequences
    whose lengths are powers of two; all others are full, so nothing is padded.

    ``tokenizer_file`` is a tokenizer in JSON form on the driver; tasks get their own copy. A null
    or empty text is its end id alone. Rows with a null or repeated id are packed like any other.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    pieces = texts.mapInArrow(_packed(tokenizer_file.rsplit("/", 1)[-1], length, end_id), schema)
    return pieces.withColumnRenamed("id", id_col)
