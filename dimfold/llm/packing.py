"""Packing documents into fixed windows by minimum bin slack.

Documents longer than a window fill whole ones; what remains of each is packed
so that every window comes as close to full as the lengths at hand allow. The
choice is a subset-sum over the counts of each length, held as bits of one
integer, and a combination found once is used as often as the counts last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dimfold.llm.frames import texts
from dimfold.llm.tokens import word_memo

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: What a task holds beside the ids to pack: rows on their way out, and known words.
_BATCH_ROWS, _KNOWN_WORDS = 500, 600_000


def fullest(counts: Counter, capacity: int) -> Counter:
    """The multiset of lengths in ``counts`` whose sum is closest to ``capacity`` from below."""
    mask, reach, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left, times = left - times, times * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def fill_windows(counts: Counter, window: int) -> Iterator[tuple[Counter, int]]:
    """Combinations of lengths with the number of windows each fills, until
    ``counts`` is used up. Every window starts from the longest piece left."""
    counts = Counter(counts)
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(+counts, window - longest)
        counts[longest] += 1
        chosen[longest] += 1
        times = min(counts[n] // k for n, k in chosen.items())
        for n, k in chosen.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
        yield chosen, times


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    hold_ids: int = 8_000_000,
) -> DataFrame:
    """Tokenize every whole text and place its ids in windows.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and ``ids`` (little-endian unsigned 32-bit). ``end_id`` closes each
    document, so an empty or NULL text is one id. Each input partition packs
    its own rows, at most ``hold_ids`` ids at a time; equal ids and repeated
    rows are packed apart, and no rows give no pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def placed(held: list[tuple], first: int) -> Iterator[tuple]:
        """Rows of the pieces of ``held`` (doc_id, ids), sequences counted from ``first``."""
        rest: dict[int, list] = {}
        for key, ids in held:
            n = len(ids) // 4
            for start in range(0, n - n % window, window):
                yield key, start, window, n, first, 0, ids[start * 4 : (start + window) * 4]
                first += 1
            if n % window:
                rest.setdefault(n % window, []).append((key, ids, n))
        for chosen, times in fill_windows(Counter({k: len(v) for k, v in rest.items()}), window):
            for _ in range(times):
                offset = 0
                for length, k in chosen.items():
                    for _ in range(k):
                        key, ids, n = rest[length].pop()
                        yield key, n - length, length, n, first, offset, ids[(n - length) * 4 :]
                        offset += length
                first += 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, first = word_memo(tokenizer, _KNOWN_WORDS), TaskContext.get().partitionId() << 32
        held, size = [], 0

        def flush():
            nonlocal first
            rows = []
            for row in placed(held, first):
                rows.append(row)
                if len(rows) == _BATCH_ROWS:
                    first = row[4]
                    yield batch_of(rows)
                    rows = []
            if rows:
                first = rows[-1][4]
                yield batch_of(rows)
            first += 1

        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memo.encode([text.as_py()])[0] + end
                held.append((key, ids))
                size += len(ids) // 4
                if size >= hold_ids:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return texts(docs, id_col, text_col).mapInArrow(pieces, _PIECES)
