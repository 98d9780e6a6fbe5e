"""Pack tokenised documents into sequences of fixed length, with few sequences and little padding.

Documents become token pieces of at most one sequence length. The pieces are
dealt evenly over groups of bounded size. Each group is packed by best fit,
longest piece first, and then improved by local search: pieces move, swap one
for one or two for one from the emptiest sequences into fuller ones. Every
step makes full sequences fuller and empty ones emptier (the sum of squared
fills grows), until sequences run empty and disappear. Groups hold thousands
of pieces, so packing them apart costs at most about one sequence per group.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.frames import map_batches, stored

# The split pattern of the byte-level vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}
# The split pattern takes a run of white space apart before its last character, which needs a stack as long as the run.
_LONG_SPACE = re.compile(r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{100000,}")
_GROUPS_APART = 1 << 32


@cache
def _encoder(path: str, pattern: str = _SPLIT) -> tiktoken.Encoding:
    """The tokenizer whose merge ranks ``path`` lists, one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=_SPECIAL)


def encode(text: str, ranks_path: str) -> np.ndarray:
    """Token numbers of a text of any length."""
    encoder = _encoder(ranks_path)
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(_encoder(ranks_path, r"\s+").encode_to_numpy(text[run.start() : end]))
        at = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[at:], allowed_special="all")])


def token_pieces(
    documents: DataFrame,
    ranks_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of every document: the id, ``piece``, ``start``, ``length`` and ``token_ids``.

    A document is its tokens and then ``end_id``. Only documents longer than
    ``max_tokens`` are cut, so that all pieces but the first are full.
    ``token_ids`` holds little-endian unsigned 32-bit numbers. A null text
    counts as empty: one piece with the end token. Repeated rows are each cut.

    ``ranks_path`` names a rank file that every executor can read.
    """

    def cut(ids, texts):
        out = [], [], [], [], []
        for doc_id, text in zip(ids, texts):
            tokens = np.append(encode(text or "", ranks_path), end_id).astype("<u4")
            first = len(tokens) % max_tokens or max_tokens
            ends = range(first, len(tokens) + 1, max_tokens)
            for piece, end in enumerate(ends):
                start = max(0, end - max_tokens) if piece else 0
                for column, value in zip(out, (doc_id, piece, start, end - start, tokens[start:end].tobytes())):
                    column.append(value)
        return out

    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    schema = {id_col: "bigint", "piece": "int", "start": "bigint", "length": "bigint", "token_ids": "binary"}
    return map_batches(rows, cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(item)
        by_room[room - length].append(bin_)
        rooms |= 1 << (room - length)
    return bins


def improve(lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Local search: move an item, swap one for one, or two for one, from emptier bins into fuller ones.

    Every step raises the sum of squared fills. Passes over all bins go on
    until one gains nothing, or until no fewer bins are possible.
    """
    size = np.array(lengths)
    home = np.empty(len(size), np.int64)
    for b, items in enumerate(bins):
        home[items] = b
    fill = np.array([sum(lengths[i] for i in items) for items in bins])
    fewest = -(-int(size.sum()) // capacity)
    left, gained = len(bins), True
    while gained and left > fewest:
        gained = False
        for donor in np.argsort(fill, kind="stable"):
            while bins[donor] and left > fewest:
                step = _best_step(lengths, size, home, bins[donor], fill, donor, capacity)
                if step is None:
                    break
                given, back, to = step
                gain = sum(lengths[i] for i in given) - (lengths[back] if back is not None else 0)
                for i in given:
                    bins[donor].remove(i)
                    bins[to].append(i)
                    home[i] = to
                if back is not None:
                    bins[to].remove(back)
                    bins[donor].append(back)
                    home[back] = donor
                fill[to] += gain
                fill[donor] -= gain
                left -= not bins[donor]
                gained = True
    return [items for items in bins if items]


def _best_step(lengths, size, home, own, fill, donor, capacity):
    """``(items given, item taken back or None, bin)``: a move of the longest item that fits, or else the swap that shifts most."""
    room = np.where((fill >= fill[donor]) & (fill > 0), capacity - fill, -1)
    room[donor] = -1
    for item in sorted(own, key=lambda i: -lengths[i]):
        fits = np.flatnonzero(room >= lengths[item])
        if len(fits):
            return [item], None, int(fits[np.argmin(room[fits])])
    # Of all items of one length, the one in the emptiest bin allows the largest swap.
    roomiest = np.full(capacity + 1, -1)
    np.maximum.at(roomiest, size, np.where(room[home] >= 0, room[home] * len(size) + np.arange(len(size)), -1))
    taken = np.flatnonzero(roomiest >= 0)
    given = {lengths[i]: [i] for i in own}
    for n, i in enumerate(own):
        for j in own[n + 1 :]:
            given.setdefault(lengths[i] + lengths[j], [i, j])
    sums = np.array(sorted(given))
    if not len(taken):
        return None
    at = np.searchsorted(sums, taken + roomiest[taken] // len(size), side="right") - 1
    gain = np.where(at >= 0, sums[at] - taken, 0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return None
    back = int(roomiest[taken[best]] % len(size))
    return given[int(sums[at[best]])], back, int(home[back])


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, group_rows: int = 10_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    Needs a ``length`` column of 1 to ``max_tokens``; all other columns travel
    with their piece. Offsets leave no gap. Pieces are dealt to groups in
    turn, so equal keys or lengths never gather, and ``group_rows`` bounds
    what one task holds. An empty input gives an empty result.
    """
    kept = stored(pieces, "token-pieces")
    groups = max(1, -(-kept.count() // group_rows))
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_pylist()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = TaskContext.get().partitionId() * _GROUPS_APART
        for n, items in enumerate(improve(lengths, best_fit(lengths, max_tokens), max_tokens)):
            at = 0
            for item in items:
                sequence[item], offset[item] = first + n, at
                at += lengths[item]
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    return kept.repartition(groups).mapInArrow(pack, schema)
