"""Tokenize documents and pack them into sequences of a fixed length with little padding.

A document longer than a sequence is cut at multiples of the sequence length. What is packed depends
only on how many pieces of each length there are. Combinations of up to three lengths that fill a
sequence are enumerated from the lengths that occur, and non-negative least squares finds how often to
use each so that together they meet the histogram. These numbers are rounded down first, then up as long as there are pieces, and a
greedy rule packs what is left. Pieces are then placed by their number among the pieces of their length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

SEQUENCE = 2048
END_OF_TEXT = 1
#: Tokens that a text can name, with their ids; the rank file has no line for them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Bytes of text that are encoded together. More of them repeat more words, but need more memory.
BATCH_BYTES = 16_000_000
#: Pieces of one length are numbered in this many independent parts.
PARTS = 1024
#: Rounds of the least-squares solver over all lengths, its moves for each length in a round, and the least move that counts.
SOLVER_ROUNDS = 10
MOVES = 3
LEAST_STEP = 0.05
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def _token_sizes(tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Bytes of text that each token id stands for."""
    sizes = np.zeros(tokenizer.max_token_value + 1, np.int64)
    for token in [*tokenizer.token_byte_values(), *SPECIAL_TOKENS]:
        sizes[tokenizer.encode_single_token(token)] = len(token)
    return sizes


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes hold a single space between two other characters. A token always starts there.

    Next to a character that begins like one of the non-ASCII spaces, a space may be left out.
    """
    at = np.flatnonzero(data[3:-1] == 0x20) + 3
    last, following = data[at - 1], data[at + 1]
    wide = (last >= 0x80) & ((data[at - 2] == 0xC2) | ((data[at - 3] >= 0xE1) & (data[at - 3] <= 0xE3)))
    return at[(last > 0x20) & ~wide & (following > 0x20) & (following != 0xC2) & ((following < 0xE1) | (following > 0xE3))]


def _bytes_of(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value starts and ends."""
    ends = np.frombuffer(values.buffers()[1] or bytes(8), np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_ids(tokenizer: tiktoken.Encoding, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, END_OF_TEXT after each, and where each text's ids start and end.

    Most words of a text occur many times, so each distinct word is encoded once.
    """
    data, ends = _bytes_of(pc.fill_null(texts, "").cast(pa.large_binary()))
    inside, bounds = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    inside[_word_starts(data)], bounds[ends] = True, True
    starts = np.flatnonzero(inside | bounds)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
    which, distinct = words.indices.to_numpy(), words.dictionary

    # Words between two such spaces can be encoded in one go, as they are cut at the same places again.
    joins = (inside & ~bounds)[starts]
    plain = np.zeros(len(distinct), bool)
    plain[which[joins[:-1] & joins[1:]]] = True
    together, own_ends = _bytes_of(distinct.filter(pa.array(plain)))
    ids = tokenizer.encode_to_numpy(together.tobytes().decode(), allowed_special="all")
    cuts = np.searchsorted(np.cumsum(_token_sizes(tokenizer)[ids]), own_ends[1:]) + 1
    alone = [tokenizer.encode_to_numpy(w.decode(), allowed_special="all") for w in distinct.filter(pa.array(~plain)).to_pylist()]

    counts = np.zeros(len(distinct), np.int64)
    counts[plain] = np.diff(cuts, prepend=0)
    counts[~plain] = [len(w) for w in alone]
    first = np.zeros(len(distinct), np.int64)
    first[plain] = cuts - counts[plain]
    first[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
    ids = np.concatenate([ids, *alone]).astype("<u2")

    used = counts[which]
    before = np.concatenate(([0], np.cumsum(used)))
    found = ids[np.repeat(first[which] - before[:-1], used) + np.arange(before[-1])]
    after = before[np.searchsorted(starts, ends)]
    return np.insert(found, after[1:], END_OF_TEXT), after + np.arange(len(after))


def token_pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens) of every piece of `docs` (doc_id, text).

    `ids` holds the piece's token ids as little-endian unsigned 16-bit numbers, which all ids of such a
    vocabulary fit; `wide_ids` turns them into 32-bit ones. `start` is the number of ids before the piece and `doc_tokens` those of the whole document, with the end mark that follows every
    text. Null counts as an empty text, whose only id is that mark. The driver reads `ranks_file`.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        for batch in batches:
            # Neighbouring texts are encoded together, up to BATCH_BYTES at a time or a single longer text.
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BATCH_BYTES, side="right")))
                yield from _pieces(batch["doc_id"].slice(at, end - at), *text_ids(tokenizer, batch["text"].slice(at, end - at)))
                at = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def _pieces(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pieces of documents whose ids lie in a row, each from one of `ends` to the next."""
    tokens = np.diff(ends)
    pieces = -(-tokens // SEQUENCE)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEQUENCE
    length = np.minimum(SEQUENCE, tokens[doc] - start)
    places = np.concatenate(([0], np.cumsum(length))) * ids.itemsize
    for at in range(0, len(doc), 2000):
        own = slice(at, at + 2000)
        part = places[at : at + 2001]
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(part) - 1, [
            None, pa.py_buffer((part - part[0]).astype(np.int32)), pa.py_buffer(ids.view(np.uint8)[part[0] : part[-1]])])
        yield pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(doc[own])), pa.array(start[own]), pa.array(length[own]), texts, pa.array(tokens[doc[own]])],
            names=["doc_id", "start", "length", "ids", "doc_tokens"])


def wide_ids(pieces: DataFrame) -> DataFrame:
    """The same pieces with their token ids as little-endian unsigned 32-bit numbers."""
    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = pa.array([np.frombuffer(i.as_buffer(), "<u2").astype("<u4").tobytes() for i in batch.column(at)], pa.binary())
            yield batch.set_column(at, "ids", ids)

    return pieces.mapInArrow(widened, pieces.schema)


def _combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths that occur and add up to a sequence, longest first; a zero stands for no piece."""
    lengths = np.flatnonzero(histogram)
    first, second = (side.ravel() for side in np.meshgrid(lengths, lengths, indexing="ij"))
    rows = np.column_stack((first, second, SEQUENCE - first - second))
    rows = rows[(first >= second) & (second >= rows[:, 2]) & (rows[:, 2] >= 0)]
    rows = rows[(rows[:, 2] == 0) | (histogram[rows[:, 2]] > 0)]
    return np.concatenate((rows, [[SEQUENCE, 0, 0]])) if histogram[SEQUENCE] else rows


def _least_squares(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to the histogram, by coordinate descent.

    Among the combinations with the same longest length, the one that gains most moves. Starting from
    zero, few combinations are ever used, so most counts are large enough to survive rounding.
    """
    counts, missing = np.zeros(len(combinations)), histogram.astype(float)
    one, two, three = combinations.T
    twins, triplets = (one == two).astype(int) + ((two == three) & (two > 0)), (one == three) & (one > 0)
    # Squared length of a combination's column, in which a length that it holds k times stands as k.
    squares = (combinations > 0).sum(axis=1) + 2 * twins + 2 * triplets
    groups = np.searchsorted(one, np.arange(SEQUENCE + 2))
    for _ in range(SOLVER_ROUNDS):
        moved = 0.0
        for longest in range(SEQUENCE, 0, -1):
            own = slice(groups[longest], groups[longest + 1])
            for _ in range(MOVES if own.start < own.stop else 0):
                steps = np.maximum(missing[combinations[own]].sum(axis=1) / squares[own], -counts[own])
                best = int(np.argmax(steps**2 * squares[own]))
                if abs(steps[best]) < LEAST_STEP:
                    break
                counts[own.start + best] += steps[best]
                np.subtract.at(missing, combinations[own.start + best], steps[best])
                missing[0] = 0
                moved += abs(steps[best])
        if moved < histogram.sum() / 100:
            break
    return counts


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; together they hold every piece.

    `histogram` has the number of pieces by length, from 0 to SEQUENCE.
    """
    left, plan = histogram.astype(np.int64).copy(), []
    left[0] = 0
    combinations = _combinations(left)
    counts = _least_squares(combinations, left)
    down = np.floor(counts)
    for rounded, order in ((down, -counts), (np.ceil(counts) - down, down - counts)):
        for at in np.argsort(order, kind="stable"):
            if not rounded[at]:
                continue
            lengths, times = np.unique(combinations[at][combinations[at] > 0], return_counts=True)
            if (count := min(int(rounded[at]), int((left[lengths] // times).min()))) > 0:
                left[lengths] -= count * times
                plan.append((tuple(int(x) for x in combinations[at] if x), count))
    while left.any():
        room, own, rest = SEQUENCE, [], left.copy()
        while len(fitting := np.flatnonzero(rest[: room + 1])):
            times = int(min(rest[fitting[-1]], room // fitting[-1]))
            own += [int(fitting[-1])] * times
            rest[fitting[-1]] -= times
            room -= times * int(fitting[-1])
        lengths, times = np.unique(own, return_counts=True)
        count = int((left[lengths] // times).min())
        left[lengths] -= count * times
        plan.append((tuple(own), count))
    return plan


def pack(pieces: DataFrame) -> DataFrame:
    """`pieces` (doc_id, start, length and any other columns) with sequence_id and offset.

    Every piece is in one sequence, at most SEQUENCE long and without gaps from offset 0. The driver
    sees only the histogram of lengths, and the plan's size depends on SEQUENCE, not on the pieces.
    An empty table stays empty. Columns named sequence_id or offset are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(PARTS))).checkpoint()
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")).checkpoint()
    histogram = np.zeros(SEQUENCE + 1, np.int64)
    for length, count in parts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = count
    before = np.concatenate(([0], np.cumsum(histogram)))

    # Slots in the order of the pieces: by length, then by the piece's number within its length.
    slots, sequence = [], 0
    for lengths, count in packing_plan(histogram):
        offset = 0
        for length in lengths:
            slots.append((length, sequence, offset, count))
            offset += length
        sequence += count
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    opens = np.cumsum(slots[:, 3]) - slots[:, 3]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = before[batch["length"].to_numpy()] + batch["_number"].to_numpy()
            slot = np.searchsorted(opens, position, side="right") - 1
            kept = batch.select([c for c in batch.schema.names if c != "_number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(slots[slot, 1] + position - opens[slot]), pa.array(slots[slot, 2])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    names = [c for c in pieces.columns if c != "_part"]
    numbered = pieces.withColumn("_row", F.row_number().over(within)).join(offsets, ["length", "_part"]).select(
        *names, (F.col("_before") + F.col("_row") - 1).cast("long").alias("_number"))
    schema = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(placed, schema)
