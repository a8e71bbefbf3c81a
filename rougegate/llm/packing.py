"""Packing tokenized documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut; its pieces, and all shorter
documents, are packed whole.  Packing works on counts of pieces by length,
within groups of bounded size.  Bin completion takes the longest piece left
and looks, by branch and bound, for the filling of the rest of its sequence
that wastes least.  Where short pieces are rare, it pays to waste a little and
keep them for later, so several limits are tried and the best packing is used.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.llm.text import utf8
from rougegate.session import ensure_checkpoint_dir

PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"
#: Waste that a sequence may have to begin with; None is plain best-fit packing.
SLACKS = (None, 0, 2, 8, 32, 128)
#: Words whose ids a task remembers; invented and rare words come once each.
REMEMBERED = 200_000


#: May follow a word's letters and then is a piece of its own.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
#: Ends a piece for the fast encoder, as ``</w>`` does in the vocabulary.
END = "\x01"


class WordTokenizer:
    """Ids of single words, by a tokenizer file whose pieces end in ``</w>``.

    White space is dropped and no piece crosses it, so each word can be
    tokenized once and looked up afterwards.  Most words are letters up to
    U+00FF with marks after them.  Normalizing these is lower-casing, and the
    vocabulary, as byte ranks, gives the same ids in a fraction of the time.
    All other words go through the tokenizer itself.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.full, self.known = Tokenizer.from_file(path), {}
        special = {t.content for t in self.full.get_added_tokens_decoder().values()}
        vocabulary = {k: v for k, v in self.full.get_vocab().items() if k not in special}
        # the vocabulary writes each byte as a character: printable ones as
        # themselves, all others as the characters from U+0100 on, in order
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks, self.ends = {}, np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            whole = token.removesuffix("</w>")
            self.ends[number] = whole != token
            ranks[bytes(byte[c] for c in whole) + END.encode() * (whole != token)] = number
        self.fast = Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks,
                             special_tokens={})

    def _learn(self, words: list[bytes]) -> None:
        """Adds the ids of new words to ``known``, as little-endian 32-bit integers."""
        plain, pieces, counts, other = [], [], [], []
        for word in words:
            text = word.decode()
            letters = text.rstrip(MARKS)
            if letters.isalpha() and max(letters) < "\u0100":
                plain.append(word)
                pieces.append(letters.lower())
                if marks := text[len(letters):]:
                    pieces.append(marks)
                counts.append(1 + bool(marks))
            else:
                other.append(word)
        if plain:
            ids = np.array(self.fast.encode_ordinary(END.join([*pieces, ""])), "<u4")
            ends = np.flatnonzero(self.ends[ids])[np.cumsum(counts) - 1] * 4 + 4
            data, at = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.known[word] = data[at:end]
                at = end
        if other:
            coded = self.full.encode_batch_fast([w.decode() for w in other],
                                                add_special_tokens=False)
            self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(other, coded))

    def ids(self, text: bytes) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        words = text.split()
        if new := [w for w in set(words) if w not in self.known]:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_documents(text: Column, tokenizer_path: str, size: int = 2048, end_id: int = 0) -> Column:
    """The pieces of a text's ids followed by ``end_id``: start, length and CRC-32.

    A null or empty text is the single id ``end_id``.
    """
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            ids = _tokenizer(tokenizer_path).ids(text) + end_id.to_bytes(4, "little")
            rows.append([{"start": at // 4, "length": min(len(ids) - at, 4 * size) // 4,
                          "ids_crc32": zlib.crc32(ids[at:at + 4 * size])}
                         for at in range(0, len(ids), 4 * size)])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in
                                                  ("start", "length", "ids_crc32")])))
    return arrow_udf(cut, PIECES).asNondeterministic()(text)


class _Sums:
    """Which sums the pieces left can make, for each limit on their length.

    Sums are bits of a number.  More pieces of a length than fit into a
    sequence make no difference, so most sums stay as pieces are used up.
    """

    def __init__(self, counts: np.ndarray, size: int):
        self.size, self.counts = size, counts.tolist()
        self._up_to = [1]

    def up_to(self, longest: int) -> int:
        while (length := len(self._up_to)) <= longest:
            sums, left, step = self._up_to[-1], self._usable(length), 1
            while left:
                step = min(step, left)
                sums |= sums << step * length
                left, step = left - step, 2 * step
            self._up_to.append(sums & ((2 << self.size) - 1))
        return self._up_to[longest]

    def _usable(self, length: int) -> int:
        return min(self.counts[length], self.size // length)

    def take(self, length: int, n: int) -> None:
        before = self._usable(length)
        self.counts[length] -= n
        if self._usable(length) != before:
            del self._up_to[length:]


def _best_filling(room: int, longest: int, sums: _Sums, slack: int) -> list[int]:
    """Lengths to put into ``room``, longest first, that waste at most ``slack``.

    If there are none, they waste as little as possible.  The sums that
    shorter pieces can make bound the waste of every branch, so only branches
    that end well are followed.  Of all such fillings the one with the longest
    pieces is taken: no other one dominates it, that is, has pieces into which
    its own would fit.
    """
    length = min(longest, room)
    most = (sums.up_to(length) & ((2 << room) - 1)).bit_length() - 1
    least, chosen = min(most, max(0, room - slack)), []
    while room and length:
        length = min(length, room)
        if sums.counts[length]:
            n, shorter = min(sums.counts[length], room // length), sums.up_to(length - 1)
            while not (shorter & ((2 << room - n * length) - 1)) >> max(0, least - n * length):
                n -= 1
            chosen += [length] * n
            room, least = room - n * length, max(0, least - n * length)
        length -= 1
    return chosen


def fill_sequences(counts: np.ndarray, size: int, slack: int | None = 0
                   ) -> list[tuple[list[int], int]]:
    """(lengths, times) of sequences that hold ``counts[n]`` pieces of each length n.

    Each may waste ``slack`` to use up longer pieces.  None gives the plain
    best-fit packing.
    """
    counts, out = counts.copy(), []
    sums = _Sums(counts, size)
    while len(lengths := np.flatnonzero(counts)):
        longest = int(lengths[-1])
        if slack is not None:
            sums.take(longest, 1)
            filling = _best_filling(size - longest, longest, sums, slack)
            sums.take(longest, -1)
        else:
            counts[longest] -= 1
            filling = _best_fit(size - longest, counts)
            counts[longest] += 1
        lengths_used, used = np.unique([longest, *filling], return_counts=True)
        times = int((counts[lengths_used] // used).min())
        counts[lengths_used] -= used * times
        for length, n in zip(lengths_used.tolist(), used.tolist()):
            sums.take(length, n * times)
        out.append(([longest, *filling], times))
    return out


def _best_fit(room: int, counts: np.ndarray) -> list[int]:
    chosen: list[int] = []
    while len(fits := np.flatnonzero(counts[:room + 1])):
        length = int(fits[-1])
        n = min(room // length, int(counts[length]) - chosen.count(length))
        if not n:
            lower = fits[[counts[f] > chosen.count(f) for f in fits]]
            if not len(lower):
                break
            length = int(lower[-1])
            n = min(room // length, int(counts[length]) - chosen.count(length))
        chosen += [length] * n
        room -= n * length
    return chosen


def pack_lengths(lengths: np.ndarray, size: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece; no sequence exceeds ``size``."""
    counts = np.bincount(lengths, minlength=size + 1)
    fewest, best = len(lengths) + 1, []
    for slack in SLACKS:
        packing = fill_sequences(counts, size, slack)
        if (n := sum(times for _, times in packing)) < fewest:
            fewest, best = n, packing
        if fewest * size < lengths.sum() + size:  # no packing needs fewer
            break
    order = np.argsort(lengths, kind="stable")
    free = np.concatenate([[0], np.cumsum(counts)])  # next unplaced piece of each length
    sequence, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for filling, times in best:
        at = 0
        for length in filling:
            rows = order[free[length]:free[length] + times]
            free[length] += times
            sequence[rows], offset[rows] = n + np.arange(times), at
            at += length
        n += times
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048,
                   group_rows: int = 250_000) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Repeated rows are packed as often as they occur; a null ``doc_id`` stays
    null.  Groups of about ``group_rows`` pieces, chosen by hash, are packed
    apart from each other, which costs at most about one sequence a group.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = (documents.select("doc_id", cut_documents(F.col("text"), tokenizer_path, size)
                               .alias("pieces"))
              .select("doc_id", F.posexplode("pieces").alias("piece", "p"))
              .select("doc_id", "piece", "p.*",
                      F.monotonically_increasing_id().alias("_row")).checkpoint())
    groups = max(1, round(pieces.count() / group_rows))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "piece", "_row")])
        sequence, offset = pack_lengths(table["length"].to_numpy(), size)
        return (table.drop_columns(["_row", "_group"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
            .groupBy("_group").applyInArrow(
                pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                      "sequence_id bigint, offset bigint"))
