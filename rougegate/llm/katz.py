"""Scoring texts with an n-gram language model that backs off as Katz's does.

An n-gram that occurs in the training texts gets its share of its context,
lowered by a Good-Turing discount.  What the discounts leave goes to all other
words, in proportion to their probability after the context without its first
word.  The factor for this is computed exactly, so that every context's
probabilities add up to one; only its sums are rounded, to 24 bits.

Texts are cut into blocks of documents.  A block asks for the counts of its
distinct n-grams, which are summed in buckets by hash, and then for the sums of
its contexts.  Each order needs the probabilities of the one below.  A frequent
n-gram adds one number a block, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rougegate.session import ensure_checkpoint_dir

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 7_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Stands for the context of a text's first word.
START = np.uint64(0)
#: The hash of the empty word, which ends each text.
END = np.uint64(xxhash.xxh64_intdigest(b""))

BLOCKS = ("block bigint, ids array<bigint>, training array<boolean>, lengths array<bigint>, "
          "tokens binary, words binary")
ASKED = "bucket int, block bigint, keys binary, numbers binary"
ANSWERS = "block bigint, step int, bucket int, sums binary, stats array<bigint>"
SCORES = ("doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, their bytes sorted by place."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor().compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    planes = planes.reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about half a block of text each, or one long text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
    part = np.cumsum(sizes + 64) // (BLOCK_BYTES // 2)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=part.max(initial=0) + 1))
    for i, j in zip(edges, edges[1:]):
        yield batch.slice(i, j - i)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokens as places in a list of distinct words, that list, and the tokens of each text.

    Only A-Z are made lower case, and only ASCII white space parts words.  An
    empty word ends each text.
    """
    none, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(none), none, space)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(ended))
    flat = lists.flatten().dictionary_encode()
    tokens, ends = flat.indices.to_numpy(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    keep = tokens != pc.index(flat.dictionary, none).as_py()
    keep[ends - 1] = True  # each text has an empty word after its last space
    kept = np.cumsum(keep)[ends - 1]
    return tokens[keep], flat.dictionary, np.diff(kept, prepend=0)


def _block(number: int, runs: list[tuple]) -> pa.RecordBatch:
    """One row: the tokens of some documents as places in a sorted list of hashes."""
    hashes = [np.array([xxhash.xxh64_intdigest(w) for w in words.to_numpy(zero_copy_only=False)], np.uint64)
              for _, (_, words, _) in runs]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    first = np.cumsum([0, *map(len, hashes)])
    tokens = np.concatenate([place[at + t] for at, (_, (t, _, _)) in zip(first, runs)]).astype(np.uint32)
    docs = pa.Table.from_batches([run.select(["doc_id", "training"]) for run, _ in runs])
    lengths = np.concatenate([n for _, (_, _, n) in runs])
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), *(pa.array([values], pa.list_(kind)) for values, kind in (
            (docs["doc_id"].to_pylist(), pa.int64()), (docs["training"].to_pylist(), pa.bool_()),
            (lengths, pa.int64()))),
         pa.array([zstandard.ZstdCompressor().compress(tokens.tobytes())]), pa.array([_pack_sorted(distinct)])],
        ["block", "ids", "training", "lengths", "tokens", "words"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, numbered so that the upper half of a number is the partition."""
    from pyspark import TaskContext
    number = count(TaskContext.get().partitionId() << 32)
    runs, size = [], 0
    for run in chain.from_iterable(map(_runs, batches)):
        runs.append((run, _words(run["text"])))
        size += run["text"].nbytes
        if size >= BLOCK_BYTES:
            yield _block(next(number), runs)
            runs, size = [], 0
            pa.default_memory_pool().release_unused()
    if runs:
        yield _block(next(number), runs)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, a place that has each, and which of them is at every place."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(values)]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], order[new], place


def _mix(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of a context and the word after it."""
    x = context ^ (context >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x += word
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def good_turing(seen: list[int]) -> np.ndarray:
    """What is left of counts 0, 1, ... when ``seen[r - 1]`` n-grams occur r times.

    Where the estimate isn't between nothing and the count itself, as in small
    tables, each count loses the same part of one.
    """
    least = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
    left = np.arange(DISCOUNTED + 1, dtype=float)
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        value = 0.0
        if seen[r - 1] and rest < 1:
            value = ((r + 1) * seen[r] / seen[r - 1] - r * rest) / (1 - rest)
        left[r] = value if 0 < value < r else r - least
    return left


def _kept(counts: np.ndarray, left: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, left[np.minimum(counts, DISCOUNTED)], counts)


def _share(kept: np.ndarray, total: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of n-grams that occur, and of all others together, after their context.

    A context that loses nothing to discounts is counted once more, for the others.
    """
    whole = total + (lost <= 0)
    return kept / np.maximum(whole, 1), np.where(lost > 0, lost, 1) / np.maximum(whole, 1)


def _follow(block: dict, answers: list[np.ndarray], stats: list[list[int]], order: int):
    """Goes through the orders as far as the answers reach.

    Returns the next keys with the numbers to sum for each; or, at the end, the
    count and the probability of every token.
    """
    keys, place = block["words"], block["tokens"]
    starts = np.cumsum(block["lengths"]) - block["lengths"]
    trains = np.repeat(block["training"], block["lengths"])
    words, answers = keys[place], iter(answers)
    asked = next(answers, None)
    if asked is None:
        return keys, [np.bincount(place[trains], minlength=len(keys))]
    total, _, texts, *seen = stats[0]
    counts, left = asked[0] >> 1, good_turing(seen)
    lost = sum(n * (r - left[r]) for r, n in enumerate(seen[:DISCOUNTED], 1))
    known = counts[place]
    share, others = _share(_kept(known, left), np.array(total), np.array(lost))
    chance = np.where(known > 0, share, others)
    for level in range(1, order):
        # a context is an n-gram of the order below, or the start of a text
        contexts, total = np.concatenate([[START], keys]), np.concatenate([[texts], counts])
        within = np.concatenate([[0], place[:-1] + 1])
        within[starts] = 0
        keys, first, place = _distinct(_mix(contexts[within], words))
        if (asked := next(answers, None)) is None:
            return keys, [np.bincount(place[trains], minlength=len(keys))]
        counts, left = asked[0] >> 1, good_turing(stats[level][3:])
        unseen = counts[place] == 0
        if (asked_again := next(answers, None)) is None:
            mine = asked[0] % 2 == 1  # each n-gram is added by one block
            at, own = within[first[mine]], counts[mine]
            sums = [np.bincount(at, own - _kept(own, left), len(contexts)),
                    np.bincount(at, chance[first[mine]], len(contexts)),
                    np.bincount(within[unseen], minlength=len(contexts))]
            return contexts, [n.astype(np.float32) for n in sums]
        lost, covered = asked_again[:2, within]
        share, others = _share(_kept(counts[place], left), total[within], lost)
        lower = others * chance / np.maximum(1 - covered, 1e-300)
        chance = np.where(unseen, np.where(total[within] > 0, lower, chance), share)
    return known, chance


def _numbers(data: bytes, step: int) -> np.ndarray:
    """Counts of n-grams; or, in every second step, three sums of contexts."""
    if step and step % 2 == 0:
        return _unpack(data, np.float32).reshape(3, -1)
    return _unpack(data, np.int64).reshape(1, -1)


def _read(row: Row, replies: list[Row]) -> tuple[dict, list[np.ndarray]]:
    data = zstandard.ZstdDecompressor().decompress(row.tokens)
    block = {"tokens": np.frombuffer(data, np.int32), "lengths": np.array(row.lengths),
             "words": np.cumsum(_unpack(row.words, np.uint64)), "training": np.array(row.training)}
    parts = defaultdict(list)
    for reply in sorted(replies, key=lambda r: (r.step, r.bucket)):
        parts[reply.step].append(_numbers(reply.sums, reply.step))
    return block, [np.concatenate(parts[step], 1) for step in sorted(parts)]


def _ask(row: Row, replies: list[Row], stats: list[list[int]], order: int, buckets: int) -> Iterator[tuple]:
    """What a block wants to know next, cut into buckets by key."""
    keys, numbers = _follow(*_read(row, replies), stats, order)
    edges = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
    for bucket, (i, j) in enumerate(zip(edges, [*edges[1:], len(keys)])):
        if i < j:
            yield bucket, row.block, _pack_sorted(keys[i:j]), _pack(np.stack([n[i:j] for n in numbers]))


def _add_up(table: pa.Table, step: int) -> pa.Table:
    """The sums over all blocks, for each block's keys.

    Counts are doubled, and one more for the first block that has the n-gram in
    a training text (signed ones take four times the space).  A row without a block holds the sum of all counts, how many keys have
    one, the count of text ends, and how many keys have 1, 2, ...
    """
    table = table.sort_by("block")
    parts = [np.cumsum(_unpack(k, np.uint64)) for k in table["keys"].to_pylist()]
    numbers = np.concatenate([_numbers(n, step) for n in table["numbers"].to_pylist()], 1)
    keys, _, place = _distinct(np.concatenate(parts))
    each, stats = np.stack([np.bincount(place, n, len(keys))[place].astype(n.dtype) for n in numbers]), None
    if len(numbers) == 1:
        sums = np.bincount(place, numbers[0], len(keys)).astype(np.int64)
        has = np.flatnonzero(numbers[0])[::-1]
        owner = np.zeros(len(keys), np.int64)
        owner[place[has]] = has  # the first one stays
        each[0] *= 2
        each[0, owner[sums > 0]] += 1
        stats = [int(sums.sum()), int((sums > 0).sum()), int(sums[keys == END].sum()),
                 *np.bincount(np.minimum(sums, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist()]
    else:  # only a context with unseen words after it needs to know what the others cover
        each[1] *= numbers[2] > 0
    replies = [_pack(part) for part in np.split(each, np.cumsum([len(k) for k in parts])[:-1], 1)]
    n = len(parts)
    return pa.table([pa.array([*table["block"].to_pylist(), None], pa.int64()), pa.array([step] * (n + 1), pa.int32()),
                     pa.array([table["bucket"][0].as_py()] * (n + 1), pa.int32()),
                     pa.array([*replies, None], pa.binary()), pa.array([None] * n + [stats], pa.list_(pa.int64()))],
                    ["block", "step", "bucket", "sums", "stats"])


def _score(row: Row, replies: list[Row], stats: list[list[int]], order: int) -> Iterator[tuple]:
    block, answers = _read(row, replies)
    known, chance = _follow(block, answers, stats, order)
    starts = np.cumsum(block["lengths"]) - block["lengths"]
    total, distinct = stats[0][:2]
    sums = [np.add.reduceat(n, starts).tolist() for n in (
        (known > 0).astype(np.int64), np.log10((known + 1) / (total + distinct + 1)), np.log10(chance))]
    for doc, training, length, n_known, base, score in zip(row.ids, row.training, row.lengths, *sums):
        yield doc, training, length, n_known, total, base, score


def score_texts(documents: DataFrame, is_training: Column, order: int = 2) -> DataFrame:
    """The log10 probability of each text under a model of the training texts.

    ``documents`` has ``doc_id`` and ``text``.  Tokens are words with A-Z in lower
    case, and one end of text.  ``order`` is the length of the longest n-grams.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens`` (tokens of all training texts),
    ``base_score`` (by word counts plus one alone) and ``score``.  A null text is
    empty; a null ``is_training`` means no.  Every row is a text of its own, also
    if it repeats another or has no id.  Without training texts, each token has
    probability one.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    flagged = documents.select("doc_id", F.coalesce(is_training, F.lit(False)).alias("training"), "text")
    blocks = flagged.mapInArrow(_cut, BLOCKS).checkpoint()
    buckets = blocks.count()
    if not buckets:
        return spark.createDataFrame([], SCORES)
    answers, stats, places = spark.createDataFrame([], ANSWERS), [], blocks.rdd.getNumPartitions()

    def told(run: Callable[[Row, list[Row]], Iterator[tuple]], schema: str) -> DataFrame:
        """Runs over all blocks.  Replies go to the partition of their block, which stays in place."""
        sent = (answers.filter("block is not null").drop("stats").rdd.map(lambda r: (r.block, r))
                .partitionBy(places, lambda block: block >> 32))

        def each(both: tuple[list[Row], list[tuple[int, Row]]]) -> Iterator[tuple]:
            replies = defaultdict(list)
            for block, reply in both[1]:
                replies[block].append(reply)
            for row in both[0]:
                yield from run(row, replies.pop(row.block, []))

        # a session may deal replies out to more partitions than asked for; the last ones are empty
        more = sent.getNumPartitions() - places
        placed = blocks.rdd.union(spark.sparkContext.parallelize([], more)) if more else blocks.rdd
        rows = placed.glom().zip(sent.glom()).flatMap(each)
        return spark.createDataFrame(rows, schema, verifySchema=False)

    for step in range(2 * order - 1):
        asked = told(lambda row, replies: _ask(row, replies, stats, order, buckets), ASKED)
        sums = asked.groupBy("bucket").applyInArrow(lambda table: _add_up(table, step), ANSWERS).checkpoint()
        answers = answers.unionByName(sums)
        if step == 0 or step % 2:  # a few numbers: how many n-grams occur once, twice, ...
            rows = F.posexplode("stats").alias("i", "n")
            found = {r.i: r.n for r in sums.select(rows).groupBy("i").agg(F.sum("n").alias("n")).collect()}
            stats.append([found.get(i, 0) for i in range(DISCOUNTED + 4)])
    return told(lambda row, replies: _score(row, replies, stats, order), SCORES)
