"""Scanning texts for secrets through a trigram index.

From each rule's regular expression, :func:`trigram_query` derives which
three-character strings any match must contain.  Every batch of documents is
indexed by these trigrams; intersecting and uniting their postings gives the
candidates of each rule, and only candidates are searched with the regular
expression.  A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from re import _parser as regex_tree  # the parse tree that the re module itself compiles

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.llm.text import utf8

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """Matches are leftmost and don't overlap; those whose group is shorter than
    ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: The published shapes of credentials, in the order in which ties are listed.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: A query is a trigram, ("and", parts) or ("or", parts); an empty "and" holds for every text.
Query = bytes | tuple


def _tree_query(items) -> Query:
    parts: list[Query] = []
    run = b""
    for op, arg in [*items, (None, None)]:
        if op is regex_tree.LITERAL and arg < 128:
            run += chr(arg).lower().encode()
            continue
        parts += [run[i:i + 3] for i in range(len(run) - 2)]
        run = b""
        if op is regex_tree.SUBPATTERN:
            parts.append(_tree_query(arg[3]))
        elif op is regex_tree.BRANCH:
            parts.append(("or", tuple(_tree_query(branch) for branch in arg[1])))
        elif op is regex_tree.MAX_REPEAT and arg[0] > 0:
            parts.append(_tree_query(arg[2]))
    return "and", tuple(parts)


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text must contain for the expression to match."""
    return _tree_query(regex_tree.parse(pattern, re.ASCII))


def _trigrams(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else {t for q in query[1] for t in _trigrams(q)}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """Which of ``n`` documents satisfy the query."""
    if isinstance(query, bytes):
        return postings[query]
    found = [candidates(q, postings, n) for q in query[1]]
    if query[0] == "or":
        return np.logical_or.reduce(found)
    return np.logical_and.reduce(found) if found else np.ones(n, bool)


def build_postings(texts: list[bytes], trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram, which texts contain it in any ASCII case."""
    joined = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    table = np.zeros(1 << 24, np.uint16)
    for k, t in enumerate(trigrams, 1):
        table[int.from_bytes(t)] = k
    found = np.zeros((len(trigrams) + 1, len(texts)), bool)
    for at in range(0, max(0, len(joined) - 2), 1 << 20):
        part = joined[at:at + (1 << 20) + 2].astype(np.int32)
        which = table[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
        hits = np.flatnonzero(which)
        found[which[hits], np.searchsorted(ends, hits + at, "right")] = True
    return {t: found[k] for k, t in enumerate(trigrams, 1)}


@cache
def _compiled(rules: tuple[SecretRule, ...]) -> tuple[list, list[bytes]]:
    ready = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
    return ready, sorted({t for _, _, query in ready for t in _trigrams(query)})


def scan_texts(texts: list[bytes], rules: tuple[SecretRule, ...] = RULES
               ) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of each text's secrets, by start, then order of the rules."""
    ready, trigrams = _compiled(rules)
    postings = build_postings(texts, trigrams)
    chosen = np.array([candidates(query, postings, len(texts)) for _, _, query in ready])
    found = []
    for i, text in enumerate(texts):
        whole, spans = text.decode(), []
        for k in np.flatnonzero(chosen[:, i]):
            rule, pattern, _ = ready[k]
            spans += [(m.start(), int(k), m.end()) for m in pattern.finditer(whole)
                      if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
        found.append([(rules[k].kind, start, end) for start, k, end in sorted(spans)])
    return found


def _blocks(texts: pa.Array, size: int = 4_000_000):
    """Texts in lists of about ``size`` bytes, so that an index stays small."""
    block, held = [], 0
    for text in utf8(texts):
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; a null text has none."""
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in one]
                 for block in _blocks(texts) for one in scan_texts(block, rules)]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                   ("end", pa.int32())])))
    return arrow_udf(scan, SPANS).asNondeterministic()(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, with repeated rows and null ids."""
    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mask``.

    Overlapping secrets become one mask.  Null texts stay null.
    """
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for block in _blocks(texts):
            for text, spans in zip(block, scan_texts(block)):
                if spans:
                    whole, parts, at = text.decode(), [], 0
                    for _, start, end in spans:
                        if start >= at:
                            parts += [whole[at:start], mask]
                        at = max(at, end)
                    text = "".join([*parts, whole[at:]]).encode()
                out.append(text)
        masked = pa.array(out, pa.binary()).cast(pa.string())
        return pc.if_else(texts.is_valid(), masked, None)
    masked = arrow_udf(replace, "string").asNondeterministic()
    return documents.withColumn("text", masked("text"))
