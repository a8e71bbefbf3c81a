"""Brute-force versions of the operations on documents, for comparison.

Documents are (doc_id, text) pairs with distinct ids.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from hashlib import sha256

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def luhn(number: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(re.sub(r"\D", "", number))):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text: str | None) -> dict[str, list[tuple[int, int]]]:
    text = text or ""

    def spans(pattern, check=lambda m: True):
        return [m.span() for m in re.finditer(pattern, text) if check(m)]

    def digits(m):
        return len(re.findall("[0-9]", m[0]))

    return {
        "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                    lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= digits(m) <= 19 and luhn(m[0])),
        "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= digits(m) <= 15),
    }


def secrets(text: str | None) -> list[tuple[int, str, int]]:
    text = text or ""
    letters = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                       for word in ("password", "passwd", "secret", "token", "api_?key"))
    rules = [("assign", rf"""({letters})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, rule[0], m.end()) for k, rule in enumerate(rules)
             for m in re.finditer(rule[1], text) if len(m[rule[2]]) >= rule[3]]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def repeated_strings(docs, width: int) -> dict:
    """Per document: bytes, removed bytes, removed runs and a digest of the rest."""
    texts = {d: (t or "").encode() for d, t in docs}
    seen = Counter(t[i:i + width] for t in texts.values() for i in range(len(t) - width + 1))
    out = {}
    for d, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = len(t), sum(gone), runs, digest(bytes(b for b, g in zip(t, gone) if not g))
    return out


def repeated_passages(docs, width: int) -> dict:
    """Per document: words, removed words and a digest of the rest."""
    seen, out = set(), {}
    for d, t in sorted(docs):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        out[d] = len(words), sum(gone), digest(
            " ".join(w for w, g in zip(words, gone) if not g).encode())
    return out


def quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(repeated))


def simhash(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """The smallest document reachable over fingerprints that differ in few bits."""
    values, root = sorted(set(prints.values())), {}
    for v in values:
        if v not in root:
            root[v], stack = v, [v]
            while stack:
                x = stack.pop()
                near = [y for y in values if y not in root and (x ^ y).bit_count() <= max_bits]
                root.update(dict.fromkeys(near, v))
                stack += near
    first = {}
    for d in sorted(prints):
        first.setdefault(root[prints[d]], d)
    return {d: first[root[p]] for d, p in prints.items()}


def near_words(counts: dict[str, int]) -> dict[str, list[str]]:
    """For each word, the others that differ by one inserted, deleted or replaced character."""
    def cuts(word):
        return [word[:i] + word[i + 1:] for i in range(len(word))]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return b in cuts(a) or a in cuts(b)

    return {a: [b for b in counts if abs(len(a) - len(b)) < 2 and near(a, b)] for a in counts}


def katz(docs, training: set, order: int, left) -> dict:
    """Known tokens, and log10 scores by counts plus one and by the backoff model.

    ``left`` turns how many n-grams occur 1, 2, ... times into discounted counts.
    """
    texts = {d: ["<"] * (order - 1) + re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [">"]
             for d, t in docs}
    seen = [Counter(tuple(t[i - n:i + 1]) for d, t in texts.items() if d in training
                    for i in range(order - 1, len(t))) for n in range(order)]
    often = [Counter(s.values()) for s in seen]
    lefts = [left([o[r] for r in range(1, 7)]) for o in often]
    follow: dict = {}
    for s in seen:
        for gram in s:
            follow.setdefault(gram[:-1] if len(gram) > 1 else (), []).append(gram)

    def kept(gram):
        n = seen[len(gram) - 1][gram]
        return lefts[len(gram) - 1][n] if n <= 5 else n

    @functools.cache
    def context(gram):
        after = follow.get(gram, [])
        return (sum(seen[len(gram)][g] for g in after), sum(seen[len(gram)][g] - kept(g) for g in after),
                sum(chance(g[1:]) for g in after) if gram else 0)

    def chance(gram):
        total, lost, covered = context(gram[:-1])
        if not total:
            return chance(gram[1:]) if len(gram) > 1 else 1
        whole = total + (lost <= 0)
        if gram in seen[len(gram) - 1]:
            return kept(gram) / whole
        others = (lost if lost > 0 else 1) / whole
        return others * chance(gram[1:]) / (1 - covered) if len(gram) > 1 else others

    for before in list(follow)[:20]:  # after each context, all known words and an unknown one make up one
        if len(before) == order - 1:
            assert abs(sum(chance((*before, w)) for w in [*(w for w, in seen[0]), "unknown"]) - 1) < 1e-9
    total, distinct, out = sum(seen[0].values()), len(seen[0]), {}
    for d, t in texts.items():
        tokens = t[order - 1:]
        out[d] = (sum((w,) in seen[0] for w in tokens),
                  sum(math.log10((seen[0][w,] + 1) / (total + distinct + 1)) for w in tokens),
                  sum(math.log10(chance(tuple(t[i - order + 1:i + 1]))) for i in range(order - 1, len(t))))
    return out


def hard_negatives(rows, is_anchor, positives=5, negatives=3) -> list[tuple]:
    """``rows`` are (id, label, vector) with distinct ids."""
    out = []
    for i, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other)
                        for j, other, v in rows if j != i and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            out += [(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)
