"""Plain Python versions of the corpus operations, for small inputs. ``docs`` maps an id to a text or None."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def quality(docs):
    out = {}
    for i, text in docs.items():
        text = text or ""
        words, seen, dup_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                dup_lines += line in seen
                seen.add(line)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = len({k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        out[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, repeated, failed)
    return out


def near_copies(docs):
    """Set size and smallest linked id per document, by comparing every pair that shares a shingle."""
    sets, holders = {}, defaultdict(list)
    for i, text in docs.items():
        words = tuple(WORD.findall((text or "").translate(UPPER)))
        runs = {words[k : k + 5] for k in range(len(words) - 4)} if len(words) >= 5 else {words} - {()}
        sets[i] = runs
        for r in runs:
            holders[r].append(i)
    parent = {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, runs in sets.items():
        shared = Counter(j for r in runs for j in holders[r] if j < i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(runs) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in docs}


def contamination(docs, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passages = defaultdict(set)
    for i, text in items:
        words = tuple(word.findall((text or "").translate(UPPER)))
        n = min(window, len(words))
        for k in range(len(words) - n + 1) if n else ():
            passages[words[k : k + n]].add(str(i))
    lengths = {len(p) for p in passages}
    out = {}
    for i, text in docs.items():
        words, hit, found = tuple(word.findall((text or "").translate(UPPER))), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if words[k : k + n] in passages:
                    hit.update(range(k, k + n))
                    found |= passages[words[k : k + n]]
        out[i] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    return out


def secrets(docs):
    forms = (
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    )
    out = {}
    for i, text in docs.items():
        spans = [(m.start(), k, name, m.end()) for k, (name, p, g, n) in enumerate(forms) for m in re.finditer(p, text or "") if len(m[g]) >= n]
        count = Counter(s[2] for s in spans)
        out[i] = (*(count[f[0]] for f in forms), digest(",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(spans))))
    return out


def repeated_bytes(docs, length=200):
    """Bytes, removed bytes, removed runs and digest of the rest."""
    texts = {i: (t or "").encode() for i, t in docs.items()}
    times = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(t), sum(gone), runs, digest(bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return out


def repeated_words(docs, length=35):
    texts = {i: WORD.findall(t or "") for i, t in docs.items()}
    times = Counter(tuple(t[k : k + length]) for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = {k + j for k in range(len(t) - length + 1) if times[tuple(t[k : k + length])] > 1 for j in range(length)}
        out[i] = (len(t), len(gone), digest(" ".join(w for k, w in enumerate(t) if k not in gone)))
    return out


def unigram_scores(docs):
    tokens = {i: [*WORD.findall((t or "").translate(UPPER)), None] for i, t in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total, kinds = sum(counts.values()), len(counts)
    return {
        i: (held[i], len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t))
        for i, t in tokens.items()
    }


def katz_model(docs):
    """p(word, history) of a back-off bigram model, and the kinds of words it knows; None is the end of a text, "?" any unknown word."""
    tokens = [[None, *WORD.findall((t or "").translate(UPPER)), None] for i, t in docs.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for t in tokens for w in t[1:])
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    kinds, total = [*words, "?"], sum(words.values())
    lower = {w: (words[w] + 0.5) / (total + 0.5 * len(kinds)) for w in kinds}
    n = Counter(pairs.values())
    tail = 6 * n[6] / max(n[1], 1)
    kept = defaultdict(lambda: 1.0)
    for r in range(1, 6):
        turing = ((r + 1) * n[r + 1] / (r * max(n[r], 1)) - tail) / (1 - tail) if tail < 1 else 0
        kept[r] = turing if 0 < turing < 1 else (r - 0.5) / r
    after = defaultdict(dict)
    for (h, w), c in pairs.items():
        after[h][w] = c

    @cache
    def weights(history):
        """What a history's counts and the lower probabilities of all other words are multiplied with."""
        seen = after[history]
        total, discounted = sum(seen.values()), sum(kept[c] * c for c in seen.values())
        scale = min(discounted, total - 0.5) / discounted
        return scale / total, (1 - scale * discounted / total) / (1 - sum(lower[w] for w in seen))

    def probability(word, history):
        if history not in after:
            return lower[word]
        count, rest = after[history].get(word), weights(history)
        return rest[0] * kept[count] * count if count else rest[1] * lower[word]

    return probability, kinds


def katz_scores(docs):
    probability, kinds = katz_model(docs)
    known, out = set(kinds), {}
    for i, t in docs.items():
        tokens = [None, *(w if w in known else "?" for w in WORD.findall((t or "").translate(UPPER))), None]
        out[i] = sum(math.log10(probability(w, h)) for h, w in zip(tokens, tokens[1:]))
    return out


def url_verdicts(urls, rules):
    out = {}
    for i, url in urls.items():
        rest = url.split("://", 1)[1] if url and "://" in url else None
        host = re.match(r"[^/?#]*", rest)[0] if rest is not None else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0] if rest is not None else ""
        host = host.translate(UPPER)
        best = None
        for verdict, rule in rules:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (not best or len(rule) > len(best[1])):
                best = verdict, rule
        out[i] = (host, path, best[1] if best else None, best[0] if best else None)
    return out
