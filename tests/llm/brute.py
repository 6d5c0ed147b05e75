"""Plain Python versions of the text operators, for comparison on small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def kept_lines(docs: dict[int, str | None], min_chars: int = 40, min_docs: int = 5) -> dict[int, tuple[int, int, str]]:
    """Lines before, lines dropped and the digest of the rest, by document."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out[doc] = len(lines), len(lines) - len(stay), sha256("\n".join(stay))
    return out


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORDS.findall((text or "").translate(ASCII_LOWER))
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def linked_groups(docs: dict[int, str | None], width: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    """Size of the shingle set and smallest document reachable by links, by document."""
    sets = {doc: shingles(text, width) for doc, text in docs.items()}
    holders = defaultdict(set)
    for doc, found in sets.items():
        for s in found:
            holders[s].add(doc)
    group = {doc: doc for doc in docs}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, found in sets.items():
        for other in {o for s in found for o in holders[s] if o < doc}:
            if 100 * len(found & sets[other]) >= percent * len(found | sets[other]):
                a, b = sorted((top(doc), top(other)))
                group[b] = a
    return {doc: (len(found), top(doc)) for doc, found in sets.items()}


def contained(docs: dict[int, str | None], items: dict[int, str | None], percent: int = 80) -> set[tuple[int, int]]:
    """Pairs of a document and an item of whose shingles it holds at least ``percent``."""
    out = set()
    for item, text in items.items():
        wanted = shingles(text, 5)
        width = min(5, len(WORDS.findall(text or "")))
        for doc, body in docs.items():
            words = WORDS.findall((body or "").translate(ASCII_LOWER))
            have = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
            if wanted and 100 * len(wanted & have) >= percent * len(wanted):
                out.add((doc, item))
    return out


def clustered(vectors: list[tuple[int, list[float] | None]], clusters: int = 16, rounds: int = 3) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """Cluster and squared distance by vector, and the final centroids."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"1:{i}"))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if members[k] else c for k, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def near_fingerprints(docs: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    """Fingerprint and smallest document reachable over two differing bits at most, by document."""
    found = {}
    for doc, text in docs.items():
        words = WORDS.findall((text or "").translate(ASCII_LOWER))
        width = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)] if words else []
        found[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {}
    for doc in sorted(found):
        if doc not in group:
            group[doc], todo = doc, [doc]
            while todo:
                one = found[todo.pop()]
                for other in found:
                    if other not in group and (one ^ found[other]).bit_count() <= 2:
                        group[other] = doc
                        todo.append(other)
    return {doc: (f"{bits:016x}", group[doc]) for doc, bits in found.items()}


def ranked(docs: dict[int, str | None], items: dict[int, str | None], best: int = 10) -> set[tuple[int, int, int, int]]:
    """Item, rank, document and score of the best documents for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    counts = {doc: Counter(terms(text)) for doc, text in docs.items()}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 90 + 90 * c.total() * n_docs // max(1, n_terms)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1) if score}
    return out
