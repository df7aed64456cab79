"""Plain Python versions of the corpus operators' results, for small inputs."""

import hashlib
import math
import re
from collections import defaultdict

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def judged_url(url, rules, default="allow"):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, default)


def benchmark_overlap(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = LETTER_WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at:at + size])].add(item)
    sizes = {len(w) for w in windows}
    result = {}
    for doc, text in docs:
        words = LETTER_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (w := tuple(words[at:at + size])) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[w]
        names = ",".join(sorted(map(str, found)))
        result[doc] = (len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return result


def nearest(vectors, every=50, k=5):
    fixed = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    rows = set()
    for q in fixed:
        if q % every == 0:
            best = sorted((-sum(a * b for a, b in zip(fixed[q], v)), i) for i, v in fixed.items() if i != q)[:k]
            rows |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return rows


def archived(pages):
    holder = {}
    for page, html in pages:
        body = (html or "").encode()
        if len(body) >= 1000:
            holder[body] = max(page, holder.get(body, page))
    result = {}
    for page, html in pages:
        body = (html or "").encode()
        other = holder.get(body, page)
        result[page] = (len(body), hashlib.sha1(body).hexdigest(),
                        "response" if other == page else "revisit", None if other == page else other)
    return result


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, again and again, until no source exceeds its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        free = sum(weight[s] for s in names if s not in full)
        share = {s: left * weight[s] / free for s in names if s not in full}
        over = {s for s in share if share[s] > most * sizes[s]}
        if not over:
            return share | full
        full |= {s: most * sizes[s] for s in over}


def shingles(text, size):
    words = BLANK_WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def near_groups(docs, size=4, percent=80):
    sets = {i: shingles(t, size) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(set)
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].add(i)
    for i, s in sets.items():
        for j in {j for shingle in s for j in holders[shingle] if j < i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def line_deduplicated(docs, least=10):
    blank = " \t\n\x0b\x0c\r"
    keeper, holders = {}, defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(blank).translate(LOWER)
            holders[key].add(doc)
    result = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(blank).translate(LOWER)
            if len(key) < least or min(holders[key]) == doc:
                kept.append(line)
        result[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def passage_deduplicated(docs, size=50):
    """Cut every window of words that occurs earlier, unless it overlaps its first occurrence."""
    first, result = {}, {}
    for doc, text in sorted(docs):
        words = list(BLANK_WORD.finditer(text or ""))
        keys = [w[0].translate(LOWER) for w in words]
        cuts = []
        for at in range(len(words) - size + 1):
            holder, start = first.setdefault(tuple(keys[at:at + size]), (doc, at))
            if holder != doc or at >= start + size:
                if cuts and at <= cuts[-1][1]:
                    cuts[-1][1] = at + size
                else:
                    cuts.append([at, at + size])
        removed = [(words[a].start(), words[b - 1].end()) for a, b in cuts]
        edges = [0, *(edge for cut in removed for edge in cut), len(text or "")]
        kept = "".join((text or "")[a:b] for a, b in zip(edges[::2], edges[1::2]))
        result[doc] = (removed, None if text is None else hashlib.sha256(kept.encode()).hexdigest())
    return result
