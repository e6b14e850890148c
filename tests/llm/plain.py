"""The operators' definitions in plain Python, for tables of a few rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

BLANK = "\x20\x09-\x0D"
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(f"[^{BLANK}]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def classes(ids, linked):
    """Smallest id reachable from each row by ``linked(i, j)``."""
    low = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if i != j and linked(i, j) and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def quality(text):
    w = words(text)
    grams = list(zip(w, w[1:], w[2:]))
    seen = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    full = [line for line in (text or "").split("\n") if words(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)),
            len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text):
    found = []
    for number, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                found.append((m.start(), number, kind, m.end()))
    return sorted(found)


def without_shared_lines(rows, least=5, chars=40):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= chars:
                held[key(line)].add(doc)
    goes = lambda doc, line: len(held.get(key(line), ())) >= least and doc != max(held[key(line)])
    return [(doc, "\n".join(x for x in (text or "").split("\n") if not goes(doc, x))) for doc, text in rows]


def near_duplicates(rows, percent, width):
    sets = []
    for _, text in rows:
        w = words(lower(text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    link = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    return [(doc, len(s), c) for (doc, _), s, c in zip(rows, sets, classes([d for d, _ in rows], link))]


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


def near_vectors(rows, cosine):
    good = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    norm = lambda v: math.sqrt(sum(x * x for x in v))

    def link(i, j):
        (_, a, la), (_, b, lb) = rows[i], rows[j]
        return la is not None and la == lb and good(a) and good(b) and sum(x * y for x, y in zip(a, b)) >= cosine * norm(a) * norm(b)

    low = classes([r[0] for r in rows], link)
    return [(r[0], sum(i != j and link(i, j) for j in range(len(rows))), low[i], low[i] == r[0]) for i, r in enumerate(rows)]
