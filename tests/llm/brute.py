"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

UPPER = {c: c + 32 for c in range(65, 91)}


def near_classes(rows):
    """id -> (number of shingles, smallest id of its class), comparing all pairs."""
    sets = {}
    for number, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[number] = set(runs)
    classes = {number: number for number in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((classes[a], classes[b]), reverse=True)
                classes = {k: new if v == old else v for k, v in classes.items()}
    return {number: (len(sets[number]), classes[number]) for number in sets}


def without_repeats(rows, length):
    """id -> (bytes that stay, spans removed)."""
    windows = Counter()
    for _, text in rows:
        data = (text or "").encode()
        windows.update(data[k : k + length] for k in range(len(data) - length + 1))
    found = {}
    for number, text in rows:
        data = (text or "").encode()
        gone = [any(windows[data[k : k + length]] > 1 for k in range(max(0, i - length + 1), min(i, len(data) - length) + 1)) for i in range(len(data))]
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        found[number] = bytes(b for b, g in zip(data, gone, strict=True) if not g), spans
    return found


def without_later_copies(rows, length):
    """id -> the bytes that stay when a window goes if it also starts earlier, in the order of ids and places."""
    seen, found = set(), {}
    for number, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(data[k : k + length])
        found[number] = bytes(b for i, b in enumerate(data) if i not in gone)
    return found


def edit_distance_within(item, text):
    """The least edit distance between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def source_divergence(rows):
    """(lang, source, part, item, value, rank) for rows of (lang, source, text)."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = (value or "" for value in row)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER))
        groups.add((lang, source))
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    found = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, docs in in_docs[lang].items() if docs >= 3]
        sources = [s for one, s in groups if one == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own, all_ = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((own[s][t] - all_[t]) ** 2 // all_[t], t) for t in kept if counts[lang, s][t] and own[s][t] > all_[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items, 1) if part == "pair" or rank <= 200]
    return found


def phrases(rows, least, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) for rows of (lang, text)."""
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * frequent[p[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return found
