"""Repeated passages, periodic runs and spelling variants against brute force, on texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from tidemart.llm import periodic_runs, repeated_passages, reports, spelling


def passages():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    shared = [" ".join(rng.choices(words, k=20)) for _ in range(3)]
    texts = [None, "", " \n\t ", "one two", shared[0], shared[0], shared[0].upper()]
    for i in range(40):
        own = rng.choices(words, k=rng.randrange(0, 60))
        at = rng.randrange(len(own) + 1)
        texts.append(" ".join(own[:at] + [rng.choice(shared)] * rng.randrange(3) + own[at:]))
    return texts


def without_repeats(rows):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - 12) if i is not None else ():
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12) if i is not None else ():
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def test_repeated_passages_equal_brute_force(documents, monkeypatch):
    # Small parts and segments, so that passages meet across them.
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 1500)
    monkeypatch.setattr(repeated_passages, "SEGMENT_WINDOWS", 400)
    texts = passages()
    ids = [*range(len(texts))][::-1]
    rows = [*zip(ids, texts), (5, texts[4]), (5, texts[4]), (None, texts[4]), (None, texts[4])]
    found = repeated_passages.without_repeats(documents([t for _, t in rows], [i for i, _ in rows]))
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == without_repeats(rows)
    assert repeated_passages.without_repeats(documents([])).count() == 0


def test_packed_numbers_come_back():
    values = np.unique(np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64) >> np.arange(500, dtype=np.uint64) % np.uint64(60))
    assert (repeated_passages.unpacked(repeated_passages.packed(values)) == values).all()
    assert len(repeated_passages.unpacked(b"")) == 0


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, q, n) for (s, n), q in found.items())


def repeating_texts():
    rng = random.Random(5)
    texts = [None, "", "a a a a a", "a a a a a a", "a b a b a b a b", " ".join("x" * 700), "a a a a a a b " * 9]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("abAB" if rng.random() < 0.7 else "abcdefgh") for _ in range(rng.randrange(1, 25))]
            words += (part * 9)[: rng.randrange(1, 9 * len(part))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_periodic_runs_equal_brute_force(documents, monkeypatch):
    # Short tiles, so that runs are joined from pieces.
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 4)
    texts = repeating_texts()
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs, words
        gone = {k for s, q, n in runs for k in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)


def test_periodic_runs_of_odd_rows(documents):
    again = periodic_runs.collapse_runs(documents(["b a " * 5] * 3 + ["c"], [1, 1, None, None])).collect()
    assert sorted((str(r.doc_id), len(r.runs), r.collapsed) for r in again) == [("1", 1, "b a"), ("1", 1, "b a"), ("None", 0, "c"), ("None", 1, "b a")]
    assert periodic_runs.collapse_runs(documents([])).count() == 0


def test_run_digests_name_the_run_with_the_most_periods(documents):
    rows = {r.doc_id: r for r in reports.run_digests(documents(["c c c c c c d a b a b a b a b a b a b a", None])).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 7, 13, 2, 6500)
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (0, None, None)


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if b or not k} - {word}


def brute_variants(texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = {c for w in counts for c in w}
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_spelling_variants_equal_brute_force(documents, monkeypatch):
    # Small branches, so that searches cross them.
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 40)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    rng = random.Random(7)
    words = ["".join(rng.choices("abcéÉ", k=rng.randrange(4, 9))) for _ in range(700)] + ["x" * 300, "x" * 301]
    texts = [None, "", "12 34"] + [rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights=[1 / (i % 50 + 1) for i in range(702)], k=300)).title() for _ in range(30)]
    texts += ["x" * 300 + " " + "x" * 301 + " " + "x" * 301] * 4
    found = sorted(map(tuple, reports.spelling_variants(documents(texts)).collect()))
    assert found == brute_variants(texts)
    assert len({r[2] for r in found if r[1] and r[1] != r[2]}) > 1
    assert spelling.variants(documents([])).count() == 0
