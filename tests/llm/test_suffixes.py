"""Cutting of repeated strings against a plain dictionary of every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemill.llm import suffixes


def plain_cut(rows, length):
    """What is left of each text, and the spans cut, looking up every string in turn."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, np.int8)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at + 1 : at + 1 + length] = 1
            seen.add(data[at : at + length])
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
        out[i] = (len(data), edges.tolist(), bytes(b for b, g in zip(data, gone[1:]) if not g))
    return out


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh é日"])
def test_suffixes_are_in_order(letters):
    text = np.frombuffer("".join(random.Random(1).choices(letters, k=400)).encode(), np.uint8)
    order = suffixes.suffix_order(text, suffixes.words_at(text, 408), 400)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())


@pytest.mark.parametrize("small", [False, True])
def test_cuts_equal_brute_force(spark, monkeypatch, small):
    if small:  # every limit is reached
        monkeypatch.setattr(suffixes, "BYTES_PER_ARRAY", 500)
        monkeypatch.setattr(suffixes, "PIECES_PER_TASK", 3)
        monkeypatch.setattr(suffixes, "TEXTS_PER_MARK", 2)
    rnd = random.Random(4)
    fresh = lambda n: "".join(rnd.choices("abcdefghij é日\n", k=n))
    texts = [None, "", "short", "x" * 700, "ab" * 300, "x" * 99, "x" * 100, *(fresh(rnd.randint(1, 900)) for _ in range(25))]
    texts += [fresh(40) + "abc, " * n + fresh(40) for n in range(18, 40, 3)]  # short loops
    line = fresh(70)
    texts += [fresh(50) + line + fresh(50) for _ in range(8)]
    for _ in range(60):
        source = rnd.choice(texts[7:])
        begin = rnd.randrange(len(source))
        texts.append(fresh(rnd.randint(0, 40)) + source[begin : begin + rnd.choice([60, 98, 99, 100, 101, 400])] + fresh(rnd.randint(0, 40)))
    texts += [texts[9], texts[9], texts[3]]
    ids = rnd.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts))
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, print string, found int").repartition(4)
    found = {r.doc_id: (r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in suffixes.cut_repeats(df).collect()}
    assert found == plain_cut(rows, 100)


def test_shared_and_missing_ids(spark):
    a, b = "a1" * 40 + "end of the first text, which is long enough", "b2" * 60
    df = spark.createDataFrame([(1, a), (1, a), (1, b), (None, a), (2, a)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.kept)) for r in suffixes.cut_repeats(df).collect())
    whole_b = len(suffixes.cut_repeats(df.where("text like 'b2%'")).first().kept)
    whole_a = len(suffixes.cut_repeats(df.where("text like 'a1%'").limit(1)).first().kept)
    assert found == sorted([(0, len(a)), (1, whole_a), (1, whole_a), (1, whole_b), (2, 0)])
    assert suffixes.cut_repeats(df.limit(0)).isEmpty()
