"""Suffix arrays against plain sorting, and removed repeats against a search of all strings."""

import random

import numpy as np
import pytest

from airseries.llm import repeats, suffixes


@pytest.mark.parametrize("on_disk", [False, True])
@pytest.mark.parametrize("most", [3, 1 << 31])
def test_suffix_array_equals_plain_sorting(monkeypatch, on_disk, most):
    choose = random.Random(most)
    for _ in range(150):
        if on_disk:  # ranges and memory of a few records, so that queues write and the recursion goes deep
            monkeypatch.setattr(suffixes, "RANGE", choose.randrange(1, 30))
            monkeypatch.setattr(suffixes, "IN_MEMORY", choose.randrange(2, 30))
        alphabet = choose.randrange(2, 6)
        text = [choose.randrange(1, alphabet) for _ in range(choose.randrange(40))] * choose.randrange(1, 4) + [0]
        order, common = suffixes.suffix_array(np.array(text, np.uint32), alphabet, most, suffixes.Scratch())
        assert sorted(order) == list(range(len(text)))
        assert [text[i:][:most] for i in order] == sorted(text[i:][:most] for i in range(len(text)))
        for a, b, n in zip(order, order[1:], common[1:]):
            agreed = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert n == min(agreed, most)


@pytest.mark.parametrize("most", [8, 9, 40])
def test_sparse_suffix_array_equals_plain_sorting(most):
    choose = random.Random(most)
    for _ in range(100):
        text = bytes(choose.randrange(1, 4) for _ in range(choose.randrange(1, 60))) * choose.randrange(1, 4) + b"\0"
        wanted = np.array([choose.random() < 0.5 for _ in text])
        order, common = suffixes.sparse_suffix_array(np.frombuffer(text, np.uint8), wanted, most)
        strings = [text[i:][:most] for i in order]
        assert sorted(order) == list(np.flatnonzero(wanted))
        assert strings == sorted(strings)
        assert list(common[1:]) == [most * (a == b) for a, b in zip(strings, strings[1:])]


def test_texts_that_fit_into_memory_are_sorted_there(monkeypatch):
    choose = random.Random(1)
    passage = choose.randbytes(300).hex().encode()
    texts = [choose.randbytes(choose.randrange(9, 60)).hex().encode() + passage[choose.randrange(200) :] + b"-" * 160 for _ in range(20)]
    starts = np.array([len(t) - 149 for t in texts])
    several = np.arange(20) == 3
    with monkeypatch.context() as on_disk:
        on_disk.setattr(suffixes, "IN_MEMORY", 1000)
        expected = list(repeats.repeated_starts(texts, starts, several, 150))
    monkeypatch.setattr(suffixes, "Queue", None)  # the queues on disk take three times as long
    assert list(repeats.repeated_starts(texts, starts, several, 150)) == expected
    assert len(expected) >= 20


def without_repeats(texts, length):
    """What is left of each text, found by counting all strings of ``length`` bytes."""
    counts = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] = counts.get(text[i : i + length], 0) + 1
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((bytes(b for b, g in zip(text, gone) if not g), len(text), int(gone.sum()), runs))
    return out


@pytest.mark.parametrize("crowd", [4096, 5])
def test_repeats_equal_a_search_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    choose = random.Random(crowd)
    word = lambda: "".join(choose.choice("abcdeé ") for _ in range(choose.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(60) for _ in range(6)] + [prose(200)]
    # Made-up texts: a passage between different words, exact copies, near copies, dashes, and short ones.
    texts = [prose(choose.randrange(40)) + choose.choice(passages) + prose(choose.randrange(40)) for _ in range(60)]
    texts += [texts[0], texts[1][:300] + "x" + texts[1][300:], "-" * 900, "-" * 149, "-" * 150, "ab" * 400, None, "", "a", prose(300)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans long")
    out = repeats.remove_repeats(docs, 150).collect()
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out}
    assert got == dict(enumerate(without_repeats([(t or "").encode() for t in texts], 150)))


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(50)) * 20
    rows = [(None, text), (1, "x" + text), (2, "own"), (2, "own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect())
    assert out == [(0, 0, 0, 0), (0, 1000, 1000, 1), (1, 1001, 1000, 1), (2, 3, 0, 0), (2, 3, 0, 0)]
    assert repeats.remove_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, 100)
