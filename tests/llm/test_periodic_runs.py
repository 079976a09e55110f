"""Runs of repeated words against a brute-force search."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from recordweave.llm.periodic_runs import lyndon_lengths, repeated_runs, run_digests, word_runs


def _lyndon_lengths(word):
    found = []
    for i in range(len(word)):
        starts = [word[i:j] for j in range(i + 1, len(word) + 1)]
        found.append(max(len(x) for x in starts if all(x < x[k:] for k in range(1, len(x)))))
    return found


def _runs(words):
    """Stretches equal to themselves a period later, from which those with a shorter period are left out."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                run = words[start : i + period]
                shorter = any(run[q:] == run[:-q] for q in range(1, period))
                if len(run) >= max(6, 4 * period) and not shorter:
                    found.append((start, len(run), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14))
def test_groups_are_longest_lyndon_words(word):
    assert lyndon_lengths(word) == _lyndon_lengths(word)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=7), st.integers(1, 7)), max_size=8))
def test_runs_equal_brute_force(parts):
    words = [word for unit, times in parts for word in unit * times]
    assert word_runs(np.array(words, np.int64)) == _runs(words)


def test_a_very_long_text_is_one_run():
    unit = np.random.default_rng(5).integers(0, 40, 700)
    assert word_runs(np.tile(unit, 300)) == [(0, 210_000, 700)]


def test_documents_with_odd_rows(spark):
    rows = [
        (1, "Start. " + "buy now " * 5 + "end", "x"),
        (2, None, None),
        (3, " \t\n", None),
        (4, "a a a a a", None),
        (5, "a a a a a a b b b b b b", None),
        (None, "no id", None),
        (1, "repeated id", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = repeated_runs(docs).collect()
    got = [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.collapsed) for r in found]
    assert sorted(got, key=repr) == sorted(
        [
            (1, 1, 1, 10, 2, "Start. buy now end"),
            (2, 0, None, None, None, ""),
            (3, 0, None, None, None, ""),
            (4, 0, None, None, None, "a a a a a"),
            (5, 2, 0, 6, 1, "a b"),
            (None, 0, None, None, None, "no id"),
            (1, 0, None, None, None, "repeated id"),
        ],
        key=repr,
    )
    assert repeated_runs(docs.where("false")).count() == 0

    digests = {r.doc_id: r for r in run_digests(repeated_runs(docs.where("doc_id > 1"))).collect()}
    assert digests[5].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert digests[5].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest() and digests[5].exponent_milli == 6000
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
