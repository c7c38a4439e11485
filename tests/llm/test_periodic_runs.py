"""Runs of repeated words against a search through all periods, on texts made up by the test."""

import hashlib
import random

import pytest

from hostpulse.llm import periodic_runs


def all_runs(words):
    """Maximal stretches of at least 24 words that hold their smallest period three times."""
    smallest = {}
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i + q >= max(24, 3 * q):
                smallest.setdefault((i - q, end), q)
            i = max(end, i + 1)
    return sorted(((start, end - start, q) for (start, end), q in smallest.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_words(rng):
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghij") for _ in range(rng.randint(0, 250))]
    for _ in range(rng.randint(0, 3) if len(words) > 3 else 0):
        first = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - first) // 3))
        for i in range(first + period, min(len(words), first + int(period * rng.uniform(2, 6)))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("words_at_once", [1 << 16, 7, 64])
def test_runs_match_a_search_through_all_periods(monkeypatch, words_at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(words_at_once)
    seen = 0
    for _ in range(400):
        words = repetitive_words(rng)
        runs, collapsed = periodic_runs.repeated_stretches(" ".join(words))
        assert runs == all_runs(words)
        assert collapsed == without_repeats(words, runs)
        seen += len(runs)
    assert seen > 100


def test_long_repetitive_texts_stay_cheap():
    assert periodic_runs.repeated_stretches("a " * 200_000)[0] == [(0, 200_000, 1)]
    runs, _ = periodic_runs.repeated_stretches(("a " * 3000 + "b ") * 20)
    assert (0, 60_020, 3001) in runs and len(runs) == 21


def test_report_of_odd_rows(spark):
    chorus = "x\ty  z " * 9
    rows = [(1, None, 5), (2, "", 5), (3, " \n", 5), (None, chorus, 5), (4, chorus, 5), (4, chorus, 5), (5, "one word", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(periodic_runs.run_report(docs).collect(), key=str)
    assert len(found) == len(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        if r.doc_id in (None, 4):
            assert r[1:] == (1, 0, 27, 3, 9000, digest("0,27,3\n"), digest("x y z"))
        else:
            assert r[1:7] == (0, None, None, None, None, digest(""))
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_most_repeated_run_goes_to_the_smallest_start_on_ties(spark):
    text = "a b " * 12 + "- " + "c d " * 12 + "- " + "e " * 23
    (r,) = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (r.n_runs, r.start, r.length, r.period) == (2, 0, 24, 2)
