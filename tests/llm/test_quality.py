"""Quality votes on texts made up by the test: held-out accuracy, a plain version of the vote, and odd rows."""

import random

import numpy as np
import pytest

from hostpulse.llm import quality

WORDS = "river stone garden window market letter evening bridge forest silver copper meadow".split()


def made_up_text(rng, good):
    words = [rng.choice(WORDS) for _ in range(rng.randint(5, 120))]
    if good:
        return ". ".join(" ".join(words[i : i + 8]).capitalize() for i in range(0, len(words), 8)) + "."
    return rng.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), "$$ ".join(words)])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(240)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 160] + [(161, None), (None, 1)], "doc_id long, quality int")
    return rows, docs, quality.train(docs, labels)


def test_held_out_texts_are_told_apart(labelled):
    rows, docs, voters = labelled
    scores = {r.id: r.score for r in quality.score_texts(docs, voters).collect()}
    held_out = [(scores[i], q) for i, _, q in rows if i >= 160]
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(s >= 0.7) == q for s, q in held_out]) > 0.97


def test_votes_match_a_plain_count(labelled):
    rows, _, voters = labelled
    texts = [t for i, t, _ in rows if i >= 160]
    for place, score in zip(voters.place(texts), voters.score(texts)):
        cosine = [float(np.dot(place, v)) for v in voters.vectors]
        last = sorted(cosine)[-quality.NEIGHBOURS]
        votes = [(max(c, 0) ** quality.FADING, y) for c, y in zip(cosine, voters.labels) if c >= last - quality.EQUAL]
        assert score == pytest.approx(sum(v * y for v, y in votes) / sum(v for v, _ in votes), abs=1e-3)


def test_long_texts_count_every_term_once(monkeypatch):
    text = made_up_text(random.Random(1), True) * 30
    whole = quality.term_shares(text)
    monkeypatch.setattr(quality, "CHARS_AT_ONCE", 50)
    assert np.allclose(quality.term_shares(text), whole, atol=1e-6)


def test_odd_rows(spark, labelled):
    _, docs, voters = labelled
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "\U0001f600" * 3), (3, "Word. " * 60_000)], "doc_id long, text string")
    scores = quality.score_texts(odd, voters).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert [r.score for r in scores if r.id in (None, 1)] == pytest.approx([float(voters.labels.mean())] * 3)
    assert quality.score_texts(odd.limit(0), voters).collect() == []
    nobody = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_texts(odd, nobody).collect()} == {0.5}
