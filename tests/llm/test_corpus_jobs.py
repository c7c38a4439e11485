"""The corpus jobs over a whole set of tables: one row per document, with the columns that each job derives checked in plain Python."""

import math
import os
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hostpulse.llm import language_model, mixing, quality, sharding, simhash, tokens, toxicity


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}


def by_id(frame, texts):
    rows = {r.doc_id: r for r in frame.collect()}
    assert frame.columns[0] == "doc_id" and rows.keys() == texts.keys()
    return rows


def words_of(text):
    return text.encode().lower().split()


def test_language_model_scores(spark, small_dir, texts):
    rows = by_id(language_model.document_scores(spark, small_dir), texts)
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held_out[i] for w in [*words_of(t), None])
    total = sum(counts.values())
    for i, text in texts.items():
        found = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in found)
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(found), sum(w in counts for w in found), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


@pytest.mark.parametrize("job, limit", [(toxicity.document_toxicity, 0.3), (quality.document_quality, 0.7)])
def test_classifier_columns(spark, small_dir, texts, job, limit):
    for i, row in by_id(job(spark, small_dir), texts).items():
        assert row.held_out == (crc32(str(i).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= limit)


def test_token_counts(spark, small_dir, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for i, row in by_id(tokens.document_token_counts(spark, small_dir), texts).items():
        n = len(library.encode(texts[i], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[i].encode()), n, n > 2048)


def test_near_duplicate_groups(spark, small_dir, texts):
    rows = by_id(simhash.document_near_duplicates(spark, small_dir), texts)
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert all(len(r.fingerprint) == 16 and r.fingerprint == r.fingerprint.lower() for r in rows.values())
    # The smallest id that links of at most two differing bits reach.
    group = {}
    for first in sorted(prints):
        reached = [] if first in group else [first]
        while reached:
            at = reached.pop()
            group[at] = first
            reached += [i for i, p in prints.items() if i not in group and (p ^ prints[at]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == group


def test_mix_meets_its_targets(spark, small_dir, texts):
    rows = by_id(mixing.document_mix(spark, small_dir), texts)
    taken, largest = Counter(), Counter()
    for i, row in rows.items():
        assert row.size == len(words_of(texts[i])) and 0 <= row.taken <= 2 * row.size
        source = (row.source_size, row.target)
        taken[source] += row.taken
        largest[source] = max(largest[source], row.size)
    for source, words in taken.items():
        assert abs(words - source[1]) <= largest[source]


def test_shards_number_their_rows_without_gaps(spark, small_dir, texts):
    slots = {}
    for i, row in by_id(sharding.document_shards(spark, small_dir), texts).items():
        assert row.size == len(texts[i].encode()) + 16 and row.text_crc32 == crc32(texts[i].encode()) and 0 <= row.shard < 40
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_result(spark, small_dir, texts):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and {r.doc_id for r in rows} < texts.keys()
    assert all((r.text or "") == texts[r.doc_id] for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
