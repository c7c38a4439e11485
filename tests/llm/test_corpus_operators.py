"""The corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

import base64
import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from hostpulse.llm import components, decontamination, exact, html_text, language_model, mixing, sharding, simhash, tokens, toxicity, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "river stone garden window market letter evening bridge forest silver copper meadow lantern harbour".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def sample_texts():
    """Made-up texts: copies, close variants, null, empty, blank, one word, odd characters and a very long one."""
    rng = random.Random(5)
    long = prose(rng, 400)
    near = [long + f" {w}" for w in WORDS[:6]]
    odd = [None, "", " \t\n", "word", "Word", "ÉCOLE école", "é́ \U0001f600 ǅ İ ΣΑΣ", "a\x00b", "x" * 5000, prose(rng, 30_000)]
    return [long, long, long.upper(), *near, *odd, *[prose(rng, rng.randint(1, 60)) for _ in range(40)], None, ""]


@pytest.fixture(scope="module")
def texts():
    return sample_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names operators might use themselves."""
    rows = [(i, t, "en", [None, "a", "b"][i % 3], 0, "x", "y", 1, 2) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, copies int, shard int"
    return spark.createDataFrame(rows, schema).repartition(3).checkpoint()


def words_of(text):
    return (text or "").encode().lower().split()


def simhash_of(text):
    words = words_of(text)
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(numbers, max_distance):
    root = list(range(len(numbers)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(numbers)), 2):
        if (numbers[i] ^ numbers[j]).bit_count() <= max_distance:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(numbers))]


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r.id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash_of(t) for t in texts]
    assert found == {i: (p, c) for i, (p, c) in enumerate(zip(prints, components_of(prints, 2)))}


@pytest.mark.parametrize("crowded", [200, 3])
def test_close_pairs_link_crowded_buckets_too(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    numbers = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(60)} | {0, 2**64 - 1}
    signed = sorted(n - 2**64 if n >> 63 else n for n in numbers)
    pairs = simhash.close_pairs(spark.createDataFrame([(n,) for n in signed], "fingerprint long")).distinct().collect()
    assert {(r.a, r.b) for r in pairs} == {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = {r.vertex: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_exact_duplicates_match_python(docs, texts):
    plain = [(t or "").encode().lower() for t in texts]
    last, sizes = {t: i for i, t in enumerate(plain)}, Counter(plain)
    expect = {i: (last[t], sizes[t], last[t] == i, hashlib.sha256(t).hexdigest()) for i, t in enumerate(plain)}
    assert {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs, digest_all=True).collect()} == expect
    lazily = {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs).collect()}
    assert {i: r[:3] for i, r in lazily.items()} == {i: r[:3] for i, r in expect.items()}
    assert any(r[3] is None for r in lazily.values())


def test_exact_duplicates_beyond_the_broadcast_bound(docs, monkeypatch):
    whole = sorted(exact.exact_duplicates(docs, digest_all=True).collect())
    monkeypatch.setattr(exact, "BROADCAST_GROUPS", 0)
    assert sorted(exact.exact_duplicates(docs, digest_all=True).collect()) == whole


def test_exact_duplicates_under_a_normalisation_that_changes_lengths(spark):
    frame = spark.createDataFrame([(1, "a  b"), (2, " a b\n"), (3, "a c"), (4, " " * 300 + "a b")], "doc_id long, text string")
    found = exact.exact_duplicates(frame, normalise=lambda text: F.trim(F.regexp_replace(text, r"\s+", " "))).collect()
    assert {r.id: (r.keep_id, r.group_size) for r in found} == {1: (4, 3), 2: (4, 3), 3: (3, 1), 4: (4, 3)}


def test_shards_have_equal_bytes_and_whole_groups(spark):
    rng = random.Random(2)
    hot = "hot " * 20
    rows = [(i, hot if i % 3 == 0 else prose(rng, rng.randint(1, 40)) if i % 50 else None) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(frame, 7).collect()
    assert sorted(r.id for r in found) == list(range(6000))
    assert all(r.size == len((rows[r.id][1] or "").encode()) + 16 and r.text_crc32 == zlib.crc32((rows[r.id][1] or "").encode()) for r in found)
    totals = Counter()
    for r in found:
        totals[r.shard] += r.size
    assert set(totals) == set(range(7)) and max(totals.values()) < 1.03 * min(totals.values())
    for s in range(7):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    homes = {}
    for r in found:
        homes.setdefault(rows[r.id][1], set()).add(r.shard)
    assert all(len(h) == 1 for t, h in homes.items() if t != hot)
    assert sorted(found) == sorted(sharding.assign_shards(frame.repartition(5), 7).collect())


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(0, 80)), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame, mixing.word_count(F.col("text")), mixing.weighted_targets).collect()
    taken, size = Counter(), Counter()
    for r in found:
        assert r.size == len(words_of(rows[r.id][1])) and 0 <= r.copies <= 2
        taken[rows[r.id][2]] += r.size * r.copies
        size[rows[r.id][2]] += r.size
    targets = mixing.weighted_targets(size)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - targets[s]) <= 80 and targets[s] <= 2 * size[s] for s in size)
    assert sorted(found) == sorted(mixing.mix_sources(frame.repartition(5), mixing.word_count(F.col("text")), mixing.weighted_targets).collect())


def test_mix_does_not_favour_long_documents(spark):
    rows = [(i, "w " * (10 if i % 2 else 200), "a" if i < 2000 else "b") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame, mixing.word_count(F.col("text")), lambda sizes: {"a": 0.4 * sizes["a"], "b": 1.3 * sizes["b"]}).collect()
    for source, share in (("a", 0.4), ("b", 1.3)):
        for odd in (0, 1):
            group = [r.copies for r in found if rows[r.id][2] == source and r.id % 2 == odd]
            assert np.mean(group) == pytest.approx(share, abs=0.02)


def test_token_counts_equal_the_tokenizer(docs, texts, spark):
    library = Tokenizer.from_file(VOCABULARY)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert {r.id: r.n_tokens for r in tokens.count_tokens(docs, VOCABULARY).collect()} == {i: count(t) for i, t in enumerate(texts)}
    rng = random.Random(4)
    pieces = ["the", "'s", "'", "don't", "I'LL", "123", "½", "é", "́", "ß", "Σ", "中文", "<|endoftext|>", "<|x|>", " ", "\xa0", "\n", "\x1c", "!!", "_", "ŉ", "K", "\U0001f600", "ing"]
    mixed = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    wrong = [(mixed[r.id], r.n_tokens, count(mixed[r.id])) for r in tokens.count_tokens(frame, VOCABULARY).collect() if r.n_tokens != count(mixed[r.id])]
    assert wrong == []


def test_toxic_words_are_learned(spark):
    # Made-up insults stand for the words that a labelled corpus marks.
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(5, 200)) + (f" {rng.choice(['grobnak', 'zulfid'])}, " + prose(rng, 5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows + [(800, None, None), (801, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id < 600 OR doc_id >= 800").select("doc_id", "toxic"))
    scores = {r.id: r.score for r in toxicity.score_texts(frame, model).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(600, 800)) and scores[800] < 0.3


def test_language_model_scores(spark):
    # Sentences in a fixed order of words, so that context helps.
    rng = random.Random(7)
    line = lambda: " ".join(WORDS[(s + i) % len(WORDS)] for s in [rng.randrange(len(WORDS))] for i in range(rng.randint(3, 30)))
    rows = [(i, line()) for i in range(900)] + [(900, None), (901, ""), (902, "river unseen1 UNSEEN2")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.train(frame.where("doc_id < 700"))
    counts = Counter(w for i, t in rows[:700] for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    found = {r.id: r for r in language_model.score(frame, model).collect()}
    for i, text in rows:
        every = [*words_of(text), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(every), sum(counts[w] > 0 for w in every))
        assert found[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in every))
    held_out = [found[i] for i in range(700, 900)]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_rare_words_are_joined_like_frequent_ones(spark, monkeypatch):
    frame = spark.createDataFrame([(i, f"a b c{i % 9} d{i}") for i in range(60)], "doc_id long, text string")
    known = {r.id: r for r in language_model.score(frame, language_model.train(frame)).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.05)
    for r in language_model.score(frame, language_model.train(frame)).collect():
        assert r.n_known == known[r.id].n_known == 5 and r.base_score == pytest.approx(known[r.id].base_score)
        assert r.score == pytest.approx(known[r.id].score, abs=0.05)


def test_language_model_chances_add_up_to_one(spark):
    frame = spark.createDataFrame([(i, f"a b c{i % 30} d e{i % 7}") for i in range(60)], "doc_id long, text string")
    model = language_model.train(frame)
    words = sorted({w for i in range(60) for w in f"a b c{i % 30} d e{i % 7}".split()})
    spelled = language_model.Words(single=model.single)
    codes = np.array([spelled[w.encode()] for w in words] + [0])
    counts = dict(zip(*model.frequent))
    classes = codes & (language_model.CLASSES - 1)
    chances = language_model._class_chances(model.weights, language_model._contexts(np.array([codes[0], codes[1]]), np.array([0])))[1]
    inside = np.array([1.0 if c <= language_model.SINGLE else (counts[k] + 0.5) / 10 ** model.class_sizes[c] for c, k in zip(classes, codes >> language_model.CLASS_BITS)])
    unseen = sum(chances[c] * 0.5 / 10 ** model.class_sizes[c] for c in range(language_model.SINGLE + 1, language_model.CLASSES))
    unused = chances[[c for c in range(language_model.SINGLE + 1) if c not in classes]].sum()
    assert (chances[classes] * inside).sum() + unseen + unused == pytest.approx(1, abs=1e-4)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [" ".join(name() if rng.random() < 0.5 else rng.choice(WORDS) for _ in range(40)) for _ in range(12)] + [None, "", "two words"]

    def edited(text):
        words = text.split()
        for _ in range(5):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], [name()], [words[i], name()]])
        return " ".join(words).title().replace(" ", ", ", 3)

    rows, expect = [], set()
    for i in range(300):
        text = prose(rng, 100)
        if i % 10 == 0:
            item = rng.randrange(12)
            text = f"{text} {items[item] if i % 20 else edited(items[item])} {text}"
            expect.add((i, item))
        rows.append((i, text if i % 77 else None))
    rows[0] = (0, items[0])
    expect = {e for e in expect if e[0] % 77} | {(0, 0)}
    # One item in a third of all documents stays findable.
    rows += [(i, f"{prose(rng, 5)} {items[3]}") for i in range(300, 450)]
    expect |= {(i, 3) for i in range(300, 450)}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_benchmark(frame, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == expect and len(found) == len(expect)


@pytest.mark.parametrize("every", [5, 4])
def test_benchmark_copies_with_many_replaced_words_are_found(spark, every):
    # Made-up words; the item's only copy has every fifth or fourth one replaced.
    item = [f"w{i}" for i in range(40)]
    copy = [f"other{i}" if i % every == every - 1 else w for i, w in enumerate(item)]
    frame = spark.createDataFrame([(0, " ".join(["before"] * 50 + copy + ["after"] * 50)), (1, "before after")], "doc_id long, text string")
    found = decontamination.find_benchmark(frame, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.id, r.item_id) for r in found] == [(0, 7)]


def test_no_similar_passage_is_missed():
    rng = random.Random(11)
    for _ in range(1500):
        limit = rng.choice([0.4, 0.6, 0.8])
        items = [[rng.choice(WORDS) for _ in range(rng.randint(3, 25))] for _ in range(3)]
        text = [rng.choice(WORDS) for _ in range(20)]
        for word in items[0]:
            text += rng.choice([[word]] * 4 + [[word, "new"], ["new"], []])
        seeds = decontamination.index_items([" ".join(i) for i in items], limit)
        words = seeds.numbers(" ".join(text + text[:20]))
        scores = {i: decontamination.alignment(item, words) for i, item in enumerate(seeds.items)}
        found = {i: s for i, s in decontamination.matches(words, seeds) if s >= limit}
        assert found == {i: s for i, s in scores.items() if s >= limit}


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(1, 5, rng.integers(1, 9)), rng.integers(0, 5, rng.integers(0, 14))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if x == y else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.alignment(a, b) == table.max() / (2 * len(a))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="page">
<header><a href="/">Home</a> The Daily Page</header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for every reader of it.</div>
<div id="wrap"><div class="post"><h1>Stone &amp; river</h1><p>The <b>old</b> bridge
 stands.<br>It is long.<p>No.</p><script>var x = "</p>";</script><form><input name=q>Search here</form>
<p>It was built by many people over a long time, and it still carries the road.</p></div>
<div class="comments"><p>I walked over this bridge last year and it was a very good evening for us all.</p></div></div>
<aside>More to read about rivers, stones and the many bridges of the north.</aside><footer>&copy; Page</footer>"""


def test_page_text(spark):
    expect = "Stone & river\nThe old bridge stands. It is long.\nNo.\nIt was built by many people over a long time, and it still carries the road."
    pages = [PAGE, None, "", "plain text without any markup at all, long enough to be an article", "<p>" * 3000 + "deep", "<a href='x", "<nav>a</nav>", "<!-- x"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.id: r.text for r in html_text.extract_text(frame).collect()}
    assert found[0] == expect and found[3] == pages[3]
    assert [found[i] for i in (1, 2, 5, 6, 7)] == [""] * 5


def test_class_names_do_not_hide_an_article():
    # A made-up page in common blog layouts.
    body = "<p>The old bridge still carries the road over the river.</p><p>It was built by many people over a long time.</p>"
    text = "The old bridge still carries the road over the river.\nIt was built by many people over a long time."
    comments = '<div class="comments"><article class="comment"><p>I walked over this bridge last year and it was good.</p></article></div>'
    for frame in ("content-sidebar-wrap", "has-sidebar", "sidebar"):
        assert html_text.main_text(f'<div class="{frame}"><main>{body}</main></div>') == text
        assert html_text.main_text(f'<div class="{frame}"><article>{body}</article>{comments}</div>{comments}') == text
    headed = f'<article><header class="entry-header"><h1>Stone bridge</h1></header>{body}<div class="tags">Rivers, stones</div></article>'
    assert html_text.main_text(headed) == f"Stone bridge\n{text}"
    long = " ".join(["The road goes on and on."] * 40)
    assert html_text.main_text(f'<article>{body}<p class="notice">{long}</p>{body}</article>') == f"{text}\n{long}\n{text}"


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    rng = random.Random(2)
    items = [" ".join(f"w{rng.randrange(300)}" for _ in range(20)) for _ in range(12)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 30)} {items[i % 12]}") for i in range(24)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK", 300)
    found = decontamination.find_benchmark(docs, benchmark).collect()
    assert sorted((r.id, r.item_id) for r in found) == [(i, i % 12) for i in range(24)]


def test_long_pages_that_share_an_id_or_have_none_come_back_whole(spark, tmp_path):
    long = [letter * 90_000 for letter in "abcd"]
    rows = [(1, long[0]), (1, long[1]), (1, long[1]), (None, long[2]), (None, long[2]), (None, long[3]), (2, "short"), (3, long[0])]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u")), f"{tmp_path}/w")
    found = [(r.id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in warc.read_captures(spark, f"{tmp_path}/w").where("complete").collect()]
    # The first text belongs to ids 1 and 3, so the row with id 1 refers to the other.
    full = [(None if i is None else str(i), "response", None, text) for i, text in rows[1:]]
    assert sorted(found, key=str) == sorted([("1", "revisit", "3", ""), *full], key=str)


# Made-up running text for the page tests.
RUNNING = "The old bridge over the river was built again last year, after a long talk among all the people who live in the two towns."


def test_similar_tag_names_do_not_swallow_the_page():
    for start in ("<svg-icon>", "<title-bar>x</title-bar>", '<svg width="1" />', "<template>", "<svg>"):
        assert html_text.main_text(f"<article>{start}<p>{RUNNING}</p><p>No.</p></article>").endswith(f"{RUNNING}\nNo.")
    assert html_text.main_text(f"<article><p>{RUNNING}</p><script>let a = 1; <p>{RUNNING}</p></article>") == RUNNING


def test_body_classes_do_not_make_the_whole_page_an_article():
    site = "<header><h2>The Daily Page</h2><p>News from the valley</p></header>"
    assert html_text.main_text(f'<body class="single single-post">{site}<article><p>{RUNNING}</p></article></body>') == RUNNING


def test_article_in_a_plain_element_keeps_its_short_blocks():
    inside = f"<h1>Stone bridge</h1><p>{RUNNING}</p><ul><li>Oak</li><li>Iron nails</li></ul>"
    page = f'<body><div><a href="/">Home</a></div><div>{inside}</div><div>Copyright us</div></body>'
    assert html_text.main_text(page) == f"Stone bridge\n{RUNNING}\nOak\nIron nails"


def test_unmatched_closing_tags_take_little_time():
    page = "<div>" * 20_000 + "</b>" * 25_000 + f"<p>{RUNNING}</p>"
    started = time.process_time()
    assert html_text.main_text(page) == RUNNING
    assert time.process_time() - started < 2


def test_minimum_cut_is_minimal():
    rng = random.Random(9)
    for _ in range(150):
        n = rng.randint(1, 7)
        ties = [rng.choice([-1, 1]) * rng.randint(0, 9) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(1, 6)) for _ in range(rng.randint(0, 9)) if n > 1]
        cost = lambda side: sum(abs(t) for t, s in zip(ties, side) if s != (t >= 0)) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.source_side(ties, edges)) == best


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 700)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 100)
    rng = random.Random(10)
    payloads = [None, "", "same", "same", "é" * 333, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "0\r\n\r\n", *[prose(rng, n) for n in (1, 150, 151, 900)], "same"]
    urls = [None, "http://a.example/é?x=1", "http://b.example/\r\nX: y"]
    rows = [(i, urls[i % 3], p, 1) for i, p in enumerate(payloads)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, id int").repartition(2), f"{tmp_path}/w")
    found = {int(r.id): r for r in warc.read_captures(spark, f"{tmp_path}/w").collect()}
    full = [(p or "").encode() for p in payloads]
    last = {p: i for i, p in enumerate(full)}
    for i, payload in enumerate(full):
        r = found[i]
        assert r.complete and r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last[payload] == i else ("revisit", str(last[payload])))
        assert r.record_type == "revisit" or bytes(r.payload) == payload
    assert found[1].url == urls[1] and found[0].url is None and len(found) == len(full)


def test_incomplete_segments_are_told(spark):
    columns = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, origin_id string, segment int, total_length long, block binary"
    part = lambda name, origin, number, total, data: (name, "continuation" if origin else "response", None, None, None, origin, number, total, bytearray(data))
    records = [part("a", None, 1, None, b"12"), part("a2", "a", 2, None, b"34"), part("a3", "a", 3, 5, b"5")]
    records += [part("b", None, 1, None, b"12"), part("b3", "b", 3, 5, b"5"), part("c", None, 1, None, b"12"), part("c2", "c", 2, 9, b"3"), part("d2", "d", 2, 4, b"3")]
    found = {r.record_id: (r.complete, r.block and bytes(r.block)) for r in warc.reassemble(spark.createDataFrame(records[::-1], columns)).collect()}
    assert found == {"a": (True, b"12345"), "b": (False, None), "c": (False, None), "d": (False, None)}


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, toxic int, item_id long, page_id long, url string, html string")
    one = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    warc.write_archives(empty, f"{tmp_path}/w")
    results = [
        simhash.near_duplicates(empty), exact.exact_duplicates(empty), sharding.assign_shards(empty, 3), tokens.count_tokens(empty, VOCABULARY),
        mixing.mix_sources(empty, mixing.word_count(F.col("text")), mixing.weighted_targets), html_text.extract_text(empty),
        decontamination.find_benchmark(one, empty), decontamination.find_benchmark(empty, one.withColumnRenamed("doc_id", "item_id")),
        language_model.score(empty, language_model.train(empty)), warc.read_captures(spark, f"{tmp_path}/w"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert [r.score for r in toxicity.score_texts(one, toxicity.train(empty, empty)).collect()] == [0.5]
    assert language_model.score(one, language_model.train(empty)).count() == 1


def test_null_ids_are_kept(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, None), (None, "a b"), (3, "a b")], "doc_id long, text string").withColumn("source", F.lit("s"))
    results = [
        simhash.near_duplicates(frame), exact.exact_duplicates(frame), sharding.assign_shards(frame, 2), tokens.count_tokens(frame, VOCABULARY),
        mixing.mix_sources(frame, mixing.word_count(F.col("text")), mixing.weighted_targets), language_model.score(frame, language_model.train(frame)),
    ]
    assert [r.count() for r in results] == [4] * len(results)


def test_pipeline_stages_keep_columns_and_odd_rows(spark, docs, texts, tmp_path):
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, texts[-5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = docs.union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long"))).checkpoint()
    kept = odd
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        if name == "sharding":
            assert kept.columns == [*odd.columns, "shard", "slot"] and kept.count() == before.count()
        else:
            assert kept.columns == odd.columns and kept.count() > 0


def test_pipeline_tells_rows_apart_without_unique_ids(spark, tmp_path):
    rng = random.Random(12)
    clean, leaked, other = (" ".join(f"{c}{rng.randrange(10**6)}" for _ in range(60)) for c in "abc")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Loaded twice, without an id, and two texts under one id.
    rows = [(1, clean, "a"), (1, clean, "a"), (1, clean, "b"), (None, clean, "a"), (None, leaked, "a"), (2, leaked, "a"), (2, other, "a"), (None, other, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").checkpoint()
    once = corpus_pipeline.drop_near_duplicates(spark, frame, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in once) == sorted([(1, clean), (2, leaked), (2, other)])
    unleaked = corpus_pipeline.drop_benchmark(spark, frame, str(tmp_path)).collect()
    assert Counter(map(tuple, unleaked)) == Counter(r for r in rows if r[1] != leaked)
