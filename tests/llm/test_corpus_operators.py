"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import fnmatch
import gzip
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm import (
    archives,
    decontaminate,
    language_model,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    sharding,
    token_files,
    url_rules,
)

WORD = re.compile(r"[^ \t-\r]+")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def made_up_texts(n: int = 60) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, repeated lines, and null, empty and one-word texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["The", "of", "Über", "é,", "###", "&"]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.25 and len(texts) > 8:
            base = (texts[rng.randrange(6, len(texts))] or "").split(" ")
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
        elif kind < 0.35:
            texts.append("\n".join([" ".join(rng.choices(words, k=7))] * 4))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randrange(8, 120))))
    texts += [texts[7], texts[7]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts],
                                 "doc_id long, text string, shard string, n_words int").repartition(3)


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        repeated = {k for j in range(len(words) - 4) if runs[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert not (row.base_failed and row.kept)


def test_filtering_on_a_verdict_gives_the_same_rows(docs):
    judged = quality.judge(docs)
    assert judged.where("kept").count() == sum(r.kept for r in judged.collect())


def test_stop_words_count_beside_punctuation_and_only_in_longer_texts(spark):
    # Made-up texts: one with stop words before commas only, a short and a long one without any.
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(1, " ".join([*plain, "den,", "(Des)", "«the»"])), (2, " ".join(plain[:12])), (3, " ".join(plain))]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in judged} == {1: True, 2: True, 3: False}
    assert {r.doc_id: round(r.stop_word_ratio * r.n_words) for r in judged} == {1: 3, 2: 0, 3: 0}


def test_shards_are_even_and_reproducible(docs, texts):
    placed = sharding.assign_shards(docs.select("doc_id"), "doc_id", 7, seed=3)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} <= {len(texts) // 7, len(texts) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.assign_shards(docs.select("doc_id").repartition(5), "doc_id", 7, seed=3)
    assert sorted(placed.collect()) == sorted(again.collect())
    assert sharding.assign_shards(docs.select("doc_id").limit(0), "doc_id", 7).count() == 0


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[j:j + 3]) for j in range(len(words) - 2)}
        sets[i] = grams or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = near_duplicates.near_duplicate_groups(docs, length=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), least[i]) for i in sets}


def test_links_of_a_large_family_are_whole():
    rng = np.random.default_rng(2)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(100) < rng.random() * 0.12, rng.integers(1000, 9000, 100), base))
            .astype(np.uint64) for _ in range(150)]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))

    def groups(pairs):
        least = list(range(len(sets)))
        for _ in sets:
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least

    every = [(a, b) for a in range(150) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))]
    assert groups(near_duplicates.linked_pairs(np.concatenate(sets), bounds, 90)) == groups(every)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    monkeypatch.setattr(near_duplicates, "MIDDLES", 2)
    rng = random.Random(4)
    rows, shared = [], [f"s{i}" for i in range(70)]
    for cluster in range(5):  # made-up copies of five texts that share a long passage
        base = shared + [f"c{cluster}_{i}" for i in range(30)]
        for copy in range(30):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(words + [f"e{i}" for i in range(copy % 7)])))
    sets = [{tuple(w[j:j + 3]) for j in range(len(w) - 2)} for w in (text.split() for _, text in rows)]
    least = list(range(len(rows)))
    pairs = [(a, b) for a in least for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(least))


def test_only_lists_of_several_components_are_followed_up(spark):
    rows = [(1, 5, 5), (2, 5, 5), (2, 6, 5), (3, 7, 7), (3, 6, 5), (3, 9, 7)]
    got = near_duplicates.open_lists(spark.createDataFrame(rows, "entry long, doc long, component long"))
    assert sorted(map(tuple, got.collect())) == [(3, 6, 5, 6, 3), (3, 7, 7, 6, 3), (3, 9, 7, 6, 3)]


def test_copies_of_sets_grow_with_their_number(spark):
    def copies(n):
        sets = spark.range(n).select(F.col("id").alias("doc"), F.lit(1).alias("family"), (100 + F.col("id") % 9).alias("n"),
                                     (F.col("id") < 8).alias("loose"))
        parts = near_duplicates.dealt(sets, 90)
        assert parts.count() == n
        return parts.agg(F.sum(F.size("parts"))).first()[0]

    assert copies(40_000) < 2.1 * copies(20_000) < 2.1 * 3 * 20_000


def test_contamination(spark, docs, texts):
    word = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
    long_text = next(t for i, t in texts if i > 8 and len((t or "").split()) > 40)
    items = [("a", " ".join(long_text.split()[5:30])), ("b", "ONE"), ("c", None), ("d", "--"), ("b2", "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, benchmark).collect()}
    for i, text in texts:
        words = word.findall((text or "").lower())
        hit, found = set(), set()
        for item, phrase in items:
            own = word.findall((phrase or "").lower())
            size = min(10, len(own))
            for j in range(len(words) - size + 1 if size else 0):
                if any(words[j:j + size] == own[k:k + size] for k in range(len(own) - size + 1)):
                    hit.update(range(j, j + size))
                    found.add(item)
        assert got[i] == (len(words), len(hit), sorted(found))


def test_language_model_is_normalised_and_learns():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 3, (20, 20)).astype(float)
    counts[np.arange(20), (np.arange(20) + 1) % 20] += 200
    context, target, bias = language_model.train(counts, width=16)
    chances = language_model.log_chances(context @ target.T + bias)
    assert np.allclose(np.exp(chances).sum(axis=1), 1)
    alone = np.log(counts.sum(axis=0) / counts.sum())
    assert (counts * chances).sum() > (counts * alone).sum() / 2


def test_scores_of_all_texts(docs, texts):
    training = F.col("doc_id") % 5 != 0
    seen = Counter(w for i, t in texts if i % 5 for w in [*WORD.findall((t or "").lower()), "\n"])
    total = sum(seen.values())
    for row in language_model.score_documents(docs, training).collect():
        tokens = [*WORD.findall((dict(texts)[row.doc_id] or "").lower()), "\n"]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_model_scores_equal_a_plain_version(spark, docs, texts):
    lm, training = language_model, docs.where(F.col("doc_id") % 5 != 0).select("text")
    corpus = lm.learn_counts(training)
    model = lm.train_model(training, corpus)
    hashed = lambda word: lm.find_words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]), lm.IN_WORD)
    token = lambda word: int(hashed(word).hashes.view(np.int64)[0]) if word != "\n" else lm.END
    ending = lambda word: int.from_bytes(word.encode()[-3:], "big") if word != "\n" else 0
    vocabulary = {int(w): i for i, w in enumerate(corpus.words)}

    def class_of(word):
        own, endings = corpus.classes
        if token(word) in own:
            return own.tolist().index(token(word))
        if ending(word) in endings:
            return lm.OWN_CLASSES + endings.tolist().index(ending(word))
        return lm.OWN_CLASSES + lm.ENDINGS + ending(word) % 256 % lm.LAST_BYTES

    def vector(word):
        at = vocabulary.get(token(word))
        return model.other[class_of(word)] if at is None else model.vectors[at]

    def chances(before):
        hidden = sum(w * vector(word) for w, word in zip(model.weights, reversed(before)))
        scores = (model.target @ hidden + model.bias).astype(float)
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def share(word):
        at, c = vocabulary.get(token(word)), class_of(word)
        return 1 if c < lm.OWN_CLASSES else ((0 if at is None else corpus.counts[at]) + 0.1) / 10 ** corpus.shares[c]

    got = {r.doc_id: r.score for r in lm.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    for i, text in texts[:25]:
        words = ["\n", *WORD.findall(ascii_lower(text)), "\n"]
        plain = sum(np.log10(chances(words[max(0, j - lm.BEFORE):j])[class_of(words[j])] * share(words[j]))
                    for j in range(1, len(words)))
        assert got[i] == pytest.approx(plain, rel=1e-4)
    # All known words and one unknown word of each class share all of the probability.
    seen = {w for i, t in texts if i % 5 for w in [*WORD.findall(ascii_lower(t)), "\n"]}
    of_class = chances(["\n", "w1"])
    known = sum(of_class[class_of(w)] * share(w) for w in seen)
    unknown = sum(of_class[c] * 0.1 / 10 ** corpus.shares[c] for c in range(lm.OWN_CLASSES, lm.CLASSES))
    unused = of_class[len(corpus.classes.own):lm.OWN_CLASSES].sum()
    assert known + unknown + unused == pytest.approx(1, rel=1e-4)


def test_weights_of_earlier_words_are_fitted_on_every_token(spark):
    lm, rng = language_model, random.Random(3)
    texts = [" ".join(rng.choices([f"v{i % 7}x{i}" for i in range(60)], k=k)) for k in (1, 3, 40, 900, 9000)]
    training = spark.createDataFrame([(text,) for text in texts], "text string")
    corpus = lm.learn_counts(training)
    model = lm.train_model(training, corpus)
    chances = np.exp(lm.log_chances(model.bias[None].astype(float)))[0]
    centred = model.target - chances @ model.target
    expected = np.exp(lm.log_chances(model.other.astype(float) @ model.target.T + model.bias)) @ centred
    often = model.other.T * chances
    slope = np.linalg.solve(often @ model.other + 1e-6 * np.eye(lm.WIDTH), often @ expected)
    values, axes = np.linalg.eigh((slope + slope.T) / 2)
    curve = axes * np.maximum(values, 1e-6) @ axes.T
    squares, products = np.eye(lm.BEFORE), np.full(lm.BEFORE, 1 / lm.BEFORE)
    for text in texts:
        _, _, tokens, endings, _ = next(lm._tokens(pa.array([text])))
        own = lm.token_classes(tokens, endings, corpus.classes)
        vectors = lm.token_vectors(tokens, own, model)
        vectors = np.concatenate((np.zeros((lm.BEFORE - 1, lm.WIDTH)), vectors[-1:], vectors))  # the end token comes first
        before = np.stack([vectors[lm.BEFORE - back:][:len(tokens)] for back in range(1, lm.BEFORE + 1)])
        squares += np.einsum("itw,wx,jtx->ij", before, curve, before, optimize=True)
        products += np.einsum("itw,tw->i", before, centred[own])
    assert model.weights == pytest.approx(np.linalg.solve(squares, products), rel=0.001, abs=0.0001)


def test_word_vectors_tell_topics_apart(spark):
    # Made-up texts in two vocabularies: once a few words are known, the model expects those of their own kind.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices([f"{j}x{j}{'ab'[i % 2]}" for j in range(300)], k=60))) for i in range(300)]
    scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 250)
    held_out = scores.where("doc_id >= 250").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held_out[0] - held_out[1]) / held_out[2] > 0.2  # two equal halves allow log10(2) = 0.3


def test_globs_match_like_a_plain_matcher():
    globs = ["*", "a*b", "*.example.org/es/*", "?b*", "x" * 70 + "*y", "[*]lit*"]
    urls = ["", "a", "ab", "azzb", "éb", "www.example.org/es/1", "example.org/es/", "x" * 71 + "zy", "*literal", "b" * 300]
    found = url_rules.GlobAutomaton(globs).match(urls)
    assert found.tolist() == [[fnmatch.fnmatchcase(u, g) for g in globs] for u in urls]


def test_url_verdicts(spark):
    rules = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/es/", "block")]
    urls = {"https://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"), "http://notorg/": ("notorg", "/", None, "allow"),
            "http://x.org": ("x.org", "", None, "allow"),
            "http://x.com/a.example.org/es/": ("x.com", "/a.example.org/es/", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    values = ["+1 (212) 555-0147", "4539578763621486", "10.20.30.40", "1987-02-28", "jo.doe7@mail.example.com", "078-05-1120"]
    plain = ["version 2.0.1 of 1234567890123456 and 2021-13-45", None, ""]
    rows = [(i, f"Call {v}, or {v}.") for i, v in enumerate(values)] + [(9 + i, t) for i, t in enumerate(plain)]
    out = {r.doc_id: r for r in pseudonyms.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"Call (.*), or (.*)\.", out[i].text).groups()
        shape = lambda s: re.sub(r"[a-z]", "a", re.sub(r"\d", "9", s))
        assert first == second != value and out[i].n_replaced == 2
        assert shape(first) == shape(value) or value.count(".") == 3
    assert [out[9 + i].text for i in range(3)] == plain


def test_numbers_are_searched_only_where_one_can_begin(spark):
    assert pseudonyms.ANY.startswith(f"{pseudonyms.MAIL}|{pseudonyms.NUMBER_START}(?:")
    # Made-up personal data, at the ends of a text and next to letters, signs and each other.
    values = ["+1 (212) 555-0147", "(212) 555-0147", "212.555.0147", "4539 5787 6362 1486", "4539578763621486",
              "10.20.30.40", "1987-02-28", "078-05-1120", "9jo@mail.example.com"]
    texts = [*values, *[f"é{v}x" for v in values[:8]], " ".join(values), "+(+(1", "no numbers", "", None]
    formats = [pseudonyms.MAIL, pseudonyms.DATE, pseudonyms.ADDRESS, pseudonyms.SOCIAL, pseudonyms.PHONE, pseudonyms.CARD]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (pseudonyms.ANY, "|".join(formats))]
    rows = df.select("text", found[0].alias("a"), found[1].alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert {r.text: r.a for r in rows}[" ".join(values)] == values


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 1000), rng.integers(0, 70_000, 503), [2 ** 24 + 5]])
    block = token_files.encode_block(np.array([3, 8, 9]), np.array([0, 1000, 504]), ids)
    (keys, lengths, again), = token_files.decode_blocks(block + b"\n")
    assert keys.tolist() == [3, 8, 9] and lengths.tolist() == [0, 1000, 504] and (again == ids).all()


def test_wordwise_encoding_equals_that_of_whole_texts(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.WordwiseEncoder(file)
    rng = random.Random(3)
    pieces = ["a", "Über", "I'm", "12", "3.5", ".", ",", "...", "_", "-", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\x00", "\u0301",
              "\u4e2d", "\U0001f600", "<|endoftext|>", "²", "\x1c", "'", "s"]
    mixed = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(4000)]
    mixed += [" ".join(rng.choices(pieces, k=6)) for _ in range(1000)] + [t or "" for _, t in texts]
    whole = Tokenizer.from_file(file).encode_batch(mixed, add_special_tokens=False)
    assert encoder.encode(mixed) == [np.array(e.ids, dtype="<u4").tobytes() for e in whole]


def test_token_files_are_cut_and_read_back_whole(spark, docs, texts, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", file, 0, block_tokens=300, file_blocks=2)
    written = [name for name in os.listdir(f"{scratch}/tokens") if name.startswith("part-")]
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    encoder, expected, start = Tokenizer.from_file(file), {}, 0
    for i, text in sorted(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert got == expected and len(written) > 3


def test_mix_reaches_the_targets(spark):
    # Made-up texts: one domain has a marker word.
    rows = [(i, "plain words here " * 5 + ("awful" if i % 4 == 0 else "fine")) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, "bad").otherwise("good").alias("domain")).where("doc_id < 100")
    mixed = mixing.mix_to_targets(docs, labels, {"good": 0.9, "bad": 0.1}).collect()
    expected = [sum(r.rate * r.n_tokens * r.membership[k] / 1000 for r in mixed) for k in range(2)]
    assert expected[1] / sum(expected) == pytest.approx(0.1, abs=0.01)
    assert all(r.rate >= 0 for r in mixed)


def test_mix_removes_a_rare_unwanted_domain(spark):
    # Made-up texts: a few short ones have a marker word, and long ones hold nearly all tokens.
    rows = [(i, "awful words here" if i % 10 == 0 else "plain words here " * 20 + "fine") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, "bad").otherwise("good").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labels, {"good": 1.0, "bad": 0.0}).collect()
    assert max(r.rate for r in mixed if r.doc_id % 10 == 0) < 0.1
    assert min(r.rate for r in mixed if r.doc_id % 10) > 0.9


def test_archives_of_both_versions(spark, scratch):
    # Made-up captures; the second and third have equal payloads.
    page = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    about = {1: b"1 0 x\nfields\n", 2: b"2 0 x\nfields\n"}
    files = {1: [(b"http://a/ 1.2.3.4 20010203040506 text/html %d\n", page)],
             2: [(b"http://b/ 1.2.3.4 20020203040506 text/html 200 - - 0 f %d\n", page),
                 (b"http://c/ 1.2.3.4 20030203040506 text/plain 200 - - 0 f %d\n", b"\n\xff\n")]}
    os.makedirs(f"{scratch}/arc")
    for version, records in files.items():
        head = b"filedesc://x 0.0.0.0 20000101000000 text/plain " + (b"200 - - 0 f " if version == 2 else b"")
        data = head + b"%d\n" % len(about[version]) + about[version]
        data += b"".join(b"\n" + line % len(block) + block for line, block in records)
        with open(f"{scratch}/arc/{version}.arc", "wb") as file:
            file.write(data)
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = {r.url: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r.record_type for u, r in rows.items()} == {"http://a/": "revisit", "http://b/": "response", "http://c/": "resource"}
    assert rows["http://a/"].refers_to == rows["http://b/"].record_id and rows["http://a/"].payload_bytes == 5
    assert bytes(rows["http://b/"].payload) == b"hello" and bytes(rows["http://c/"].payload) == b"\n\xff\n"
    assert rows["http://a/"].captured == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="cut short"):
        list(archives.arc_records(io.BytesIO(b"http://a/ 1.2.3.4 20010203040506 text/html 99\nshort")))


def test_archives_are_cut_by_size(spark, scratch):
    # Made-up captures: one without a URL, one repeated, and files compressed record by record.
    page = lambda i: b"HTTP/1.1 200 OK\r\nContent-Length: 2000\r\n\r\n" + b"%2000d" % i
    line = b"%s 1.2.3.4 200102030405%02d text/html %d\n"
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc.gz", "wb") as file:
        for i in [*range(20), 3]:
            file.write(gzip.compress(line % (b"http://a/%d" % i if i else b"", i, len(page(i))) + page(i) + b"\n"))
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", file_bytes=5000)
    files = [name for name in os.listdir(f"{scratch}/warc") if name.startswith("part-")]
    rows = archives.read_warc(spark, f"{scratch}/warc").collect()
    assert len(files) >= 10 and sorted(int(r.payload) for r in rows) == sorted([*range(20), 3])
    assert [r.payload_bytes for r in rows] == [2000] * 21 and sum(r.url is None for r in rows) == 1
