"""Document operators against brute force, on small rows made up for the tests."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from resolog.llm import minhash_neardup
from resolog.llm.bpe import encode_texts
from resolog.llm.language_id import LanguageModel, _chain, identify_languages, marginals
from resolog.llm.minhash_neardup import near_duplicate_classes, overlap, shingle_weights, signatures, texts_of
from resolog.llm.quality_rules import judge_quality
from resolog.llm.token_counts import count_tokens, read_cache
from resolog.session import fresh_dir

WORDS = ["stone", "river", "glass", "Tower", "bright", "cold,", "seven", "moss.", "é", "lantern", "x1", "north"]
SCHEMA = "doc_id bigint, text string, kept string, token_ids string"
ODD = [None, "", " \n\t", "...", "one", "a b c d", "a b c d", "  two   spaces \n", "日本語 テキスト", "<|endoftext|> x", "it's a\x1ctest"]


def prose(rng, count):
    return " ".join(rng.choices(WORDS, k=count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        text = prose(rng, rng.randint(30, 120)).split()
        texts += [" ".join(text), " ".join(text[:-1] + ["changed"]), " ".join(text[: len(text) // 2])]
    texts += [prose(rng, 9) * 40, "go " * 60, "line one is here\n" * 5, texts[12], texts[12]]
    return [(i, t, "mine", "mine") for i, t in enumerate(texts)]


def test_near_duplicates_match_all_pairs(spark, rows):
    bags = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()
    root = {i: i for i in bags}
    for a, b in itertools.combinations(bags, 2):
        shared = (bags[a] & bags[b]).total()
        if shared and shared >= 0.8 * (bags[a] | bags[b]).total():
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: r.class_id for r in found} == root
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scattered_copies_of_one_text_match_all_pairs(spark):
    # Copies of one invented text with up to eight changed words: most pairs lie around the threshold.
    rng = random.Random(12)
    words = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(150):
        copy = list(words[: rng.choice([90, 90, 90, 80, 70])])
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(["oak", "elm", f"x{i}"])
        texts.append(" ".join(copy))
    names = {i: i for i in range(len(texts))}
    data = [t.encode() for t in texts]
    for a in range(len(texts)):
        near = overlap([data[a]] * len(data), data) >= 0.8
        joined = {names[b] for b in range(len(texts)) if near[b]}
        names = {i: min(joined) if n in joined else n for i, n in names.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == names
    assert 1 < len(set(names.values())) < len(texts)


@pytest.mark.parametrize("slots", [1, 1 << 21])
def test_only_wanted_texts_are_shuffled(spark, monkeypatch, slots):
    monkeypatch.setattr(minhash_neardup, "SIEVE_SLOTS", slots)
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d"), (-4, "e")], "id bigint, text string")
    found = texts_of(texts, spark.createDataFrame([(1,), (3,), (-4,), (9,)], "id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == [(-4, "e"), (1, "a"), (1, "b"), (3, None)]


def test_registers_agree_as_often_as_the_weighted_similarity():
    texts = [b"a b c d e " * 9 + b"f g h i j k l m n o p q", b"a b c d e " * 4 + b"f g h i j k l m n o p q"]
    owner, hashes, weights = shingle_weights(texts)
    left, right = ({h: w for o, h, w in zip(owner, hashes, weights, strict=True) if o == k} for k in (0, 1))
    both = sum(min(left.get(h, 0), right.get(h, 0)) for h in left | right)
    total = sum(max(left.get(h, 0), right.get(h, 0)) for h in left | right)
    signed = signatures(owner, hashes, weights, 2, registers=4000)
    assert abs((signed[0] == signed[1]).mean() - both / total) < 0.04


def test_signing_draws_few_numbers_per_shingle(monkeypatch):
    drawn = []
    mix = minhash_neardup.mix
    monkeypatch.setattr(minhash_neardup, "mix", lambda x: drawn.append(x.size) or mix(x))
    owner = np.repeat([0, 2], 5000)
    signed = signatures(owner, mix(np.arange(10000, dtype=np.uint64)), np.ones(10000, np.int64), 3)
    assert signed[[0, 2]].all() and not signed[1].any()
    assert sum(drawn) < 5 * len(owner)


def test_tokens_and_round_trip_match_the_library(spark, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in encode_texts(docs).collect():
        want = exact.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert row.token_ids == want and row.kept == "mine"
        assert row.decoded_text == exact.decode(want, skip_special_tokens=False)

    cache = fresh_dir(spark, "cache")
    counter = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    for _ in range(2):
        for row in count_tokens(docs, cache).collect():
            text = rows[row.doc_id][1] or ""
            assert row.n_tokens == len(counter.encode(text, add_special_tokens=False).ids)
            assert row.n_bytes == len(text.encode())
    stored = read_cache(spark, cache)
    assert stored.count() == stored.select("content_digest").distinct().count()  # the second run added nothing


def test_quality_measures_match_a_plain_count(spark, rows):
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_rules_tell_ornaments_from_prose(spark):
    rng = random.Random(2)
    good = [(i, ". ".join(" ".join(rng.choices(["stone", "river", "glass", "tower"] + [f"w{k}o" for k in range(90)], k=9)) for _ in range(12))) for i in range(60)]
    poor = [(100 + i, " ".join(f"{w}***" for w in text.split())) for i, (_, text) in enumerate(good[:8])]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(good + poor, "doc_id bigint, text string")).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in poor)


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b"], np.zeros((1, 2)), rng.normal(size=2), rng.normal(size=(2, 2)))
    scores, text = rng.normal(size=(9, 2)), np.array([0, 0, 0, 0, 2, 3, 3, 3, 3])
    found, pairs, _ = marginals(model, scores, text)
    for t in set(text):
        at = np.flatnonzero(text == t)
        want = np.zeros((len(at), 2))
        for path in itertools.product((0, 1), repeat=len(at)):
            total = model.start[path[0]] + scores[at, path].sum() + sum(model.transitions[a, b] for a, b in itertools.pairwise(path))
            want[np.arange(len(at)), path] += np.exp(total)
        assert np.allclose(found[at], want / want.sum(axis=1, keepdims=True))
    assert np.isclose(pairs.sum(), 6) and len(_chain(np.ones(2), np.eye(2), np.ones((1, 2)), np.array([True]))) == 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"en": ["the", "shing", "thand", "wher"], "fr": ["le", "éaux", "çoi", "vêtre"], "de": ["der", "schung", "über", "keit"]}
    data = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["en", "fr", "de"] * 20)]
    data += [(1000, None, "en"), (1001, "123 ...", "fr"), (1002, "", None), (1003, "der schung über", None)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, train_on=F.col("doc_id") % 3 < 3).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in data[:60])
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    untaught = identify_languages(docs, train_on=F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in untaught] == ["und"]


