"""Phrases, repeated passages and clusters, each compared with a plain version on built rows."""

import collections
import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from resolog.llm import phrases, repeated_passages
from resolog.llm.centroids import cluster_vectors
from resolog.llm.phrases import mine_phrases
from resolog.llm.repeated_passages import first_difference, merged, remove_repeated_passages


def plain_phrases(rows, longest, min_count, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * count[p[i : i + k]]}
        ranked = []
        for p in phrases.keys() - absorbed:
            a = phrases[p]
            score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, longest):
    draw = random.Random(3)
    words = ["the", "The", "of", "New", "york", "city", "é", "hall\tgate", "a.", "b,", "\n"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(words, k=draw.randrange(60)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("xx", " . "), *[("en", "one two three four")] * 6]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    found = mine_phrases(docs, longest=longest, min_count=4, top=25)
    assert sorted(tuple(row) for row in found.collect()) == plain_phrases(rows, longest, 4, 25)
    assert mine_phrases(docs.limit(0)).isEmpty()


def plain_removal(texts, length):
    counts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = {j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)}
        yield bytes(b for j, b in enumerate(text) if j not in gone), len(text), sum(j - 1 not in gone for j in gone)


def test_blocks_keep_to_their_size():
    text = b"one two " * 12_500
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 80, "text": [text] * 80})
    words = [int(phrases.unpacked(b["counts"][0].as_buffer(), "int64").sum()) for b in phrases._blocks(iter([batch]))]
    assert sum(words) == 80 * 25_000
    assert max(words) * 4 <= 1.25 * phrases.BLOCK_BYTES


def test_repeated_passages_equal_a_plain_search(spark, monkeypatch):
    for name, size in (("BLOCK_BYTES", 3000), ("PART_BYTES", 5000), ("CHUNK_BYTES", 700)):
        monkeypatch.setattr(repeated_passages, name, size)
    draw = random.Random(5)
    base = "".join(draw.choices("abcd \n\0é", k=1500))
    texts = [None, "", "a" * 300, "ab" * 90, "x" * 49, base[:80] + "\0" * 9, base[:80], base, base]
    for _ in range(60):
        start = draw.randrange(1400)
        texts.append("".join(draw.choices("abcd ", k=draw.randrange(90))) + base[start : start + draw.randrange(35, 130)])
    docs = spark.createDataFrame([(n % 50 or None, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, kept string").repartition(4)
    found = remove_repeated_passages(docs, length=50).select(F.col("kept"), "n_bytes", F.size("spans")).collect()
    expected = plain_removal([(t or "").encode() for t in texts], 50)
    assert sorted((bytes(kept), size, spans) for kept, size, spans in found) == sorted(expected)
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_loser_tree_merges_runs_and_knows_shared_prefixes():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choices(b"ab", k=12)) for _ in range(draw.randrange(9))) for _ in range(7)]
    shared = [[0, *(first_difference(a, b, 0) for a, b in zip(run, run[1:]))][: len(run)] for run in runs]
    order, prefixes = merged(runs, shared)
    left = [iter(run) for run in runs]
    output = [next(left[run]) for run in order]
    assert output == sorted(sum(runs, []))
    assert prefixes[1:] == [first_difference(a, b, 0) for a, b in zip(output, output[1:])]


def test_clusters_equal_whole_number_k_means(spark):
    draw = random.Random(2)
    usable = {i: [draw.uniform(-1, 1) for _ in range(4)] for i in range(300)}
    odd = [(900, None), (901, [0.0] * 3), (902, [float("nan")] * 4), (903, [None, 0.0, 0.0, 0.0]), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([*usable.items(), *odd], "vec_id bigint, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in usable.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]
    centroids = [whole[i] for i in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        members = collections.defaultdict(list)
        for vector in whole.values():
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    expected = {i: nearest(v)[::-1] for i, v in whole.items()}
    rows = cluster_vectors(table, clusters=5, dimensions=4).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in rows} == expected
    assert {row["inertia"] for row in rows} == {sum(distance for _, distance in expected.values())}
    assert cluster_vectors(table.limit(0)).isEmpty()
