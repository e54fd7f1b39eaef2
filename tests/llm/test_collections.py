"""Operators on whole collections, on small rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from resolog.llm.components import connected_components
from resolog.llm.embedding_neardup import closest_clusters, near_duplicate_vectors, prune_graph, range_search, shard_links, unit
from resolog.llm.mixing import fit_counts, mix_sources
from resolog.llm.pseudonyms import Pseudonymizer, luhn_digit, permute, pseudonymize
from resolog.llm.quotations import link_quotations
from resolog.llm.sharding import shard_of, shuffle_into_shards


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (5, 4)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)} | {200: 200}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8))
    vectors = [(centers[i % 6] + rng.normal(size=8) * 0.12).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, [2 * x for x in vectors[0]], 0), (202, vectors[0], 1)]
    odd = [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, [math.inf] + [1.0] * 7]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, vectors[0], None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[0] < 300]
    sound = unit(np.array([v for _, v, _ in good]))
    near = (sound @ sound.T >= 0.93) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    np.fill_diagonal(near, False)
    assert [found[r[0]].n_links for r in good] == near.sum(axis=1).tolist()
    reach = near | np.eye(len(good), dtype=bool)
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    assert [found[r[0]].component_id for r in good] == [good[i][0] for i in reach.argmax(axis=1)]
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in rows if i >= 300)


def test_vector_links_cross_cluster_borders(spark):
    rng = np.random.default_rng(7)
    first = unit(rng.normal(size=(3_000, 64)))
    vectors = np.concatenate([first, unit(first + 0.35 * unit(rng.normal(size=first.shape)))])
    near = vectors @ vectors.T >= 0.93
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    links = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()


def test_linked_vectors_share_one_of_a_few_clusters():
    rng = np.random.default_rng(11)
    first = unit(rng.normal(size=(2_000, 64)))
    second = unit(first + 0.37 * unit(rng.normal(size=first.shape)))
    for count in (20, 400):
        centroids = unit(rng.normal(size=(count, 64)))
        a, b = closest_clusters(first, centroids), closest_clusters(second, centroids)
        assert a.shape == b.shape == (2_000, 5)  # the work for a vector doesn't grow with the number of clusters
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() >= 0.98


def test_links_of_a_shard_of_near_copies():
    rng = np.random.default_rng(12)
    for apart in (0.3, 1e-4, 1e-9):
        vectors = unit(np.repeat(rng.normal(size=(4, 32)), 60, axis=0) + apart * rng.normal(size=(240, 32)))
        near = vectors @ vectors.T >= 0.93
        np.fill_diagonal(near, False)
        found = shard_links(vectors, 0.93)
        assert not (found & ~near).any() and found.sum() >= 0.98 * near.sum()


def test_vectors_with_odd_ids_and_lengths(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.99, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(5, a, 1), (5, b, 1), (5, c, 1), (7, [1.0, 0.0], 1), (3, [0.99, 0.1], 1), (None, b, 2), (9, a, 2), (None, c, 2), (None, c, None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            (5, 1, 5, True),
            (5, 1, 5, True),
            (5, 0, 5, True),
            (7, 1, 3, False),
            (3, 1, 3, True),
            (None, 1, 9, False),
            (9, 1, 9, True),
            (None, 0, None, True),
            (None, 0, None, True),
        ],
        key=str,
    )
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def test_range_search_recall():
    rng = np.random.default_rng(6)
    base = unit(np.repeat(rng.normal(size=(40, 16)), 20, axis=0) + rng.normal(size=(800, 16)) * 0.1)
    found = range_search(base, prune_graph(base), base[::7], 0.93, beam=16)
    truth = base[::7] @ base.T >= 0.93
    assert (found & truth).sum() >= 0.9 * truth.sum() and not (found & ~truth).any()


@pytest.mark.parametrize("budget", [0, 1, 37, 500, 99_999])
def test_knapsack_reaches_the_best_sum(budget):
    rng = random.Random(budget)
    lengths = sorted(rng.sample(range(1, 60), 9))
    counts = [rng.randint(1, 4) for _ in lengths]
    taken = fit_counts(lengths, counts, budget)
    assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))
    sums = {0}
    for n, c in zip(lengths, counts, strict=True):
        sums = {s + n * k for s in sums for k in range(c + 1)}
    assert sum(n * t for n, t in zip(lengths, taken, strict=True)) == max(s for s in sums if s <= budget)


def test_budgets_beyond_short_texts_and_no_length_left_out():
    assert fit_counts([100_000, 100_001, 101_000], [1, 1, 1], 200_001) == [1, 1, 0]
    lengths = list(range(1, 4_001))
    taken = fit_counts(lengths, [1] * 4_000, sum(lengths) // 3, seed=2)
    assert sum(n * t for n, t in zip(lengths, taken, strict=True)) == sum(lengths) // 3
    assert all(300 <= sum(taken[k : k + 1_000]) <= 370 for k in range(0, 4_000, 1_000))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), ["a", "b", "c", None][i % 4], 7) for i in range(400)] + [(900, None, "a", 7), (901, "", "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    found = mix_sources(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert math.isclose(sum(targets.values()), total) and targets["z"] == 0
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 1
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = [(i, None if i % 9 == 0 else "x" * (i % 50), "old") for i in range(500)] + [(3, "again", "old"), (3, "again", "old")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    found = shuffle_into_shards(docs, 6, bucket_bytes=700).withColumn("grown", shard_of(F.col("doc_id"), 7)).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t, _ in rows)
    for shard in range(6):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert [r.doc_id for r in sorted(own, key=lambda r: r.slot)] != sorted(r.doc_id for r in own)
    assert all(r.grown in (r.shard, 6) for r in found) and any(r.grown == 6 for r in found)
    assert shuffle_into_shards(docs.limit(0), 6).count() == 0


def test_slots_do_not_depend_on_how_rows_arrive(spark):
    docs = spark.createDataFrame([(i if i % 5 else None, f"text {i}") for i in range(600)], "doc_id bigint, text string")
    first, second = (sorted(map(tuple, shuffle_into_shards(d, 4, bucket_bytes=900).collect()), key=str) for d in (docs, docs.repartition(13, "text")))
    assert first == second


def test_dates_without_zeros_and_cards_in_three_groups():
    # Made-up values in forms that people write by hand.
    values = ["7/4/1987", "1999-3-12", "2/28/2021", "17.4.1987", "3782 822463 10005"]
    hide, show = Pseudonymizer("key"), Pseudonymizer("key", undo=True)
    for value in values:
        new, count = hide.apply(f"on {value} then")
        assert count == 1 and value not in new and len(new) == len(value) + 8
        assert show.apply(new)[0] == f"on {value} then"
    many = " ".join(values * 3_000)
    hidden, count = hide.apply(many)
    assert count == len(values) * 3_000 and show.apply(hidden)[0] == many


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    assert sorted(permute(i, 997, b"k", "t") for i in range(997)) == list(range(997))
    # None of these values belongs to anyone.
    text = "+1 (017) 555-7713, 4111111111111111 5927243074273351!! 12.13.14.15 300.1.1.1 2021-02-30 28.02.2021 02/28/2021 ab.34@mail7.example.com v4.0"
    docs = spark.createDataFrame([(1, text), (2, f"again {text}"), (3, None), (4, "")], "doc_id bigint, text string")
    hidden = {r.doc_id: r for r in pseudonymize(docs, "key").collect()}
    assert hidden[2].text == f"again {hidden[1].text}" and hidden[1].n_replaced == 7
    assert hidden[3].text is None and hidden[4].text == ""
    new = hidden[1].text.split()
    assert "300.1.1.1" in new and "2021-02-30" in new and "4111111111111111" not in new
    card = new[3]
    assert len(card) == 16 and card[-1] == luhn_digit(card[:-1])
    assert Pseudonymizer("key", undo=True).apply(hidden[1].text)[0] == text


def test_conversations_from_quotes(spark):
    rows = [
        (1, "Shall we meet at the old bridge?"),
        (2, "Yes, at noon.\n\nOn Monday they wrote:\n> Shall we meet at the old bridge?"),
        (3, "Fine.\n\nOn Monday they wrote:\n> Yes, at noon.\n>\n> On Monday they wrote:\n> > Shall we meet\n> > at the OLD bridge?"),
        (4, "Nobody wrote this:\n> an unknown passage"),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert [(r.thread_id, r.message_id, r.parent_id, r.depth) for r in found[:3]] == [(1, 1, None, 0), (1, 2, 1, 1), (1, 3, 2, 2)]
    assert found[2].own_text == "Fine." and found[2].n_linked == 2
    assert [(r.thread_id, r.n_linked) for r in found[3:]] == [(4, 0), (5, 0), (6, 0), (6, 0)]


def test_replies_to_words_that_many_wrote(spark):
    # Made-up conversations that share a first message, a greeting and a short answer.
    rows = []
    for k in range(4):
        asked = f"Hello all\n\nIs room {k} free?"
        quoted = f"> Hello all\n>\n> Is room {k} free?"
        rows += [(10 + k, asked), (20 + k, f"Thanks!\n\n{quoted}"), (30 + k, f"Any time.\n\n> Thanks!\n>\n> > Hello all\n> >\n> > Is room {k} free?")]
        rows += [(40 + k, f"It is.\n\n> Hello all\n> Is room {k} free?\n\n> Is room {k} free?")]
        # The reply leaves out the deepest quotation.
        rows += [(50 + k, f"Sure.\n\n{quoted}\n>\n> > Any rooms?"), (60 + k, f"Good.\n\n> Sure.\n>\n> > Hello all\n> >\n> > Is room {k} free?")]
        rows += [(100 + 10 * k, "Good morning"), (101 + 10 * k, "Good morning to you\n> Good morning"), (102 + 10 * k, "Bye\n> Good morning to you")]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    for k in range(4):
        assert [found[n + k].parent_id for n in (10, 20, 30, 40)] == [None, 10 + k, 20 + k, 10 + k]
        assert found[60 + k].parent_id == 50 + k
        assert {found[n + k].thread_id for n in (10, 20, 30, 40)} == {10 + k}
        assert [found[n + 10 * k].parent_id for n in (100, 101, 102)] == [None, 100 + 10 * k, 101 + 10 * k]
