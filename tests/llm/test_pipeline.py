"""Stages of the corpus pipeline, on small rows made up for the tests."""

from corpus_pipeline import COLUMNS, drop_near_copies, encode, mix, replace_private_values


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("oak", "elm", "fir", "ash", "yew")]
    ids = [(None, 0), (None, 1), (None, 1), (7, 2), (7, 2), (7, 3), (None, 3), (9, 4), (8, 4)]
    rows = [(i, texts[t], "en", "web", len(texts[t])) for i, t in ids] + [(None, None, "en", "web", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == COLUMNS
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_later_stages_on_odd_rows(spark):
    # Texts and the address are made up for the test.
    rows = [(1, "write to jo@example.org today", "en", "a", 29), (1, "write to jo@example.org today", "en", "a", 29), (2, None, None, None, None), (None, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    private = replace_private_values(spark, docs, "").collect()
    assert len(private) == 4 and [r.text for r in private if r.doc_id == 2] == [None]
    assert len({r.text for r in private if r.doc_id == 1}) == 1 and not any("jo@example.org" in (r.text or "") for r in private)
    assert {r.doc_id for r in mix(spark, docs, "").collect()} == {1}
    coded = encode(spark, docs, "").collect()
    assert sorted(r.n_tokens > 0 for r in coded) == [False, False, True, True]
