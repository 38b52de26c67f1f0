"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from corpus_pipeline import cut_repeated_passages, drop_near_duplicates


def words(name, n=80):
    return " ".join(f"{name}{i}" for i in range(n))


def test_copies_under_one_id_or_without_any_are_dropped(spark):
    a, b, c, d = map(words, "abcd")
    rows = [(1, a), (1, a), (1, b), (2, b), (None, b), (None, c), (None, c), (3, d), (3, c + " end"), (None, ""), (None, ""), (None, None)]
    docs = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    expected = [(1, a), (1, b), (3, d), (3, c + " end"), (None, ""), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(expected, key=str)


def test_passages_are_cut_between_rows_without_an_id(spark):
    shared = words("s", 60)
    rows = [(i, t, len(t)) for i, t in ((None, f"{shared} {words('a')}"), (None, f"{shared} {words('b')}"), (4, words("c")))]
    cut = cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert sum(shared in r.text for r in cut) == 1
    assert sorted(str(r.doc_id) for r in cut) == ["4", "None", "None"] and all(r.n_chars == len(r.text) for r in cut)
