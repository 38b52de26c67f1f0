"""Archives, vector search and vector groups on made-up rows with odd cases."""

import numpy as np

from tessera.llm.similar_vectors import Codes, similar_vectors, unit
from tessera.llm.vector_search import nearest
from tessera.llm.vectors import finite_vectors
from tessera.llm.warc import chunked, read_archives, unchunked, write_archives


def test_archives_return_every_payload(spark, scratch):
    # Version lines inside a page, segments cut within characters, repeated and missing pages.
    pages = [(1, "http://a", "é" * 500), (2, None, "WARC/1.1\r\n\r\n" * 30), (3, "http://c d\r\nx", None), (4, "u", "same"), (6, "u", "same"), (5, "u", "same"), (7, "u", "")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment=101)
    rows = {int(r.record_id.split(":")[2]): r for r in read_archives(spark, f"{scratch}/w").collect()}
    assert len(rows) == 7 and all(r.problem is None for r in rows.values())
    revisits = {i: int(r.refers_to.split(":")[2]) for i, r in rows.items() if r.record_type == "revisit"}
    assert revisits == {3: 7, 4: 6, 5: 6}
    for i, _, html in pages:
        body = (html or "").encode()
        assert rows[i].payload_bytes == len(body)
        assert i in revisits or bytes(rows[i].payload) == body


def test_chunked_framing_round_trip():
    for body in (b"", b"a", b"WARC/1.1\r\n" * 5, bytes(range(256)) * 9):
        framed = chunked(body, 7)
        assert unchunked(framed) == body and b"WARC/1.1\r\n" not in framed


def vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return finite_vectors(table, "vec_id", "embedding")


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    data = random.integers(-5, 6, (600, 6)).astype(float)
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [1.0, 2.0]), (904, [])]
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(data)] + odd)
    found = nearest(table, table.where("id % 50 = 0"), 5, block=100).collect()
    scores, expected = data @ data.T, []
    for q in range(0, 600, 50):
        best = sorted((-s, i) for i, s in enumerate(scores[q].tolist()) if i != q)[:5]
        expected += [(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_vector_groups_reach_most_links_and_no_others(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 16))
    data = np.concatenate([c + 0.12 * random.standard_normal((12, 16)) for c in centres] + [centres[:3], centres[:3], np.zeros((1, 16))])
    found = {r.id: r.n_links for r in similar_vectors(vectors(spark, [(i, v.tolist()) for i, v in enumerate(data)]), block=50).collect()}
    rows = data[:-1] / np.linalg.norm(data[:-1], axis=1, keepdims=True)
    links = (rows @ rows.T >= 0.95).sum(axis=1) - 1
    assert len(found) == len(rows)
    got = np.array([found[i] for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()


def test_long_codes_are_shortened_until_neighbours_share_one():
    random = np.random.default_rng(3)
    data = unit(random.standard_normal((1000, 8)))
    codes = Codes(data[:500], bits=60, cosine=0.95, missed=0.005)
    across = random.standard_normal(data.shape)
    across -= (across * data).sum(axis=1, keepdims=True) * data
    near = 0.95 * data + (1 - 0.95**2) ** 0.5 * unit(across)
    assert (codes(data) == codes(near)).any(axis=1).mean() > 0.98
