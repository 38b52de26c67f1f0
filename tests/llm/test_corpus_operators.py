"""Benchmark passages, manifests and phrases against brute force, on made-up rows with odd cases."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.contamination import benchmark_passages
from tessera.llm.filters import HashFilter, hash_filter
from tessera.llm.manifest import folded_root, manifest, row_digest, siblings_digest, witnessed
from tessera.llm.phrases import Tokens, frequent_slots, phrase_counts, phrases


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_passages_equal_brute_force(spark):
    random.seed(1)
    draw = lambda n: [random.choice(["aa", "b1", "Çé", "日本", "dd", "e"]) + str(random.randrange(9)) for _ in range(n)]
    items = [(i, " ".join(draw(14))) for i in range(6)]
    items += [(6, items[0][1]), (7, "Short, item!"), (8, "one"), (9, None), (10, " .,"), (None, " ".join(draw(12))), (7, items[1][1])]
    passage = lambda i, a, b: " ".join(items[i][1].split()[a:b])
    texts = [" ".join(draw(30)), passage(0, 0, 14), f"x {passage(1, 2, 13).upper()} y-{passage(2, 0, 9)}", passage(3, 0, 10) + "\n" + passage(3, 4, 14),
             "a SHORT item, here", "One.two", "short", None, "", "...", items[11][1], " ".join(draw(4000)) + " " + items[4][1]]
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[1], "x")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    expected = []
    for i, t, _ in docs:
        w = words(t)
        hits = [(k, k + n, windows[tuple(w[k : k + n])]) for n in {len(x) for x in windows} for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows]
        expected.append((str(i), len(w), sorted((a, b) for a, b, _ in hits), sorted({x for *_, s in hits for x in s if x is not None})))
    # Columns with the names of results are ignored.
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(table, tests).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(w) for w in r.windows], sorted(r["items"])) for r in found) == sorted(expected)
    assert benchmark_passages(table.limit(0), tests).count() == 0
    assert not any(r.windows for r in benchmark_passages(table, tests.limit(0)).collect())


def test_hash_filter_passes_all_members_and_few_others(spark):
    known = hash_filter(spark.range(5000).selectExpr("xxhash64(id) as hash"))
    hashes = spark.range(10_000).selectExpr("xxhash64(id) as hash").toPandas()["hash"].to_numpy()
    passed = known.members(hashes).tolist()
    assert passed[:5000] == list(range(5000)) and len(passed) < 5100


def brute_tree(leaves, arity):
    """Root, and per leaf the siblings (before, behind) on every height."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for s in runs:
            run = nodes[s : s + arity]
            for j in range(len(run)):
                for leaf in below[s + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        nodes, below = [sha("".join(nodes[s : s + arity])) for s in runs], [sum(below[s : s + arity], []) for s in runs]
    return nodes[0], paths


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 28, 82])
def test_witnesses_of_trees_cut_into_small_blocks(spark, count):
    leaves = [sha(str(i)) for i in range(count)]
    rows = spark.createDataFrame([("t", i, leaf) for i, leaf in enumerate(leaves)], "tree string, id int, leaf string")
    root, paths = brute_tree(leaves, 3)
    found = sorted(witnessed(rows.repartition(5), "tree", "leaf", ["id"], height=1).collect(), key=lambda r: r.id)
    assert {r.root for r in found} == {root}
    assert [[(s.before.hex(), s.behind.hex()) for s in r.witness] for r in found] == paths


def test_manifest_of_odd_rows(spark):
    rows = [(3, "b", "x"), (1, "b", None), (2, None, ""), (None, "b", "é\n"), (1, "b", "x"), (1, "b", "x"), (7, "", "long " * 5000), (8, "a", "t")]
    table = spark.createDataFrame(rows, "id long, source string, root string")
    leaves = table.withColumn("leaf", row_digest(table.id, table.source, table.root)).drop("root")
    found = manifest(leaves, "source", "id")
    found = found.withColumn("folded", folded_root(found.leaf, found.witness)).withColumn("proof", siblings_digest(found.witness)).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda r: sha("".join(map(part, r)))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, digest(r))) for s in (None, "", "a", "b")]
    trees = [brute_tree([digest(r) for r in g], 3) for g in groups]
    root, tops = brute_tree([t[0] for t in trees], 3)
    expected = [(digest(r), t[0], root, sha("".join(a + b for a, b in path + top)), root)
                for g, t, top in zip(groups, trees, tops) for r, path in zip(g, t[1])]
    # Equal rows may swap places, and with them their witnesses.
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found) == sorted(expected)
    assert manifest(leaves.limit(0), "source", "id").count() == 0


def test_phrases_equal_brute_force(spark):
    random.seed(3)
    word = lambda: random.choice(["new", "York", "city", "of", "of", "É", "a\x1cb"])
    texts = [(random.choice(["en", None, "de"]), " ".join(word() + random.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(40))) for _ in range(60)]
    texts += [("en", None), ("en", ""), ("de", " , "), ("en", "to be or not " * 2000), ("und", "new york city")] + [("en", "big apple pie")] * 9
    counts, total = {}, Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    expected = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= 8}
        inside = {(p[i : i + n], a) for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        for p, a in found.items():
            if not any((p, b) in inside for b in set(found.values()) if 10 * b >= 9 * a):
                score, k = min((1000 * a * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                expected.add((lang, " ".join(p), a, c[p[:k]], c[p[k:]], total[lang], score))
    docs = spark.createDataFrame([(*t, "x") for t in texts], "lang string, text string, prefix string").repartition(4)
    rows = [tuple(r) for r in phrases(docs, least=8, longest=4, absorbed=90, chunk=2000).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert phrases(docs.limit(0)).count() == 0


def test_rare_pairs_of_frequent_words_are_left_out_before_words_are_sent(spark):
    pick = random.Random(7)
    texts = [" ".join(f"w{pick.randrange(200)}" for _ in range(500)) + " . fixed pair . fixed pair" for _ in range(40)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    frequent = frequent_slots(docs, range(1, 3), None, least=50, chunk=3000, most=1000)
    passed = [len(frequent.members(slots.astype(np.uint64))) for _, slots in Tokens(texts).places([1, 2], "en", None)]
    assert passed == [40 * 504, 80]


def test_phrases_that_share_slots_are_counted_apart(spark):
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(20)}" for _ in range(300)) for _ in range(12)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(2)
    anything = HashFilter(np.full(1024, 2**64 - 1, np.uint64))
    found = phrase_counts(docs, [anything] * 3, least=3, chunk=500, most=400).collect()
    counts = Counter(" ".join(w[i : i + n]) for w in map(str.split, texts) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    expected = {p: n for p, n in counts.items() if n >= 3} | {"": 3600}
    assert len(found) == len(expected) and {r.phrase: r.n for r in found} == expected
