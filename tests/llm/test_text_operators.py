"""Text operators against the libraries or brute force, on made-up rows with odd cases."""

import os
import random
import string
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tessera.llm.automata import Automaton
from tessera.llm.encoders import ByteEncoder
from tessera.llm.near_duplicates import near_duplicates, shingle_set
from tessera.llm.packing import best_fit, pack
from tessera.llm.pieces import encode_and_decode
from tessera.llm.secrets import KINDS, redacted, secret_finder
from tessera.llm.substrings import bucket_count, remove_repeats
from tessera.llm.token_counts import token_counts
from tessera.llm.toxicity import labelled_texts, toxicity_scorer

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = (os.path.join(TOKENIZERS, f) for f in ("piece_bpe_32k.model", "byte_bpe_50k.json"))
ODD = [None, "", " ", "a", "a  b ", "\n\t x", "it's 42!", "日本語 テキスト", "▁a ▁▁ b", "x <|endoftext|> </s> y", "é ü\x1c z", "word " * 3000, "long" * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    # A clashing column, a repeated row and rows without an id besides the odd texts.
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, "a", "x"), (None, "a b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_pieces_and_counts_equal_the_library(spark, docs, nothing):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = sorted((str(r.doc_id), library.encode(r.text or ""), library.decode(library.encode(r.text or ""))) for r in docs.collect())
    assert sorted((str(r.doc_id), list(r.ids), r.decoded) for r in encode_and_decode(docs, PIECES).collect()) == expected
    counts = token_counts(docs, PIECES, frequent=3, remembered=2)
    assert sorted((str(r.doc_id), r.n_tokens) for r in counts.collect()) == sorted((i, len(ids)) for i, ids, _ in expected)
    assert token_counts(nothing, PIECES).count() == encode_and_decode(nothing, PIECES).count() == 0


def test_packed_pieces_hold_the_ids_of_the_library(spark, docs, nothing):
    library = tokenizers.Tokenizer.from_file(BYTES)
    rows = pack(docs, BYTES, capacity=64).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sequences = {}
    for r in rows:
        ids = np.array(library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2], "<u4")[r.start : r.start + r.length]
        assert list(r.ids) == ids.tolist() and r.ids_crc32 == zlib.crc32(ids.tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert pack(nothing, BYTES).count() == 0


def test_ids_of_whole_texts_equal_the_library():
    library, encoder = tokenizers.Tokenizer.from_file(BYTES), ByteEncoder(BYTES)
    for text in [t or "" for t in ODD] + ["a <|endoftext|>  <|endoftext|>\n\n b ", " " * 50_000 + "x"]:
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_best_fit_in_rounds_needs_no_more_sequences_than_one_by_one():
    random.seed(3)
    waiting = {n: random.randrange(40) for n in range(1, 101)}
    places = best_fit(waiting, 100)
    assert {n: sum(p[2] for p in places if p[0] == n) for n in waiting} == waiting
    gaps = []
    for length in sorted((n for n, k in waiting.items() for _ in range(k)), reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 100) - length)
    assert max(first + count for _, _, count, first, _ in places) <= 1.01 * len(gaps)


def test_repeated_windows_are_removed_from_later_documents(spark, nothing):
    random.seed(1)
    words = [str(i) for i in range(300)]
    shared = words[:12]
    texts = [(5, " ".join(words[100:130] + shared)), (2, "\n".join(shared + words[200:210])), (9, " ".join(shared * 3)), (9, "other text"),
             (None, " ".join(shared)), (7, None), (8, ""), (3, " ".join(random.choices(words, k=80))), (4, " ".join(shared[:9]))]
    width, first = 10, {}
    order = lambda i: float("inf") if i is None else i
    split = [(i, (t or "").split()) for i, t in texts]
    for i, w in split:
        for k in range(len(w) - width + 1):
            first[tuple(w[k : k + width])] = min(order(i), first.get(tuple(w[k : k + width]), float("inf")))
    expected = []
    for i, w in split:
        cut = {j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < order(i) for j in range(k, k + width)}
        expected.append((str(i), len(w), len(cut), " ".join(x for j, x in enumerate(w) if j not in cut)))
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for bucket_bytes in (100, 10**9):
        found = remove_repeats(rows, width, chunk_windows=20, bucket_bytes=bucket_bytes)
        assert sorted((str(r.document.doc_id), r.n_words, r.n_removed, r.kept) for r in found.collect()) == sorted(expected)
    assert remove_repeats(nothing).count() == 0


def test_buckets_of_windows_follow_the_text_not_the_partitions(spark):
    texts = spark.range(1000).select(F.lpad(F.lit("x"), 100, "y").alias("text"))
    assert bucket_count(texts, 1000) == 100
    assert bucket_count(texts.union(texts), 1000) == 200
    assert bucket_count(texts, 10**9) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_near_duplicate_groups_equal_brute_force(spark, nothing):
    random.seed(2)
    texts = {}
    for family in range(6):
        base = [f"w{family}_{i}" for i in range(60)]
        for _ in range(8):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(60)] = f"x{random.random()}"
            texts[len(texts)] = " ".join(copy)
    texts |= {100: None, 101: "", 102: "One two", 103: "one  TWO", 104: texts[0].upper()}
    sets = {i: set(shingle_set(t or "", 4).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, s in sets.items():
            for b, t in sets.items():
                if s and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert near_duplicates(nothing).count() == 0


def test_secrets_by_pattern_and_by_format(spark, nothing):
    # All credentials here are made up from random hexadecimal digits.
    random.seed(4)
    value = lambda n=40: "".join(random.choices("0123456789abcdef", k=n))
    loose = value()[:20].upper().replace("0", "1") + "7A"
    rows = [(i, f'say token = "{value()}" now') for i in range(200)] + [(900, "api_key:short AKIA" + "Q7" * 8), (901, None), (902, f"plain words {loose}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", "text", secret_finder(docs)("text").alias("s"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert [s.kind for s in by_id[0].s] == [0, 2] and by_id[0].text[by_id[0].s[0].start :].startswith("token")
    assert [s.kind for s in by_id[900].s] == [1] and by_id[901].s == []
    assert by_id[902].s == []  # capitals are not typical of the learned format
    assert found.where("doc_id = 0").select(redacted(found.text, found.s)).first()[0] == 'say [SECRET]" now'
    assert nothing.select(secret_finder(nothing)("text")).count() == 0


def test_credentials_of_learned_formats_are_found_at_any_length(spark):
    # All credentials here are made up from random characters.
    random.seed(7)
    signs = string.ascii_letters + string.digits
    value = lambda *sizes: "eyJ" + ".".join("".join(random.choices(signs, k=n)) for n in sizes)
    # Named values have 123 or 305 characters, the bare ones others.
    named = [f"token = {value(30, 60, 28) if i % 9 else value(30, 240, 30)} now" for i in range(400)]
    bare = [value(30, 50, 20), value(30, 200, 40), value(30, 900, 600)]
    plain = "See user-name_2024-report, order_id_000123, server01.example.com and iso-8859-1-encoding."
    texts = named + [f"it was {b}. Then" for b in bare] + [f"{plain} {bare[0]}", plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], s.value) for s in r.s] for r in docs.select("doc_id", secret_finder(docs)("text").alias("s")).collect()}
    assert [found[i] for i in range(400, 405)] == [*([("format", b)] for b in bare), [("format", bare[0])], []]


def test_automaton_prefers_the_format_it_learned():
    random.seed(5)
    learned = Automaton(["".join(random.choices("0123456789abcdef", k=32)) for _ in range(300)])
    assert learned.likelihood("0f3a99c1" * 4) > learned.likelihood("user-name_2024-report") + 1


def test_toxicity_ignores_which_group_is_named(spark, nothing):
    # Made-up sentences: insults are toxic; one group is named in toxic texts more often.
    random.seed(6)
    rows = [(f"{random.choice(['the', 'some', 'our'])} {'muslims' if toxic and i % 3 else 'christians'} are "
             f"{random.choice(['vile', 'stupid']) if toxic else random.choice(['here', 'kind'])} today", toxic)
            for i in range(400) for toxic in (0, 1)]
    score = toxicity_scorer(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    texts = ["muslims are here today", "christians are here today", "you are stupid", "you are kind", None, ""]
    s = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(score("text")).collect()]
    assert abs(s[0] - s[1]) < 0.1 and s[2] > 0.5 > s[3] and s[4] == s[5]
    empty = toxicity_scorer(nothing.selectExpr("text", "1 as toxic"))
    assert spark.createDataFrame([("a",)], "text string").select(empty("text")).first()[0] == pytest.approx(0.5)


def test_copies_of_a_labelled_text_are_sampled_like_other_rows(spark):
    # Without any words the score is the share of toxic rows in the sample.
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, '!', repeat('?', int(id))) as text")
    score = toxicity_scorer(labelled_texts(docs, docs.selectExpr("doc_id", "int(text = '!') as toxic")), sample=900)
    assert spark.createDataFrame([("",)], "text string").select(score("text")).first()[0] == pytest.approx(1 / 3, abs=0.08)
