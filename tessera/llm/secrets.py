"""Finding credentials in texts, by known patterns and by learned formats.

Patterns find credentials that are named or have a telling start.  Their values teach one
probabilistic automaton per kind what credentials look like, and every other string that
is as typical of a format as the known ones is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.automata import Automaton
from tessera.llm.batches import text_lists
from tessera.session import stored
from tessera.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed; the last is learned.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OTHER = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
PART = re.compile(r"[A-Za-z0-9+/_=-]{12,}")


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of what the patterns find, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def mixed(value: str) -> bool:
    """Whether letters and digits both occur."""
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def toucher(spans: list[tuple]) -> Callable[[re.Match], bool]:
    """Says of matches, asked in order, whether one touches any of the ordered spans."""
    i, reach = 0, -1

    def touches(m: re.Match) -> bool:
        nonlocal i, reach
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        return reach > m.start()

    return touches


def other_spans(text: str, known: list[tuple], typical: Callable[[str], bool]) -> list[tuple[int, int, int, str]]:
    """Strings of letters and digits that are ``typical`` of a credential.

    A string is judged whole, even if a pattern found something inside it, unless it is
    just that or belongs to a named credential.  If that fails, the parts between its dots
    are judged, as a dot may also end a sentence; parts that touch a known span are not.
    """
    found, same = [], {(start, end) for start, _, end, _ in known}
    named, touched = toucher([s for s in known if s[1] == 0]), toucher(known)
    for m in OTHER.finditer(text):
        if not mixed(m[0]):
            continue
        if not named(m) and m.span() not in same and typical(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
        elif "." in m[0]:
            found += [(p.start(), 3, p.end(), p[0]) for p in PART.finditer(text, *m.span()) if mixed(p[0]) and not touched(p) and typical(p[0])]
    return found


def learn_formats(examples: dict[int, list[str]], typical: float = 0.05) -> list[tuple[Automaton, float]]:
    """An automaton per kind, and the likelihood that all but a share ``typical`` of
    held-back examples reach."""
    formats = []
    for _, values in sorted(examples.items()):
        taught, held = [v for i, v in enumerate(values) if i % 5], values[::5]
        if len(taught) < 20:
            continue  # too few to tell a format
        automaton = Automaton(taught)
        scores = sorted(map(automaton.likelihood, held))
        formats.append((automaton, scores[int(typical * len(scores))]))
    return formats


def secret_finder(docs: DataFrame, examples: int = 1500, characters: int = 400_000, taught: int = 1000) -> Callable[[str], Column]:
    """Learns formats from the credentials in ``docs`` (text) and returns a function that
    finds secrets in a text column.

    It gives an array of (start, kind, end, value) ordered by start and kind; kinds are
    numbered as in ``KINDS``, positions count code points, and ``end`` is exclusive.
    Formats are learned from about ``examples`` different values or ``characters`` per kind
    at most, picked by their hashes.  A long value teaches by its first ``taught``
    characters; strings of any length are judged whole.  A missing or empty text has no
    spans.
    """

    @F.arrow_udf("array<struct<kind:int, value:string>>")
    def known_values(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "value": v} for _, k, _, v in known_spans(t)] for part in text_lists(texts) for t in part]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string())])))

    values = docs.select(F.explode(known_values("text")).alias("s")).select("s.kind", "s.value")
    values = stored(values.select("kind", F.substring("value", 1, taught).alias("value")).distinct(), "credentials")
    share = F.lit(0)
    for kind, count, total in values.groupBy("kind").agg(F.count(F.lit(1)), F.sum(F.length("value"))).collect():
        share = F.when(F.col("kind") == kind, round(1_000_000 * min(1, examples / count, characters / total))).otherwise(share)
    order = F.xxhash64("value")
    picked: dict[int, list[str]] = {}
    for kind, value in values.where(F.pmod(order, F.lit(1_000_000)) < share).orderBy("kind", order).collect():
        picked.setdefault(kind, []).append(value)
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(picked))

    def typical(value: str) -> bool:
        return any(automaton.likelihood(value) >= least for automaton, least in formats.value)

    @F.arrow_udf("array<struct<start:int, kind:int, end:int, value:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_lists(texts):
            for text in part:
                known = known_spans(text)
                rows.append(sorted(known + other_spans(text, known, typical)))
        fields = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]
        return pa.array([[dict(zip(("start", "kind", "end", "value"), s)) for s in row] for row in rows], pa.list_(pa.struct(fields)))

    return spans


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap share one."""
    step = lambda done, s: F.struct(
        F.concat(done["text"], F.when(s["start"] >= done["at"], F.concat(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).otherwise("")).alias("text"),
        F.greatest(done["at"], s["end"]).alias("at"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern's spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_finder(docs)("text").alias("found"))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))
