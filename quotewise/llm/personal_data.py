"""Personal data in documents: fixed forms, and identifiers learned from their context.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed forms.
They are also the seeds of a bootstrapped search.  The word and punctuation in
front of a seed is a lexical pattern; whatever other token with a digit follows
the same pattern is an instance of it, together with the groups that go on the
number, as in "555 123 4567".

Spark scores the graph of patterns and instances in rounds.  A pattern scores
the share of its instances that are known to be personal, so every unknown one
speaks against it, and it is trusted from `CONFIDENCE` on with at least `SEEDS`
known ones.  An instance becomes known if at least half of the patterns it
follows are trusted, so a date or version that turns up everywhere doesn't.
Known instances count for further patterns, until a round finds nothing new.
What follows a trusted pattern, and every known instance, is reported as
`identifier`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.components import saved
from quotewise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"
#: Different known instances a pattern needs, and the share of them among all.
SEEDS = 5
CONFIDENCE = 0.8
#: Longest number written in groups, and characters in front of an identifier that are searched for a pattern.
LONGEST = 64
CONTEXT = 24

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]+")
TOKEN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-"
TOKEN_END = re.compile(r"[A-Za-z0-9_-]*")
GROUP = r"[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
#: What goes on a number written in groups, in brackets or after a single blank or dot.
NEXT_GROUP = re.compile(rf"[ \u00a0\u202f.]?(?:{GROUP}|\({GROUP}\))")
#: Bank account numbers may also have groups of four letters in between.
ACCOUNT_START = re.compile(r"[A-Z]{2}[0-9]{2}")
NEXT_ACCOUNT_GROUP = re.compile(rf"(?:[ \u00a0\u202f][A-Z]{{4}})?[ \u00a0\u202f]{GROUP}")
#: The last word and up to four other characters in front of a token.
PATTERN = re.compile(r"([^\W\d_]{2,})([^\w]{1,4})\Z")

SPAN = "array<struct<kind:string,start:int,end:int>>"
USE = "array<struct<pattern:long,instance:long,seed:boolean,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Search from each @ outwards, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed forms, in order of start, then kind."""
    if not SIGNS.search(text):
        return []
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern(text: str, start: int) -> int | None:
    """Hash of the pattern in front of a place."""
    before = PATTERN.search(text[max(0, start - CONTEXT):start])
    return before and xxhash.xxh64_intdigest(before[0].lower().encode()) >> 1


def _grouped(text: str, start: int, end: int, low: int) -> int:
    """End of the groups that go on the one from start to end, before `low` and within `LONGEST`."""
    following = NEXT_ACCOUNT_GROUP if ACCOUNT_START.fullmatch(text, start, end) else NEXT_GROUP
    last = min(low, start + LONGEST)
    while (m := following.match(text, end, start + LONGEST + 1)) and m.end() <= last:
        end = m.end()
    return end


def pattern_uses(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, bool, int, int]]:
    """Patterns in the text with what follows them: seeds, and other tokens or groups of tokens that hold digits."""
    found = [(_pattern(text, start), start, end, True) for _, start, end in spans]
    taken, free = iter([*spans, ("", len(text) + 1, 0)]), 0
    _, low, high = next(taken)
    for m in DIGITS.finditer(text) if SIGNS.search(text) else ():
        start, end = m.span()
        if start < free:
            continue
        while high and high <= start:
            _, low, high = next(taken)
        start = free + len(text[free:start].rstrip(TOKEN))
        end = TOKEN_END.match(text, end).end()
        free = end
        if end > low:
            continue
        pattern = _pattern(text, start)
        if pattern is not None:
            whole = _grouped(text, start, end, low)
            if whole - start >= 6:
                found.append((pattern, start, whole, False))
        if text[start - 1:start] == "(" and text[end:end + 1] == ")":
            pattern = _pattern(text, start - 1)
            whole = end + 1 if pattern is None else _grouped(text, start - 1, end + 1, low)
            if whole > end + 1 and whole - start >= 5:
                found.append((pattern, start - 1, whole, False))
    return [(pattern, xxhash.xxh64_intdigest(text[start:end].encode()) >> 1, seed, start, end)
            for pattern, start, end, seed in found if pattern is not None]


def _searched(docs: DataFrame) -> DataFrame:
    """Fixed forms and pattern uses of each text."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (("kind", "start", "end"), ("pattern", "instance", "seed", "start", "end"))
        kinds = (pa.string(), pa.int32(), pa.int32()), (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32())
        lists = [pa.list_(pa.struct(list(zip(n, k)))) for n, k in zip(names, kinds)]
        for batch in batches:
            spans, uses = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                fixed = fixed_forms(text)
                spans.append([dict(zip(names[0], s)) for s in fixed])
                uses.append([dict(zip(names[1], u)) for u in pattern_uses(text, fixed)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, lists[0]), pa.array(uses, lists[1])],
                                             ["doc_id", "spans", "uses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, spans {SPAN}, uses {USE}")


def learn(uses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trusted patterns and known instances, from rows of pattern, instance and seed."""
    graph = saved(uses.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    known = saved(graph.filter("seed").select("instance").distinct())
    trusted, before = None, -1
    while (now := known.count()) > before:
        before = now
        marked = graph.join(known.withColumn("known", F.lit(1)), "instance", "left")
        trusted = saved(marked.groupBy("pattern").agg(F.count("known").alias("known"), F.count("*").alias("all"))
                        .filter((F.col("known") >= SEEDS) & (F.col("known") >= CONFIDENCE * F.col("all"))).select("pattern"))
        share = F.count("good") / F.count("*")
        known = saved(graph.join(trusted.withColumn("good", F.lit(1)), "pattern", "left").groupBy("instance")
                      .agg(F.max("seed").alias("seed"), share.alias("share")).filter("seed or share >= 0.5").select("instance"))
    return trusted, known


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id and `spans` of kind, start and end.

    Places are code points, the end exclusive; spans are in order of start,
    then kind.  Null and empty texts have none.  doc_id must be unique.
    """
    searched = saved(_searched(docs))
    uses = searched.select("doc_id", F.inline("uses"))
    trusted, known = learn(uses)
    learned = (uses.filter("not seed").join(trusted.withColumn("after", F.lit(1)), "pattern", "left")
               .join(known.withColumn("itself", F.lit(1)), "instance", "left")
               .filter("after = 1 or itself = 1").groupBy("doc_id")
               .agg(F.collect_list(F.struct(F.lit(LEARNED).alias("kind"), "start", "end")).alias("learned")))
    order = {kind: i for i, kind in enumerate((*KINDS, LEARNED))}
    rank = F.create_map(*[F.lit(x) for item in order.items() for x in item])
    joined = F.concat("spans", F.coalesce("learned", F.array().cast(SPAN)))
    in_order = F.array_sort(F.transform(joined, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span"))))
    return searched.select("doc_id", "spans").join(learned, "doc_id", "left").select(
        "doc_id", F.transform(in_order, lambda s: s["span"]).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets; other columns stay."""
    found = find_personal_data(docs).filter(F.size("spans") > 0).withColumnsRenamed({"doc_id": "__doc", "spans": "__spans"})
    columns = docs.columns

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("__spans")):
                text, parts, free = text.as_py(), [], 0
                for s in spans.as_py() or ():
                    if s["start"] >= free:
                        parts += [text[free:s["start"]], f"[{s['kind'].upper()}]"]
                    free = max(free, s["end"])
                texts.append("".join([*parts, text[free:]]) if parts else text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns)

    return docs.join(found, F.col("doc_id") == F.col("__doc"), "left").drop("__doc").mapInArrow(replaced, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the fixed forms, and all spans, of every stored document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != LEARNED)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
