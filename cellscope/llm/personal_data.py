"""Find and mask personal data: checked formats, and what stands where such data stands.

E-mail addresses, IP addresses, card numbers and phone numbers with a valid
format are found by pattern and check digit. They are also the seeds of a bootstrap:
the two words before a seed make a lexical pattern, patterns and the values that
they hold form a graph, and scores go back and forth on it. A pattern scores by the
share of its different values that are known, and every value of a pattern with a high
score becomes known. So an address that no format describes is found where others
stand. Of a value itself, a pattern only tells whether it has an at sign: a number
after "write to" is no address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stages import stage

_LOCAL = "A-Za-z0-9._%+-"
#: The formats, in the order in which kinds are listed. Possessive quantifiers and
#: the conditions on the character before keep the search linear in long runs.
KINDS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,rank:int,end:int>>"
_MARKS = r""":=("'\[<{*#$|,;"""
_NUMBER = r"[(+]*+[0-9][0-9().-]*+"
#: What may be a value: numbers in a row, as in a phone number, or a word with a digit or an at sign.
_VALUE = rf"(?<![^\s{_MARKS}])(?:{_NUMBER}(?:\x20{_NUMBER})*+\S*+|[^\s0-9@{_MARKS}]*+[0-9@]\S*+)"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end (code points) and value of each match, from the lengths of matches and gaps."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(pair["value"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(one))).alias("out"))

    return F.aggregate(pairs, start, step, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    number = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.when(n.between(14, 19), _luhn(value)).otherwise(False),
        "phone": n.between(10, 15),
    }[kind]


def _kind_spans(text: Column, kind: str, pattern: str) -> Column:
    rank = F.lit([*KINDS].index(kind))
    found = F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"]))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end")))


def checked_spans(text: Column) -> Column:
    """The spans of valid formats in ``text``, by start and then kind (``rank`` in :data:`KINDS`)."""
    hints = {"email": "@", "phone": "+"}
    found = []
    for kind, pattern in KINDS.items():
        spans = _kind_spans(text, kind, pattern)
        hint = F.contains(text, F.lit(hints[kind])) if kind in hints else F.regexp_like(text, F.lit("[0-9]"))
        found.append(F.when(hint, spans).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*found))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with line feeds in place of the sorted ``spans``, so that all else keeps its place."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        blank = F.repeat(F.lit("\n"), F.greatest(s["end"] - F.greatest(s["start"], done["at"]), F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], F.array(gap, blank)).alias("out"))

    rest = F.aggregate(spans, state, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def _unknown(match: Column) -> Column:
    """A value of unknown kind, without closing punctuation."""
    value = F.regexp_replace(match["value"], r"[^\p{L}\p{M}\p{N}]+$", "")
    return F.struct(match["start"].alias("start"), (match["start"] + F.length(value)).alias("end"), value.alias("value"), F.lit(None).cast("int").alias("rank"))


def _values(tagged: DataFrame) -> DataFrame:
    """Every seed, and every other value with a digit or at sign: its place, pattern and, for a seed, its kind."""
    seeds = F.transform("checked", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.substring("text", s["start"] + 1, s["end"] - s["start"]).alias("value"), s["rank"].alias("rank")))
    others = F.transform(_matches(_without(F.col("text"), F.col("checked")), _VALUE), _unknown)
    rows = tagged.where(F.regexp_like("text", F.lit("[0-9@]"))).select("doc_id", "text", F.explode(F.concat(seeds, others)).alias("v")).select("doc_id", "text", "v.*")
    before = F.substring("text", F.greatest(F.col("start") - 59, F.lit(1)), F.least(F.col("start"), F.lit(60)))
    context = F.lower(F.regexp_replace(F.regexp_extract(before, rf"(\S+\s+\S+?)[\s{_MARKS}]*$", 1), r"\s+", " "))
    pattern = F.when(context != "", F.concat(context, F.when(F.contains("value", F.lit("@")), " @").otherwise("")))
    return rows.where("value <> ''").select("doc_id", "start", "end", "value", pattern.alias("pattern"), "rank")


def _discovered(values: DataFrame, rounds: int, support: int, share: float) -> DataFrame:
    """Values of no checked format that patterns with a high score hold, with their places."""
    links = values.where("pattern is not null").groupBy("pattern", "value").agg(F.max("rank").alias("seed"))
    known = links.where("seed is not null").groupBy("value").agg(F.min("seed").alias("rank"))
    for _ in range(rounds):
        scored = links.join(known, "value", "left").groupBy("pattern")
        good = scored.agg(F.count("*").alias("n"), F.count("rank").alias("hits"), F.mode("rank", True).alias("kind")).where((F.col("hits") >= support) & (F.col("hits") >= share * F.col("n")))
        found = links.join(good, "pattern").select("value", F.col("kind").alias("rank"))
        known = stage(known.union(found).groupBy("value").agg(F.min("rank").alias("rank")), "known")
    found = links.join(good, "pattern").select("pattern", "value", "kind")
    return values.where("rank is null").drop("rank").join(found, ["pattern", "value"]).select("doc_id", "start", F.col("kind").alias("rank"), "end")


def find_personal_data(docs: DataFrame, rounds: int = 2, support: int = 3, share: float = 0.8) -> DataFrame:
    """Add ``checked`` and ``spans`` to each row of ``docs`` (doc_id, text); columns of these names are replaced.

    Both are arrays of start, rank (of the kind in :data:`KINDS`) and end in code
    points, sorted. ``checked`` has the valid formats, ``spans`` also what
    patterns discovered in ``rounds`` rounds. A pattern is trusted when ``support`` of its different
    values are known, and these are at least ``share`` of all. A null
    text has no spans. A doc_id that occurs again must have the same text.
    """
    docs = docs.drop("checked", "spans")
    tagged = docs.withColumn("checked", F.coalesce(checked_spans(F.col("text")), F.array().cast(_SPANS)))
    values = stage(_values(tagged), "values")
    more = _discovered(values, rounds, support, share).groupBy("doc_id").agg(F.collect_set(F.struct("start", "rank", "end")).alias("spans"))
    spans = F.array_sort(F.concat("checked", F.coalesce(F.col("spans").cast(_SPANS), F.array().cast(_SPANS))))
    return tagged.join(more, "doc_id", "left").withColumn("spans", spans).select(*docs.columns, "checked", "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in brackets."""
    kinds = F.array(*map(F.lit, KINDS))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        put = F.concat(done["out"], gap, F.lit("["), F.get(kinds, s["rank"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], put).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, state, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
