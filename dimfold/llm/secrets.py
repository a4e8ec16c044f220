"""Finding credentials in texts with regular expressions behind a trigram index.

Each rule's expression says which letter triples any match must contain, as
alternatives of sets. The index maps the triples that rules ask for to the
documents that hold them; intersecting and uniting its lists leaves the
documents worth searching. A rule without such triples searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.frames import lower_ascii, texts

#: Rows of one partition that share a posting list.
_SLICE_BITS = 14
_MOST_STRINGS = 64
#: Groups other than plain ones, escapes that take arguments, and parentheses among characters to choose from.
_UNREAD = re.compile(r"\(\?(?!:|[a-z]+\))|\\[pPNuUkQEcGR0-9]|\[[^\]]*[()]")


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]


def _triples(strings: set[str]) -> set[frozenset[str]] | None:
    """For strings of which a match has one: the sets of triples of each. None if one is too short."""
    found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in found else {a for a in found if not any(b < a for b in found)}


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a text must hold to match ``pattern``: every clause, a clause being
    met by any one of its sets of lower-case triples. Empty if nothing is
    certain. Reads literals, groups, alternatives in groups and ``?``; whatever
    else stands between them is taken as able to match anything.
    """
    if _UNREAD.search(pattern):
        return []
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        clause = _triples(strings)
        if clause:
            clauses.append(clause)
        return {""}

    def atom(i: int) -> tuple[set[str] | None, int]:
        """The strings one item can match, None if unknown, and where it ends."""
        if pattern[i] == "(":
            if flags := re.match(r"\(\?[a-z]+\)", pattern[i:]):
                return {""}, i + flags.end()
            options, current, i = set(), {""}, i + (3 if pattern.startswith("(?:", i) else 1)
            while pattern[i] != ")":
                if pattern[i] == "|":
                    options, current, i = options | (current or set()), {""}, i + 1
                    continue
                part, i = item(i)
                current = None if part is None or current is None else {a + b for a in current for b in part}
                if current is None:
                    depth = 1
                    while depth:
                        depth += {"(": 1, ")": -1}.get(pattern[i], 0) if pattern[i - 1] != "\\" else 0
                        i += 1
                    return None, i
            return options | current, i + 1
        if pattern[i] == "[":
            return None, re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\]").match(pattern, i).end()
        if pattern[i] == "\\":
            return ({pattern[i + 1]}, i + 2) if not pattern[i + 1].isalnum() else (None, i + 4 if pattern[i + 1] == "x" else i + 2)
        return (None if pattern[i] in ".^$" else {pattern[i].lower()}), i + 1

    def item(i: int) -> tuple[set[str] | None, int]:
        """An atom with what repeats it."""
        found, i = atom(i)
        if times := re.compile(r"\?[?+]?").match(pattern, i):
            return None if found is None else found | {""}, times.end()
        if times := re.compile(r"(?:[*+]|\{[0-9,]+\})[?+]?").match(pattern, i):
            return None, times.end()
        return found, i

    i, strings = 0, {""}
    while i < len(pattern):
        if pattern[i] == "|":
            return []
        found, i = item(i)
        if found is None:
            strings = close(strings)
            continue
        longer = {a + b for a in strings for b in found}
        strings = longer if len(longer) <= _MOST_STRINGS else (close(strings) and found)
    close(strings)
    return clauses


def _named(kind: str):
    return lambda doc_id: F.struct(doc_id.alias("doc_id"), F.lit(kind).alias("kind"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``kinds`` of the documents whose triples allow a match of an indexed rule."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if not queries:
        return docs.sparkSession.createDataFrame([], "doc_id long, kinds array<string>")
    terms = sorted({t for q in queries.values() for clause in q for triples in clause for t in triples})
    held = docs.select("doc_id", F.shiftrightunsigned(F.monotonically_increasing_id(), _SLICE_BITS).alias("slice"), lower_ascii(F.col("text")).alias("low"))
    held = held.select("doc_id", "slice", F.explode(F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(i)) for i, t in enumerate(terms))))).alias("term"))
    postings = held.groupBy("slice").agg(*(F.collect_set(F.when(F.col("term") == i, F.col("doc_id"))).alias(f"t{i}") for i in range(len(terms))))
    lists = {t: F.col(f"t{i}") for i, t in enumerate(terms)}
    both, either = F.array_intersect, F.array_union
    found = [
        F.transform(
            reduce(both, (reduce(either, (reduce(both, (lists[t] for t in sorted(triples))) for triples in sorted(clause, key=sorted))) for clause in query)),
            _named(kind),
        )
        for kind, query in queries.items()
    ]
    hits = postings.select(F.explode(F.concat(*found)).alias("hit")).select("hit.*")
    return hits.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _hits(rule: Rule, place: int) -> Column:
    """Matches of a rule with the text before each: what lies between them comes from splitting."""
    pattern = F.lit(rule.pattern)
    between = F.split("text", rule.pattern, -1)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    secrets = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    return F.transform(
        F.arrays_zip(matches.alias("m"), secrets.alias("s"), F.slice(between, F.lit(1), F.size(matches)).alias("b")),
        lambda x, i: F.struct(F.lit(place).alias("kind"), i.alias("i"), F.length(x["b"]).alias("gap"), F.length(x["m"]).alias("size"), (F.length(x["s"]) >= rule.least).alias("real")),
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of every rule's matches, leftmost and non-overlapping within a kind.

    Returns ``doc_id`` and ``found``, an array of ``start``, ``kind`` (place in
    ``rules``) and ``end`` in characters, end exclusive, sorted; empty without
    matches and for NULL texts. Rows equal in id and text give one row; rows
    with a NULL id are searched in full.
    """
    docs = texts(docs, id_col, text_col)
    indexed = [r.kind for r in rules if trigram_query(r.pattern)]
    wanted = candidates(docs, rules).withColumnRenamed("doc_id", "of")
    kinds = F.when(F.col("doc_id").isNull(), F.array(*map(F.lit, indexed)).cast("array<string>")).otherwise(F.col("kinds"))
    none = F.lit(None)
    hits = [
        F.when(F.array_contains(kinds, r.kind) if r.kind in indexed else F.regexp_like("text", F.lit(r.pattern)), _hits(r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    rows = docs.join(wanted, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.xxhash64("text").alias("check"), F.explode_outer(F.flatten(F.array_compact(F.array(*hits)))).alias("hit")
    )
    rows = rows.select("doc_id", "check", "hit.*").distinct()
    order = Window.partitionBy("doc_id", "check", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end")
    return rows.withColumn("end", end).groupBy("doc_id", "check").agg(F.sort_array(F.collect_list(F.when(F.col("real"), span))).alias("found")).drop("check")


def span_list(found: Column, rules: list[Rule] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
