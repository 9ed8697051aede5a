"""Secret scan with a trigram index, in DataFrame operations only.

A regular expression can only match a text that holds certain three-letter strings. The
scan derives that condition from each rule, writes an index of the trigrams that any rule
names (trigram, document), intersects the lists of documents, and runs a rule's pattern
over the documents that are left. A rule without a mandatory trigram runs over all texts.
"""

from __future__ import annotations

import itertools
import re._parser as pattern_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, saved


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
# Published formats of further credentials.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
RULES = BASE_RULES + MORE_RULES
# Alternatives that a rule's condition may list; a part with more of them adds no condition.
MAX_ALTERNATIVES = 64


def _spellings(parsed) -> list[tuple[str, ...]]:
    """What a match must hold, as alternatives: each one a sequence of literal strings with
    unknown text between them."""
    found = [("",)]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = [(chr(value),)]
        elif name == "SUBPATTERN":
            part = _spellings(value[-1])
        elif name == "BRANCH":
            part = [s for branch in value[1] for s in _spellings(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = [("",), *_spellings(value[2])]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            part = [(chr(v),) for _, v in value]
        elif name == "MAX_REPEAT" and value[0]:
            part = [(*s, "") for s in _spellings(value[2])]
        else:
            part = [("", "")]
        if len(found) * len(part) > MAX_ALTERNATIVES:
            part = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in itertools.product(found, part)]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams of which every match of ``pattern`` holds all of one list at
    least. Empty if a match needs no trigram."""
    parsed = pattern_parser.parse(pattern.replace("(?i)", ""))
    lists = {tuple(sorted({s[i:i + 3].lower() for s in alternative for i in range(len(s) - 2)}))
             for alternative in _spellings(parsed)}
    return [] if () in lists else sorted(map(list, lists))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def build_trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams in ``docs.text``."""
    def held(text: Column) -> Column:
        return F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))

    # an array's only element is computed once, not once for each trigram
    found = F.flatten(F.transform(F.array(F.lower("text")), held))
    return docs.select(F.explode(found).alias("trigram"), "doc_id")


def find_candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Documents that hold the trigrams of a rule, by intersection of the postings: doc_id,
    kinds. Each document's postings meet by its id, so a common trigram makes no hot group."""
    meets = [F.when(_any([F.size(F.array_except(_strings(t), "held")) == 0 for t in lists]), F.lit(kind))
             for kind, lists in queries.items()]
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
            .select("doc_id", F.array_compact(F.array(*meets)).alias("kinds"))
            .where(F.size("kinds") > 0))


def _any(conditions: list[Column]) -> Column:
    met = conditions[0]
    for c in conditions[1:]:
        met = met | c
    return met


def _spans(rule: Rule, position: int, text: Column) -> Column:
    """The rule's matches in ``text``: start, rank (of the kind), kind, end. The text around
    the matches gives their places."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    around = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(around.alias("gap"), whole.alias("match"), checked.alias("value"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,rank:int,kind:string,end:int>>").alias("spans"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(position).alias("rank"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.coalesce(F.char_length(x["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(steps, first, step, lambda seen: seen["spans"])


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``secret_spans``: the matches of ``rules`` ordered by start,
    then by the rules' order, each with start, rank, kind and end (in characters, end
    exclusive). Matches of one rule are leftmost and do not overlap.

    Null and empty texts have no spans. Rows with repeated or null ids are each scanned on
    their own. A column named ``secret_spans`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: lists for kind, lists in queries.items() if lists}
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = F.array().cast("array<string>")
    rows = docs.drop("secret_spans")
    if indexed:
        folder = new_folder(docs.sparkSession, "trigrams")
        trigrams = sorted({t for lists in indexed.values() for ts in lists for t in ts})
        postings = saved(build_trigram_index(keyed, trigrams), f"{folder}/postings")
        candidates = saved(find_candidates(postings, indexed), f"{folder}/candidates")
        candidates = candidates.select(F.struct("doc_id", "kinds").alias("_candidate"))
        rows = rows.join(candidates, F.col("_candidate.doc_id").eqNullSafe(rows[id_col]), "left")
        kinds = F.coalesce("_candidate.kinds", kinds)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    text = F.col(text_col)
    found = [F.when((F.array_contains(kinds, r.kind) if r.kind in indexed else F.lit(True))
                    & text.rlike(r.pattern), _spans(r, i, text)).otherwise(none)
             for i, r in enumerate(rules)]
    return (rows.withColumn("secret_spans", F.array_sort(F.concat(*found)))
            .select(*[c for c in docs.columns if c != "secret_spans"], "secret_spans"))


def redact_secrets(scanned: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of every span of ``secret_spans``; overlapping spans share one.
    The column of spans stays."""
    text = F.col(text_col)
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(seen: Column, s: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        done = F.when(s["start"] >= seen["at"], F.concat(seen["done"], gap, F.lit(mark))).otherwise(seen["done"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), done.alias("done"))

    cleaned = F.aggregate("secret_spans", first, step, lambda seen: F.concat(
        seen["done"], F.substring(text, seen["at"] + 1, F.char_length(text))))
    return scanned.withColumn(text_col, F.when(F.size("secret_spans") > 0, cleaned).otherwise(text))
