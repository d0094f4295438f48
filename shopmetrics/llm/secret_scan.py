"""Find credentials in texts, with a trigram index to leave out hopeless texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.membership import with_likely_members

# Stands for any text, the empty one too, between the known parts of a match.
GAP = "\0"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    # The lower bound only spares listing the short runs, which every text is full of.
    SecretRule("hex", r"[0-9a-f]{16,}", least=16),
)


def _texts(nodes) -> set[str]:
    """Every form a match can take, with ``GAP`` for parts that are not fixed."""
    forms = {""}
    for op, value in nodes:
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.SUBPATTERN:
            part = _texts(value[-1])
        elif op is ops.BRANCH:
            part = set().union(*map(_texts, value[1]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
            part = _texts(value[2]) | {""}
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0]:
            part = {form + GAP for form in _texts(value[2])}
        else:
            part = {GAP}
        if GAP in part or len(forms) * len(part) > 100:
            part = {GAP}
        forms = {form + more for form in forms for more in part}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams that lower-cased texts need for a match: all of at least one set.

    An empty list means that a match needs no trigram, so that every text has
    to be scanned.
    """
    sets = {
        frozenset(known[i : i + 3] for known in form.split(GAP) for i in range(len(known) - 2))
        for form in _texts(parser.parse(pattern))
    }
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def candidate_documents(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """(doc_id, kinds): the indexed rules that may match in each document.

    The index lists, for each trigram that some rule asks for, the documents
    with it. A document stays for a rule when it is on the lists of all
    trigrams of one of the rule's sets.
    """
    clauses = [
        (rule.kind, number, trigram, len(needed))
        for rule in rules
        for number, needed in enumerate(trigram_query(rule.pattern))
        for trigram in needed
    ]
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted({clause[2] for clause in clauses})]
    postings = lowered.select("doc_id", F.explode(F.array_compact(F.array(*present))).alias("trigram"))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "needed")
        .count()
        .where("count >= needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def rule_spans(text: str, rule: SecretRule, place: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, place, kind, end), in characters.

    The texts between matches and the matches themselves add up to positions.
    """
    pattern = F.lit(rule.pattern)
    hits, values = F.regexp_extract_all(text, pattern, 0), F.regexp_extract_all(text, pattern, rule.group)
    sizes = F.zip_with(
        F.split(text, rule.pattern, -1),
        hits,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")),
    )

    def start(i: Column) -> Column:
        before = F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda total, x: total + x["gap"] + x["hit"])
        return before + F.get(sizes, i)["gap"]

    spans = F.transform(
        values,
        lambda value, i: F.when(
            F.length(value) >= rule.least,
            F.struct(
                start(i).alias("start"),
                F.lit(place).alias("place"),
                F.lit(rule.kind).alias("kind"),
                (start(i) + F.get(sizes, i)["hit"]).alias("end"),
            ),
        ),
    )
    return F.when(F.regexp_like(text, pattern), F.array_compact(spans))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the credentials in every whole text.

    Rules with mandatory trigrams are tried on the documents that the index
    leaves for them, all others on every text. Adds ``secrets`` to the given
    columns, in the place of one of that name: an array of (start, kind, end), counted in characters, ordered by
    start and then by the order of the rules; empty for a null or empty text.
    Repeated rows and rows without an id are scanned like all others.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern)]
    candidates = candidate_documents(texts, rules)
    lists = {f"_may_{kind}": candidates.where(F.array_contains("kinds", kind)).select("doc_id") for kind in indexed}
    # The candidates' ids go to the texts as flags, so that no text has to move.
    marked = with_likely_members(docs, id_col, lists) if lists else docs
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    spans = []
    for place, rule in enumerate(rules):
        found = rule_spans(text_col, rule, place)
        if rule.kind in indexed:
            found = F.when(F.col(f"_may_{rule.kind}"), found)
        spans.append(F.coalesce(found, none))
    ordered = F.transform(F.sort_array(F.concat(*spans)), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return marked.select(*[marked[c] for c in docs.columns if c != "secrets"], ordered.alias("secrets"))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of every credential in ``text``; overlapping ones share a mark."""
    found = find_secrets(docs, rules)

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["to"]
        between = F.substring(found["text"], done["to"] + 1, span["start"] - done["to"])
        return F.struct(
            F.when(fresh, F.concat(done["kept"], between, F.lit(mark))).otherwise(done["kept"]).alias("kept"),
            F.greatest(done["to"], span["end"]).alias("to"),
        )

    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("to"))
    text = F.aggregate(
        "secrets", start, cut, lambda done: F.concat(done["kept"], F.substring(found["text"], done["to"] + 1, F.length(found["text"])))
    )
    redacted = F.when(F.size("secrets") > 0, text).otherwise(found["text"])
    return found.select(*[redacted.alias(c) if c == "text" else found[c] for c in docs.columns if c != "secrets"])
