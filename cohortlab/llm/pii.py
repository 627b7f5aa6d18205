"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

The patterns give the base spans.  Looser generators then propose overlapping
candidates, such as one of two card numbers that stand side by side, or an
address written with "(at)".  Gradient-boosted trees score each candidate by
its format and its surroundings; a threshold per kind, calibrated on
candidates that the trees haven't seen, decides which are added.  The trees
learn from personal data and look-alikes that are planted in pieces of the
texts themselves, so no labels are needed.  The fitted trees become a column
expression, so texts are read in one pass of built-in functions and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.store import settle

BLOCK = 256  # array items that are handled together
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:int,end:int>>"
MATCHES = "array<struct<kind:int,start:int,end:int,value:string,before:string,after:string>>"

# Base patterns. Possessive repeats and look-behinds keep them linear and free of recursion on long texts.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of these has none of the pattern either; they are quick to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4,7}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+|00)[1-9](?:[\x20./()-]{0,2}[0-9]){7,14}+(?![0-9])",
}
CANDIDATE_HINTS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\[?\.\]?[0-9]++\[?\.\]?[0-9]", "card": r"[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}", "phone": r"(?:\+|00)[1-9]"}
FEATURES = ("kind", "length", "digits", "blanks", "brackets", "marks", "sentence_end", "checks", "touches_before", "touches_after", "digit_near", "announced", "numbered")
# Words that announce personal data, and words before numbers of another sort, in English, French, German and Spanish.
ANNOUNCING = ("address", "call", "card", "contact", "fax", "host", "mail", "mobile", "phone", "tel", "appel", "carte", "anruf", "karte", "telefon", "correo", "tarjeta")
NUMBERING = ("invoice", "isbn", "item", "order", "part", "section", "serial", "version", "commande", "facture", "bestellung", "rechnung", "factura", "pedido")


class SpanModel(NamedTuple):
    """Trees (as nested splits) with their weights, and the least score that each kind needs."""

    trees: list[tuple[float, tuple]]
    thresholds: dict[str, float]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each item the state that ``step`` makes of the state before it and the item.

    An array is copied when it grows, so states are gathered block by block;
    otherwise the work would grow with the square of the items.
    """
    def last(states: Column) -> Column:
        return F.element_at(states, -1)

    def pass_block(seen: Column, block: Column) -> Column:
        return F.array_append(seen, F.aggregate(block, F.array(last(last(seen))), lambda states, item: F.array_append(states, step(last(states), item))))

    def states_only(seen: Column) -> Column:
        return F.flatten(F.transform(F.slice(seen, 2, F.size(seen)), lambda states: F.slice(states, 2, BLOCK)))

    return F.aggregate(once(items, in_blocks), F.array(F.array(start)), pass_block, states_only)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """Whether a match of a kind is sound: octets up to 255, 16 to 19 digits with a right check digit, 8 to 15 digits."""
    count = F.length(digits_of(value))
    return {
        "email": F.lit(True),
        "ip": F.concat(F.lit("."), F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])|[\[\]]", "")).rlike(r"^(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){4}$"),
        "card": count.between(16, 19) & F.call_function("luhn_check", digits_of(value)),
        "phone": count.between(8, 15),
    }[kind]


def matches(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points, end exclusive.

    The texts between the matches and the matches themselves alternate, so
    their running lengths are the places.  ``before`` and ``after`` hold the
    characters beside a match, up to the next match at most.
    """
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def pair(f: Column) -> Column:
        count = F.size(f["values"])
        return F.arrays_zip(F.slice(f["gaps"], 1, count).alias("gap"), f["values"].alias("value"), F.slice(f["gaps"], 2, count).alias("rest"))

    def place(parts: Column) -> Column:
        ends = running(parts, F.lit(0), lambda at, p: at + F.length(p["gap"]) + F.length(p["value"]))
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"),
            F.right(p["gap"], F.lit(24)).alias("before"), F.left(p["rest"], F.lit(2)).alias("after"),
        ))

    return F.when(text.rlike(hint), once(once(found, pair), place)).otherwise(F.array()).cast(MATCHES)


def base_spans(text: Column) -> Column:
    """Sound matches of the base patterns, by kind, then start. Null texts have none."""
    text = F.coalesce(text, F.lit(""))
    sound = {k: (lambda kind: lambda s: passes(kind, s["value"]))(k) for k in KINDS}
    found = F.concat(*(F.filter(matches(text, k, BASE[k], HINTS[k]), sound[k]) for k in KINDS))
    return F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _led_by(before: Column, words: tuple[str, ...]) -> Column:
    """Whether one of the words, and at most one short word after it, leads up to a place."""
    return before.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?:[^\p{{L}}]+\p{{L}}{{1,6}})?[^\p{{L}}]*$")


def candidate_spans(text: Column) -> Column:
    """What the generators propose, with the features of each candidate."""
    text = F.coalesce(text, F.lit(""))
    proposed = F.concat(*(matches(text, k, CANDIDATES[k], CANDIDATE_HINTS[k]) for k in KINDS))

    def describe(s: Column) -> Column:
        value, kind, before, after = s["value"], s["kind"], s["before"], s["after"]
        checks = reduce(lambda rest, k: F.when(kind == KINDS.index(k), passes(k, value)).otherwise(rest), KINDS, F.lit(False))
        numbers = {
            "kind": kind, "length": F.length(value), "digits": F.length(digits_of(value)), "blanks": F.length(F.regexp_replace(value, "[^ ]", "")),
            "brackets": F.length(F.regexp_replace(value, r"[^()\[\]]", "")), "marks": F.length(F.regexp_replace(value, r"[A-Za-z0-9 ()\[\]]", "")),
            "sentence_end": value.rlike(r"\. "), "checks": checks, "touches_before": before.rlike(r"[\p{L}0-9_]$"), "touches_after": after.rlike(r"^[\p{L}0-9_]"),
            "digit_near": F.concat(F.right(before, F.lit(2)), F.lit(" "), after).rlike("[0-9]"), "announced": _led_by(before, ANNOUNCING), "numbered": _led_by(before, NUMBERING),
        }
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.array(*(numbers[f].cast("double") for f in FEATURES)).alias("features"))

    return F.transform(proposed, describe)


def _plants(seed: Column) -> Column:
    """Made-up values to plant: ``kind`` (null for a look-alike), ``lead`` (the word before it) and ``value``."""
    def number(salt: int, below: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(below))

    def digits(salt: int, count: int) -> Column:
        return F.lpad(number(salt, 10**count).cast("string"), count, "0")

    def one_of(salt: int, *options: str) -> Column:
        return F.get(F.array(*map(F.lit, options)), number(salt, len(options)).cast("int"))

    def joined(mark: Column, *parts: Column) -> Column:
        return F.concat(parts[0], *(x for p in parts[1:] for x in (mark, p)))

    body = F.concat(F.lit("4"), digits(1, 14))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]
    card, miscounted = F.concat(body, check.cast("string")), F.concat(body, ((check + 1 + number(2, 9)) % 10).cast("string"))
    groups = F.concat(F.lit("$1"), one_of(3, " ", "-", "."))
    in_fours = [F.regexp_replace(c, F.lit("([0-9]{4})(?=[0-9])"), groups) for c in (card, miscounted)]
    octets = [number(k, 256).cast("string") for k in range(4, 8)]
    subscriber = joined(one_of(8, " ", "-", "."), digits(9, 3), digits(10, 3), digits(11, 3))
    abroad = F.concat(F.lit("00"), one_of(12, "1", "33", "44", "49"), F.lit(" "), subscriber)
    name, host = F.concat(one_of(13, "ann", "j.doe", "info"), number(14, 100).cast("string")), one_of(15, "mail", "post", "web-7")
    at, dot = one_of(16, "(at)", " (at) ", "[at]", " [at] "), one_of(17, ".", "(dot)", " (dot) ", "[dot]")

    anything, other = one_of(18, "", "", *ANNOUNCING[:4], *NUMBERING[:3]), one_of(19, *NUMBERING)
    personal = one_of(20, *[""] * len(ANNOUNCING), *ANNOUNCING)
    rows = [
        ("card", personal, card), ("card", personal, in_fours[0]), ("phone", personal, F.concat(F.lit("+"), F.substring(abroad, 3, 30))), ("phone", personal, abroad),
        ("email", personal, F.concat(name, F.lit("@"), host, F.lit(".example"))), ("email", personal, F.concat(name, at, host, dot, F.lit("example"))),
        ("ip", personal, joined(F.lit("."), *octets)), ("ip", personal, joined(F.lit("[.]"), *octets)),
        (None, anything, miscounted), (None, anything, in_fours[1]), (None, anything, F.concat(F.lit("00"), 1 + number(21, 9), digits(22, 13))),
        (None, anything, F.concat(one_of(23, "shop", "meet", "look"), one_of(24, " @ ", " (at) "), one_of(25, "noon", "this", "home"), F.lit(". Then"))),
        (None, anything, joined(F.lit("[.]"), *octets[:3], (256 + number(26, 700)).cast("string"))), (None, anything, F.concat(F.lit("x"), card, F.lit("b"))),
        (None, other, card), (None, other, in_fours[0]), (None, other, abroad), (None, other, joined(F.lit("."), *octets)), (None, other, joined(F.lit("[.]"), *octets)),
    ]
    return F.array(*(F.struct(F.lit(k and KINDS.index(k)).cast("int").alias("kind"), lead.alias("lead"), value.alias("value")) for k, lead, value in rows))


def planted_examples(docs: DataFrame, text: str = "text", places: int = 400, copies: int = 4) -> DataFrame:
    """Candidates around planted values: the ``FEATURES``, ``label`` (1: personal data, whole and of its kind) and ``place``, a hash of the surroundings.

    The surroundings are pieces of the ``places`` texts of lowest hash.  Each
    takes ``copies`` of every sort of value, so the examples are bounded.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(whole.alias("text"), F.xxhash64(whole).alias("place"))
    cut = cut.select("place", F.substring("text", (F.pmod("place", F.greatest(F.length("text") - 60, F.lit(1))) + 1).cast("int"), F.lit(60)).alias("near")).orderBy("place", "near").limit(places)
    planted = cut.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select("place", "near", F.explode(_plants(F.xxhash64("place", "copy"))).alias("plant"))
    lead = F.concat(F.regexp_replace(F.left("near", F.lit(30)), r"\S*$", ""), F.when(F.col("plant.lead") == "", "").otherwise(F.concat("plant.lead", F.lit(" "))))
    grown = planted.select("place", "plant", F.length(lead).alias("start"), F.concat(lead, "plant.value", F.regexp_replace(F.substring("near", 31, 30), r"^\S*", "")).alias("text"))
    end = F.col("start") + F.length("plant.value")
    found = grown.select("place", "plant.kind", "start", end.alias("end"), F.explode(candidate_spans(F.col("text"))).alias("c")).where("c.start < end and c.end > start")
    right = F.coalesce((F.col("c.kind") == F.col("kind")) & (F.col("c.start") == F.col("start")) & (F.col("c.end") == F.col("end")), F.lit(False))
    return found.select("place", right.cast("double").alias("label"), *(F.col("c.features")[i].alias(name) for i, name in enumerate(FEATURES)))


def _splits(node) -> tuple:
    """A fitted tree as (feature, threshold, left, right), its leaves as (value,)."""
    if node.getClass().getSimpleName() == "LeafNode":
        return (node.prediction(),)
    return (node.split().featureIndex(), node.split().threshold(), _splits(node.leftChild()), _splits(node.rightChild()))


def _score(features: Column, trees: list[tuple[float, tuple]]) -> Column:
    def column(tree: tuple) -> Column:
        return F.lit(tree[0]) if len(tree) == 1 else F.when(features[tree[0]] <= tree[1], column(tree[2])).otherwise(column(tree[3]))

    return reduce(Column.__add__, (F.lit(weight) * column(tree) for weight, tree in trees), F.lit(0.0))


def fit_span_model(docs: DataFrame, text: str = "text", places: int = 400, precision: float = 0.95, trees: int = 8, depth: int = 4) -> SpanModel:
    """Trees that tell personal data from look-alikes such as order numbers, fitted on ``planted_examples`` in ``places`` texts.

    Each kind's threshold is the lowest score from which on at least
    ``precision`` of the examples in an unseen fifth of the places are
    personal data; a kind without such a score adds no spans, nor does a
    table without rows.
    """
    table = settle(planted_examples(docs, text, places))
    fit, held = table.where("pmod(place, 5) != 0"), table.where("pmod(place, 5) = 0")
    if fit.select("label").distinct().count() < 2:
        return SpanModel([], {})
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(fit))
    scored = [(w, _splits(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
    held = held.withColumn("score", _score(F.array(*FEATURES), scored))
    by_score = held.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()  # bounded by the examples
    thresholds = {}
    for number, kind in enumerate(KINDS):
        right = everything = 0
        for row in sorted((r for r in by_score if r.kind == number), key=lambda r: -r.score):
            right, everything = right + row.right, everything + row["all"]
            if right >= precision * everything:
                thresholds[kind] = row.score
    return SpanModel(scored, thresholds)


def chosen_candidates(text: Column, model: SpanModel) -> Column:
    """The candidates that reach their kind's threshold."""
    def reaches(c: Column) -> Column:
        needed = reduce(lambda rest, k: F.when(c["kind"] == KINDS.index(k), F.lit(model.thresholds[k])).otherwise(rest), model.thresholds, F.lit(float("inf")))
        return _score(c["features"], model.trees) >= needed

    return F.filter(candidate_spans(text), reaches)


def add_spans(base: Column, more: Column) -> Column:
    """``base`` with those of ``more`` that overlap neither a base span nor one added further left; of equal starts the first kind goes first."""
    def marked(spans: Column, added: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(added).alias("added"), s["kind"].alias("kind"), s["end"].alias("end")))

    def sweep(spans: Column) -> Column:
        far = F.lit(2**31 - 1)
        ahead = F.reverse(running(F.reverse(spans), far, lambda at, s: F.when(s["added"] == 0, s["start"]).otherwise(at)))  # where the next base span starts
        start = F.struct(F.lit(0).alias("reach"), F.lit(True).alias("stays"))

        def step(state: Column, item: Column) -> Column:
            s = item["span"]
            stays = (s["added"] == 0) | ((s["start"] >= state["reach"]) & (s["end"] <= item["ahead"]))
            return F.struct(F.when(stays, F.greatest(state["reach"], s["end"])).otherwise(state["reach"]).alias("reach"), stays.alias("stays"))

        states = running(F.arrays_zip(spans.alias("span"), ahead.alias("ahead")), start, step)
        kept = F.filter(F.zip_with(spans, states, lambda s, state: F.when(state["stays"], s)), lambda s: s.isNotNull())
        return F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.when(F.size(more) == 0, base).otherwise(F.sort_array(once(F.sort_array(F.concat(marked(base, 0), marked(more, 1))), sweep)))


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` as struct ``row`` with ``base`` spans and all ``spans``, each sorted by kind and start.

    Candidates that overlap a base span or an earlier chosen one are left out;
    base spans always stay.  Null texts have no spans.
    """
    found = docs.select(F.struct("*").alias("row"), F.col(text).alias("text")).withColumn("base", F.sort_array(base_spans(F.col("text"))))
    if not model.thresholds:
        return found.select("row", "base", F.col("base").alias("spans"))
    found = found.withColumn("added", chosen_candidates(F.col("text"), model))
    return found.select("row", "base", add_spans(F.col("base"), F.col("added")).cast(SPANS).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap become one. Null stays null."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cuts(ordered: Column) -> Column:  # each span with the places up to which the text is done before and after it
        return once(running(ordered, F.lit(0), lambda at, s: F.greatest(at, s["end"])), lambda ends: F.arrays_zip(
            ordered.alias("span"), F.slice(F.concat(F.array(F.lit(0)), ends), 1, F.size(ends)).alias("at"), ends.alias("end")))

    def rewrite(block: Column) -> Column:  # looking up a place reads the text from its start, so a block looks in its own section
        first = block[0]["at"]
        section = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return once(section, lambda own: F.array_join(F.transform(block, lambda c: F.when(c["span"]["start"] < c["at"], "").otherwise(
            F.concat(F.substring(own, c["at"] - first + 1, c["span"]["start"] - c["at"]), F.get(names, c["span"]["kind"])))), ""))

    whole = once(once(by_place, cuts), lambda c: F.concat(F.array_join(F.transform(in_blocks(c), rewrite), ""), F.substring(text, F.element_at(c, -1)["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
