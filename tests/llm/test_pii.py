"""Personal data against plain patterns and planted values. All contact details and numbers here are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit_fits(digits: str) -> bool:
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            sound = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 16 <= len(digits) <= 19 and check_digit_fits(digits), "phone": 8 <= len(digits) <= 15}
            if sound[kind]:
                found.append((number, *m.span()))
    return found


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(20)
    texts = [" ".join(rng.choice(["river", "stone", "12", "é", "market,", "lamp."]) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    return pii.fit_span_model(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(21)
    bits = ["a", "x.y", "@", ".", "-", " ", " ", "+", "(", ")", "é", "\n", "1", "25", "255", "300", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "+1 555", "b@c.d", "😀"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices(bits, k=9000))]  # more matches than are handled together
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", pii.base_spans(F.col("text")).alias("s")).collect()
    found = {r.n: [(s.kind, s.start, s.end) for s in r.s] for r in rows}
    expected = {n: plain_spans(t) for n, t in enumerate(texts)}
    assert found == expected and {k for spans in expected.values() for k, _, _ in spans} == {0, 1, 2, 3} and len(expected[3000]) > pii.BLOCK


def test_trees_find_planted_data_among_look_alikes(spark, model):
    def used(tree):
        return set() if len(tree) == 1 else {pii.FEATURES[tree[0]]} | used(tree[2]) | used(tree[3])

    features = set().union(*(used(t) for _, t in model.trees))
    assert features & {"checks", "digits", "length"} and features & {"announced", "numbered", "touches_before"}

    unseen = spark.createDataFrame([(f"quiet harbor {n} under copper, plain night {n * 7} signal wander meadow seven",) for n in range(150)], "text string")
    scored = pii.planted_examples(unseen, copies=2).withColumn("score", pii._score(F.array(*pii.FEATURES), model.trees)).select("kind", "label", "score").collect()
    for number, kind in enumerate(pii.KINDS):
        own = [(r.label, r.score >= model.thresholds[kind]) for r in scored if r.kind == number]
        hits = sum(1 for label, chosen in own if label and chosen)
        assert hits >= 0.9 * sum(1 for label, _ in own if label) and hits >= 0.9 * sum(1 for _, chosen in own if chosen), kind


def test_added_spans_depend_on_format_and_surroundings(spark, model):
    texts = {
        "write to ann7 (at) mail.example today": "ann7 (at) mail.example",
        "we meet @ noon. Then we go": None,
        "call 0049 301 555 0199 now": "0049 301 555 0199",
        "serial 00549940386934661": None,
        "pay 4111111111111111 4111111111111112 now": "4111111111111111",
        "order 4111111111111111 4111111111111112 now": None,
        "": None, None: None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = pii.find_personal_data(docs, model).select("row.*", "base", "spans").collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.spans] for r in rows if r.text} == {t: [v] if v else [] for t, v in texts.items() if t}
    assert all(r.base == [] for r in rows)


def test_added_spans_never_overlap_and_redaction_covers_all(spark):
    rng = random.Random(22)

    def spans(count, size, kinds):
        return sorted((rng.choice(kinds), at, at + rng.randint(1, 9)) for at in (rng.randrange(size) for _ in range(count)))

    rows = [(n, "".join(rng.choices("abcé ", k=size + 10)), spans(count, size, [0, 3]), spans(count, size, [1, 2])) for n, (count, size) in enumerate([(0, 5), (1, 5), (3, 40), (5, 60), (8, 300), (700, 9000)] * 5)]
    table = spark.createDataFrame(rows, f"n int, text string, base {pii.SPANS}, more {pii.SPANS}").withColumn("spans", pii.add_spans(F.col("base"), F.col("more")).cast(pii.SPANS))
    got = {r.n: r for r in table.select("n", "spans", pii.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    for n, text, base, more in rows:
        kept, reach = [], 0
        for start, kind, end in sorted((s, k, e) for k, s, e in more):
            if start >= reach and not any(s < end and start < e for _, s, e in base):
                kept, reach = [*kept, (kind, start, end)], end
        assert [tuple(s) for s in got[n].spans] == sorted(base + kept)
        clean, at = "", 0
        for start, end, kind in sorted((s, e, k) for k, s, e in base + kept):
            if start >= at:
                clean += text[at:start] + f"[{pii.KINDS[kind].upper()}]"
            at = max(at, end)
        assert got[n].clean == clean + text[at:]
