"""Each operator against brute force or an exact round trip, on small made-up rows with odd cases."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlab.llm import embeddings, fingerprints, graph, language, mixing, packing, pii, quality, simhash, suffix_dedup, url_filter
from cohortlab.sources.store import settle

DOCS = "doc_id long, text string, source string, row string, size int"  # the last two clash with names that operators use
WORDS = "the of river stone under quiet market seven lamp wander copper meadow night signal harbor plain".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    base = [prose(rng, n) for n in (40, 60, 90)]
    texts = [*base, base[0], base[1][:200] + " changed " + base[1][200:], "ünï " + base[2][50:], None, "", " \n ", "one", "two words", prose(rng, 5000)]
    rows = list(enumerate(texts))
    return [*rows, rows[2], (None, base[0])]  # a repeated row, and one without an id


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, "ab"[(i or 0) % 2] if i != 3 else None, "x", 1) for i, t in odd_texts], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_longest_url_rule_wins_and_covers_subdomains(spark):
    rules = [url_filter.Rule("org", "/", True), url_filter.Rule("a.org", "/en/1", False), url_filter.Rule("a.org", "/en/12/x", True)]
    urls = {"http://B.A.org/en/123?q": ("a.org/en/1", "block"), "https://a.org/en/12/xyz#t": ("a.org/en/12/x", "allow"), "http://xa.org/en/1": ("org/", "allow"),
            "http://a.org": (None, "allow"), "a.org/en/1": (None, "allow"), None: (None, "allow"), "http://a.com/en/1": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_peeling_recovers_exactly_the_differing_paragraphs():
    rng = np.random.default_rng(2)
    left = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (0, 3, 40, 400)]
    right = [np.r_[x[: len(x) // 2], rng.integers(0, 2**63, 5).astype(np.uint64)] for x in left]
    for a, b, (only_a, only_b) in zip(left, right, fingerprints.differences(left, right)):
        assert set(only_a) == set(a) - set(b) and set(only_b) == set(b) - set(a)


def test_equal_texts_have_equal_fingerprints(spark, docs):
    out = docs.select("text", fingerprints.compare_versions("text", "text").alias("c")).select("text", "c.*").collect()
    assert all(r.fingerprint == r.fingerprint_1 and r.likeness_1 == 1 for r in out)
    assert len({r.fingerprint for r in out}) == len({r.text or "" for r in out})


def test_suffix_order_equals_sorting():
    for seed in range(60):
        rng = random.Random(seed)
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 25))) for _ in range(4)]
        suffixes = [t[i:] for t in texts for i in range(len(t) + 1)]
        assert [suffixes[p] for p in suffix_dedup.suffix_order(texts)[0]] == sorted(suffixes)


def test_removed_bytes_are_those_that_an_earlier_document_has(docs, odd_texts, empty):
    first: dict[bytes, int] = {}
    rows = [(i, (t or "").encode()) for i, t in odd_texts]
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    expected = []
    for i, text in rows:
        gone = {b for p in range(len(text) - 49) if i is not None and first[text[p : p + 50]] < i for b in range(p, p + 50)}
        expected.append((i, bytes(c for b, c in enumerate(text) if b not in gone)))
    got = [(r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(len(k) < len(t) for (_, k), (_, t) in zip(expected, rows))
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_packed_pieces_hold_all_tokens_and_fill_sequences_without_gaps(docs, odd_texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    pieces = settle(packing.token_pieces(docs, file, capacity=256).select(F.monotonically_increasing_id().alias("row"), "*"))
    rows = pieces.join(packing.place_pieces(pieces, capacity=256), "row").collect()
    texts: dict = {}
    for r in sorted(rows, key=lambda r: r.row):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in odd_texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert texts[i] == ids * sum(j == i for j, _ in odd_texts)
    filled: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= sum(filled.values()) / 256 * 1.1 + 1
    assert packing.token_pieces(empty, file).count() == 0


def test_cut_chunks_encode_as_whole_texts_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read(), remember=50)
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "The", " ", " ", "\n", "\t", "é", "'s", "12", "!!", " ", "word"]) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [x for k in range(0, 500, 20) for x in encoder.encode(texts[k : k + 20])] == whole


def test_a_special_token_spelled_out_in_a_text_is_ordinary_text():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    with open(file, encoding="utf-8") as definition:
        encoder = packing.ChunkEncoder(definition.read())
    texts = ["<|endoftext|>", "one<|endoftext|>two", "one <|endoftext|> two\n<|endoftext|>", "one  <|endoftext|>  two"]  # made up for the test
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
    assert ids == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert all(plain.token_to_id("<|endoftext|>") not in x for x in ids)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    pairs = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(10, 60)] + [(900, 900)]
    rng.shuffle(pairs)
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, *range(10, 60)]}


def test_near_duplicates_equal_an_all_pairs_search(spark, docs, odd_texts, empty):
    def of(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    got = {(r.doc_id, r.fp % (1 << 64)): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert set(got) == {(i, of(t)) for i, t in odd_texts}
    assert got[3, of(odd_texts[0][1])] == 0 and got[8, 0] == 6 and got[None, of(odd_texts[0][1])] == 0
    assert simhash.near_duplicates(empty).count() == 0

    rng = random.Random(5)
    values = list({rng.getrandbits(64) for _ in range(40)} | {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in [rng.getrandbits(64)] * 60})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 2)
    reach = {r.node: r.component for r in graph.connected_components(links).collect()}
    for v in values:
        for w in values:
            if (v ^ w).bit_count() <= 2 and v != w:
                a, b = (x - (1 << 64) if x >> 63 else x for x in (v, w))
                assert reach[a] == reach[b]


def test_classifier_ranks_held_out_texts(spark, docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50) if i % 4 else prose(rng, 50).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality.fit_classifier(table, table.where("doc_id < 300").select("doc_id", "good"), "good")
    scored = table.where("doc_id >= 300").select("good", quality.class_probability(table, model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.good) for r in scored)
    assert all(0 <= r.p <= 1 for r in docs.select(quality.class_probability(docs, model).alias("p")).collect())
    assert quality.fit_classifier(table, table.where("good = 1").select("doc_id", "good"), "good") is None


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(7)
    rows = [(i, None, s, "x", rng.randint(1, 30)) for i, s in enumerate(rng.choices(["a", "b", "c", None], [60, 20, 5, 15], k=6000))]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), F.col("size"), bucket_rows=500).select("row.source", "size", "source_size", "target", F.size("finish").alias("times")).collect()
    total = sum(r[4] for r in rows)
    taken, targets, sizes = {}, {}, {}
    for r in mix:
        taken[r.source] = taken.get(r.source, 0) + r.times * r["size"]
        targets[r.source], sizes[r.source] = r.target, r.source_size
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total and max(r.times for r in mix) <= 2
    assert all(targets[s] <= 2 * sizes[s] and abs(taken[s] - targets[s]) <= 30 for s in targets)
    # weights are 3, 1, 2, 3; the two small sources are capped and leave the rest to the others
    assert targets["c"] == 2 * sizes["c"] and targets[None] == 2 * sizes[None] and targets["a"] == pytest.approx(3 * targets["b"])
    assert mixing.mix_sources(empty, F.col("size")).count() == 0


def test_mix_ends_where_the_budget_of_all_sources_is_spent(spark):
    # targets of 750, 250 and 500 words: two thirds of the sources reach theirs in the middle of a document
    table = spark.createDataFrame([(i, None, "abcdefghijkl"[i % 12], "x", 20) for i in range(600)], DOCS)
    for share, words in ((0.5, 6000), (2, 24_000)):
        mix = mixing.mix_sources(table, F.col("size"), share=share, bucket_rows=20).select("size", "finish").collect()
        assert abs(sum(len(r.finish) * r["size"] for r in mix) - words) <= 10


def test_mixed_documents_come_in_the_order_of_their_finish_times(spark, empty, tmp_path):
    rng = random.Random(13)
    rows = [(i, None, s, "x", 0 if s == "d" else rng.randint(0, 30)) for i, s in enumerate(rng.choices(["a", "b", None, "d"], [60, 20, 15, 5], k=3000))]
    table = spark.createDataFrame(rows, DOCS)
    options = {"bucket_rows": 200, "share": 1.2}
    mix = mixing.mix_sources(table, F.col("size"), **options).select("row.doc_id", F.explode("finish").alias("at"))
    times = {}
    for r in mix.collect():
        times.setdefault(r.doc_id, []).append(r.at)
    mixing.mixed_documents(table, F.col("size"), slice_rows=100, **options).write.parquet(f"{tmp_path}/mix")
    stored = spark.read.parquet(f"{tmp_path}/mix")
    assert stored.columns == table.columns
    got = [r.doc_id for r in stored.select("doc_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).orderBy("file", "at").collect()]
    assert sorted(got) == sorted(i for i, own in times.items() for _ in own)
    seen: dict = {}
    order = [times[i][seen.setdefault(i, []).append(1) or len(seen[i]) - 1] for i in got]
    assert order == sorted(order)
    assert mixing.mixed_documents(empty, F.col("size")).count() == 0
    assert mixing.mixed_documents(table.where("source = 'd'"), F.col("size")).select("doc_id").distinct().count() == sum(r[2] == "d" for r in rows)


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(8)
    sounds = {"aa": ["tha", "ing", "ow", "er"], "bb": ["zio", "ne", "lla", "qua"], "cc": ["sch", "ung", "ein", "ß"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(30)), k) for i, k in enumerate(rng.choices(list(sounds), [8, 1, 1], k=600))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_filters(table.where("doc_id < 400"))
    out = table.where("doc_id >= 400").select("lang", language.identify_language(table, filters).alias("x")).collect()
    assert np.mean([r.lang == r.x.lang_pred for r in out]) > 0.98
    odd = {r.doc_id: r.x for r in docs.select("doc_id", language.identify_language(docs, filters).alias("x")).collect()}
    assert odd[6].lang_pred == odd[7].lang_pred == odd[8].lang_pred == "und" and all(0 <= x.score <= 1 for x in odd.values())
    nothing = language.learn_filters(empty.withColumn("lang", F.lit("aa")))
    assert {r.x.lang_pred for r in table.select(language.identify_language(table, nothing).alias("x")).collect()} == {"und"}


def test_near_vectors_find_planted_groups(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:60] + rng.normal(scale=0.04, size=(60, 16)), np.repeat(centres[:1], 40, axis=0)])
    rows = [(i, v.tolist(), int(i % 2 if i < 300 else (i - 300) % 2 if i < 360 else 0), 5) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1, 5), (1001, [0.0] * 16, 1, 5), (1002, [float("nan")] * 16, 1, 5), (1003, rows[0][1], None, 5), (1004, [1.0, None], 1, 5)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell int"), block=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:400]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.95 * links.sum() and links.sum() > 1600
    assert all(got[i].component_id == 0 and got[i].kept == (i == 0) for i in range(360, 400))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1005))


def test_repeated_vectors_count_each_copy(spark):
    # Two neighbours of 3000 and 2 copies, and one apart; the neighbours' groups are joined by a single link
    near = [1.0, 0.1]
    rows = [(i, [1.0, 0.0], 1) for i in range(10, 3010)] + [(5, near, 1), (9000, near, 1), (7, [0.0, 1.0], 1), (8, [1.0, 0.0], 2), (9, [1.0, 0.0], 2)]
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (3001, 5, i == 5) for i, v, label in rows if label == 1 and i != 7}, 7: (0, 7, True), 8: (1, 8, True), 9: (1, 8, False)}
    nothing = embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))
    assert nothing.count() == 0


def test_near_vectors_miss_few_links_among_many_cells(spark):
    # 12,000 vectors make 14 cells, of which each vector is compared in 3; most pairs are close to the threshold
    rng = np.random.default_rng(12)
    unit = rng.normal(size=(6000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = np.concatenate([unit, unit + rng.normal(scale=0.045, size=unit.shape)])
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(table).select("vec_id", "n_links").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.concatenate([(unit[k : k + 1000] @ unit.T >= 0.98).sum(axis=1) - 1 for k in range(0, len(unit), 1000)])
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= links).all() and links.sum() > 5000 and found.sum() >= 0.995 * links.sum()


def test_personal_data_spans_and_redaction(spark, empty):
    # Invented contact details.
    texts = {
        "mail a.b@mail.example.com, then 10.0.0.255 and 1.2.3.999": "email:5:25,ip:32:42",
        "card 4111 1111 1111 1111 or 4111111111111112": "card:5:24",
        "é +1 (555) 010-9999! x@y": "phone:2:19",
        "": "", None: "", "9" * 30_000: "", "a.b" * 9_000 + "@x" + ".y" * 9_000: f"email:0:{27_000 + 2 + 18_000}",
    }
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = pii.find_personal_data(docs, pii.SpanModel([], {}))
    rows = found.select("row.doc_id", pii.span_list(F.col("base")).alias("spans"), pii.redact(F.col("row.text"), F.col("spans")).alias("clean")).collect()
    assert {r.doc_id: r.spans for r in rows} == dict(enumerate(texts.values()))
    clean = {r.doc_id: r.clean for r in rows}
    assert clean[0] == "mail [EMAIL], then [IP] and 1.2.3.999" and clean[2] == "é [PHONE]! x@y" and clean[4] is None
    assert pii.fit_span_model(empty).thresholds == {}


def test_trees_add_the_cards_that_stand_side_by_side(spark):
    rng = random.Random(10)

    def card(valid: bool) -> str:  # made-up numbers, half of them with a wrong check digit
        body = "4" + "".join(rng.choices("0123456789", k=14))
        total = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(body))
        return body + str((-total + (0 if valid else 3)) % 10)

    rows = [(i, f"{prose(rng, 5)} {card(i % 2 == 0)} {prose(rng, 5)}") for i in range(300)]
    pair = f"{card(True)} {card(True)}"
    docs = spark.createDataFrame([*rows, (999, f"pay {pair} now")], "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs)).select("row.*", "spans", "base").collect()
    added = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found if len(r.spans) > len(r.base)}
    assert added == {999: [(4, 20), (21, 37)]} and re.fullmatch(r"\d{16} \d{16}", pair)
