"""Operators on texts against plain statements of their rules, on small made-up rows."""

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import language_spans, mixture, near_duplicates, personal_data, phrase_index, shard_slots

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty and null texts, one long text, ties, repeated rows and null columns."""
    base = " ".join(WORDS[:120])
    near = [" ".join(["X" if i == k else w for i, w in enumerate(WORDS[:120])]) for k in (3, 60, 110)]
    texts = [base, base.upper(), *near, None, "", " \n\t ", "one two", "One Two", " ".join(WORDS * 50), "été 你好 a b c d"]
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}", 1) for i, text in enumerate(texts)]
    rows += [rows[0], (None, base, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect() if r.doc_id is not None}
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), parent[r.doc_id], parent[r.doc_id] == r.doc_id)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    rows = []
    for i in range(40):  # one changed word replaces 5 of 46 to 51 shingles: similarity 0.80 to 0.82
        words = [f"t{i}x{n}" for n in range(50 + i % 6)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(["changed" if n == 20 else w for n, w in enumerate(words)]))]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 80, 2))


def test_phrases_equal_brute_force(spark, docs):
    items = spark.createDataFrame(
        [(1, " ".join(WORDS[20:40])), (2, "ONE two"), (10, " ".join(WORDS[20:33])), (3, None), (4, "!?"), (None, "a b c")],
        "item_id long, text string",
    )
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = collections.defaultdict(set)
    for item in items.collect():
        words = word.findall(lower(item.text))
        for at in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[at : at + 10])].add(item.item_id)
    expected = []
    for row in docs.collect():
        words, hit, found = word.findall(lower(row.text)), set(), set()
        for phrase, owners in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found |= owners - {None}
        expected.append((row.doc_id, len(words), len(hit), sorted(map(str, found))))
    got = phrase_index.search_index(phrase_index.build_index(docs), items)
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in got.collect())


def test_proximity_matches_allow_displaced_words(spark):
    docs = spark.createDataFrame([(1, "a b x c d e f g h i j"), (2, "a b x x x c d e f g h i j")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f g h i j")], "item_id long, text string")
    got = {r.doc_id: r for r in phrase_index.search_index(phrase_index.build_index(docs), items).collect()}
    assert got[1].near_items == ["7"] and got[1].items == []
    assert got[2].near_items == []


def test_shards_are_even_and_versions_move_few_slots(spark, docs, tmp_path):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 97).cast("int")).alias("text"))
    path = str(tmp_path / "map")
    got = shard_slots.assign_shards(many, path, shards=4).toPandas()
    loads = got.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 200
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    before = shard_slots.read_map(spark, path)
    again = shard_slots.assign_shards(many.where("doc_id < 4900"), path, shards=4)
    assert again.count() == 4900
    after = shard_slots.read_map(spark, path)
    assert sum(before[s] != after[s] for s in before) < 400
    odd = shard_slots.assign_shards(docs, str(tmp_path / "odd"), shards=3)
    assert odd.count() == docs.count()
    assert {r.text_crc32 for r in odd.where("size = 1").collect()} == {0}


def test_languages_of_held_out_and_mixed_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_spans.learn_languages(table.where(~language_spans.held_out()))
    labels = language_spans.label_languages(table, model).join(table.where(language_spans.held_out()), "doc_id")
    assert labels.where("lang_pred = lang").count() >= 0.98 * labels.count()
    one, two = (table.where(f"lang = '{x}' and n_chars between 1500 and 3000").first().text for x in ("en", "de"))
    rows = spark.createDataFrame([(1, f"{one} {two}"), (2, None), (3, ""), (4, "12 %&")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_spans.label_languages(rows, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de"]
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4))


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@c.example.org, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, +1 (377) 555-0271; call (377) 555-0271 now"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain words in 2024")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in got[1].spans.split(","))]
    assert spans == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (377) 555-0271"), ("phone", "(377) 555-0271"),
    ]
    assert (got[1].n_phone, got[1].n_added) == (1, 1)
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_spaced_dotted_and_spelt_out_data_is_found(spark):
    # Numbers and addresses are made up for the test.
    found = {
        "you can call me on 646 555 0199 tomorrow": "646 555 0199",
        "office 718.555.0133, ask for Ann": "718.555.0133",
        "mon tel est le 07 98 76 54 32 merci": "07 98 76 54 32",
        "please mail peter at company dot org today": "peter at company dot org",
        "we sat at noon on the 12 red chairs": None,
        "years 1999 2000 2001 2002": None,
    }
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        text, part = list(found.items())[r.doc_id]
        spans = [text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in r.spans.split(",") if s]
        assert spans == ([part] if part else [])


def test_budgets_pass_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "domain string, lang string, tokens long")
    got = mixture.leaf_budgets(leaves, ["domain", "lang"], {}, 400, 1).collect()
    assert {(r.domain, r.lang): r.budget for r in got} == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}


def test_mixture_meets_budgets_and_repeats_scarce_sources(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") < 400, "few").otherwise("many").alias("source")
    )
    got = mixture.mix_sources(docs, ["source"], {}, total=6000).groupBy("source").agg(F.count("*").alias("n"), F.max("epoch").alias("e"))
    assert {r.source: (r.n, r.e) for r in got.collect()} == {"few": (1000, 2), "many": (1000, 0)}


def test_small_sources_of_uneven_texts_meet_their_budgets(spark):
    sizes = {(leaf, i): 5 + (37 * i + 11 * leaf) % 90 for leaf in range(30) for i in range(12)}
    rows = [(100 * leaf + i, " ".join(["word"] * n), f"s{leaf}") for (leaf, i), n in sizes.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = sum(sizes.values()) // 2
    leaves = docs.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("tokens"))
    budgets = {r.source: r.budget for r in mixture.leaf_budgets(leaves, ["source"], {}, total, 4).collect()}
    got = collections.Counter()
    for r in mixture.mix_sources(docs, ["source"], {}, total=total).collect():
        got[r.source] += len(r.text.split())
    for source, budget in budgets.items():
        longest = max(n for (leaf, _), n in sizes.items() if f"s{leaf}" == source)
        assert abs(got[source] - budget) <= longest / 2


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_more_languages_than_a_byte_can_number():
    scores = np.zeros((6, 300), np.float32)
    scores[:3, 135], scores[3:, 290] = 50, 50
    assert language_spans.decode(scores, np.array([0, 6])).tolist() == [135] * 3 + [290] * 3


def test_proximity_matches_belong_to_the_document_of_their_words(spark):
    docs = spark.createDataFrame([(1, "zzz yyy"), (2, "a b c d e f g h j i")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f g h i j")], "item_id long, text string")
    got = {r.doc_id: r.near_items for r in phrase_index.search_index(phrase_index.build_index(docs), items).collect()}
    assert got == {1: [], 2: ["7"]}
