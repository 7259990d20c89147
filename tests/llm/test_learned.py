"""Operators that learn, on made-up texts with known answers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import decontamination, language_id, page_text, quality_rules, toxicity


def sentence(pick, syllables, n):
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))


def test_languages_and_odd_texts(spark, nothing):
    pick = random.Random(3)
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ter", "ei"], "cc": ["ção", "lha", "nho", "qui"]}
    rows = [(i, sentence(pick, kinds[k], 40), k) for i, k in enumerate(random.Random(4).choices(list(kinds), k=90))]
    odd = [(100, None, "aa"), (101, "", None), (102, "12 !?", "bb"), (103, rows[0][1] * 200, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.predicted_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", rows[0][2]]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.predicted_languages(nothing, F.lit(True)).count() == 0


def test_phrases_match_a_plain_parse():
    sample, text = "abracadabra banana", "bananabra cadabrax"
    parser = language_id.Parser({"aa": sample})
    phrases, at = 0, 0
    while at < len(text):
        size = max((n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample), default=1)
        phrases, at = phrases + 1, at + size
    assert round(parser.phrases([text])[0][0, 0] * len(text)) == phrases


def test_languages_with_many_letters(spark):
    # made-up scripts: two languages share their frequent letters' number, not the letters
    pick = random.Random(9)
    scripts = {"aa": [chr(0x4E00 + i) for i in range(900)], "bb": [chr(0x6000 + i) for i in range(900)], "cc": ["ka", "to", "mi", "ru"]}
    words = {k: ["".join(pick.choices(v, k=3)) for _ in range(300)] for k, v in scripts.items()}
    rows = [(i, " ".join(pick.choices(words[k], k=60)), k) for i, k in enumerate(pick.choices(list(words), k=90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predicted_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    assert found == {i: k for i, _, k in rows}


def test_samples_come_from_all_texts_and_all_over_them():
    long = "a" * 30_000 + "b" * 30_000 + "c" * 30_000
    found = language_id.sampled_letters([long, "d" * 50, "e" * 70_000])
    assert 39_000 < len(found) <= language_id.SAMPLE_LETTERS
    assert found.count("d") == 50 and all(found.count(c) > 6000 for c in "abc") and found.count("e") > 19_000


def test_pipeline_sets_the_language(spark):
    rows = [(i, "ka to mi ru ka mi " * 5 if i % 2 else "sch ung ter ei ung " * 5, None if i > 30 else "aa" if i % 2 else "bb") for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, "12 !?", "aa"), (98, None, None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert found == {i: "aa" if i % 2 else "bb" for i in range(40)}
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"]: r["lang"] for r in corpus_pipeline.with_language(spark, bare, "").collect()} == dict.fromkeys(range(40))


def test_toxic_words_are_learned_and_unmasked(spark, nothing):
    pick = random.Random(5)
    # "grobnik" stands for an insult
    rows = [(i, sentence(pick, ["ka", "to", "mi", "ru", "se"], 50) + (" grobnik" if i % 4 == 0 else " grobnik berry" if i % 4 == 1 else ""), int(i % 4 == 0)) for i in range(400)]
    odd = [(900, "you Gr0bnіk!", None), (901, None, None), (902, "", None)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows + odd], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, labels, F.lit(True)).collect()}
    assert all(found[i]["predicted"] == x for i, _, x in rows)
    assert [found[i]["predicted"] for i in (900, 901, 902)] == [1, 0, 0]
    assert toxicity.toxicity_scores(nothing, labels, F.lit(True)).count() == 0


def test_harmless_phrases_outlast_many_toxic_ones(spark):
    pick = random.Random(8)
    # "grobnik" stands for an insult; toxic texts hold over 10,000 different phrases around it
    toxic = [" grobnik ".join("".join(pick.choices("abcdefghklmnop", k=7)) for _ in range(6)) for _ in range(1200)]
    clean = ["a grobnik berry"] * 8 + ["plain words"] * 1200
    sample = spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean], "text string, toxic int")
    words, exceptions = toxicity.learned_lexicon(sample, len(toxic), len(clean))
    assert set(words) == {"grobnik"} and set(exceptions) == {"a grobnik", "grobnik berry"}


def test_a_harmless_use_spares_itself_only():
    # "grobnik" stands for an insult
    lexicon = toxicity.Lexicon({"grobnik": 3.0}, {"a grobnik", "grobnik berry"})
    weight = lambda text: round(float(np.expm1(lexicon.features(text)[1])), 6)
    assert [weight(t) for t in ("a grobnik berry", "a grobnik berry and you grobnik", "grobnik grobnik", "", None)] == [0, 3, 6, 0, 0]


def test_short_items_do_not_mark_ordinary_texts(spark):
    rows = [(1, "Yes, it rains."), (2, "yes"), (3, "Say yes or no"), (4, "what is this thing called")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, "Yes"), (8, "what is this thing called?")], "item_id long, text string")
    assert {r["doc_id"]: r["items"] for r in decontamination.contaminated_documents(docs, benchmark).collect()} == {2: [7], 4: [8]}


def test_all_quality_rules_together_keep_the_bound(spark):
    """Each rule alone would reject other good documents; together they stay under the risk."""
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(500)]
    rows, labels = [], []
    for i in range(12000):
        body, good = pick.choices(words, k=60), i % 6 != 0
        for kind in range(3) if not good else [pick.randrange(3)] if pick.random() < 0.05 else []:
            extra = {0: "#*$%", 1: "ABCDEF", 2: ",.;:"}[kind]
            body = [w + extra if pick.random() < 0.5 else w for w in body]
        rows.append((i, " ".join(body)))
        labels.append((i, int(good)))
    docs, marked = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged_documents(docs, marked).collect()}
    good = [kept[i] for i, q in labels if q]
    assert good.count(False) <= quality_rules.RISK * len(good)
    assert sum(not kept[i] for i, q in labels if not q) > 1000


def test_benchmark_items_with_replaced_words(spark, nothing):
    pick = random.Random(6)
    items = [(i, sentence(pick, ["ka", "to", "mi", "ru", "se", "lo"], 30)) for i in range(5)] + [(9, None), (10, "too short")]
    held = items[2][1].split()
    held[7] = held[20] = "changed"
    rows = [(1, "start " + " ".join(held) + " end"), (2, items[0][1].upper()), (3, sentence(pick, ["xa", "yo", "zi"], 300)), (4, None), (5, ""), (6, "too short")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {1: [2], 2: [0], 6: [10]}
    assert decontamination.contaminated_documents(nothing, benchmark).count() == 0


def test_parts_of_long_items_and_short_items(spark):
    # made-up items and texts
    pick = random.Random(10)
    long = sentence(pick, ["ka", "to", "mi", "ru", "se", "lo"], 200).split()
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, "Who wrote the blue book?"), (3, "水是什么颜色")], "item_id long, text string")
    rows = [(1, "so " + " ".join(long[60:140]) + " it goes"), (2, "Quiz: who wrote the blue book? Nobody."), (3, "请问水是什么颜色呢"), (4, "who wrote the red book"), (5, " ".join(long[:8]))]
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r["doc_id"]: r["items"] for r in found.collect()} == {1: [1], 2: [2], 3: [3]}


def test_main_text_by_host_layout(spark):
    page = '<html><body><div class="top-menu"><a href="/">Home</a></div><div class="post p{0}"><h2>Title {0}</h2><p>Body &amp; more\n text {0}<p>Second<br>line</div><div class="comments"><p>{1}</p></div><script>x("</p>")</script></body>'
    rows = [(i, "http://h.example.com/a", page.format(i, "a reader writes " * 9)) for i in range(5)]
    odd = [(10, None, None), (11, "http://h.example.com/b", ""), (12, "x", "plain words"), (13, None, "<p>left <b>open")]
    found = {r["page_id"]: r["text"] for r in page_text.page_texts(spark.createDataFrame(rows + odd, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nBody & more text 3\nSecond line"
    assert [found[i] for i in (10, 11, 12, 13)] == ["", "", "plain words", "left open"]


def test_whole_articles_on_unusual_pages(spark):
    """Made-up pages: names that only mention a sidebar, a form around everything, an article with an inner body."""
    text = "<p>{0} first words of it</p><p>and many more of them after that</p>"
    pages = {
        1: '<body><div class="page has-sidebar">' + text + '</div><div class="sidebar">Links</div></body>',
        2: '<form id="f"><div class="menu">Home</div><div>' + text + "</div></form>",
        3: '<article><h1>Title</h1><p>Lead</p><div class="body">' + text + '</div><div class="comments">Nice!</div></article><div>Imprint</div>',
        4: "<div>" + text + '</div><form><label>Your name</label></form>',
    }
    rows = [(10 * i + k, f"http://h{i}.example.org/{k}", page.format("The")) for i, page in pages.items() for k in range(3)]
    rows += [rows[0], (90, "http://h9.example.org/", "<div>" * 50_000 + "<p>deep down" + "</div>" * 50_000), (91, None, "<article>" + "<p>long</p>" * 50_000)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, path int")
    found = {r["page_id"]: r["text"] for r in page_text.page_texts(table).collect()}
    body = "The first words of it\nand many more of them after that"
    assert [found[10 * i + 1] for i in pages] == [body, body, f"Title\nLead\n{body}", body]
    assert found[90] == "deep down" and found[91] == "\n".join(["long"] * 50_000)
    assert page_text.page_texts(table).count() == len(rows) and page_text.page_texts(table.where("false")).count() == 0


def test_deep_pages_take_little_memory():
    import tracemalloc

    tracemalloc.start()
    page_text.read_page("".join(f"<div><p>{i}" for i in range(50_000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
