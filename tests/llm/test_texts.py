"""Languages, page text, benchmark items, fingerprints and pseudonyms. All values are made up."""
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mixrank.llm.decontaminate import find_leaks
from mixrank.llm.fingerprints import compare_texts, fingerprints, likeness
from mixrank.llm.html_text import main_text, minimum_cut
from mixrank.llm.language_id import fit_languages, held_out, identify_languages
from mixrank.llm.pii import check_digit, pseudonymise


def test_held_out_languages(spark, data_root):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), ranks, documents=60).cache()
    found = identify_languages(docs.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull()), model, ranks)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !? \u00bd \u00b2 \u2167",)], "text string")
    assert [(r.lang_pred, r.score) for r in identify_languages(odd, model, ranks).collect()] == [("und", 0.0)] * 3
    assert identify_languages(odd, model.limit(0), ranks).count() == 3


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First   part<br>goes on.<p>Short.
      <aside>See also this long list of other things to read.</aside><p><b>Last</b> part.</article>
      <div id=comments><p>I disagree with all of this, and strongly so.</p></div><form><p>Sign up</form><footer>&copy; me</footer>"""
    assert main_text(page) == "A & B\n\nFirst part goes on.\n\nShort.\n\nLast part."
    assert [main_text(p) for p in (None, "", "<", "<!-- open", "<script>x")][1::2] == ["", ""] and main_text(None) == ""


def test_wrappers_that_mention_boilerplate_keep_their_article():
    part = "This paragraph tells a part of the story in some more words. " * 4
    side = "<div class=sidebar><p>Other things to read in this place.</p></div><div id=comments><article><p>I disagree with it.</p></article></div>"
    for page in (f"<div class='layout with-sidebar'><article><p>{part}</p></article>{side}</div>",
                 f"<div class=has-sidebar><main><div class=content-sidebar-wrap><p>{part}</p></div></main>{side}</div>",
                 f"<form id=page><div class='menu-open'><p>{part}</p></div>{side}</form>"):
        assert main_text(page) == part.strip()


def test_minimum_cut_is_the_cheapest_labelling():
    import itertools
    import random

    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 8)
        prefer = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(labels):
            return sum(max(0, p if not k else -p) for p, k in zip(prefer, labels)) + sum(c for (a, b), c in edges.items() if labels[a] != labels[b])

        assert cost(minimum_cut(prefer, edges)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def test_items_inside_documents(spark):
    item = " ".join(f"w{i}" for i in range(20))
    long = " ".join(f"z{i}" for i in range(3000))
    docs = [(1, f"{long} {item.upper()} {long}"), (2, f"{long} {item[:40]}"), (3, None), (4, ""), (5, "tiny item"), (6, "a tiny item"),
            (None, item), (7, f"{item[:-8]} end"), (7, f"{item[:-8]} end")]
    items = [(10, item), (11, "tiny item"), (12, None), (13, ""), (None, item)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").withColumn("hash", F.lit(1)),
                       spark.createDataFrame(items, "item_id long, text string").withColumn("n", F.lit(1))).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (5, 11), (7, 10)]
    assert {r.doc_id: r.containment for r in found}[1] == 1.0


def test_fingerprints_estimate_likeness():
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:200] + [f"x{i}" for i in range(200)]), "one", "two", "", None]
    a, b, c, one, two, empty, null = fingerprints(pa.array(texts))
    assert a == b and likeness(a, b) == 1 and (empty, null) == ("", "")
    assert likeness(a, c) == pytest.approx(196 / 596, abs=0.1)
    assert likeness(one, two) < 0.1 and likeness(a, empty) == 0 and likeness(empty, null) == 1


def test_pseudonyms_keep_formats_and_links(spark):
    text = ("card 4845168114407329, again 4845 1681 1440 7329; not 4845168114407328; born 1980-02-29 or 29.02.1980, not 1980-02-31; "
            "+1 (743) 555-3824; 97.51.17.173 but 999.51.17.173; Some.One@mail.example.com")
    rows = [(1, text, 7), (2, "again: 4845168114407329 some.one@mail.example.com", 7), (3, None, 7), (4, "", 7), (5, "version 2.0, 300 items", 7)]
    new = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, others long"), "test key").collect()}
    shape = lambda t: re.sub(r"\d+(?=\.)|(?<=\.)\d+", "N", re.sub(r"\S+@\S+", "@", t))
    assert re.sub(r"\d", "9", shape(new[1].text)) == re.sub(r"\d", "9", shape(text))
    cards = re.findall(r"\d{16}", new[1].text)
    assert cards[0] == re.search(r"(\d{4} ){3}\d{4}", new[1].text)[0].replace(" ", "") == re.findall(r"\d{16}", new[2].text)[0] != "4845168114407329"
    assert cards[1] == "4845168114407328" and "1980-02-31" in new[1].text and "999.51.17.173" in new[1].text
    assert not any(v in new[1].text for v in ("1980-02-29", "29.02.1980", "555-3824", " 97.51.17.173", "Some.One"))
    assert new[1].text.split()[-1] == new[2].text.split()[-1]
    assert new[1].n_replaced == 7 and new[1].others == 7
    assert [(new[i].text, new[i].n_replaced) for i in (3, 4, 5)] == [(None, 0), ("", 0), (rows[4][1], 0)]
    assert spark.range(1).select(check_digit(F.lit(cards[0][:-1]))).first()[0] == cards[0][-1]


def test_cards_beside_other_numbers(spark):
    # Made-up card numbers with valid check digits.
    texts = ["4111111111111111 12/27", "4111 1111 1111 1111 123", "ref 12 4111111111111111", "2024 4111-1111-1111-1111", "12 34 567 4111 1111 1111 1111",
             "4111111111111111 4111 1111 1111 1111", "4111111111111111 05.12.2024", "4111111111111111 10.0.0.1", "4111111111111111-12-27"]
    kept = ["1 2 3 4 5 6 7 8 9 10 11 12", "4111 1111 1111 1112 123", "x4111111111111111", "0.4111111111111111"]
    rows = list(enumerate(texts + kept))
    new = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "test key").collect()}
    assert not [new[i].text for i, _ in enumerate(texts) if re.search(r"4111\D?1111\D?1111", new[i].text)]
    assert [new[i].n_replaced for i, _ in enumerate(texts)] == [1, 1, 1, 1, 1, 2, 2, 2, 1]
    assert [new[len(texts) + i].text for i, _ in enumerate(kept)] == kept


def test_texts_of_a_row_are_compared(spark):
    a, b = " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(150, 450))
    rows = [(1, a, b, a), (2, None, a, None), (3, "", "", b), (4, b, a, "x")]
    got = compare_texts(spark.createDataFrame(rows, "doc_id int, own string, near string, far string"), ("own", "near", "far")).collect()
    for row, (doc, *texts) in zip(sorted(got), rows, strict=True):
        prints = fingerprints(pa.array(texts, pa.string()))
        assert tuple(row) == (doc, *prints, likeness(prints[0], prints[1]), likeness(prints[0], prints[2]))
