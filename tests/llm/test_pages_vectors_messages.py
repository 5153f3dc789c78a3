"""Page extraction, vector groups and quotation links over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from chirpscope.llm import components
from chirpscope.llm.components import connected_components
from chirpscope.llm.html_text import extract_main_text, text_blocks
from chirpscope.llm.quotations import link_quotations
from chirpscope.llm.tables import written
from chirpscope.llm.vector_dedup import near_duplicate_vectors
from chirpscope.llm.vector_graph import VectorGraph


def test_article_text_without_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><a href=/>Home</a></header>
    <div class='cookie-banner'>We use cookies &amp; more.</div><article><h1>A &lt;b&gt; title</h1><p>First<br>line &amp;amp; more.
    <p>Second <b>bold</b> line.</p><div class="ad">Buy now, it is cheap.</div></article><form>Name</form>
    <section id="comments"><p>Nice text, thank you for it.</p></section><footer>Imprint</footer>"""
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<!-- open <p>x"), (5, "u", "<p>Plain &unknown; text"), (1, "u", page)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A <b> title\n\nFirst line &amp; more.\n\nSecond bold line."
    assert [(r.page_id, r.text) for r in found] == [(1, text), (2, ""), (3, ""), (4, ""), (5, "Plain &unknown; text"), (1, text)]
    assert all(r.n_chars == len(r.text) for r in found)


def test_deep_pages_and_closed_icons(spark):
    from time import process_time

    page = "<article><h1>A title</h1><svg class=icon/><p>Some words of the article that follow the icon.</p></article>"
    deep = "<div>" * 40_000 + "<p>Deep down there are some plain words to read.</p>"
    start = process_time()
    blocks = text_blocks(deep + "</div>" * 40_000)
    assert process_time() - start < 5 and [text for text, *_ in blocks] == ["Deep down there are some plain words to read."]
    rows = [(1, page, "t"), (1, page, "t")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string").selectExpr("*", "'u' url")).collect()
    assert [r.text for r in found] == ["A title\n\nSome words of the article that follow the icon."] * 2
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("shard_size", [10_000, 60])
def test_vector_links_are_those_of_brute_force(spark, shard_size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0.05, 0.2, 0.25, 0.3)] + [rng.normal(size=(80, 16))])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1),
           (904, rows[0][1], None), (905, [1.0, 2.0], 1), (906, [], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"),
                                   shard_size=shard_size, recall=1.0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    want = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(rows))} | {i: (0, i) for i, *_ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("foreign", [False, True])
def test_audit_widens_the_beam_when_a_few_rare_links_are_missed(foreign, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(256, 32))
    vectors[:13] = vectors[13:26] + 0.01 * rng.normal(size=(13, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = VectorGraph(vectors)

    def within(queries, threshold, beam):
        """A search that misses two links unless the beam is at least 64."""
        query, near = np.nonzero(queries @ vectors.T >= threshold)
        missed = np.flatnonzero((queries[query] != vectors[near]).any(axis=1))[:2 if beam < 64 else 0]
        return np.delete(query, missed), np.delete(near, missed), np.zeros(0, dtype=np.int64)

    monkeypatch.setattr(graph, "within", within)
    queries = vectors[:13] + 0.001 if foreign else None
    assert graph.audited_beam(0.93, 0.99, queries) == 64


@pytest.mark.parametrize("shard_size", [10_000, 700])
def test_many_equal_and_many_close_vectors(spark, shard_size):
    rng = np.random.default_rng(4)
    equal, centre, apart = rng.normal(size=16), rng.normal(size=16), rng.normal(size=(50, 16))
    vectors = [equal] * 3000 + list(centre + 0.02 * rng.normal(size=(600, 16))) + list(apart)
    rows = [(i, [float(x) for x in v], "a", "x", 1) for i, v in enumerate(vectors)]
    rows += [rows[0], rows[3100], rows[3100], rows[3649]]  # repeated rows are the same vectors
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, near string, shard int")
    found = near_duplicate_vectors(docs, shard_size=shard_size).collect()
    assert len(found) == len(rows)
    unit = apart / np.linalg.norm(apart, axis=1, keepdims=True)
    assert (unit @ unit.T >= 0.93).sum() == 50
    for r in found:
        assert (r.n_links, r.component_id) == ((2999, 0) if r.vec_id < 3000 else (599, 3000) if r.vec_id < 3600 else (0, r.vec_id))
    assert near_duplicate_vectors(docs.where("false")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("step", [1, -1])
def test_long_chains_take_few_passes(spark, step, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "written", lambda df, name: tables.append(name) or written(df, name))
    nodes = list(range(1000))[::step]
    found = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1000), 0)
    assert tables.count("hooks") <= 20


def test_replies_follow_their_quotes(spark):
    rows = [(1, "Hello all.\n\nWhat about lunch?"), (2, "Ann wrote:\n> What about  lunch?\n\nYes"),
            (3, "Ben wrote:\n> Yes\n>> What about lunch?\n\nGood."), (4, None), (5, "Hello all."), (6, "> never written\nHm")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [tuple(r) for r in found] == [
        (1, 1, None, rows[0][1]), (1, 2, 1, "Yes"), (1, 3, 2, "Good."), (4, 4, None, ""), (5, 5, None, "Hello all."), (6, 6, None, "Hm")]


def test_a_reply_follows_the_latest_writer_that_fits_all_it_quotes(spark):
    # Made-up mails; many messages hold the same short texts.
    rows = [(1, "Lunch?"), (2, "> Lunch?\nYes"), (3, "Tea?"), (4, "> Tea?\nYes"), (5, "> Yes\n>> Lunch?\nGood."), (6, "> Yes\nFine."),
            (7, "Yes\n\nThanks"), (8, "Thanks"), (9, "> Yes\n>\n> Thanks\nWelcome."), (10, "Yes"), (11, "> Yes\nSo be it."),
            (12, "Ann wrote:\n> Ben wrote:\n>> Lunch?\n> Yes\nWhere?")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == {
        1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: None, 8: None, 9: 7, 10: None, 11: 10, 12: 2}


def test_own_lines_before_a_quote_stay(spark):
    # Made-up mails.
    rows = [(1, "Lunch?"), (2, "I have two objections:\n> Lunch?\nIt is late."), (3, "On Monday, " + "x" * 300 + " wrote:\n> Lunch?\nNo."),
            (3, "Hm"), (None, "> Lunch?")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.message_id or 0, r.reply_to, r.text) for r in found if r.text != "Hm") == [
        (0, None, ""), (1, None, "Lunch?"), (2, 1, "I have two objections:\nIt is late."), (3, 1, "No.")]
    assert link_quotations(spark.createDataFrame([], "message_id long, text string, reply_to int, key int")).count() == 0


def test_a_reply_to_a_missing_message_follows_its_deeper_quotes(spark):
    # Made-up mails; the one that asked for the time is missing.
    rows = [(1, "Lunch on Monday?"), (3, "> At what time?\n>> Lunch on Monday?\nAt noon."), (4, "> At noon.\n>> At what time?\n>>> Lunch on Monday?\nFine.")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.message_id, r.reply_to) for r in found] == [(1, 1, None), (1, 3, 1), (1, 4, 3)]


def test_writers_of_a_common_text_are_found_over_many_tasks(spark):
    # Made-up mails: hundreds write or quote one text, with long runs of either.
    rows = [(i, "Yes" if i % 100 in (3, 4, 50) and not 300 < i < 600 else f"> Yes\nAnswer {i}") for i in range(1000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few rows make several tasks
    try:
        found = {r.message_id: r.reply_to for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    latest = None
    for i, text in rows:
        assert found[i] == (None if text == "Yes" else latest)
        latest = i if text == "Yes" else latest
