"""Operators on documents against brute force, over small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chirpscope.llm import exact_dedup, languages, mixing, ngram_join, packing, secrets, toxicity

WORDS = [f"w{i}" for i in range(300)]
# Column names that operators use inside; they must not clash.
CLASHING = ("row", "size", "set_id", "label", "stems", "features", "position", "component", "document")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, equal ones in another case, odd white space, empty, null and long ones."""
    rng = random.Random(5)
    base = [[rng.choice(WORDS) for _ in range(n)] for n in (3, 5, 12, 60, 60, 400)]
    out = [" ".join(words) for words in base]
    for words in base[2:]:
        for edits in (1, 2, 5):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(WORDS)
            out.append(" ".join(copy))
        out.append(" ".join(words).upper())
    passage = " ".join(base[5][:80])
    out += [passage + " " + " ".join(rng.choice(WORDS) for _ in range(rng.randint(5, 60))) for _ in range(15)]
    return out + [None, "", "  \n", "a <|endoftext|> b<|endoftext|>", "<|endoftext|>\n", "É a\x0bb", "é a\x0bb", "one", "ONE", " ".join(rng.choice(WORDS) for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 4}", *["x"] * len(CLASHING)) for i, text in enumerate(texts)]
    rows.append(rows[1])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    words = words_of(lowered(text))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("block", [192, 2])
def test_near_duplicates_are_those_of_brute_force_also_in_split_cells(docs, texts, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "_SETS_PER_BLOCK", block)
    found = ngram_join.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(texts)


def test_one_document_of_each_near_duplicate_group_stays(docs, texts):
    kept = ngram_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = expected_groups(texts)
    assert Counter(groups[r.doc_id][1] for r in kept.collect()) == Counter({g for _, g in groups.values()})


def test_t_occurrence_finds_what_counting_finds():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, 50).astype(np.uint64)) for _ in range(40)]
    owners, tokens = np.repeat(range(40), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    sizes = np.array([len(s) for s in sets])
    for query in sets:
        want = [j for j, s in enumerate(sets) if 5 * len(np.intersect1d(query, s)) >= 4 * len(np.union1d(query, s))]
        assert list(ngram_join.t_occurrence(query, tokens[order], owners[order], sizes)) == want


def test_linked_groups_of_chains_in_any_order_are_those_of_brute_force():
    rng = random.Random(8)
    # Neighbours in a chain share 90 of 110 hashes and link; sets further apart do not.
    chains = [np.arange(1000 * chain + 10 * i, 1000 * chain + 10 * i + 100, dtype=np.uint64)
              for chain, length in enumerate((2, 3, 5, 9)) for i in range(length)]
    for _ in range(100):
        sets = rng.sample(chains, len(chains))
        chain_of = [int(s[0]) // 1000 for s in sets]
        every = [True] * len(sets)
        assert ngram_join.linked_groups(sets, every, every) == [chain_of.index(c) for c in chain_of]


def test_equal_texts_keep_the_last_document(docs, texts):
    digests = [hashlib.sha256(lowered(t).encode()).hexdigest() for t in [*texts, texts[1]]]
    ids, groups = [*range(len(texts)), 1], defaultdict(list)
    for i, digest in zip(ids, digests):
        groups[digest].append(i)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (i, max(groups[d]), len(groups[d]), d) for i, d in zip(ids, digests))
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(set(digests))
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_chunks_with_one_identifier_but_other_content_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "identifier", lambda chunk: F.left(chunk, F.lit(1)).cast("binary"))  # far too short
    rows = spark.createDataFrame([(1, "one"), (2, "other"), (3, "ONE"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert found == {1: (3, 2), 3: (3, 2), 2: (2, 1), 4: (5, 2), 5: (5, 2)}


def test_recipes_and_chunks_rebuild_every_text(spark, docs, texts):
    store = {bytes(r.chunk_id): r.chunk for r in exact_dedup.chunk_store(docs).collect()}
    rows = spark.createDataFrame([(lowered(t),) for t in texts], "t string")
    for row in rows.select("t", exact_dedup.recipe(rows.t).alias("recipe")).collect():
        assert "".join(store[bytes(i)] for i in row.recipe) == row.t


def test_mix_reaches_its_targets_and_no_document_is_used_too_often(docs, texts):
    found = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter(
        (i, len(words_of(t))) for i, t in [*enumerate(texts), (1, texts[1])])
    by_source = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and 0 <= r.position <= 1
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 and target <= 3 * size for (size, target), taken in by_source.items())
    assert sum(target for _, target in by_source) == pytest.approx(sum(r.size for r in found))
    assert found == mixing.mix_sources(docs.repartition(3)).collect()
    uses = Counter(r.doc_id for r in found for _ in range(r.uses))
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == uses


def test_secret_spans_and_linked_weak_parts(spark):
    # Made-up credentials.
    rows = {
        1: ('É token = "abcdefghijklmnop" AKIAABCDEFGHIJKLMN 0123456789abcdef0', "assign:2:27,access:29:47,hex:48:65"),
        2: ("password: token: abcdefghijklmnop", ""),
        3: ("client_id=web-app\npwd=s3cret!!\nhttps://api.example.com/v1",
            "identifier:0:17,short_secret:18:30,endpoint:31:57"),
        4: ("https://example.com and client_id=alone", ""), 5: (None, ""), 6: ("", ""),
        7: ("client_id=web-app" + " x" * 500 + " pwd=s3cret!!", "")}
    docs = spark.createDataFrame([(k, v[0], "x") for k, v in rows.items()], "doc_id long, text string, kind string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert {k: r.spans for k, r in found.items()} == {k: v[1] for k, v in rows.items()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_weak_parts_are_linked_by_distance_wherever_they_stand(spark):
    # Made-up credentials; the distance from the first part's end to the second's start is at the limit or just over it.
    def text(offset, first, gap, last):
        return "." * offset + first + " " * gap + last

    long_url = "https://example.com/" + "x/" * 500
    pairs = [("client_id=web-app", "pwd=s3cret!!"), ("pwd=s3cret!!", "client_id=web-app"), (long_url, "client_id=web-app pwd=s3cret!!")]
    cases = [(offset, *pair, gap) for offset in range(401) for pair in pairs for gap in (380, 400, 401)]
    docs = spark.createDataFrame([(i, text(offset, first, gap, last)) for i, (offset, first, last, gap) in enumerate(cases)],
                                 "doc_id long, text string")
    found = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in secrets.find_secrets(docs).collect()}
    for i, (_, first, _, gap) in enumerate(cases):
        if first == long_url:  # the secret stands 18 characters behind the identifier
            want = ["identifier", "short_secret"] if gap > 382 else ["endpoint", "identifier", "short_secret"]
        else:
            want = [] if gap > 400 else ["identifier", "short_secret"]
        assert sorted(found[i]) == want, cases[i]


def test_a_weak_part_that_a_strong_finding_overlaps_anywhere_is_not_reported(spark):
    # Made-up credentials; the strong finding stands at the end of a long address.
    text = "https://example.com/" + "x/" * 600 + "0123456789abcdef client_id=web-app"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.spans == "hex:1220:1236,identifier:1237:1254"


def test_packing_follows_the_training_order_over_many_files(spark, tmp_path):
    # Later files are larger, and a scan would begin with them.
    rows = [(i, " ".join(random.Random(i).choices(WORDS, k=50 * (1 + i // 100)))) for i in range(800)]
    table = str(tmp_path / "mixed")
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few rows make several tasks
    try:
        packed = corpus_pipeline.pack(spark, spark.read.parquet(table), "").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = defaultdict(list)
    for r in packed:
        tasks[r.sequence_id >> 40].append(r.doc_id)
    stretches = [(min(ids), max(ids)) for _, ids in sorted(tasks.items())]
    assert len(stretches) > 1 and {r.doc_id for r in packed} == set(range(800))
    assert all(before[1] < after[0] for before, after in itertools.pairwise(stretches))


def test_packed_pieces_give_every_token_back(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=128, keep_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 and r.length == len(r.ids)
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [k for _, part in sorted(pieces[i].items()) for k in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sum(sum(n for _, n in parts) < 128 for parts in sequences.values()) <= docs.rdd.getNumPartitions()


def test_fullest_window_is_that_of_brute_force():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        waiting = [[None] * lengths.count(k) for k in range(61)]
        chosen = packing.fullest(waiting, 60)
        best = max(s for n in range(9) for c in itertools.combinations(lengths, n) if (s := sum(c)) <= 60)
        assert sum(k * v for k, v in chosen.items()) == best
        assert all(v <= len(waiting[k]) for k, v in chosen.items())


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    speech = {"aa": ["tala", "mora", "sintu", "kelo"], "bb": ["grosch", "wurm", "feld", "zwick"]}  # made-up languages

    def text(lang, n):
        return " ".join(rng.choice(speech[lang]) for _ in range(n))

    known = spark.createDataFrame([(i, text(lang, 50), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, "x", None)],
                                  "doc_id long, text string, lang string")
    learned = languages.learn_dictionaries(known)
    asked = spark.createDataFrame([(1, text("aa", 30)), (2, text("bb", 3000)), (3, None), (4, ""), (5, "12 34!")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify_languages(asked, learned).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].rejected and not found[2].rejected


def test_every_sampled_text_has_its_share_of_a_dictionary(spark):
    rows = [(i, f"word{chr(97 + i)} " * 2000, "aa") for i in range(10)] + [(10, "short", "aa")]
    learned = languages.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"), dictionary_bytes=1000)
    assert len(learned["aa"]) <= 1000 and b"short" in learned["aa"]
    assert all(learned["aa"].count(b"word" + bytes([97 + i])) >= 14 for i in range(10))


def test_toxic_stems_are_learned_from_labels(spark):
    rng = random.Random(4)
    # Made-up texts; "zork" plus an ending is this test's insult.
    rows = [(i, " ".join(rng.choice(WORDS) + "abc" for _ in range(20)) + (f" zork{rng.choice('abcdef')}" if i % 5 == 0 else ""),
             int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert found == {**{i: y for i, _, y in rows}, 900: 0, 901: 0}
    assert toxicity.without_toxic(docs, model).count() == docs.count() - 80


def test_toxicity_without_labels_follows_known_insults(spark):
    docs = spark.createDataFrame([(1, "What an idiot."), (2, "A fine day."), (3, None), (2, "A fine day.")], "doc_id long, text string")
    for labels in ([], [(2, 0)], [(2, None)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        found = toxicity.score_toxicity(docs, model).collect()
        assert sorted((r.doc_id, r.predicted) for r in found) == [(1, 1), (2, 0), (2, 0), (3, 0)]
    assert toxicity.learn_toxicity(docs.where("false"), spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))


def test_pipeline_of_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert not languages.learn_dictionaries(none)
    for result in (ngram_join.near_duplicates(none), exact_dedup.exact_duplicates(none), mixing.mix_sources(none),
                   secrets.find_secrets(none), packing.pack_documents(none), languages.identify_languages(none, {})):
        assert result.count() == 0
