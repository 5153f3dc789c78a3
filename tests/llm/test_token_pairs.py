"""Links between the ids of two tokenizers against a plain count over small texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from chirpscope.llm import token_pairs


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: common and odd words, special tokens written out, characters of many bytes, long runs."""
    rng = random.Random(3)
    words = ["the", "Hello", "world", "naïve", "1234567", "<|endoftext|>", "</s>", "漢字", "🙂", "tokenization", "\n", "\t", " ", "#!/bin", "don't"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "   ", "a▁b", "x", "\r\n", " lead", "trail ", "é" * 300, " " * 5000, "ab" * 20_000, "🙂" * 500]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def expected(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    documents, links, docs_of = [], [], defaultdict(set)
    for number, (doc_id, text, *_) in enumerate(rows):
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in token) for token in a.tokens] if text else []
        pieces = [second.id_to_piece(k) for k in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            documents.append((doc_id, 0, 0, 0, ""))
            links.append(Counter())
            continue
        ends = [set(), set()]
        for side, parts in enumerate((a_bytes, b_bytes)):
            at = 0
            for part in parts:
                at += len(part)
                ends[side].add(at)
        cuts = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in cuts]
        for side, (ids, parts) in enumerate(((a.ids, a_bytes), (b, b_bytes))):
            at = group = 0
            for k, part in zip(ids, parts):
                groups[group][side].append(k)
                at += len(part)
                group += at == cuts[group]
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        documents.append((doc_id, len(a.ids), len(b), len(groups), hashlib.sha256(shown.encode()).hexdigest()))
        links.append(Counter((x, y) for xs, ys in groups for x in xs for y in ys))
        for pair in links[-1]:
            docs_of[pair].add(number)
    count = {pair: len(held) for pair, held in docs_of.items()}
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    scores = [(doc_id, n_a, n_b, n_groups, sum(found.values()), sum(t for p, t in found.items() if count[p] == highest[p[0]]),
               sum(t * count[p] for p, t in found.items()), digest)
              for (doc_id, n_a, n_b, n_groups, digest), found in zip(documents, links)]
    total = sum(links, Counter())
    return sorted(scores), sorted((a, b, n, total[a, b], n == highest[a]) for (a, b), n in count.items())


@pytest.mark.parametrize("partitions,chunk_bytes", [(1, 8 << 20), (3, 100)])
def test_links_equal_a_plain_count(spark, rows, expected, partitions, chunk_bytes, monkeypatch):
    monkeypatch.setattr(token_pairs, "_CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, chunk int").repartition(partitions)
    scores, pairs = token_pairs.align_tokenizers(docs)
    assert sorted(map(tuple, scores.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                           "groups_sha256").collect())) == expected[0]
    assert sorted(map(tuple, pairs.select("a", "b", "documents", "links", "best").collect())) == expected[1]


def test_no_documents(spark):
    scores, pairs = token_pairs.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))
    assert scores.collect() == pairs.collect() == []


def test_many_links_in_one_group_are_counted_in_parts(rows, spark, expected, monkeypatch):
    monkeypatch.setattr(token_pairs, "_LINKS_AT_ONCE", 7)
    aligned = token_pairs._aligner(None, None)
    monkeypatch.setattr(token_pairs, "TaskContext", type("Task", (), {"get": staticmethod(lambda: type("T", (), {"partitionId": lambda _: 0})())}))
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": pa.array([r[1] for r in rows], pa.string())})
    found = [row for out in aligned([batch]) for row in out.to_pylist()]
    got = sorted((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) for r in found if r["number"] is not None)
    assert got == sorted((*row[:5], row[7]) for row in expected[0])
    assert sum(r["documents"] for r in found if r["plane"] == 0) == sum(row[2] for row in expected[1])
