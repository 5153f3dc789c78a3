"""Secrets and source targets against plain versions, over random rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from chirpscope.llm import mixing, secrets

BASE = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def test_strong_findings_are_those_of_a_plain_search(spark):
    # Made-up fragments of credentials, joined at random.
    rng = random.Random(8)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "secret", "=", " : ", '"', "'", " ", "\n", "é", "🙂", "AKIA", "ABCDEFGHIJ0123", "AKIAAKIA",
             "0123456789abcdef", "abcdef", "0a1b2c3d", "x.y-z/=", "longvalue12345", "=" * 12, "-", "ſecret=abcdefghijklmn", "K"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, ""]
    found = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(BASE.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        shown = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        r = found[i]
        assert r["base_sha256"] == hashlib.sha256(shown.encode()).hexdigest(), (text, shown, r["spans"])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[2] == kind for s in spans) for kind in BASE]
        assert set(filter(None, shown.split(","))) <= set(r["spans"].split(","))


@pytest.mark.parametrize("seed", range(3))
def test_source_targets_are_those_of_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    sources = ["b", "a", "É", "Z", None, "", "zz"]
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.7)))[:4000], rng.choice(sources[:rng.randint(1, 7)])) for i in range(300)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    targets, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if share * weight[s] > 3 * sizes[s]}
        for source in over or open_sources:
            targets[source] = 3.0 * sizes[source] if over else share * weight[source]
        left -= sum(targets[s] for s in over)
        open_sources = open_sources - over if over else set()
    taken, found = defaultdict(int), mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source_of = {i: source for i, _, source in rows}
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        taken[source] += r["taken"]
    assert len(found) == 300 and all(abs(taken[s] - targets[s]) <= 1 for s in order)
