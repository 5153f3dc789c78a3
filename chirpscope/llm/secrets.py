"""Find secrets and link the parts of multipart credentials, with DataFrame functions only.

Strong patterns are secrets by themselves. A credential can also consist of parts that prove
little alone: an access identifier, a short secret and the endpoint they open. Such weak
candidates are reported only when complementary parts stand close to them in the same text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.llm.tables import written

# Kind, pattern, the group whose length counts, and the least length of a strong finding.
STRONG = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Kind, pattern, and the roles that must stand close for it to count.
WEAK = (
    ("identifier", r"""(?i:access_?key|client|account|user)[_-]?(?i:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}""",
     ("secret",)),
    ("short_secret", r"""(?i:password|passwd|secret|token|api_?key|pwd)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=!-]{6,}""",
     ("identifier",)),
    ("endpoint", r"(?:https?|postgres|mysql|mongodb|redis|ftp|amqp)://[A-Za-z0-9._~:/?#@%&=+-]+", ("identifier", "secret")),
)
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier",
         "short_secret": "secret", "endpoint": "endpoint"}
SCOPE = 400


def _findings(text: Column, number: int, pattern: str, group: int) -> Column:
    """One struct per match: the text since the last match, the match, and the counted part, as lengths."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    rows = F.transform(F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"),
                                    counted.alias("counted")),
                       lambda m: F.struct(F.lit(number).alias("kind"), F.char_length(m["gap"]).alias("gap"),
                                          F.char_length(m["found"]).alias("length"),
                                          F.char_length(m["counted"]).alias("counted")))
    return F.when(F.regexp_like(text, F.lit(pattern)), rows).otherwise(F.array().cast(
        "array<struct<kind:int,gap:int,length:int,counted:int>>"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Locate secrets in every text.

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    numbers of strong findings; ``base_sha256``, the digest of the strong spans written as
    ``kind:start:end`` and joined by commas; and ``spans``, all spans in that form, with the
    weak ones that complementary parts within ``scope`` characters confirm. Places count code
    points and ends are exclusive; spans are sorted by start, then kind. A null text counts
    as empty and gives empty strings of spans. Other columns are ignored.
    """
    patterns = [(kind, pattern, group) for kind, pattern, group, _ in STRONG] + [(k, p, 0) for k, p, _ in WEAK]
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = written(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.concat(*[_findings(body, k, pattern, group) for k, (_, pattern, group) in enumerate(patterns)]).alias("found")),
        "secret-findings")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("found.gap") + F.col("found.length")).over(so_far)
    names = F.array(*[F.lit(kind) for kind, _, _ in patterns])
    parts = (scanned.where(F.size("found") > 0).select("row", F.posexplode("found").alias("at", "found"))
             .withColumn("kind", F.col("found.kind")).withColumn("end", end)
             .select("row", "kind", (F.col("end") - F.col("found.length")).alias("start"), "end",
                     F.col("found.counted").alias("counted"), F.get(names, F.col("kind")).alias("name")))
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(least)) for k, (_, _, _, least) in enumerate(STRONG)], F.lit(0))
    parts = written(parts.where(F.col("counted") >= least), "secret-parts")
    spans = parts.where(F.col("kind") < len(STRONG)).unionByName(_linked(parts, scope))
    text_of = F.concat_ws(":", "name", "start", "end")

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(rows), lambda s: s["span"]), ",")

    entry = F.struct("start", "kind", text_of.alias("span"))
    strong = F.when(F.col("kind") < len(STRONG), entry)
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, (name, _, _, _) in enumerate(STRONG)]
    by_row = spans.groupBy("row").agg(*counts, joined(F.collect_list(strong)).alias("base"),
                                      joined(F.collect_list(entry)).alias("spans"))
    return (scanned.select("doc_id", "row").join(by_row, "row", "left")
            .select("doc_id", *[F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name, *_ in STRONG],
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts with all complementary roles within ``scope`` characters.

    Each text is passed once in order of place. A weak part asks at its end how far the strong
    findings begun before reach, and ``scope`` characters later how far the parts of each role
    do. So parts of any length are compared without pairing them. A part that a strong finding
    overlaps says nothing new.
    """
    def event(point: Column, asks: int) -> Column:
        return F.struct(point.cast("long").alias("point"), F.lit(asks).alias("asks"))

    begins, weak = event(F.col("start"), 0), F.col("kind") >= len(STRONG)
    events = parts.select("*", F.explode(F.when(weak, F.array(
        begins, event(F.col("end") - 1, 1), event(F.col("end") + scope, 2))).otherwise(F.array(begins))).alias("event"))
    so_far = Window.partitionBy("row").orderBy("event").rowsBetween(Window.unboundedPreceding, 0)

    def reach(which: Column) -> Column:
        return F.coalesce(F.max(F.when((F.col("event.asks") == 0) & which, F.col("end"))).over(so_far), F.lit(-scope - 1))

    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("name")]
    reached = {r: reach(role == r) + scope >= F.col("start") for r in sorted({r for *_, needed in WEAK for r in needed})}
    near = F.lit(False)
    for kind, _, needed in WEAK:
        near = near | ((F.col("name") == kind) & reduce(and_, [reached[r] for r in needed]))
    answers = events.withColumn("holds", F.when(F.col("event.asks") == 1, reach(~weak) <= F.col("start")).otherwise(near))
    return (answers.where("event.asks > 0").groupBy(*parts.columns).agg(F.every("holds").alias("holds"))
            .where("holds").drop("holds"))
