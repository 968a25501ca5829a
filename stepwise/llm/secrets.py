"""Secret scan whose verdict rests on who else in the corpus holds the same value.

Candidate values are hashed and counted by distinct repositories and owners over the
whole corpus.  A value that many owners hold is a copied example (documentation keys,
test fixtures); one that a single owner holds looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import cut, map_slices, unused

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Long unbroken runs: candidates that no known format or assignment marks.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}")
_SPAN = "array<struct<start:int,end:int,kind:int,value:bigint>>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Marked spans (start, end, kind, value) in text order, ends exclusive."""
    found = [(m.start(), m.end(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def find_opaque(text: str, marked: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Unmarked runs that look random: mixed character classes and high entropy."""
    found = []
    for m in OPAQUE.finditer(text):
        value = m[0]
        classes = bool(re.search("[a-z]", value)) + bool(re.search("[A-Z]", value)) + bool(re.search("[0-9]", value))
        if classes == 3 and _entropy(value) >= 3.5 and not any(s < m.end() and m.start() < e for s, e, _, _ in marked):
            found.append((m.start(), m.end(), 3, value))
    return found


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def spell(spans) -> str:
    """Spans as ``kind:start:end``, by start and then kind, comma-joined."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted((s, k, e) for s, e, k, *_ in spans))


def _scan():
    def apply(ids, repos, owners, texts):
        spans = []
        for text in texts:
            marked = find_spans(text)
            spans.append([
                {"start": s, "end": e, "kind": k, "value": int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)}
                for s, e, k, v in marked + find_opaque(text, marked)
            ])
        return ids, repos, owners, spans

    return apply


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", copied_owners: int = 3) -> DataFrame:
    """One row per document: ``id``, ``spans`` (start, end, kind number, live flag).

    A value counts as a copied example once ``copied_owners`` distinct owners hold it in
    as many distinct repositories; every other value is live.  Marked spans (``assign``,
    ``access``, ``hex``) are always listed; unmarked ``opaque`` runs only when live.
    Null texts have no spans; a null owner or repository counts as one more owner or
    repository; repeated rows give repeated results; other columns are not read.
    """
    rows = docs.select(
        docs[id_col].alias("id"), docs[repo_col].cast("string").alias("repo"), docs[owner_col].cast("string").alias("owner"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = cut(
        map_slices(rows, _scan, f"id {id_type}, repo string, owner string, spans {_SPAN}")
        .withColumn("row", F.monotonically_increasing_id())
    )
    seen = scanned.select(
        "row", F.xxhash64(F.coalesce("repo", F.lit("\0"))).alias("repo"), F.xxhash64(F.coalesce("owner", F.lit("\0"))).alias("owner"),
        F.explode("spans").alias("span"),
    )
    value = F.col("span.value").alias("value")
    copied = None
    for who in ("owner", "repo"):
        many = seen.select(value, who).distinct().groupBy("value").count().where(F.col("count") >= copied_owners).select("value")
        copied = many if copied is None else copied.join(many, "value", "left_semi")
    examples = (
        seen.select("row", value).distinct().join(copied, "value", "left_semi")
        .groupBy("row").agg(F.collect_set("value").alias("examples"))
    )
    live = ~F.coalesce(F.array_contains("examples", F.col("span.value")), F.lit(False))
    flagged = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        (~F.coalesce(F.array_contains("examples", s["value"]), F.lit(False))).alias("live"),
    ))
    return scanned.join(examples, "row", "left").select(
        "id", F.filter(flagged, lambda s: (s["kind"] < 3) | s["live"]).alias("spans")
    )


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with the text of every live secret replaced by ``[secret]``.

    Copied examples and all other text stay.  Rows that share an id are masked with the
    spans found in each one's own text.
    """
    key, found = unused(docs, "text_key"), unused(docs, "spans")
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    holders = (
        scan_secrets(keyed, key, text_col, **options).withColumn("spans", F.filter("spans", lambda s: s["live"])).where(F.size("spans") > 0)
        .groupBy(F.col("id").alias(key)).agg(F.first("spans").alias(found))
    )

    @F.pandas_udf("string")
    def masked(texts, spans):
        return texts.combine(spans, lambda t, s: t if s is None or t is None else _mask(t, s))

    text = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(masked(text_col, found))
    return keyed.join(holders, key, "left").withColumn(text_col, text).select(docs.columns)


def _mask(text: str, spans) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] >= at:
            out += [text[at:s["start"]], "[secret]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """Counts and spans per document, with digests: doc_id, n_assign, n_access, n_hex,
    base_sha256 (marked spans), spans (all listed), n_live."""
    spans = scan_secrets(docs, **options)
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"])))
    text = lambda keep: F.array_join(F.transform(F.filter(ordered, keep), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return spans.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(text(lambda s: s["kind"] < 3), 256).alias("base_sha256"), text(lambda s: s["kind"] >= 0).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
