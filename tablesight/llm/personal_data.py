"""Personal data in texts, found by exact patterns and by labelers whose reliability is learned.

Everything runs as column expressions. Patterns of fixed meaning (e-mail addresses, IPv4 addresses,
payment cards, international phone numbers) always count. Wider candidates, such as card numbers with a
wrong check digit, local phone numbers, spelled-out addresses and secrets, are voted on by labelers
(format, word lists, check digit, words nearby). Expectation-maximisation over the counts
of each combination of votes estimates how far each labeler can be trusted, and a logistic classifier
fitted to the outcome decides.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.sources.tables import read_table

_LOCAL = "A-Za-z0-9._%+-"
#: Start only where a longer match can't have begun, so that long runs of letters or digits are read once.
BASE_PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*BASE_PATTERNS, "secret"]
#: A text without these characters or words can't hold a match, which is much faster to see.
_NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]", "wide": r"[0-9@]|[\[(]at[\])]|(?i:token|password|passwd|secret|api[_-]?key)"}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

_SECRET = r"(?i:(?<![A-Za-z])(?:token|password|passwd|secret|api[_-]?key)\s?[:=]\s?\"?[A-Za-z0-9+/_-]{8,}+\"?)"
_SPELLED_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64}+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,64}+){1,8}+"
_CARD_LIKE = r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
_LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
CANDIDATES = "|".join([_SECRET, BASE_PATTERNS["email"], _SPELLED_EMAIL, BASE_PATTERNS["ip"], r"\+[0-9][ ().0-9-]{6,18}[0-9](?![0-9])", _CARD_LIKE, _LOCAL_PHONE])

LABELERS = ("format", "listed", "checked", "nearby")
_DOMAINS = r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk)$"
_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"
_CUES = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|iban|account|address|login|user|password|key|\bip\b)[^.]{0,20}$"
_CONTEXT = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _located(text: Column, hits: Column, pattern: str) -> Column:
    """Array of (start, end, hit, before) for the matches ``hits`` of ``pattern``, in code points."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("hit"), F.right(gap, F.lit(_CONTEXT)).alias("before")))
    empty = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        one = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["hit"].alias("hit"), x["before"].alias("before"))
        return F.struct((start + x["size"]).alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), place, lambda done: done["found"])
    return F.when(F.size(hits) > 0, located).otherwise(empty)


def _holds(kind: str, hit: Column) -> Column:
    """Whether a match of a base pattern is what it looks like."""
    size = F.length(_digits(hit))
    return {"email": F.lit(True), "ip": hit.rlike(_OCTETS), "card": F.call_function("luhn_check", _digits(hit)), "phone": (size >= 8) & (size <= 15)}[kind]


def _kind(hit: Column) -> Column:
    cases = F.when(hit.rlike("^" + _SECRET), "secret").when(hit.rlike(r"@|[\[(]at[\])]"), "email").when(hit.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip")
    return cases.when(hit.rlike(r"^[0-9 -]+$") & (F.length(_digits(hit)) >= 13), "card").otherwise("phone")


def _vote(yes: Column) -> Column:
    return F.when(yes, 1).otherwise(-1)


def _votes(kind: Column, x: Column) -> Column:
    """What each labeler says of a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    hit, size = x["hit"], F.length(_digits(x["hit"]))
    by_format = F.when(kind == "card", _vote(size.between(13, 19))).when(kind == "phone", _vote(size.between(8, 15))).when(kind == "ip", _vote(hit.rlike(_OCTETS))).when(kind == "email", _vote(hit.rlike(r"[A-Za-z0-9]@|[\[(]at[\])]"))).otherwise(_vote(F.length(hit) >= 20))
    listed = F.when(kind == "email", _vote(hit.rlike(_DOMAINS))).when(kind == "card", _vote(_digits(hit).rlike(_ISSUERS))).otherwise(0)
    checked = F.when(kind == "card", _vote(F.call_function("luhn_check", _digits(hit)))).when(kind == "secret", _vote(hit.rlike("[=:].*[0-9]"))).otherwise(0)
    return F.array(by_format, listed, checked, F.when(x["before"].rlike(_CUES), 1).otherwise(0))


def _base_spans(kind: str) -> Column:
    """(kind, start, end) of the matches of a base pattern that hold."""
    found = _located(F.col("_text"), F.col(f"_{kind}"), BASE_PATTERNS[kind])
    right = F.filter(found, lambda x: _holds(kind, x["hit"]))
    return F.transform(right, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _marked(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` as a struct ``row``, with the base spans ``_base`` and the candidates ``_wide``."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("_text"))
    none = F.array().cast("array<string>")
    hits = {k: F.when(F.col("_text").rlike(_NEEDED[k]), F.regexp_extract_all("_text", F.lit(p), F.lit(0))).otherwise(none) for k, p in {**BASE_PATTERNS, "wide": CANDIDATES}.items()}
    rows = rows.select("row", "_text", *[h.alias(f"_{k}") for k, h in hits.items()])
    base = [_base_spans(kind) for kind in BASE_PATTERNS]
    wide = F.transform(_located(F.col("_text"), F.col("_wide"), CANDIDATES), lambda x: F.struct(_kind(x["hit"]).alias("kind"), x.alias("at")))
    wide = F.transform(wide, lambda c: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int").alias("kind"), c["at"]["start"].alias("start"), c["at"]["end"].alias("end"), _votes(c["kind"], c["at"]).alias("votes")))
    return rows.select("row", "_text", F.concat(*base).alias("_base"), wide.alias("_wide"))


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates with each combination of votes are personal data, by expectation-maximisation.

    Labelers err independently of each other and start out trusted at 80 %.
    """
    n = len(next(iter(patterns), ()))
    share, trust, belief = 0.5, [(0.8, 0.8)] * n, {}
    for _ in range(rounds):
        for votes in patterns:
            yes, no = log(share), log(1 - share)
            for v, (hit, spare) in zip(votes, trust, strict=True):
                yes += log(hit if v > 0 else 1 - hit) if v else 0
                no += log(1 - spare if v > 0 else spare) if v else 0
            belief[votes] = 1 / (1 + exp(min(no - yes, 700)))
        total = sum(patterns.values())
        share = min(max(sum(belief[v] * c for v, c in patterns.items()) / total, 0.01), 0.99) if total else 0.5
        trust = []
        for j in range(n):
            sums = {(s, right): 8.0 if right else 2.0 for s in (1, -1) for right in (True, False)}
            for votes, c in patterns.items():
                if votes[j]:
                    sums[1, votes[j] > 0] += c * belief[votes]
                    sums[-1, votes[j] < 0] += c * (1 - belief[votes])
            trust.append(tuple(sums[s, True] / (sums[s, True] + sums[s, False]) for s in (1, -1)))
    return belief


def fit_classifier(patterns: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float], steps: int = 400) -> list[float]:
    """Bias and weight of each vote of a logistic classifier fitted to the estimated labels."""
    n, total = len(LABELERS), sum(patterns.values())
    weights = [0.0] + [1.0] * n
    for _ in range(steps if total else 0):
        slope = [0.0] * (n + 1)
        for votes, c in patterns.items():
            x = (1, *votes)
            miss = belief[votes] - 1 / (1 + exp(-max(min(sum(w * v for w, v in zip(weights, x, strict=True)), 500), -500)))
            for j, v in enumerate(x):
                slope[j] += c / total * miss * v
        weights = [w + s - 0.001 * w for w, s in zip(weights, slope, strict=True)]
    return weights


def learn_weights(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Classifier weights from all texts; only the count of each combination of votes (81 at most) leaves the cluster."""
    votes = _marked(docs.select(F.col(f"`{text_col}`").alias("text")), "text").select(F.explode_outer("_wide.votes").alias("votes")).where("votes is not null").groupBy("votes").count()
    patterns = {tuple(r["votes"]): r["count"] for r in votes.collect()}
    return fit_classifier(patterns, estimate_reliability(patterns))


def mark_personal_data(docs: DataFrame, weights: list[float], text_col: str = "text") -> DataFrame:
    """(row, _text, _base, _spans): each document with its base spans and all its spans, as (kind, start, end) arrays.

    Spans are in code points, by kind in the order of KINDS, then by start. Accepted candidates that
    lie within a base span are part of it already and are left out; longer ones stay beside it. Null texts count as empty.
    """
    marked = _marked(docs, text_col)

    def accepted(c: Column) -> Column:
        total = F.lit(weights[0])
        for j, w in enumerate(weights[1:]):
            total = total + F.lit(w) * c["votes"][j]
        return total > 0

    extra = F.filter("_wide", lambda c: accepted(c) & ~F.exists("_base", lambda b: (b["start"] <= c["start"]) & (c["end"] <= b["end"])))
    extra = F.transform(extra, lambda c: F.struct((c["kind"] - 1).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return marked.select("row", "_text", "_base", F.array_sort(F.concat("_base", extra)).alias("_spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many base spans of each kind, a digest of them, and all spans as text.

    Spans read ``kind:start:end``. Texts without any give zeros and an empty list.
    """
    marked = mark_personal_data(docs, learn_weights(docs, text_col), text_col)
    kinds = F.transform("_base", lambda s: s["kind"])
    counts = [(F.size("_base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE_PATTERNS)]
    return marked.select(F.col("row")[id_col].alias(id_col), *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; overlapping spans become one. Null texts stay null."""
    marked = mark_personal_data(docs, learn_weights(docs, text_col), text_col)
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def add(done: Column, s: Column) -> Column:
        gap = F.substring("_text", done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, F.concat(done["text"], gap, F.get(names, s["kind"]))).otherwise(done["text"]).alias("text"))

    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, lambda done: F.concat(done["text"], F.substring("_text", done["at"] + 1, F.length("_text"))))
    text = F.when(F.size("_spans") > 0, masked).otherwise(F.col("row")[text_col])
    return marked.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))
