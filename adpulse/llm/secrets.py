"""Secrets in texts, told apart by who owns the text: copied examples and live-looking credentials.

Candidates come from fixed patterns. A hash of each candidate's value is counted over the whole
corpus by distinct repositories and distinct owners: a value that many owners have is a widely
copied example, one that stays with a single owner looks live. Built-in functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import settled

#: Kinds in the order that breaks ties; pattern, group that holds the value, least length of the value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]{12,})", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
    "known": (
        r"((?:gh[pousr]_|xox[abprs]-|sk_live_|AIza|glpat-|eyJ[A-Za-z0-9_-]{8,}\.eyJ)[A-Za-z0-9_.-]{16,}"
        r"|-----BEGIN [A-Z ]*PRIVATE KEY-----)",
        1,
        20,
    ),
    "owned": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])([A-Za-z0-9+/_=-]{20,})(?![A-Za-z0-9+/_=-])", 1, 20),
}
#: Kinds whose spans are reported whoever owns them; the others only if they look live.
BASE = ("assign", "access", "hex")
#: Owners from which on a value counts as a copied example.
COPIED_OWNERS = 3


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind in order: kind, start and end in code points (end exclusive), value.

    Each match is taken with the text before it, so that the lengths add up to positions. The last
    piece is the text after the last match.
    """
    pattern, group, least = PATTERNS[kind]
    gap_and_match = rf"(?s)(.*?)(?:({pattern})|\z)"
    gaps = F.regexp_extract_all(text, F.lit(gap_and_match), F.lit(1))
    whole = F.regexp_extract_all(text, F.lit(gap_and_match), F.lit(2))
    values = F.regexp_extract_all(text, F.lit(gap_and_match), F.lit(2 + group))
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["whole"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        fits = F.length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add)["spans"]).otherwise(start["spans"])


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str | None = None) -> DataFrame:
    """One row per document with its secrets: (id_col, spans).

    ``spans`` is an array of (kind, start, end, value, repos, owners, copied) in order of start and
    then of kind: code points, the end exclusive; in how many repositories and with how many owners
    the value occurs in the whole corpus; and whether that makes it a copied example.
    ``repo_col`` names the repository of a document, by default each document is its own.

    Assignments to secret names, access keys and long hexadecimal strings are always reported.
    Other tokens with known prefixes, and long mixed tokens outside those, are reported only where
    they look live. Null and empty texts have no spans. A null owner or repository is one of its
    own. Rows that share an id count as one document for the spans, and each has the spans of all;
    rows with a null id do so only if they share their text.
    """
    repo = F.col(repo_col or id_col).cast("string")
    nameless = F.when(F.col(id_col).isNull(), F.sha2(F.col(text_col).cast("string"), 256))
    name = [F.col(id_col).alias("id"), F.coalesce(nameless, F.lit("")).alias("nameless")]
    texts = docs.select(*name, F.col(text_col).cast("string").alias("text"), F.col(owner_col).cast("string").alias("owner"), repo.alias("repo"))
    every = F.concat(*[_found(F.col("text"), kind) for kind in PATTERNS])
    spans = texts.where("text is not null").select("id", "nameless", "owner", "repo", F.explode(every).alias("span"))
    spans = settled(spans.select("id", "nameless", "owner", "repo", "span.*", F.sha2("span.value", 256).alias("hash")))

    # Each step adds up within tasks first, so a value that everyone has never meets in one task.
    places = spans.select("hash", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repo", F.lit("")).alias("repo")).distinct()
    by_owner = places.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repos"))
    spread = settled(by_owner.groupBy("hash").agg(F.sum("repos").alias("repos"), F.count(F.lit(1)).alias("owners")))
    order = F.lit(0)
    for i, kind in enumerate(PATTERNS):
        order = F.when(F.col("kind") == kind, i).otherwise(order)
    judged = spans.join(spread, "hash").withColumn("copied", F.col("owners") >= COPIED_OWNERS)
    judged = judged.where(F.col("kind").isin(*BASE) | ~F.col("copied"))
    span = F.struct("start", order.alias("order"), "end", "kind", "value", "repos", "owners", "copied")
    by_doc = judged.groupBy("id", "nameless").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    fields = ("kind", "start", "end", "value", "repos", "owners", "copied")
    by_doc = by_doc.withColumn("spans", F.transform("spans", lambda s: F.struct(*[s[f].alias(f) for f in fields])))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    by_doc = by_doc.withColumn("base", base).select(
        F.col("id").alias("of_id"),
        F.col("nameless").alias("of_nameless"),
        F.filter(
            "spans",
            lambda s: s["kind"].isin(*BASE)
            | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        ).alias("spans"),
    )
    nothing = F.array().cast(by_doc.schema["spans"].dataType)
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("nameless") == F.col("of_nameless"))
    return docs.select(*name).join(by_doc, same, "left").select(F.col("id").alias(id_col), F.coalesce("spans", nothing).alias("spans"))
