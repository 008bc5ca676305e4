"""Finding credentials in text, with DataFrame functions only.

Three fixed patterns find assignments to telling names, access key ids and long hex
runs. Two first-order Markov models of characters, one of random strings and one of
ordinary words and identifiers, judge every other long run: it is reported as
``random`` if its log-likelihood ratio between the two models is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.ordinary_strings import ORDINARY

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
#: For each fixed kind its pattern, the group whose length counts, and the least length.
BASE = {"assign": (ASSIGN, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
RUN = "[A-Za-z0-9+/_=-]+"
CODES = 128
MASK = "[secret]"


def located(text: Column, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points.

    Positions come from the lengths of the matches and of the text between them. Matches
    whose ``group`` is shorter than ``least`` are dropped afterwards.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), groups.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        spans = F.when(F.length(piece["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), spans.alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    # Most texts match nothing, or only runs too short to count.
    possible = f"{pattern[:-1]}{{{least},}}" if pattern.startswith("[") else pattern
    return F.when(F.coalesce(text.rlike(possible), F.lit(False)), found).otherwise(none)


def labelled_samples(docs: DataFrame, documents: int = 200, strings: int = 4000, copies: int = 20) -> DataFrame:
    """Strings to train on: ``value`` and ``random``.

    Ordinary ones are the words of ``documents`` texts, picked by a hash of their id, alone
    and joined in pairs like identifiers, paths and slugs, and ``copies`` of a list of paths,
    dates, identifiers and filler. Random ones are ``strings`` digests, written in hex and in
    base 64.
    """
    spark = docs.sparkSession
    picked = docs.where("text IS NOT NULL").select("text", F.xxhash64("doc_id").alias("order")).orderBy("order", "text").limit(documents)
    words = picked.select(F.filter(F.split("text", r"[^A-Za-z0-9]+"), lambda w: w != "").alias("words"))
    following = F.expr("slice(words, 2, size(words))")
    joined = (F.zip_with("words", following, lambda a, b: F.concat_ws(mark, a, b)) for mark in "_/-")
    ordinary = words.select(F.explode(F.concat("words", *joined)).alias("value"), F.lit(False).alias("random"))
    listed = spark.range(copies).select(F.explode(F.split(F.lit(" ".join(ORDINARY)), " ")).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = spark.range(strings).select(F.explode(F.array(digest, coded)).alias("value"), F.lit(True).alias("random"))
    return ordinary.union(listed).union(random)


def codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, ``first * 128 + second``.

    Counts are smoothed by a half each. What reaches the driver is one row per label and
    pair of characters that occurs.
    """
    chars = samples.where(F.length("value") > 1).select("random", codes(F.col("value")).alias("c"))
    pairs = F.zip_with(F.expr("slice(c, 1, size(c) - 1)"), F.expr("slice(c, 2, size(c) - 1)"), lambda a, b: a * CODES + b)
    counts = chars.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {True: [0.5] * CODES**2, False: [0.5] * CODES**2}
    for row in counts:
        seen[row["random"]][row["pair"]] += row["count"]
    total = {k: [sum(v[a * CODES : (a + 1) * CODES]) for a in range(CODES)] for k, v in seen.items()}
    return [math.log(seen[True][p] / total[True][p // CODES]) - math.log(seen[False][p] / total[False][p // CODES]) for p in range(CODES**2)]


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier ``value`` is as a random string than as an ordinary one, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        gain = F.when(state["last"] < 0, F.lit(0.0)).otherwise(F.get(table, state["last"] * CODES + code))
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(codes(value), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 10.0) -> DataFrame:
    """``docs`` as one column ``document``, and ``secrets``: an array of (start, kind, end).

    ``kind`` counts through ``KINDS``. Positions are code points, ``end`` exclusive, sorted by
    start and kind. The fixed kinds keep all their spans. A random run is judged by what they
    leave uncovered of it and then reported whole, so spans may overlap. NULL and empty texts
    have no secrets; repeated rows are treated alike.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("document"), text.alias("body"))
    for kind, (pattern, group, least) in BASE.items():
        rows = rows.withColumn(kind, located(F.col("body"), pattern, group, least))
    rows = rows.withColumn("random", located(F.col("body"), RUN, 0, 20))

    def spans(kind: str) -> Column:
        number = F.lit(KINDS.index(kind))
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))

    def uncovered(run: Column) -> Column:
        touching = F.filter("fixed", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
        inside = F.transform(touching, lambda s: F.struct((s["start"] - run["start"]).alias("start"), (s["end"] - run["start"]).alias("end")))
        return masked(run["value"], inside, "")

    rows = rows.withColumn("fixed", F.array_sort(F.concat(*(spans(k) for k in BASE))))
    rows = rows.withColumn("random", F.filter("random", lambda r: likelihood_ratio(uncovered(r), model) >= least_ratio))
    return rows.select("document", F.array_sort(F.concat("fixed", spans("random"))).alias("secrets"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: str = MASK) -> Column:
    """``text`` with each stretch covered by spans, sorted by start, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
