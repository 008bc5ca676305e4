"""Which contender a post is about, and which one its sentiment backs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.text import col_of, let

BOTH = "both"
NEUTRAL = "neutral"


@dataclass(frozen=True)
class Contender:
    label: str
    handle: str
    keywords: tuple[str, ...]
    account_id: str | None = None


def load_contenders(df: DataFrame) -> list[Contender]:
    """The two contenders from their dimension table, ordered by label.

    A stance is for one contender or the other, so any other number is an error.
    """
    rows = df.select("label", "handle", "keywords", "account_id").limit(3).collect()
    if len(rows) != 2:
        raise ValueError("the contenders table must hold exactly two rows")
    return sorted(
        (Contender(r[0], r[1], tuple(r[2] or ()), r[3]) for r in rows), key=lambda c: c.label
    )


def _pick(flags: list[Column], contenders: list[Contender]) -> Column:
    """The single flagged label, 'both' for two or more, NULL for none."""
    n = sum((f.cast("int") for f in flags), F.lit(0))
    single = F.coalesce(*[F.when(f, F.lit(c.label)) for f, c in zip(flags, contenders)], F.lit(None).cast("string"))
    return F.when(n >= 2, F.lit(BOTH)).when(n == 1, single)


def tag_subject(mentions: Column | str, text: Column | str, contenders: list[Contender]) -> Column:
    """Subject label of a post.

    Handles mentioned exactly decide first. Only when no handle is mentioned is
    the lower-cased text searched for each contender's keywords, inside words
    too. One contender gives its label, two or more give 'both', none NULL.
    """
    if not contenders:
        return F.lit(None).cast("string")
    def decide(post: Column) -> Column:
        mentions, lowered = post["mentions"], post["lowered"]
        by_handle = [F.coalesce(F.array_contains(mentions, c.handle), F.lit(False)) for c in contenders]
        by_keyword = []
        for c in contenders:
            hit = F.lit(False)
            for k in c.keywords:
                hit = hit | F.coalesce(lowered.contains(k), F.lit(False))
            by_keyword.append(hit)
        any_handle = sum((f.cast("int") for f in by_handle), F.lit(0)) > 0
        return F.when(any_handle, _pick(by_handle, contenders)).otherwise(_pick(by_keyword, contenders))

    post = F.struct(col_of(mentions).alias("mentions"), F.lower(col_of(text)).alias("lowered"))
    return let(post, decide)


def derive_stance(sentiment: Column | str, subject: Column | str, contenders: list[Contender]) -> Column:
    """The subject when positive, the other contender when negative, 'neutral' when neutral."""
    sentiment, subject = col_of(sentiment), col_of(subject)
    other = F.lit(None).cast("string")
    if len(contenders) == 2:
        a, b = contenders[0].label, contenders[1].label
        other = F.when(subject == a, F.lit(b)).when(subject == b, F.lit(a))
    return (
        F.when(sentiment == "positive", subject)
        .when(sentiment == "negative", other)
        .when(sentiment == "neutral", F.lit(NEUTRAL))
    )
