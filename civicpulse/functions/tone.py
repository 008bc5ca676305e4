"""Lexicon-based polarity of a text, after Hutto and Gilbert's rule set (ICWSM 2014).

The score is one Spark expression over a text's hits: those of its tokens that the lexicon
has, with their place, role and valence. A hit's contribution depends on the roles of the three
tokens before it. What other tokens decide is taken from the text itself (``text_traits``).

Scores follow the published rules; they are not guaranteed to equal another
implementation's output token for token (its idioms and special cases are not
reproduced).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.text import col_of, let

# Constants of the rule set: emphasis for an all-capitals word, the step a
# booster or dampener adds, the factor of a negator, the weights around the
# first 'but', the punctuation emphasis and the normalisation constant.
CAPS_EMPHASIS = 0.733
BOOST_STEP = 0.293
NEGATION_FACTOR = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BEFORE_BUT_WEIGHT = 0.5
AFTER_BUT_WEIGHT = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_STEP = 0.18
MANY_QUESTIONS_EMPHASIS = 0.96
NORMALISATION_ALPHA = 15.0

# Sentiment labels and their inclusive bounds on the score.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

ROLE_WORD = "word"
ROLE_BOOSTER = "booster"
ROLE_DAMPENER = "dampener"
ROLE_NEGATOR = "negator"


def _direction(v: Column) -> Column:
    """+1 unless negative: the side a booster pushes a valence to."""
    return F.when(v < 0, F.lit(-1.0)).otherwise(F.lit(1.0))


def _after_modifier(v: Column, role: Column, factor: float) -> Column:
    """Apply one preceding token's role to a valence (booster, dampener, negator)."""
    step = (
        F.when(role == ROLE_BOOSTER, F.lit(BOOST_STEP * factor))
        .when(role == ROLE_DAMPENER, F.lit(-BOOST_STEP * factor))
        .otherwise(F.lit(0.0))
    )
    flip = F.when(role == ROLE_NEGATOR, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    return v * flip + _direction(v) * step


def _is_upper(tok: Column) -> Column:
    """Python's str.isupper(): some cased character and none in lower case."""
    return (F.upper(tok) == tok) & (F.lower(tok) != tok)


def text_traits(toks: Column) -> dict[str, Column]:
    """Whether some token is not in capitals, and the place of the first 'but' (-1: none)."""
    return {
        "mixed": F.exists(toks, lambda t: ~_is_upper(t)),
        "but_at": F.array_position(F.transform(toks, F.lower), F.lit("but")) - 1,
    }


def hit_fields(pos: Column, tok: Column, role: Column, valence: Column) -> Column:
    """One hit's struct: place, role, valence, and whether it is a word of two capitals or more."""
    letters = F.length(F.regexp_replace(tok, r"[^\p{L}]", ""))
    return F.struct(pos.alias("pos"), role.alias("role"), valence.alias("valence"), (_is_upper(tok) & (letters >= 2)).alias("capitals"))


def polarity_sum(hits: Column, mixed: Column, but_at: Column) -> Column:
    """Weighted valences of a text's hits, in order of their places, as struct(total, matched)."""

    def role_before(x: Column, i: Column, distance: int) -> Column:
        """Role of the token this far before a hit; at most that many hits lie between."""
        earlier = [F.get(hits, i - j) for j in range(1, distance + 1)]
        return F.coalesce(*[F.when(h["pos"] == x["pos"] - distance, h["role"]) for h in earlier])

    def one(x: Column, i: Column) -> Column:
        is_word = (x["role"] == ROLE_WORD) & x["valence"].isNotNull()
        v = x["valence"]
        loud = F.when(v > 0, F.lit(CAPS_EMPHASIS)).otherwise(F.lit(-CAPS_EMPHASIS))
        v = v + F.when(mixed & x["capitals"], loud).otherwise(F.lit(0.0))
        for d, factor in zip((1, 2, 3), DISTANCE_FACTORS):
            v = _after_modifier(v, F.coalesce(role_before(x, i, d), F.lit("")), factor)
        weight = (
            F.when(but_at < 0, F.lit(1.0))
            .when(x["pos"] < but_at, F.lit(BEFORE_BUT_WEIGHT))
            .when(x["pos"] > but_at, F.lit(AFTER_BUT_WEIGHT))
            .otherwise(F.lit(1.0))
        )
        return F.when(is_word, v * weight)

    def summed(cs: Column) -> Column:
        total = F.aggregate(cs, F.lit(0.0), lambda acc, c: acc + F.coalesce(c, F.lit(0.0)))
        return F.struct(total.alias("total"), F.exists(cs, lambda c: c.isNotNull()).alias("matched"))

    return let(F.transform(hits, one), summed)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def punctuation_emphasis(text: Column | str) -> Column:
    """Emphasis from '!' (up to four) and from two or more '?'."""
    text = col_of(text)
    bangs = F.least(_count_char(text, "!"), F.lit(MAX_EXCLAMATIONS))
    quests = _count_char(text, "?")
    q = (
        F.when(quests > 3, F.lit(MANY_QUESTIONS_EMPHASIS))
        .when(quests >= 2, quests * F.lit(QUESTION_STEP))
        .otherwise(F.lit(0.0))
    )
    return bangs * F.lit(EXCLAMATION_STEP) + q


def _label(score: Column) -> Column:
    return (
        F.when(score >= F.lit(POSITIVE_AT).cast("float"), F.lit("positive"))
        .when(score <= F.lit(NEGATIVE_AT).cast("float"), F.lit("negative"))
        .when(score.isNotNull(), F.lit("neutral"))
    )


def tone_of_hits(hits: Column, mixed: Column, but_at: Column, emphasis: Column) -> Column:
    """struct(score float, label string) of a text.

    The score is the polarity in [-1, 1] rounded to four places (0 when no word
    matches); the label is positive at >= 0.05, negative at <= -0.05, else neutral.
    """

    def finish(folded: Column) -> Column:
        s = folded["total"]
        s = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)

        def normalise(s1: Column) -> Column:
            norm = s1 / F.sqrt(s1 * s1 + F.lit(NORMALISATION_ALPHA))
            clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), norm))
            return tone_of_score(F.when(folded["matched"], F.round(clamped, 4)).otherwise(F.lit(0.0)))

        return let(s, normalise)

    return let(polarity_sum(hits, mixed, but_at), finish)


def tone_of_score(score: Column) -> Column:
    score = score.cast("float")
    return F.struct(score.alias("score"), _label(score).alias("label"))
