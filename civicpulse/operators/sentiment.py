"""Posts to scored posts: subject tagging, text cleaning, polarity, label and stance.

The two contenders are literals inside the expressions. The lexicon is joined as a table on
the words of distinct texts, so a text posted a million times is scored once, and the cost
of a word does not grow with the lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.subject import BOTH, Contender, derive_stance, tag_subject
from civicpulse.functions.text import clean_text, has_content
from civicpulse.functions.text import tokens
from civicpulse.functions.tone import ROLE_WORD, hit_fields, punctuation_emphasis, text_traits, tone_of_hits, tone_of_score
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.sources.staging import stored

ENGLISH = "en"


def filter_language(posts: DataFrame, lang: str = ENGLISH) -> DataFrame:
    return posts.where(F.col("lang") == F.lit(lang))


def about_one_contender(posts: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Posts about exactly one contender, their ``subject``, with cleaned text that is not blank.

    Both columns come out of one generated row, so that each post's text is tagged and cleaned
    once. As plain columns they would be worked out again in every filter on them.
    """
    made = F.struct(tag_subject("mentions", "text", contenders).alias("subject"), clean_text("text").alias("text"))
    others = [c for c in posts.columns if c not in ("subject", "text")]
    tagged = posts.select(*others, F.inline(F.array(made)))
    return tagged.where(F.coalesce(F.col("subject") != F.lit(BOTH), F.lit(False)) & has_content("text"))


def with_tone(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``_tone``, the score and label of ``text``; a NULL text has none.

    ``df`` is worked out once and stored. Distinct texts are split into tokens, of which only
    those in the lexicon are shuffled. The scores are joined back by a digest of the text.
    """
    digest = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    df = stored(df.withColumn("_text", digest), "cleaned-posts")
    texts = df.where("text IS NOT NULL").select("_text", "text").distinct()
    split = texts.select("_text", tokens("text").alias("_toks"), punctuation_emphasis("text").alias("emphasis"))
    split = split.withColumns(text_traits(F.col("_toks")))
    traits = ["_text", "mixed", "but_at", "emphasis"]
    lex = lexicon.select(
        F.col("token").alias("low"), "role",
        F.when(F.col("role") == F.lit(ROLE_WORD), F.col("valence")).alias("valence"),
    )
    hits = split.select(*traits, F.posexplode("_toks").alias("pos", "tok")).withColumn("low", F.lower("tok")).join(lex, "low")
    hit = hit_fields(F.col("pos"), F.col("tok"), F.col("role"), F.col("valence"))
    per_text = hits.groupBy(*traits).agg(F.sort_array(F.collect_list(hit)).alias("_hits"))
    scored = per_text.select("_text", tone_of_hits(F.col("_hits"), F.col("mixed"), F.col("but_at"), F.col("emphasis")).alias("_tone"))
    tone = F.when(F.col("text").isNotNull(), F.coalesce("_tone", tone_of_score(F.lit(0.0))))
    return df.join(scored, "_text", "left").withColumn("_tone", tone).drop("_text")


def enrich_sentiment(posts: DataFrame, contenders: list[Contender], lexicon: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored posts: one row per English post about a single contender (repeats stay).

    ``keep`` carries extra posts columns, such as ``hashtags``, after the scored ones. Posts
    without a ``location`` give scored posts without one.
    """
    df = about_one_contender(filter_language(posts), contenders)
    df = with_tone(df.select(*[c for c in (*SCORED_COLUMNS, *keep) if c in df.columns]), lexicon)
    df = df.withColumns({"sentiment_score": F.col("_tone")["score"], "sentiment": F.col("_tone")["label"]})
    df = df.withColumn("stance", derive_stance("sentiment", "subject", contenders))
    return df.select(*[c for c in SCORED_COLUMNS if c in df.columns], *keep)


def score_texts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct cleaned post text with its polarity score.

    Texts are made distinct before scoring, so a text retweeted a million times
    is scored once; the distinct is a partial aggregation, which absorbs hot texts.
    """
    texts = posts.select(clean_text("text").alias("text")).where(has_content("text")).distinct()
    return with_tone(texts, lexicon).select("text", F.col("_tone")["score"].alias("sentiment_score"))
