"""Emotion frequencies of scored posts and mean profiles of cohorts.

Each distinct text meets the lexicon once. A cohort's mean weighs the texts by how often
they were posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.emotion import EMOTIONS, emotion_frequencies


def _by_emotion(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per emotion in place of one column per emotion."""
    cells = F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias(name)) for e in EMOTIONS])
    return df.select(*keys, F.inline(cells))


def post_emotions(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct cleaned text with its frequency for each of the ten emotions."""
    return _by_emotion(emotion_frequencies(scored, lexicon), ["text"], "frequency")


def emotion_profile_by_cohort(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean emotion frequencies of the posts of every (subject, sentiment) cohort."""
    keys = ["subject", "sentiment"]
    posted = scored.groupBy(*keys, "text").agg(F.count("*").alias("posts"))
    weighed = posted.join(emotion_frequencies(posted, lexicon), "text")
    means = weighed.groupBy(*keys).agg(*[(F.sum(F.col(e) * F.col("posts")) / F.sum("posts")).alias(e) for e in EMOTIONS])
    return _by_emotion(means, keys, "mean_frequency")


def emotion_profile(scored: DataFrame, lexicon: DataFrame, subject: str, sentiment: str = "positive") -> DataFrame:
    """Mean emotion frequencies over one cohort; empty cohort, no rows."""
    cohort = scored.where((F.col("subject") == F.lit(subject)) & (F.col("sentiment") == F.lit(sentiment)))
    return emotion_profile_by_cohort(cohort, lexicon).select("emotion", "mean_frequency")
