"""Words that set posts about one contender apart from posts about the other.

A word's score is the difference of its log-odds in the two groups of posts, over the
standard error of that difference, so a rare word needs a clearer difference than a common one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.subject import Contender
from civicpulse.functions.text import tokens
from civicpulse.operators.activity import DEFAULT_K, check_k
from civicpulse.sources.staging import stored

PRIOR = 0.5


def contrast(a: Column, n: Column, b: Column, m: Column) -> Column:
    """Standardised difference of log-odds: a word in ``a`` of ``n`` posts against ``b`` of ``m``."""
    cells = [a + PRIOR, n - a + PRIOR, b + PRIOR, m - b + PRIOR]
    error = F.sqrt(sum((1 / cell for cell in cells[1:]), 1 / cells[0]))
    return (F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])) / error


def talking_points(scored: DataFrame, contenders: list[Contender], k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` highest-scoring words for each contender: subject, word, posts, score.

    A post counts once for each of its lower-cased words. Words with a part of a contender's
    name are left out. Ties go to the word that comes first by code point.
    """
    keywords = sorted({keyword for contender in contenders for keyword in contender.keywords})

    def names_contender(word: Column) -> Column:
        return reduce(or_, (word.contains(keyword) for keyword in keywords), F.lit(False))

    words = F.array_distinct(F.transform(tokens("text"), F.lower))
    words = F.filter(words, lambda word: ~names_contender(word))
    # A NULL beside the words counts the posts themselves.
    used = scored.select("subject", F.explode(F.array_append(words, F.lit(None))).alias("word"))
    labels = [contender.label for contender in contenders]
    counts = stored(used.groupBy("word").agg(*[F.count_if(F.col("subject") == label).alias(f"n{i}") for i, label in enumerate(labels)]), "word-uses")
    total = counts.where("word IS NULL").first() or (None, 0, 0)

    def side(i: int) -> Column:
        score = contrast(F.col(f"n{i}"), F.lit(total[1 + i]), F.col(f"n{1 - i}"), F.lit(total[2 - i]))
        return F.struct(F.lit(labels[i]).alias("subject"), "word", F.col(f"n{i}").alias("posts"), score.alias("score"))

    rows = counts.where("word IS NOT NULL").select(F.inline(F.array(side(0), side(1)))).where("posts > 0")
    rank = F.row_number().over(Window.partitionBy("subject").orderBy(F.desc("score"), "word"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= check_k(k)).drop("rank")
