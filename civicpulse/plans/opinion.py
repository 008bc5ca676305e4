"""Reports over scored posts: sentiment, stance, supporters, emotions and the tally.

Each function takes a session and the folder of input tables. Where a report
takes a contender, ``candidate=None`` means the first contender by label. ``stored`` names
a daily table of scored posts to read; without it, the posts are scored for the report.
The ``*_SQL`` constants restate each report in SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.functions.emotion import EMOTIONS
from civicpulse.operators import election, emotion, odds, opinion
from civicpulse.operators import talking_points as words
from civicpulse.operators.activity import DEFAULT_K
from civicpulse.operators.sentiment import score_texts
from civicpulse.plans.common_sql import SCORED_CTE, UTC_DAY_SQL, WITH_SCORED, _tokens_sql
from civicpulse.plans.context import Corpus
from civicpulse.session import fresh_path
from civicpulse.sources.daily import write_daily

K = DEFAULT_K
MEAN_SQL = "CAST(sum(CAST(sentiment_score AS DECIMAL(12,4))) AS DOUBLE) / count(sentiment_score)"


def _first(corpus: Corpus, candidate: str | None) -> str:
    if candidate is not None:
        return candidate
    return corpus.contenders[0].label if corpus.contenders else ""


def enrich_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).scored()


ENRICH_SENTIMENT_SQL = WITH_SCORED + "SELECT * FROM scored"


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cleaned text of all posts with its score."""
    c = Corpus(spark, folder)
    return score_texts(c.records(), c.tables.tone_lexicon)


def sentiment_counts(spark: SparkSession, folder: str, candidate: str | None = None, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.sentiment_counts(c.scored(), c.contenders, _first(c, candidate))


SENTIMENT_COUNTS_SQL = WITH_SCORED + """
SELECT sentiment, count(*) AS count FROM scored WHERE subject = 'hale' GROUP BY sentiment"""


def sentiment_counts_by_day(spark: SparkSession, folder: str, candidate: str | None = None,
                            sentiment: str = "positive", stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.sentiment_counts_by_day(c.scored(), c.contenders, _first(c, candidate), sentiment)


SENTIMENT_COUNTS_BY_DAY_SQL = WITH_SCORED + f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS count FROM scored
WHERE subject = 'hale' AND sentiment = 'positive' AND created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def stance_counts_by_day(spark: SparkSession, folder: str, candidate: str | None = None, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.stance_counts_by_day(c.scored(), c.contenders, _first(c, candidate))


STANCE_COUNTS_BY_DAY_SQL = WITH_SCORED + f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS count FROM scored
WHERE stance = 'hale' AND created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def mean_sentiment_by_state(spark: SparkSession, folder: str, candidate: str | None = None, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.mean_sentiment_by_state(c.scored(), c.contenders, _first(c, candidate))


MEAN_SENTIMENT_BY_STATE_SQL = WITH_SCORED + f"""
SELECT location, {MEAN_SQL} AS mean_sentiment_score FROM scored
WHERE subject = 'hale' AND location IS NOT NULL GROUP BY location ORDER BY location"""


def mean_sentiment_by_day(spark: SparkSession, folder: str, candidate: str | None = None, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.mean_sentiment_by_day(c.scored(), c.contenders, _first(c, candidate))


MEAN_SENTIMENT_BY_DAY_SQL = WITH_SCORED + f"""
SELECT {UTC_DAY_SQL} AS day, {MEAN_SQL} AS mean_sentiment_score FROM scored
WHERE subject = 'hale' AND created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def sentiment_counts_by_state(spark: SparkSession, folder: str, candidate: str | None = None,
                              sentiment: str = "positive", stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.sentiment_counts_by_state(c.scored(), c.contenders, _first(c, candidate), sentiment)


SENTIMENT_COUNTS_BY_STATE_SQL = WITH_SCORED + """
SELECT location, count(*) AS count FROM scored
WHERE subject = 'hale' AND sentiment = 'positive' AND location IS NOT NULL GROUP BY 1 ORDER BY 1"""


def top_supporters(spark: SparkSession, folder: str, candidate: str | None = None, k: int = K, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.top_supporters(c.scored(), c.records(), c.contenders, _first(c, candidate), k)


def _leaders_sql(sentiment: str) -> str:
    return WITH_SCORED + f"""
, leaders AS (
  SELECT user_id, count(*) AS count FROM scored
  WHERE subject = 'hale' AND sentiment = '{sentiment}' AND user_id IS NOT NULL
  GROUP BY user_id ORDER BY count DESC, user_id LIMIT 10)
SELECT DISTINCT l.user_id, l.count, p.user_name FROM leaders l JOIN posts p ON p.user_id = l.user_id"""


TOP_SUPPORTERS_SQL = _leaders_sql("positive")


def top_detractors(spark: SparkSession, folder: str, candidate: str | None = None, k: int = K, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.top_detractors(c.scored(), c.records(), c.contenders, _first(c, candidate), k)


TOP_DETRACTORS_SQL = _leaders_sql("negative")


def subject_counts_by_day(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return opinion.subject_counts_by_day(Corpus(spark, folder, stored).scored())


SUBJECT_COUNTS_BY_DAY_SQL = WITH_SCORED + f"""
SELECT {UTC_DAY_SQL} AS day, subject, count(*) AS count FROM scored
WHERE created_at IS NOT NULL GROUP BY 1, 2"""


def state_opinion_report(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return opinion.state_opinion_report(Corpus(spark, folder, stored).scored())


STATE_OPINION_REPORT_SQL = WITH_SCORED + f"""
SELECT location, subject, count(*) AS posts,
       count_if(sentiment = 'positive') AS positive, count_if(sentiment = 'negative') AS negative,
       count_if(sentiment = 'neutral') AS neutral, {MEAN_SQL} AS mean_sentiment_score
FROM scored WHERE location IS NOT NULL GROUP BY location, subject"""


def hashtag_sentiment(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Scored posts and mean score per hashtag and contender; ``stored`` posts need their ``hashtags``."""
    return opinion.hashtag_sentiment(Corpus(spark, folder, stored).scored(keep=("hashtags",)))


HASHTAG_SENTIMENT_SQL = WITH_SCORED + f"""
SELECT hashtag, subject, count(*) AS posts, {MEAN_SQL} AS mean_sentiment_score FROM (
  SELECT subject, sentiment_score, unnest(list_distinct(hashtags)) AS hashtag FROM scored_wide)
WHERE hashtag IS NOT NULL GROUP BY hashtag, subject"""


def daily_report(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return opinion.daily_report(c.records(), c.scored())


DAILY_REPORT_SQL = WITH_SCORED + f"""
, act AS (
  SELECT {UTC_DAY_SQL} AS day, count(*) AS posts, count_if(retweeted) AS retweets,
         count(DISTINCT user_id) AS users
  FROM posts WHERE created_at IS NOT NULL GROUP BY 1),
tags AS (
  SELECT day, hashtag, count(*) AS n FROM (
    SELECT {UTC_DAY_SQL} AS day, unnest(hashtags) AS hashtag FROM posts WHERE created_at IS NOT NULL)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2),
lead AS (SELECT day, arg_min(hashtag, (-n, hashtag)) AS top_hashtag FROM tags GROUP BY day),
op AS (
  SELECT {UTC_DAY_SQL} AS day, count(*) AS scored, {MEAN_SQL} AS mean_sentiment_score
  FROM scored WHERE created_at IS NOT NULL GROUP BY 1)
SELECT a.day, a.posts, a.retweets, a.users, l.top_hashtag, coalesce(o.scored, 0) AS scored,
       o.mean_sentiment_score
FROM act a LEFT JOIN lead l USING (day) LEFT JOIN op o USING (day) ORDER BY a.day"""


def opinion_dashboard(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Every panel of the dashboard from scored posts, which are stored first if they are not yet."""
    if stored is None:
        stored = fresh_path(spark, "scored-posts")
        write_daily(Corpus(spark, folder).scored(), stored)
    return opinion.dashboard_panels(Corpus(spark, folder, stored).scored())


OPINION_DASHBOARD_SQL = WITH_SCORED + f"""
, panels AS (
  SELECT 'total' AS panel, 'all' AS bucket, * FROM scored UNION ALL
  SELECT 'date', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d'), * FROM scored UNION ALL
  SELECT 'state', location, * FROM scored UNION ALL
  SELECT 'user', user_id, * FROM scored)
SELECT panel, bucket, subject, sentiment, count(*) AS posts, {MEAN_SQL} AS mean_sentiment_score
FROM panels WHERE bucket IS NOT NULL GROUP BY 1, 2, 3, 4"""


def approx_sentiment_quantiles(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return opinion.approx_sentiment_quantiles(Corpus(spark, folder, stored).scored())


# ---- electoral tally --------------------------------------------------------

def _profiles(c: Corpus) -> DataFrame:
    return election.user_profiles(election.endorsements(c.scored()), c.contenders)


def user_home_state(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return election.user_home_state(_profiles(Corpus(spark, folder, stored)))


_ENDORSE_SQL = WITH_SCORED + """
, endorse AS (SELECT user_id, subject AS stance, location FROM scored
              WHERE sentiment = 'positive' AND user_id IS NOT NULL AND subject IS NOT NULL),
homes AS (
  SELECT user_id, arg_min(location, (-n, location)) AS location FROM (
    SELECT user_id, location, count(*) AS n FROM endorse WHERE location IS NOT NULL GROUP BY 1, 2)
  GROUP BY user_id),
votes AS (
  SELECT user_id, CASE WHEN a > b THEN 'hale' WHEN b > a THEN 'voss' ELSE 'neutral' END AS stance FROM (
    SELECT user_id, count_if(stance = 'hale') AS a, count_if(stance = 'voss') AS b FROM endorse GROUP BY 1)),
winners AS (
  SELECT location, CASE WHEN a > b THEN 'hale' WHEN b > a THEN 'voss' ELSE 'neutral' END AS winner,
         a + b AS total FROM (
    SELECT h.location, count_if(v.stance = 'hale') AS a, count_if(v.stance = 'voss') AS b
    FROM votes v JOIN homes h USING (user_id) WHERE v.stance <> 'neutral' GROUP BY 1))
"""

USER_HOME_STATE_SQL = _ENDORSE_SQL + "SELECT user_id, location FROM homes"


def user_vote(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    return election.user_vote(_profiles(Corpus(spark, folder, stored)))


USER_VOTE_SQL = _ENDORSE_SQL + "SELECT user_id, stance FROM votes"


def weekly_vote_switches(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """How many users change or keep their vote from one week to the next."""
    c = Corpus(spark, folder, stored)
    return election.weekly_vote_switches(c.scored(), c.contenders)


WEEKLY_VOTE_SWITCHES_SQL = WITH_SCORED + """
, weekly AS (
  SELECT user_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         count_if(subject = 'hale') - count_if(subject = 'voss') AS lead
  FROM scored WHERE sentiment = 'positive' AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
votes AS (
  SELECT *, CASE WHEN lead > 0 THEN 'hale' WHEN lead < 0 THEN 'voss' ELSE 'neutral' END AS to_stance FROM weekly),
moves AS (SELECT *, lag(to_stance) OVER (PARTITION BY user_id ORDER BY week_start) AS from_stance FROM votes)
SELECT week_start, from_stance, to_stance, count(*) AS users FROM moves
WHERE from_stance IS NOT NULL GROUP BY 1, 2, 3"""


def state_winners(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return election.state_winners(_profiles(c), c.contenders)


STATE_WINNERS_SQL = _ENDORSE_SQL + "SELECT location, winner, CAST(total AS BIGINT) AS total FROM winners"


def electoral_tally(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return election.electoral_tally(c.scored(), c.tables.state_weights, c.contenders)


ELECTORAL_TALLY_SQL = _ENDORSE_SQL + """
SELECT w.winner AS candidate, CAST(sum(s.votes) AS BIGINT) AS electoral_votes
FROM winners w JOIN state_weights s ON s.code = w.location GROUP BY w.winner"""


def electoral_odds(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """How likely each contender wins, and with how many electoral votes, if the voters were drawn again."""
    c = Corpus(spark, folder, stored)
    return odds.electoral_odds(_profiles(c), c.tables.state_weights, c.contenders)


def talking_points(spark: SparkSession, folder: str, k: int = K, stored: str | None = None) -> DataFrame:
    """The words that most set posts about each contender apart."""
    c = Corpus(spark, folder, stored)
    return words.talking_points(c.scored(), c.contenders, k)


TALKING_POINTS_SQL = WITH_SCORED + f""",
split AS (
  SELECT subject, unnest(list_distinct(list_transform({_tokens_sql("text")}, lambda t: lower(t)))) AS word FROM scored
),
used AS (
  SELECT subject, word, count(*) AS a FROM split
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(keywords) AS k FROM contenders) WHERE contains(word, k))
  GROUP BY subject, word
),
sizes AS (SELECT label, (SELECT count(*) FROM scored WHERE subject = label) AS n FROM contenders),
cells AS (
  SELECT u.subject, u.word, u.a, s.n, coalesce(v.a, 0) AS b, o.n AS m
  FROM used u JOIN sizes s ON s.label = u.subject JOIN sizes o ON o.label <> u.subject
  LEFT JOIN used v ON v.word = u.word AND v.subject <> u.subject
),
scores AS (
  SELECT *, (ln((a + 0.5) / (n - a + 0.5)) - ln((b + 0.5) / (m - b + 0.5)))
            / sqrt(1 / (a + 0.5) + 1 / (n - a + 0.5) + 1 / (b + 0.5) + 1 / (m - b + 0.5)) AS score
  FROM cells
)
SELECT subject, word, a AS posts, score FROM scores
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY score DESC, word) <= {K}"""


# ---- emotions ---------------------------------------------------------------

def post_emotions(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return emotion.post_emotions(c.scored(), c.tables.emotion_lexicon)


_EMOTION_KEYS = ", ".join(f"'{e}'" for e in EMOTIONS)
_EMOTIONS_SQL = "WITH " + SCORED_CTE + f"""
, texts AS (SELECT DISTINCT text FROM scored),
occ AS (SELECT text, lower(unnest({_tokens_sql('text')})) AS tok FROM texts),
matches AS (SELECT o.text, l.emotion FROM occ o JOIN emotion_lexicon l ON l.token = o.tok),
totals AS (SELECT text, count(*) AS n FROM matches GROUP BY text),
per AS (SELECT text, emotion, count(*) AS m FROM matches GROUP BY text, emotion),
keys AS (SELECT unnest([{_EMOTION_KEYS}]) AS emotion),
post_emotions AS (
  SELECT t.text, k.emotion, coalesce(CAST(p.m AS DOUBLE) / tt.n, 0.0) AS frequency
  FROM texts t CROSS JOIN keys k
  LEFT JOIN per p ON p.text = t.text AND p.emotion = k.emotion
  LEFT JOIN totals tt ON tt.text = t.text)
"""

POST_EMOTIONS_SQL = _EMOTIONS_SQL + "SELECT text, emotion, frequency FROM post_emotions"


def emotion_profile(spark: SparkSession, folder: str, subject: str | None = None,
                    sentiment: str = "positive", stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return emotion.emotion_profile(c.scored(), c.tables.emotion_lexicon, _first(c, subject), sentiment)


EMOTION_PROFILE_SQL = _EMOTIONS_SQL + """
SELECT e.emotion, avg(e.frequency) AS mean_frequency
FROM scored s JOIN post_emotions e ON e.text = s.text
WHERE s.subject = 'hale' AND s.sentiment = 'positive' GROUP BY e.emotion"""


def emotion_profile_by_cohort(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    c = Corpus(spark, folder, stored)
    return emotion.emotion_profile_by_cohort(c.scored(), c.tables.emotion_lexicon)


EMOTION_PROFILE_BY_COHORT_SQL = _EMOTIONS_SQL + """
SELECT s.subject, s.sentiment, e.emotion, avg(e.frequency) AS mean_frequency
FROM scored s JOIN post_emotions e ON e.text = s.text GROUP BY 1, 2, 3"""
