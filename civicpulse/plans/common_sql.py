"""SQL definitions of the shared derived tables, used as independent references.

The constants here restate, in plain SQL over the input tables, what the
DataFrame code derives: normalised posts, scored posts and timelines. Each
report's reference SQL starts with these common table expressions. They are
written for DuckDB and shared with the tests, which run them beside the Spark
plans and compare results.
"""

from __future__ import annotations

from civicpulse.functions.text import (
    ASCII_PUNCT_CLASS,
    ASCII_SPACE_CLASS,
    EDGE_CONTROL_RE,
    HTTPS_LINK_RE,
    STRIP_SPACE_RE,
    UNICODE_SPACE_CLASS,
)


def _tidy(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '{EDGE_CONTROL_RE}', '', 'g'), '')"


UTC_DAY_SQL = "CAST(dayofmonth(created_at AT TIME ZONE 'UTC') AS INTEGER)"
UTC_HOUR_SQL = "CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER)"

# Normalised posts over tweet_raw and state_aliases.
POSTS_CTE = f"""
alias_map AS (SELECT map(list(alias), list(code)) AS m FROM state_aliases),
posts_base AS (
  SELECT r.*, a.m, regexp_replace(r.text, 'RT @[A-Za-z0-9_]+:', '', 'g') AS stripped,
         CASE WHEN json_valid(r.hashtags) THEN
           (CASE WHEN json_type(r.hashtags::JSON) = 'ARRAY' THEN from_json(r.hashtags, '["VARCHAR"]') END)
         END AS tags
  FROM tweet_raw r CROSS JOIN alias_map a
),
posts_all AS (
  SELECT
    {_tidy('tweet_id')} AS tweet_id,
    {_tidy('stripped')} AS text,
    {_tidy('user_id_str')} AS user_id,
    {_tidy('screen_name')} AS user_name,
    {_tidy('in_reply_to_screen_name')} AS in_reply_to_screen_name,
    created_at,
    CASE WHEN len(tags) > 0 THEN tags END AS hashtags,
    retweet_count,
    favorite_count,
    {_tidy("regexp_extract(source, '(?s)<a[^>]*>(.*?)</a>', 1)")} AS source,
    coalesce(regexp_matches(text, 'RT @[A-Za-z0-9_]+:'), false) AS retweeted,
    {_tidy('lang')} AS lang,
    {_tidy('''list_filter(list_transform(string_split(location, ','),
        lambda p: m[regexp_replace(p, '%s', '', 'g')]),
        lambda x: x IS NOT NULL)[1]''' % STRIP_SPACE_RE)} AS location,
    {_tidy("regexp_extract(text, 'RT @([A-Za-z0-9_]+):', 1)")} AS rt_from,
    CASE WHEN len(regexp_extract_all(stripped, '@([A-Za-z0-9_]+)', 1)) > 0
         THEN regexp_extract_all(stripped, '@([A-Za-z0-9_]+)', 1) END AS mentions,
    collected_at
  FROM posts_base
),
posts AS (
  SELECT tweet_id, text, user_id, user_name, in_reply_to_screen_name, created_at, hashtags,
         retweet_count, favorite_count, source, retweeted, lang, location, rt_from, mentions
  FROM posts_all
)"""

WITH_POSTS = "WITH " + POSTS_CTE + "\n"



def _tokens_sql(text: str) -> str:
    """Tokens of a text as SQL: split on whitespace, edge punctuation stripped, empties dropped."""
    return (
        "list_filter(list_transform(regexp_split_to_array(" + text + ", '" + UNICODE_SPACE_CLASS + "+'), "
        "lambda p: regexp_replace(p, '^" + ASCII_PUNCT_CLASS + "+|" + ASCII_PUNCT_CLASS + "+$', '', 'g')), "
        "lambda p: p <> '')"
    )


# Scored posts: English posts about one contender, cleaned and scored.
SCORED_CTE = POSTS_CTE + f""",
en AS (SELECT row_number() OVER () AS rid, * FROM posts WHERE lang = 'en'),
hits AS (
  SELECT e.rid,
    count(*) FILTER (WHERE list_contains(e.mentions, c.handle)) AS n_handle,
    min(c.label) FILTER (WHERE list_contains(e.mentions, c.handle)) AS handle_label,
    count(*) FILTER (WHERE len(list_filter(c.keywords, lambda k: contains(lower(e.text), k))) > 0) AS n_kw,
    min(c.label) FILTER (WHERE len(list_filter(c.keywords, lambda k: contains(lower(e.text), k))) > 0)
      AS kw_label
  FROM en e CROSS JOIN contenders c GROUP BY e.rid
),
handle_hits AS (SELECT e.*, h.n_handle, h.handle_label, h.n_kw, h.kw_label FROM en e JOIN hits h USING (rid)),
tagged AS (
  SELECT *,
    CASE WHEN coalesce(n_handle, 0) >= 2 THEN 'both'
         WHEN coalesce(n_handle, 0) = 1 THEN handle_label
         WHEN n_kw >= 2 THEN 'both'
         WHEN n_kw = 1 THEN kw_label END AS subject,
    regexp_replace(regexp_replace(regexp_replace(text, '{HTTPS_LINK_RE}', '', 'g'), '[@#]', '', 'g'),
                   '{ASCII_SPACE_CLASS}+', ' ', 'g') AS clean
  FROM handle_hits
),
kept AS (
  SELECT * FROM tagged
  WHERE subject IS NOT NULL AND subject <> 'both' AND clean IS NOT NULL AND replace(clean, ' ', '') <> ''
),
roles AS (SELECT map(list(token), list(role)) AS rm,
                 map(list(token) FILTER (WHERE role = 'word' AND valence IS NOT NULL),
                     list(valence) FILTER (WHERE role = 'word' AND valence IS NOT NULL)) AS vm
          FROM tone_lexicon),
tok AS (
  SELECT k.*, list_transform({_tokens_sql('clean')}, lambda t: {{
      'low': lower(t),
      'role': rm[lower(t)],
      'val': vm[lower(t)],
      'upper': upper(t) = t AND lower(t) <> t,
      'two': length(regexp_replace(t, '[^\\pL]', '', 'g')) >= 2}}) AS toks
  FROM kept k CROSS JOIN roles
),
tok2 AS (
  SELECT *, len(list_filter(toks, lambda x: NOT x.upper)) > 0 AS mixed,
         list_position(list_transform(toks, lambda x: x.low), 'but') AS but_pos
  FROM tok
),
contrib AS (
  SELECT *, list_transform(toks, lambda x, i:
      CASE WHEN x.role = 'word' AND x.val IS NOT NULL THEN
        (WITH_V) * CASE WHEN but_pos IS NULL OR but_pos = 0 THEN 1.0
                        WHEN i < but_pos THEN 0.5 WHEN i > but_pos THEN 1.5 ELSE 1.0 END
      END) AS cs
  FROM tok2
),
summed AS (
  SELECT *, list_sum(list_filter(cs, lambda c: c IS NOT NULL)) AS s0,
         len(list_filter(cs, lambda c: c IS NOT NULL)) > 0 AS matched,
         least(length(clean) - length(replace(clean, '!', '')), 4) * 0.292
           + CASE WHEN length(clean) - length(replace(clean, '?', '')) > 3 THEN 0.96
                  WHEN length(clean) - length(replace(clean, '?', '')) >= 2
                  THEN (length(clean) - length(replace(clean, '?', ''))) * 0.18 ELSE 0.0 END AS emph
  FROM contrib
),
scored_all AS (
  SELECT tweet_id, clean AS text, user_id, subject,
    CAST(CASE WHEN matched THEN round(greatest(-1.0, least(1.0,
         (CASE WHEN s0 > 0 THEN s0 + emph WHEN s0 < 0 THEN s0 - emph ELSE s0 END)
         / sqrt((CASE WHEN s0 > 0 THEN s0 + emph WHEN s0 < 0 THEN s0 - emph ELSE s0 END) ^ 2 + 15))), 4)
         ELSE 0.0 END AS FLOAT) AS sentiment_score,
    location, created_at, hashtags
  FROM summed
),
scored_full AS (
  SELECT *,
    CASE WHEN sentiment_score >= CAST(0.05 AS FLOAT) THEN 'positive'
         WHEN sentiment_score <= CAST(-0.05 AS FLOAT) THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM scored_all
),
scored_wide AS (
  SELECT *,
    CASE WHEN sentiment = 'positive' THEN subject
         WHEN sentiment = 'negative' THEN (SELECT min(label) FROM contenders WHERE label <> subject)
         ELSE 'neutral' END AS stance
  FROM scored_full
),
scored AS (
  SELECT tweet_id, text, user_id, subject, sentiment_score, sentiment, stance, location, created_at
  FROM scored_wide
)"""


def _with_v() -> str:
    """Valence after capitals emphasis and the three preceding modifiers, as SQL."""
    v = "x.val"
    v = (f"({v} + CASE WHEN mixed AND x.upper AND x.two THEN "
         f"(CASE WHEN {v} > 0 THEN 0.733 ELSE -0.733 END) ELSE 0.0 END)")
    for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
        role = f"(CASE WHEN i - {d} >= 1 THEN toks[i - {d}].role END)"
        step = (f"(CASE WHEN {role} = 'booster' THEN {0.293 * f!r} "
                f"WHEN {role} = 'dampener' THEN {-0.293 * f!r} ELSE 0.0 END)")
        flip = f"(CASE WHEN {role} = 'negator' THEN -0.74 ELSE 1.0 END)"
        v = f"({v} * {flip} + (CASE WHEN {v} < 0 THEN -1.0 ELSE 1.0 END) * {step})"
    return v


SCORED_CTE = SCORED_CTE.replace("WITH_V", _with_v())
WITH_SCORED = "WITH " + SCORED_CTE + "\n"

# Contender timelines: rows of a contender handle, arrays decoded, labelled.
TIMELINES_CTE = """
timelines AS (
  SELECT c.label AS account, t.tweet_id, t.text, t.user_id, t.user_name, t.in_reply_to_screen_name,
         t.created_at,
         CASE WHEN json_valid(t.hashtags) THEN (CASE WHEN json_type(t.hashtags::JSON) = 'ARRAY'
                   AND json_array_length(t.hashtags::JSON) > 0 THEN from_json(t.hashtags, '["VARCHAR"]') END)
           END AS hashtags,
         t.retweet_count, t.favorite_count, t.source, t.retweeted, t.lang, t.location, t.rt_from,
         CASE WHEN json_valid(t.mentions) THEN (CASE WHEN json_type(t.mentions::JSON) = 'ARRAY'
                   AND json_array_length(t.mentions::JSON) > 0 THEN from_json(t.mentions, '["VARCHAR"]') END)
           END AS mentions
  FROM account_timeline t JOIN contenders c ON t.user_name = c.handle
)"""
WITH_TIMELINES = "WITH " + TIMELINES_CTE + "\n"
