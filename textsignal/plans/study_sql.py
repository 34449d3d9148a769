"""Reference SQL (DuckDB dialect) for the study's exactly defined jobs.

Each constant states, over views named like the input tables, what one job
returns. The test suite runs them in DuckDB and compares the results with
the Spark jobs. They are written independently of the Spark code: the
as-of join uses ``ASOF JOIN``, medians use ``median``, the split and folds
use plain window ranks.
"""

# Parse posting times, quarantine failures, keep the earliest row of each
# content group.
_CLEAN_POSTS = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
      '(?i)(mon|tue|wed|thu|fri|sat|sun) (jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
    THEN try_strptime(lower(substr(created_at, 5)), '%b %d %H:%M:%S +0000 %Y') END AS posted_at
  FROM post_archive
),
clean AS (
  SELECT arg_min(post_id, (posted_at, post_id)) AS post_id, account_id,
         min(posted_at) AS created_at, text,
         CAST(truncated AS INTEGER) AS truncated, CAST(is_quote_status AS INTEGER) AS is_quote_status,
         CAST(retweeted AS INTEGER) AS retweeted, retweet_count, favorite_count
  FROM parsed WHERE posted_at IS NOT NULL
  GROUP BY account_id, text, truncated, is_quote_status, retweeted, retweet_count, favorite_count
)"""

_DAY_LABELS = r"""
prices AS (
  SELECT DISTINCT symbol, trade_date, close FROM price_history
  WHERE close IS NOT NULL AND NOT isnan(close)
),
day_labels AS (
  SELECT symbol, trade_date, close,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS change,
         CASE WHEN close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) >= 0
              THEN 1 ELSE 0 END AS label
  FROM prices
)"""

_LABELLED = _CLEAN_POSTS + "," + _DAY_LABELS + r""",
kept AS (
  SELECT *, created_at + INTERVAL 3 HOUR AS shifted_at,
         CAST(timezone('America/New_York', timezone('UTC', created_at + INTERVAL 3 HOUR)) AS DATE) AS ny_date
  FROM clean
  WHERE text IS NOT NULL AND NOT regexp_matches(text, '@[^\n]*:')
),
vlx AS (SELECT trade_date, label FROM day_labels WHERE symbol = 'VLX'),
labelled AS (
  SELECT k.*, v.trade_date AS label_date, v.label
  FROM kept k ASOF JOIN vlx v ON k.ny_date >= v.trade_date
  WHERE k.shifted_at >= TIMESTAMP '2015-06-16 00:00:00'
)"""

# Style counts: a match of \b[A-Z]+\b is a maximal run of word characters
# made only of A-Z; likewise for words with A-Za-z.
_STYLE_COUNTS = r"""
  SELECT *,
    CAST(len(list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}\p{M}\p{Pc}]+'),
                         lambda x: regexp_full_match(x, '[A-Z]+'))) AS INTEGER) AS all_caps,
    CAST(length(text) - length(replace(text, '!', '')) AS INTEGER) AS exclamations,
    CAST(length(text) - length(replace(text, '#', '')) AS INTEGER) AS hashtags,
    CAST(len(regexp_extract_all(text, '@[^\t\n\x0B\f\r\x{85}\pZ]')) AS INTEGER) AS mentions,
    CAST(len(list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}\p{M}\p{Pc}]+'),
                         lambda x: regexp_full_match(x, '[A-Za-z]+'))) AS INTEGER) AS words
"""

_STYLED = _LABELLED + ", styled AS (" + _STYLE_COUNTS + "FROM labelled)"

INGEST_POST_ARCHIVES_SQL = "WITH" + _CLEAN_POSTS + r"""
SELECT post_id, account_id, created_at, text, truncated, is_quote_status, retweeted,
       retweet_count, favorite_count FROM clean"""

INGEST_PRICE_HISTORY_SQL = "WITH" + _DAY_LABELS + r"""
SELECT symbol, trade_date, close,
       CAST(timezone('UTC', timezone('America/New_York', CAST(trade_date AS TIMESTAMP))) AS TIMESTAMP) AS day_start
FROM prices WHERE symbol = 'VLX'"""

LABEL_TRADING_DAYS_SQL = "WITH" + _DAY_LABELS + r"""
SELECT symbol, trade_date, close, change, label FROM day_labels"""

LABEL_POSTS_ASOF_SQL = "WITH" + _LABELLED + r"""
SELECT post_id, account_id, created_at, shifted_at, text, label_date, label FROM labelled"""

DAILY_DIRECTION_CALLS_SQL = "WITH" + _LABELLED + r"""
SELECT model, label_date, count(*) AS posts, avg(score) AS mean_score,
       CAST(avg(score) > 0.500000001 AS INTEGER) AS prediction, CAST(max(l.label) AS INTEGER) AS label
FROM model_scores s JOIN labelled l USING (post_id) GROUP BY 1, 2"""

ARCHIVE_LOSS_REPORT_SQL = "WITH" + _CLEAN_POSTS + "," + _DAY_LABELS + r""",
numbered AS (
  SELECT *, posted_at + INTERVAL 3 HOUR AS shifted_at, row_number() OVER (
    PARTITION BY account_id, text, truncated, is_quote_status, retweeted, retweet_count, favorite_count,
                 posted_at IS NULL
    ORDER BY posted_at, post_id, archive_year, full_text IS NULL) AS copy
  FROM parsed
),
outcomes AS (
  SELECT archive_year, CASE
    WHEN posted_at IS NULL THEN 'bad_time'
    WHEN copy > 1 THEN 'duplicate'
    WHEN text IS NULL AND full_text IS NOT NULL THEN 'full_text_only'
    WHEN text IS NULL THEN 'no_text'
    WHEN regexp_matches(text, '@[^\n]*:') THEN 'mention_colon'
    WHEN coalesce(CAST(timezone('America/New_York', timezone('UTC', shifted_at)) AS DATE)
                  < (SELECT min(trade_date) FROM prices WHERE symbol = 'VLX'), true) THEN 'no_trading_day'
    WHEN shifted_at < TIMESTAMP '2015-06-16 00:00:00' THEN 'before_start'
    ELSE 'labelled' END AS outcome
  FROM numbered
),
names AS (
  SELECT unnest(['bad_time', 'duplicate', 'full_text_only', 'no_text', 'mention_colon', 'no_trading_day',
                 'before_start', 'labelled']) AS outcome
)
SELECT y.archive_year, n.outcome, count(o.outcome) AS rows
FROM (SELECT DISTINCT archive_year FROM post_archive) y CROSS JOIN names n
LEFT JOIN outcomes o ON o.archive_year = y.archive_year AND o.outcome = n.outcome
GROUP BY 1, 2"""

POST_LABELS_BY_SYMBOL_SQL = "WITH" + _LABELLED + r""",
ks AS (SELECT k.post_id, k.ny_date, k.shifted_at, s.symbol
       FROM kept k, (SELECT DISTINCT symbol FROM day_labels) s)
SELECT ks.post_id, ks.symbol, d.trade_date AS label_date, d.label
FROM ks ASOF JOIN day_labels d ON ks.symbol = d.symbol AND ks.ny_date >= d.trade_date
WHERE ks.shifted_at >= TIMESTAMP '2015-06-16 00:00:00'"""

DUPLICATE_POST_GROUPS_SQL = "WITH" + _CLEAN_POSTS + r"""
SELECT arg_min(post_id, (posted_at, post_id)) AS kept_post_id, count(*) AS rows,
       count(DISTINCT post_id) AS distinct_ids, min(posted_at) AS first_at, max(posted_at) AS last_at
FROM parsed WHERE posted_at IS NOT NULL
GROUP BY account_id, text, truncated, is_quote_status, retweeted, retweet_count, favorite_count
HAVING count(*) >= 2"""

ACCOUNT_DAILY_ACTIVITY_SQL = "WITH" + _CLEAN_POSTS + r"""
SELECT account_id, CAST(created_at AS DATE) AS day, count(*) AS posts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM clean GROUP BY 1, 2"""

STYLE_FEATURES_SQL = "WITH" + _STYLED + r"""
SELECT post_id, label, all_caps, exclamations, hashtags, mentions, words FROM styled"""

STYLE_COUNTS_BY_LABEL_SQL = "WITH" + _STYLED + r"""
SELECT label, count(*) AS posts, sum(all_caps)::BIGINT AS all_caps,
       sum(exclamations)::BIGINT AS exclamations, sum(hashtags)::BIGINT AS hashtags,
       sum(mentions)::BIGINT AS mentions, sum(words)::BIGINT AS words
FROM styled GROUP BY label"""

DAILY_ACTIVITY_BY_DIRECTION_SQL = "WITH" + _STYLED + r"""
SELECT label_date, any_value(label) AS label, count(*) AS posts, sum(all_caps)::BIGINT AS all_caps,
       sum(exclamations)::BIGINT AS exclamations, sum(hashtags)::BIGINT AS hashtags,
       sum(mentions)::BIGINT AS mentions, sum(words)::BIGINT AS words
FROM styled GROUP BY label_date"""

ENGAGEMENT_BY_DIRECTION_SQL = "WITH" + _LABELLED + r"""
SELECT label, count(*) AS posts, avg(retweet_count) AS mean_retweets,
       avg(favorite_count) AS mean_favorites, max(favorite_count) AS max_favorites
FROM labelled GROUP BY label"""

LABEL_BALANCE_SQL = "WITH" + _LABELLED + r"""
SELECT label, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY label"""

_DAILY = r""",
daily_counts AS (SELECT CAST(shifted_at AS DATE) AS day, count(*) AS posts FROM labelled GROUP BY 1),
daily AS (
  SELECT CAST(d AS DATE) AS day, coalesce(c.posts, 0) AS posts
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM daily_counts) s
  LEFT JOIN daily_counts c ON c.day = CAST(s.d AS DATE)
)"""

RESAMPLE_DAILY_SQL = "WITH" + _LABELLED + _DAILY + r"""
SELECT day, posts FROM daily"""

_HOURLY = r""",
hourly_counts AS (SELECT date_trunc('hour', shifted_at) AS hour_start, count(*) AS posts
                  FROM labelled GROUP BY 1),
hourly AS (
  SELECT s.h AS hour_start, coalesce(c.posts, 0) AS posts
  FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS h
        FROM hourly_counts) s
  LEFT JOIN hourly_counts c ON c.hour_start = s.h
)"""

RESAMPLE_HOURLY_SQL = "WITH" + _LABELLED + _HOURLY + r"""
SELECT hour_start, posts FROM hourly"""

HOUR_OF_DAY_SHARE_SQL = "WITH" + _LABELLED + _HOURLY + r""",
by_hour AS (SELECT hour(hour_start - INTERVAL 8 HOUR) AS hour, sum(posts) AS posts FROM hourly GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(b.posts, 0) AS BIGINT) AS posts,
       100.0 * coalesce(b.posts, 0) / sum(coalesce(b.posts, 0)) OVER () AS share
FROM (SELECT unnest(range(24)) AS hour) h LEFT JOIN by_hour b ON b.hour = h.hour"""

_MEASURES = _STYLED + _DAILY + r""",
measures AS (
  SELECT 'daily_posts' AS measure, CAST(posts AS DOUBLE) AS value FROM daily
  UNION ALL SELECT 'all_caps', all_caps FROM styled
  UNION ALL SELECT 'exclamations', exclamations FROM styled
  UNION ALL SELECT 'hashtags', hashtags FROM styled
  UNION ALL SELECT 'mentions', mentions FROM styled
)"""

SUMMARY_STATS_SQL = "WITH" + _MEASURES + r"""
SELECT measure, avg(value) AS mean, median(value) AS median, max(value) AS max
FROM measures GROUP BY measure"""

DENSITY_HISTOGRAM_SQL = "WITH" + _MEASURES + r""",
ranges AS (
  SELECT measure, count(*) AS n_all, min(value) AS lo0, max(value) AS hi0,
         greatest(floor(max(value) / CASE WHEN measure = 'daily_posts' THEN 2 ELSE 1 END), 1) AS bins
  FROM measures GROUP BY measure
),
r AS (
  SELECT measure, n_all, bins,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM ranges
),
binned AS (
  SELECT m.measure, CAST(least(floor((m.value - r.lo) * r.bins / (r.hi - r.lo)), r.bins - 1) AS INTEGER) AS bin,
         count(*) AS n
  FROM measures m JOIN r USING (measure) GROUP BY 1, 2
),
spine AS (SELECT measure, n_all, bins, lo, hi, CAST(unnest(range(CAST(bins AS BIGINT))) AS INTEGER) AS bin FROM r)
SELECT s.measure, s.bin, s.lo + s.bin * (s.hi - s.lo) / s.bins AS lo,
       s.lo + (s.bin + 1) * (s.hi - s.lo) / s.bins AS hi,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n,
       coalesce(b.n, 0) / (s.n_all * ((s.hi - s.lo) / s.bins)) AS density
FROM spine s LEFT JOIN binned b USING (measure, bin)"""

ACCURACY_BY_MODEL_SQL = r"""
SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM model_scores GROUP BY model"""

CONFUSION_MATRIX_SQL = r"""
SELECT m.model, c.label, c.prediction,
       (SELECT count(*) FROM model_scores s
        WHERE s.model = m.model AND s.label = c.label AND s.prediction = c.prediction) AS n
FROM (SELECT DISTINCT model FROM model_scores) m,
     (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction)) c"""

_CLASS_STATS = r"""
WITH cls AS (
  SELECT m.model, c.cls,
    (SELECT count(*) FROM model_scores s WHERE s.model = m.model AND s.label = c.cls AND s.prediction = c.cls) AS tp,
    (SELECT count(*) FROM model_scores s WHERE s.model = m.model AND s.prediction = c.cls) AS pred,
    (SELECT count(*) FROM model_scores s WHERE s.model = m.model AND s.label = c.cls) AS support
  FROM (SELECT DISTINCT model FROM model_scores) m, (SELECT unnest([0, 1]) AS cls) c
),
per AS (
  SELECT model, cls, support,
    CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM cls
),
per_f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM per
)"""

CLASSIFICATION_REPORT_SQL = _CLASS_STATS + r"""
SELECT model, CAST(cls AS VARCHAR) AS class, precision, recall, f1, support FROM per_f
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per_f GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
  CAST(sum(support) AS BIGINT)
FROM per_f GROUP BY model"""

ROC_AUC_SQL = r"""
WITH pos AS (SELECT model, score FROM model_scores WHERE label = 1),
neg AS (SELECT model, score FROM model_scores WHERE label = 0),
pairs AS (
  SELECT p.model,
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u,
    count(*) AS pn
  FROM pos p JOIN neg n ON p.model = n.model GROUP BY p.model
)
SELECT m.model, u / pn AS auc
FROM (SELECT DISTINCT model FROM model_scores) m LEFT JOIN pairs USING (model)"""

ROC_CURVE_SQL = r"""
WITH totals AS (
  SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
  FROM model_scores GROUP BY model HAVING P > 0 AND N > 0
),
thr AS (
  SELECT s.model, s.score AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores s JOIN totals USING (model) GROUP BY 1, 2
),
cum AS (
  SELECT model, threshold, pos, neg,
         sum(neg) OVER w AS fp, sum(pos) OVER w AS tp,
         lag(threshold) OVER w IS NULL AS is_first,
         lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
  FROM thr WINDOW w AS (PARTITION BY model ORDER BY threshold DESC)
),
pts AS (
  SELECT model, NULL::DOUBLE AS threshold, 0 AS fp, 0 AS tp FROM totals
  UNION ALL
  SELECT model, threshold, fp, tp FROM cum
  WHERE is_first OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg
)
SELECT k.model,
       CAST(row_number() OVER (PARTITION BY k.model ORDER BY threshold DESC NULLS FIRST) - 1 AS INTEGER) AS point,
       k.threshold, k.fp / t.N AS fpr, k.tp / t.P AS tpr
FROM pts k JOIN totals t USING (model)"""

ENSEMBLE_WEIGHTS_SQL = r"""
WITH acc AS (
  SELECT model, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM model_scores
  WHERE model IN ('elastic_net', 'decision_tree', 'random_forest', 'adaboost', 'gradient_boosting')
  GROUP BY model
)
SELECT model, accuracy, accuracy / sum(accuracy) OVER () AS weight FROM acc"""

SOFT_VOTE_SCORES_SQL = r"""
WITH w AS (""" + ENSEMBLE_WEIGHTS_SQL + r"""),
v AS (
  SELECT s.post_id, any_value(s.label) AS label, sum(w.weight * s.score) AS score, count(*) AS k
  FROM model_scores s JOIN w USING (model) GROUP BY s.post_id
)
SELECT post_id, label, score, CAST(score > 0.5 AS INTEGER) AS prediction
FROM v WHERE k = (SELECT count(*) FROM w)"""

MODEL_COMPARISON_REPORT_SQL = r"""
WITH auc AS (""" + ROC_AUC_SQL + r"""),
cls AS (
  SELECT model, count(*) AS rows,
    avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
    count(*) FILTER (WHERE prediction = 1) AS pred1,
    count(*) FILTER (WHERE label = 1) AS sup1,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
    count(*) FILTER (WHERE prediction = 0) AS pred0,
    count(*) FILTER (WHERE label = 0) AS sup0
  FROM model_scores GROUP BY model
),
pr AS (
  SELECT *, CASE WHEN pred1 = 0 THEN 0.0 ELSE tp1 / pred1 END AS p1,
            CASE WHEN sup1 = 0 THEN 0.0 ELSE tp1 / sup1 END AS r1,
            CASE WHEN pred0 = 0 THEN 0.0 ELSE tp0 / pred0 END AS p0,
            CASE WHEN sup0 = 0 THEN 0.0 ELSE tp0 / sup0 END AS r0
  FROM cls
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM pr
)
SELECT model, rows, accuracy, auc.auc AS roc_auc, p1 AS precision_1, r1 AS recall_1, f1 AS f1_1,
       (f0 + f1) / 2 AS macro_f1,
       CAST(row_number() OVER (ORDER BY accuracy DESC, model) AS INTEGER) AS rank
FROM f LEFT JOIN auc USING (model)"""

PROFILE_COLUMNS_SQL = r"""
WITH c AS (SELECT count(*) AS rows, [count("post_id"), count("account_id"), count("archive_year"), count("created_at"), count("text"), count("full_text"), count("truncated"), count("is_quote_status"), count("retweeted"), count("retweet_count"), count("favorite_count"), count("lang"), count("source"), count("in_reply_to_status_id"), count("user"), count("display_text_range"), count("withheld_in_countries"), count("ingested_at")] AS nn FROM post_archive),
t AS (SELECT * FROM (VALUES
  ('post_id', 'bigint', 0),
  ('account_id', 'bigint', 1),
  ('archive_year', 'int', 2),
  ('created_at', 'string', 3),
  ('text', 'string', 4),
  ('full_text', 'string', 5),
  ('truncated', 'boolean', 6),
  ('is_quote_status', 'boolean', 7),
  ('retweeted', 'boolean', 8),
  ('retweet_count', 'bigint', 9),
  ('favorite_count', 'bigint', 10),
  ('lang', 'string', 11),
  ('source', 'string', 12),
  ('in_reply_to_status_id', 'bigint', 13),
  ('user', 'struct<screen_name:string,followers_count:bigint,verified:boolean>', 14),
  ('display_text_range', 'array<int>', 15),
  ('withheld_in_countries', 'array<string>', 16),
  ('ingested_at', 'timestamp', 17)) v("column", "type", i))
SELECT t."column", t."type", c.rows, c.nn[t.i + 1] AS non_null FROM t, c"""

# Streaming jobs: one row per post id (its first arrival), labelled like the
# batch job; hourly counts drop a row posted more than 70 days before the
# latest posting time among rows that arrived strictly earlier.
_STREAM_LABELLED = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
      '(?i)(mon|tue|wed|thu|fri|sat|sun) (jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
    THEN try_strptime(lower(substr(created_at, 5)), '%b %d %H:%M:%S +0000 %Y') END AS posted_at
  FROM post_archive
),
prices AS (
  SELECT DISTINCT symbol, trade_date, close FROM price_history
  WHERE symbol = 'VLX' AND close IS NOT NULL AND NOT isnan(close)
),
vlx AS (
  SELECT trade_date, CASE WHEN close - lag(close) OVER (ORDER BY trade_date) >= 0 THEN 1 ELSE 0 END AS label
  FROM prices
),
kept AS (
  SELECT *, posted_at + INTERVAL 3 HOUR AS shifted_at,
         CAST(timezone('America/New_York', timezone('UTC', posted_at + INTERVAL 3 HOUR)) AS DATE) AS ny_date
  FROM parsed
  WHERE posted_at IS NOT NULL AND text IS NOT NULL AND NOT regexp_matches(text, '@[^\n]*:')
),
labelled AS (
  SELECT post_id, account_id, posted_at AS created_at, shifted_at, text, trade_date AS label_date, label
  FROM kept k ASOF JOIN vlx v ON k.ny_date >= v.trade_date
  WHERE shifted_at >= TIMESTAMP '2015-06-16 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, posted_at, account_id, text) = 1
)"""

STREAMING_LABEL_POSTS_SQL = "WITH" + _STREAM_LABELLED + r"""
SELECT post_id, account_id, created_at, shifted_at, text, label_date, label FROM labelled"""

STREAMING_STYLE_COUNTS_BY_LABEL_SQL = "WITH" + _STREAM_LABELLED + r""",
styled AS (
  SELECT *,
    CAST(len(list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}\p{M}\p{Pc}]+'),
                         lambda x: regexp_full_match(x, '[A-Z]+'))) AS INTEGER) AS all_caps,
    CAST(length(text) - length(replace(text, '!', '')) AS INTEGER) AS exclamations,
    CAST(length(text) - length(replace(text, '#', '')) AS INTEGER) AS hashtags,
    CAST(len(regexp_extract_all(text, '@[^\t\n\x0B\f\r\x{85}\pZ]')) AS INTEGER) AS mentions,
    CAST(len(list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}\p{M}\p{Pc}]+'),
                         lambda x: regexp_full_match(x, '[A-Za-z]+'))) AS INTEGER) AS words
  FROM labelled
)
SELECT label, count(*) AS posts, sum(all_caps)::BIGINT AS all_caps,
       sum(exclamations)::BIGINT AS exclamations, sum(hashtags)::BIGINT AS hashtags,
       sum(mentions)::BIGINT AS mentions, sum(words)::BIGINT AS words
FROM styled GROUP BY label"""

STREAMING_HOURLY_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT post_id, account_id, epoch_us(ingested_at) AS arrival,
    CASE WHEN regexp_full_match(created_at,
      '(?i)(mon|tue|wed|thu|fri|sat|sun) (jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
    THEN try_strptime(lower(substr(created_at, 5)), '%b %d %H:%M:%S +0000 %Y') END AS created
  FROM post_archive
),
ok AS (SELECT * FROM parsed WHERE created IS NOT NULL),
bounded AS (
  SELECT *, max(created) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ok
),
on_time AS (
  SELECT * FROM bounded WHERE prior IS NULL OR created >= prior - INTERVAL 70 DAY
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival) = 1
)
SELECT account_id, date_trunc('hour', created) AS hour_start, count(*) AS posts
FROM on_time GROUP BY 1, 2"""

LEAD_LAG_REPORT_SQL = "WITH" + _LABELLED + ", styled AS (" + _STYLE_COUNTS + "FROM kept)" + r""",
days AS (
  SELECT symbol, trade_date, change, row_number() OVER w AS n, lead(trade_date) OVER w - trade_date AS length
  FROM day_labels WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
by_symbol AS (
  SELECT s.*, y.symbol FROM styled s, (SELECT DISTINCT symbol FROM day_labels) y
  WHERE s.shifted_at >= TIMESTAMP '2015-06-16 00:00:00'
),
sums AS (
  SELECT b.symbol, d.trade_date, count(*) AS posts, sum(all_caps) AS all_caps, sum(exclamations) AS exclamations,
         sum(hashtags) AS hashtags, sum(mentions) AS mentions
  FROM by_symbol b ASOF JOIN day_labels d ON b.symbol = d.symbol AND b.ny_date >= d.trade_date GROUP BY 1, 2
),
long AS (UNPIVOT sums ON posts, all_caps, exclamations, hashtags, mentions INTO NAME measure VALUE total),
spine AS (
  SELECT symbol, measure, min(trade_date) AS first_day, max(trade_date) AS last_day FROM long GROUP BY 1, 2
),
activity AS (
  SELECT s.symbol, s.measure, d.n, coalesce(l.total, 0) / d.length AS value
  FROM spine s JOIN days d ON d.symbol = s.symbol AND d.trade_date BETWEEN first_day AND last_day
  LEFT JOIN long l ON l.symbol = s.symbol AND l.measure = s.measure AND l.trade_date = d.trade_date
  WHERE d.length IS NOT NULL
),
pairs AS (
  SELECT a.symbol, a.measure, g.lag, a.value, d.change
  FROM activity a, (SELECT unnest(range(-5, 6)) AS lag) g, days d
  WHERE d.symbol = a.symbol AND d.n = a.n + g.lag AND d.change IS NOT NULL
)
SELECT s.symbol, s.measure, CAST(g.lag AS INTEGER) AS lag, count(p.value) AS pairs,
       CASE WHEN min(value) < max(value) AND min(change) < max(change) THEN corr(value, change) END AS correlation
FROM spine s CROSS JOIN (SELECT unnest(range(-5, 6)) AS lag) g
LEFT JOIN pairs p ON p.symbol = s.symbol AND p.measure = s.measure AND p.lag = g.lag
GROUP BY 1, 2, 3"""

SIGNAL_BACKTEST_SQL = "WITH" + _CLEAN_POSTS + "," + _DAY_LABELS + r""",
sessions AS (
  SELECT trade_date, timezone('UTC', timezone('America/New_York', trade_date + INTERVAL 16 HOUR)) AS closes_at,
         lead(change) OVER (ORDER BY trade_date) AS change, lead(label) OVER (ORDER BY trade_date) AS label
  FROM day_labels WHERE symbol = 'VLX'
),
calls AS (
  SELECT model, trade_date, any_value(change) AS change, any_value(d.label) AS label,
         avg(score) > 0.500000001 AS is_up
  FROM model_scores s JOIN clean c USING (post_id) ASOF JOIN sessions d ON c.created_at <= d.closes_at
  GROUP BY 1, 2 HAVING any_value(change) IS NOT NULL
),
gains AS (
  SELECT *, CASE WHEN is_up THEN change ELSE -change END AS gain,
         sum(CASE WHEN is_up THEN change ELSE -change END) OVER (PARTITION BY model ORDER BY trade_date) AS total
  FROM calls
),
drops AS (SELECT *, greatest(max(total) OVER (PARTITION BY model ORDER BY trade_date), 0) - total AS fall FROM gains)
SELECT model, count(*) AS calls, count(*) FILTER (is_up = (label = 1)) AS hits, sum(gain) AS points,
       sum(change) AS hold_points, max(fall) AS drawdown
FROM drops GROUP BY model"""

# The least-squares rising fit by its min-max formula: the largest, over all starts at or below
# a score, of the smallest share of ones from there to any end at or above it.
SCORE_CALIBRATION_SQL = r"""
WITH counts AS (
  SELECT model, score, count(*) AS n, sum(label) AS ones,
         row_number() OVER (PARTITION BY model ORDER BY score) AS i FROM model_scores GROUP BY 1, 2
),
sums AS (
  SELECT *, sum(n) OVER w AS all_n, sum(ones) OVER w AS all_ones
  FROM counts WINDOW w AS (PARTITION BY model ORDER BY i)
),
shares AS (
  SELECT a.model, a.i AS low, b.i AS high,
         (b.all_ones - a.all_ones + a.ones) / (b.all_n - a.all_n + a.n) AS share
  FROM sums a JOIN sums b ON a.model = b.model AND a.i <= b.i
),
least AS (
  SELECT model, low, high, min(share) OVER (PARTITION BY model, low ORDER BY high DESC) AS share FROM shares
),
fitted AS (
  SELECT model, high AS i, max(share) OVER (PARTITION BY model, high ORDER BY low) AS share, low FROM least
)
SELECT c.model, min(score) AS score_from, max(score) AS score_to, CAST(sum(n) AS BIGINT) AS posts,
       sum(n * score) / sum(n) AS mean_score, f.share AS probability
FROM counts c JOIN fitted f ON f.model = c.model AND f.i = c.i AND f.low = c.i
GROUP BY c.model, f.share"""
