"""Expected results of the metric queries, as DuckDB SQL over the input tables."""

from feedmill.plans.places.sql import CRAWLED_PLACES
from feedmill.plans.sql_terms import json_or_null, json_number

_SCORES = f"""
SELECT file_id, place, place->'totalScore' AS score, json_type(score) AS kind,
       {json_number("score")} AS number
FROM ({CRAWLED_PLACES})
"""

FILE_STATUSES = f"""
SELECT file_id,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type({json_or_null("body")}) <> 'ARRAY' THEN 'not_array'
            WHEN count(place) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       count(place) AS place_count,
       count(*) FILTER (kind <> 'NULL' AND number IS NULL) AS mistyped_scores
FROM place_files LEFT JOIN ({_SCORES}) USING (file_id) GROUP BY file_id, body
"""

# The mean uses integer arithmetic: scores in units of 1e-12, the result in hundredths.
RUN_SUMMARIES = f"""
WITH totals AS (
    SELECT run_date, attempt, count(place) AS total_places,
           count(*) FILTER (
               coalesce(number <> 0, score::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}'))
           ) AS truthy_scores,
           count(*) FILTER (kind <> 'NULL') AS present,
           sum((number * 1e12)::HUGEINT) AS total,
           nullif(count(number), 0)::HUGEINT * 10000000000 AS hundredth
    FROM place_files LEFT JOIN ({_SCORES}) USING (file_id) GROUP BY run_date, attempt
), divided AS (
    SELECT *, abs(total) // hundredth AS steps, 2 * (abs(total) % hundredth) AS twice_rest
    FROM totals
)
SELECT run_date, attempt, total_places, truthy_scores,
       CASE WHEN total IS NULL THEN 0 ELSE present END AS places_with_rating,
       sign(total) * (steps + CASE WHEN twice_rest = hundredth THEN steps % 2
                                   ELSE (twice_rest > hundredth)::INTEGER END) / 100
           AS average_rating,
       CASE WHEN total_places = 0 THEN 'No data received'
            WHEN total IS NULL THEN 'No valid ratings found' END AS error_label
FROM divided
"""

DAILY_MEASURES = f"""
SELECT run_date AS metric_date, average_rating, total_places, places_with_rating
FROM ({RUN_SUMMARIES}) WHERE average_rating IS NOT NULL
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_date)
"""

STORED_METRICS = """
WITH dated AS (
    SELECT * REPLACE (coalesce(metric_date, loaded_at::DATE) AS metric_date)
    FROM metric_loads WHERE isfinite(average_rating)
)
SELECT metric_date - DATE '0001-01-01' + 1 AS id, metric_date,
       average_rating, total_places, places_with_rating,
       min(loaded_at) OVER (PARTITION BY metric_date) AS created_at, loaded_at AS updated_at
FROM dated
QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY loaded_at DESC, load_id DESC) = 1
"""

MOST_RECENT_METRICS = f"""
SELECT row_number() OVER (ORDER BY metric_date DESC)::INTEGER AS recency,
       metric_date, average_rating, total_places, places_with_rating
FROM ({STORED_METRICS}) QUALIFY recency <= 10
"""

LATEST_METRIC = (
    f"SELECT * FROM ({STORED_METRICS}) QUALIFY metric_date = max(metric_date) OVER ()"
)

CALENDAR_TREND = f"""
WITH stored AS ({STORED_METRICS}), calendar AS (
    SELECT unnest(generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY))::DATE AS day
    FROM stored
)
SELECT day AS metric_date, average_rating, average_rating IS NULL AS is_missing,
       (SELECT arg_max(s.average_rating, s.metric_date) FROM stored s WHERE s.metric_date < day)
           AS previous_rating,
       (SELECT avg(s.average_rating) FROM stored s WHERE s.metric_date BETWEEN day - 6 AND day)
           AS mean_7_days
FROM calendar LEFT JOIN stored ON stored.metric_date = day
"""
