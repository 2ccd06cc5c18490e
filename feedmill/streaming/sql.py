"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from feedmill.plans.indicators.sql import WDI_RECORDS
from feedmill.plans.places.sql import CLEANED_COLUMNS, LATEST_RECORDS
from feedmill.plans.reviews.sql import CRAWLED_REVIEWS
from feedmill.plans.sales.sql import SALES, UNITS_AND_REVENUE
from feedmill.plans.sql_terms import finite_or_null, json_or_null

STAGED_REVIEWS = f"""
SELECT file_id,
       'staging/transformed_' || replace(string_split(object_name, '/')[-1], '.json', '')
           || strftime(uploaded_at, '_%Y%m%d_%H%M%S.csv') AS staging_name,
       author_name, rating
FROM ({CRAWLED_REVIEWS}) WHERE starts_with(object_name, 'raw/')
"""

FILE_LEDGER = f"""
WITH counted AS (SELECT file_id, count(*) AS reviews FROM ({STAGED_REVIEWS}) GROUP BY file_id)
SELECT file_id, object_name,
       CASE WHEN NOT starts_with(object_name, 'raw/') THEN 'ignored'
            WHEN json_type({json_or_null("body")}) IS DISTINCT FROM 'ARRAY' THEN 'failed'
            WHEN reviews IS NULL THEN 'no_reviews'
            ELSE 'archived' END AS status,
       coalesce(reviews, 0) AS review_count,
       CASE WHEN status = 'archived' THEN replace(object_name, 'raw/', 'processed/')
            ELSE object_name END AS final_name
FROM place_files LEFT JOIN counted USING (file_id)
"""

HOURLY_RATINGS = f"""
SELECT date_trunc('hour', scraped_at) AS hour_start, count(*) AS total_places,
       count(rating) AS places_with_rating, avg(rating) AS average_rating
FROM (SELECT DISTINCT record_id, scraped_at, {finite_or_null("total_score")} AS rating FROM places_raw)
GROUP BY hour_start
"""

CURRENT_PLACES = f"""
SELECT {CLEANED_COLUMNS}, first_seen, scraped_at AS last_seen
FROM ({LATEST_RECORDS})
JOIN (SELECT place_id, min(scraped_at) AS first_seen FROM places_raw GROUP BY ALL) USING (place_id)
"""

LATEST_OBSERVATIONS = f"""
SELECT country_code, year, indicator_name, value, fetched_at FROM ({WDI_RECORDS})
WHERE country_code IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country_code, year, indicator_name
    ORDER BY fetched_at DESC, response_id DESC, record_no
) = 1
"""

DAILY_SALES = f"""
SELECT order_date, product_id, count(*) AS sale_count, {UNITS_AND_REVENUE}
FROM ({SALES}) WHERE order_date IS NOT NULL GROUP BY ALL
"""
