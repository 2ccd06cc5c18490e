"""DuckDB reference SQL defining the expected batch review query results over the input tables."""

from feedmill.plans.places.sql import CRAWLED_PLACES
from feedmill.plans.sql_terms import json_number, json_objects, exact_bigint

CRAWLED_REVIEWS = f"""
SELECT file_id, object_name, uploaded_at,
       review->>'name' AS author_name, {exact_bigint(json_number("review->'stars'"))} AS rating
FROM (SELECT *, unnest({json_objects("place->'reviews'")}) AS review FROM ({CRAWLED_PLACES}))
"""

FLATTENED_CRAWLED_REVIEWS = f"""
SELECT nullif(author_name, '') AS author_name, rating FROM ({CRAWLED_REVIEWS})
"""

FLATTENED_REVIEWS = """
SELECT nullif(review.name, '') AS author_name, review.stars AS rating
FROM (SELECT unnest(reviews) AS review FROM places_raw) WHERE review IS NOT NULL
"""

REVIEW_HISTORY = """
WITH records AS (
    SELECT DISTINCT ON (record_id) * FROM places_raw WHERE place_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY record_id, review)::INTEGER AS copy_no
    FROM (SELECT record_id, place_id, scraped_at, unnest(reviews) AS review FROM records)
    WHERE review IS NOT NULL
)
SELECT place_id, review.name AS author_name, review.stars AS rating, copy_no,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM numbered GROUP BY ALL
"""
