"""DuckDB reference SQL defining the expected place query results over the input tables."""

from feedmill.plans.sql_terms import (
    finite_or_null,
    json_or_null,
    json_number,
    json_objects,
    remove_whitespace,
)


def _comma_join(array_expr: str) -> str:
    return f"CASE WHEN {array_expr} IS NOT NULL THEN coalesce(array_to_string({array_expr}, ', '), '') END"


CRAWLED_PLACES = f"""
SELECT * EXCLUDE (body), unnest({json_objects(json_or_null("body"))}) AS place FROM place_files
"""

CLEANED_COLUMNS = f"""
    place_id, title AS name, {finite_or_null("total_score")} AS rating,
    coalesce(reviews_count, 0) AS user_ratings_total,
    {finite_or_null("location.lat")} AS latitude, {finite_or_null("location.lng")} AS longitude,
    address, {_comma_join("categories")} AS types
"""

LATEST_RECORDS = """
SELECT * FROM places_raw WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY scraped_at DESC, record_id DESC) = 1
"""

_CLEANED = f"SELECT {CLEANED_COLUMNS} FROM places_raw"
_RANK = "dense_rank() OVER (PARTITION BY types ORDER BY rating DESC, user_ratings_total DESC)"

_CLEANED_PLACE = f"""
       place->>'placeId' AS place_id, place->>'title' AS name,
       {json_number("place->'totalScore'")} AS rating,
       coalesce(try_cast(trunc({json_number("place->'reviewsCount'")}) AS BIGINT), 0)
           AS user_ratings_total,
       {json_number("place->'$.location.lat'")} AS latitude,
       {json_number("place->'$.location.lng'")} AS longitude,
       place->>'address' AS address,
       CASE json_type(place->'categories')
           WHEN 'ARRAY' THEN {_comma_join("(place->>'$.categories[*]')")}
           WHEN 'VARCHAR' THEN place->>'categories'
       END AS types
"""

CLEANED_CRAWLED_PLACES = f"SELECT {_CLEANED_PLACE}, file_id FROM ({CRAWLED_PLACES})"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in "address latitude longitude name rating types user_ratings_total".split()
)

SNAPSHOT_CHANGES = f"""
WITH listed AS (
    SELECT * EXCLUDE (body, places), unnest(places) AS place, generate_subscripts(places, 1) AS n
    FROM (SELECT *, {json_objects(json_or_null("body"))} AS places FROM place_files)
), cleaned AS (
    SELECT * EXCLUDE (place), {_CLEANED_PLACE} FROM listed
), days AS (
    SELECT run_date, max(attempt) AS attempt, lag(run_date) OVER (ORDER BY run_date) AS earlier
    FROM cleaned WHERE rating IS NOT NULL GROUP BY run_date
), now AS (
    SELECT cleaned.* FROM cleaned JOIN days USING (run_date, attempt) WHERE place_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, place_id ORDER BY uploaded_at DESC, file_id DESC, n DESC
    )
), was AS (
    SELECT now.* REPLACE (days.run_date AS run_date) FROM now JOIN days ON now.run_date = earlier
)
SELECT run_date, place_id, earlier AS previous_date,
       CASE WHEN was.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
       was.rating AS old_rating, now.rating AS new_rating
FROM was FULL JOIN now USING (run_date, place_id) JOIN days USING (run_date)
WHERE changed_columns IS DISTINCT FROM ''
"""

RANKED_CRAWLED_PLACES = f"""
SELECT * EXCLUDE (file_id), CASE WHEN rating IS NOT NULL THEN {_RANK} END AS rank_in_type
FROM ({CLEANED_CRAWLED_PLACES})
"""

WELL_RATED_COUNTS = f"""
SELECT types, count(*) AS places, count(*) FILTER (rating >= 4.5) AS well_rated
FROM ({_CLEANED}) GROUP BY types
"""

RANKING = f"""
SELECT name, rating, user_ratings_total, types, {_RANK} AS rank_in_type
FROM ({_CLEANED}) WHERE rating IS NOT NULL
"""

RANKING_HEAD = f"""
SELECT row_number() OVER (ORDER BY types NULLS FIRST, rank_in_type, name NULLS FIRST)::INTEGER
           AS row_no, *
FROM ({RANKING}) QUALIFY row_no <= 10
"""

RESTAURANT_RANKING = f"""
SELECT * FROM ({RANKING})
WHERE regexp_matches(types, '[rR][eE][sS][tT][aA][uU][rR][aA][nN][tT]')
"""

TOP_CURRENT_PLACES = f"""
SELECT place_id, name, rating, user_ratings_total, types, {_RANK} AS rank_in_type
FROM (SELECT {CLEANED_COLUMNS} FROM ({LATEST_RECORDS}))
WHERE rating IS NOT NULL QUALIFY rank_in_type <= 5
"""

EXPORTED_PLACES = f"""
SELECT * REPLACE (nullif(place_id, '') AS place_id, nullif(name, '') AS name,
                  nullif(address, '') AS address, nullif(types, '') AS types)
FROM ({_CLEANED})
"""

RULE_VIOLATIONS = f"""
WITH judged AS (
    SELECT DISTINCT record_id, place_id, unnest([
        CASE WHEN coalesce({remove_whitespace("place_id")}, '') = '' THEN 'place_id' END,
        CASE WHEN coalesce({remove_whitespace("title")}, '') = '' THEN 'name' END,
        CASE WHEN isnan(total_score) OR total_score NOT BETWEEN 0 AND 5 THEN 'rating' END,
        CASE WHEN reviews_count < 0 THEN 'review_count' END,
        CASE WHEN (location.lat IS NULL) <> (location.lng IS NULL)
               OR location.lat NOT BETWEEN -90 AND 90
               OR location.lng NOT BETWEEN -180 AND 180 THEN 'coordinates' END,
        CASE WHEN len(list_filter(reviews, lambda r: r.stars NOT BETWEEN 1 AND 5)) > 0
             THEN 'stars' END
    ]) AS rule_name
    FROM places_raw
)
SELECT record_id, rule_name, place_id FROM judged WHERE rule_name IS NOT NULL
"""

DAILY_RATING_DISTRIBUTION = f"""
SELECT scraped_at::DATE AS crawl_date, count(*) AS total_places, count(rating) AS rated_places,
       min(rating) AS min_rating, median(rating) AS median_rating, max(rating) AS max_rating
FROM (SELECT scraped_at, {CLEANED_COLUMNS} FROM places_raw) GROUP BY crawl_date
"""

CATEGORY_RATINGS = f"""
WITH listed AS (
    SELECT unnest(list_distinct(categories)) AS category, {finite_or_null("total_score")} AS rating,
           CASE WHEN isfinite(total_score) AND reviews_count > 0 THEN reviews_count END AS weight
    FROM ({LATEST_RECORDS})
)
SELECT category, count(*) AS places, count(rating) AS rated_places, avg(rating) AS mean_rating,
       sum(rating * weight) / sum(weight) AS weighted_rating
FROM listed WHERE category IS NOT NULL GROUP BY category
"""

_STAR_COUNTS = ", ".join(
    f"len(list_filter(shown, lambda r: r.stars = {stars})) AS stars_{stars}"
    for stars in range(1, 6)
)

REVIEW_AUDIT = f"""
WITH places AS (
    SELECT place_id, {finite_or_null("total_score")} AS rating,
           coalesce(list_filter(reviews, lambda r: r IS NOT NULL), []) AS shown
    FROM ({LATEST_RECORDS})
)
SELECT place_id, rating, len(shown) AS review_count, {_STAR_COUNTS},
       len([r FOR r IN shown IF r.stars IS NULL OR r.stars NOT BETWEEN 1 AND 5]) AS other_reviews,
       list_avg([r.stars FOR r IN shown IF r.stars BETWEEN 1 AND 5]) AS mean_stars
FROM places
"""

RATING_HISTORY = f"""
WITH sightings AS (
    SELECT scraped_at, {CLEANED_COLUMNS} FROM places_raw WHERE place_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, scraped_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM sightings WINDOW by_time AS (PARTITION BY place_id ORDER BY scraped_at)
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER by_time
         OR user_ratings_total IS DISTINCT FROM lag(user_ratings_total) OVER by_time
)
SELECT place_id, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY place_id ORDER BY scraped_at) AS valid_to,
       rating, user_ratings_total
FROM changes
"""
