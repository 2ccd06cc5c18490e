"""Expected results of the indicator queries, as DuckDB SQL over the input tables."""

from feedmill.plans.sql_terms import (
    decimal_number,
    finite_or_null,
    json_or_null,
    json_elements,
    json_number,
    exact_bigint,
    whole_number,
    remove_whitespace,
)

_COUNTRY_CODE = remove_whitespace("upper(raw_code)")
_YEAR = whole_number("raw_year")

_OBSERVATIONS = f"""
SELECT 'hdi' AS feed, line_no, country_iso_code AS raw_code, country AS country_name,
       year AS raw_year, indicator_code AS indicator, value IS NOT NULL AS has_value,
       {decimal_number("value")} AS number
FROM hdi_raw
UNION ALL
SELECT 'wdi', line_no, country_code, country_name, year, indicator_name, isfinite(value),
       {finite_or_null("value")}
FROM wdi_raw
"""

# One row per cell of the typed HDI and WDI wide panels, including null cells.
_CELLS = f"""
WITH firsts AS (
    SELECT * FROM ({_OBSERVATIONS})
    WHERE has_value AND raw_code IS NOT NULL AND country_name IS NOT NULL
      AND raw_year IS NOT NULL AND indicator IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (
        PARTITION BY feed, raw_code, country_name, raw_year, indicator
    )
), indicators AS (
    SELECT 'hdi' AS feed, unnest(['hdi', 'le', 'mys']) AS indicator
    UNION SELECT feed, indicator FROM firsts WHERE feed = 'wdi'
)
SELECT feed, raw_code, raw_year, {_COUNTRY_CODE} AS country_code, country_name, {_YEAR} AS year,
       indicator, number
FROM (SELECT DISTINCT feed, raw_code, country_name, raw_year FROM firsts)
JOIN indicators USING (feed)
LEFT JOIN firsts USING (feed, raw_code, country_name, raw_year, indicator)
"""

_INTERPOLATED_CELLS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, country_code, indicator
        ORDER BY year NULLS LAST, raw_code, country_name, raw_year
    ) AS x, CASE WHEN number IS NOT NULL THEN x END AS known_x
    FROM ({_CELLS})
), bracketed AS (
    SELECT *, max(known_x) OVER up_to AS x0, last_value(number IGNORE NULLS) OVER up_to AS y0,
              min(known_x) OVER onward AS x1, first_value(number IGNORE NULLS) OVER onward AS y1
    FROM placed
    WINDOW series AS (PARTITION BY feed, country_code, indicator ORDER BY x),
           up_to AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           onward AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * REPLACE (coalesce(number, (y1 - y0) / (x1 - x0) * (x - x0) + y0, y0, y1) AS number)
FROM bracketed
"""


def _hdi_panel(cells: str) -> str:
    return f"""
    SELECT country_code, country_name, year,
           max(number) FILTER (indicator = 'hdi') AS hdi_value,
           max(number) FILTER (indicator = 'le') AS life_expectancy,
           max(number) FILTER (indicator = 'mys') AS education_years
    FROM ({cells}) WHERE feed = 'hdi' GROUP BY raw_code, raw_year, country_code, country_name, year
    """


def _wdi_panel(cells: str) -> str:
    return f"""
    SELECT country_code, year,
           max(number) FILTER (indicator = 'FDI_Net_Inflows') AS fdi_net_inflows,
           max(number) FILTER (indicator = 'GDP_Per_Capita') AS gdp_per_capita
    FROM ({cells}) WHERE feed = 'wdi' GROUP BY raw_code, raw_year, country_code, country_name, year
    """


def _join_one_to_one(hdi: str, wdi: str) -> str:
    unique_key_filter = "QUALIFY count(*) OVER (PARTITION BY country_code, year) = 1"
    return f"""
    SELECT h.*, w.fdi_net_inflows, w.gdp_per_capita
    FROM (SELECT * FROM ({hdi}) {unique_key_filter}) h JOIN (SELECT * FROM ({wdi}) {unique_key_filter}) w
      ON h.country_code = w.country_code AND h.year IS NOT DISTINCT FROM w.year
    """


def _hdi_level(value: str) -> str:
    return f"""
    CASE WHEN {value} < 0.55 THEN 'Low' WHEN {value} < 0.7 THEN 'Medium'
         WHEN {value} < 0.8 THEN 'High' WHEN {value} < 1.01 THEN 'Very High'
         ELSE 'Unknown' END AS hdi_level
    """


_RATIO = (
    f"{finite_or_null('fdi_net_inflows / nullif(hdi_value, 0)')} AS fdi_to_hdi_ratio"
)
_COMPLETE_WDI = f"SELECT * FROM ({_wdi_panel(_CELLS)}) WHERE COLUMNS(*) IS NOT NULL"

COMPLETE_HDI = f"SELECT * FROM ({_hdi_panel(_CELLS)}) WHERE COLUMNS(*) IS NOT NULL"

INTERPOLATED_HDI = _hdi_panel(_INTERPOLATED_CELLS)

LABELLED_HDI = f"SELECT *, {_hdi_level('hdi_value')} FROM ({_hdi_panel(_CELLS)})"

COMPLETE_WDI_CELLS = f"""
SELECT country_code, country_name, year, indicator AS indicator_name, number AS value
FROM ({_CELLS}) WHERE feed = 'wdi' AND year IS NOT NULL
QUALIFY bool_and(number IS NOT NULL) OVER (PARTITION BY raw_code, country_name, raw_year)
"""

INTERPOLATED_WDI_CELLS = f"""
SELECT country_code, country_name, year, indicator AS indicator_name, number AS value
FROM ({_INTERPOLATED_CELLS}) WHERE feed = 'wdi'
"""

MERGED_PANEL = _join_one_to_one(COMPLETE_HDI, _COMPLETE_WDI)

PANEL_WITH_FORMULAS = f"""
SELECT *, {_RATIO}, NULL::DOUBLE AS broken_ratio, fdi_to_hdi_ratio / 1000000 AS ratio_in_millions
FROM ({MERGED_PANEL})
"""

CURATED_PANEL = f"SELECT *, {_RATIO}, {_hdi_level('hdi_value')} FROM ({MERGED_PANEL})"

INTERPOLATED_CURATED_PANEL = f"""
SELECT *, {_RATIO}, {_hdi_level("round(hdi_value, 9)")}
FROM ({_join_one_to_one(INTERPOLATED_HDI, _wdi_panel(_INTERPOLATED_CELLS))})
"""

DECODED_HDI = f"""
WITH answers AS (
    SELECT response_id, {json_elements(json_or_null("body"))} AS records
    FROM hdi_responses WHERE status_code = 200
)
SELECT response_id, record_no::INTEGER AS record_no, r->>'countryIsoCode' AS country_iso_code,
       r->>'country' AS country, r->>'year' AS year, r->>'indicatorCode' AS indicator_code,
       r->>'value' AS value
FROM (SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS r FROM answers)
WHERE json_type(r) = 'OBJECT'
"""

_WDI_PAGES = f"""
SELECT * EXCLUDE (body), ({json_elements(json_or_null("body"))}) AS envelope,
       envelope[1] AS paging, {json_elements("envelope[2]")} AS records
FROM wdi_responses WHERE status_code = 200
"""

WDI_RECORDS = f"""
SELECT response_id, record_no::INTEGER AS record_no, r->>'countryiso3code' AS country_code,
       r->>'$.country.value' AS country_name, r->>'date' AS year,
       r->>'$.indicator.id' AS indicator_code, indicator_name,
       {json_number("r->'value'")} AS value, fetched_at
FROM (
    SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS r
    FROM ({_WDI_PAGES})
)
WHERE value IS NOT NULL
"""

DECODED_TRACKED_WDI = f"""
SELECT * EXCLUDE (fetched_at) FROM ({WDI_RECORDS})
WHERE country_code IN (SELECT country_code FROM tracked_countries)
"""

CURATED_PANEL_FROM_RESPONSES = f"""
WITH hdi_raw AS (SELECT *, [response_id, record_no] AS line_no FROM ({DECODED_HDI})),
     wdi_raw AS (SELECT *, [response_id, record_no] AS line_no FROM ({DECODED_TRACKED_WDI}))
{CURATED_PANEL}
"""

PAGINATION_AUDIT = f"""
WITH pages AS (
    SELECT request_id, response_id, len(records) AS size,
           {exact_bigint(json_number("paging->'page'"))} AS page,
           {exact_bigint(json_number("paging->'pages'"))} AS pages,
           {exact_bigint(json_number("paging->'total'"))} AS total
    FROM ({_WDI_PAGES})
), counted AS (
    SELECT * FROM pages WHERE COLUMNS(*) IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request_id, page)
)
SELECT request_id, max(pages) AS pages_expected, count(page) AS pages_received,
       max(total) AS records_expected, coalesce(sum(size), 0)::BIGINT AS records_received,
       coalesce(pages_expected = pages_received AND records_expected = records_received, false)
           AS is_complete
FROM (SELECT DISTINCT request_id FROM wdi_responses) LEFT JOIN counted USING (request_id)
GROUP BY request_id
"""

_CLEANED_KEYS = f"""
SELECT feed, country_code, year, count(*) AS row_count FROM (
    SELECT 'hdi' AS feed, country_code, year FROM ({COMPLETE_HDI})
    UNION ALL SELECT 'wdi', country_code, year FROM ({_COMPLETE_WDI})
) GROUP BY ALL
"""

DUPLICATE_KEYS = f"SELECT * FROM ({_CLEANED_KEYS}) WHERE row_count > 1"

UNMATCHED_KEYS = f"""
WITH cleaned AS ({_CLEANED_KEYS})
SELECT country_code, year, feed,
       EXISTS (FROM cleaned o WHERE o.feed <> c.feed AND o.country_code = c.country_code)
           AS country_in_other_feed
FROM cleaned c QUALIFY count(*) OVER (PARTITION BY country_code, year) = 1
"""

ROW_COUNT_RECONCILIATION = f"""
WITH cleaned AS ({_CLEANED_KEYS})
SELECT feed,
       (SELECT count(*) FROM ({_OBSERVATIONS}) WHERE feed = f.feed) AS raw_rows,
       (SELECT count(DISTINCT (raw_code, country_name, raw_year)) FROM ({_CELLS})
        WHERE feed = f.feed) AS wide_rows,
       (SELECT coalesce(sum(row_count), 0) FROM cleaned WHERE feed = f.feed)::BIGINT
           AS complete_rows,
       (SELECT coalesce(sum(row_count), 0) FROM cleaned WHERE feed = f.feed AND row_count > 1)
           ::BIGINT AS repeated_rows,
       (SELECT count(*) FROM cleaned WHERE feed = f.feed AND row_count = 1) - joined_rows
           AS unmatched_rows,
       joined_rows, joined_rows = 0 AS empty_join
FROM (SELECT unnest(['hdi', 'wdi']) AS feed, count(*) AS joined_rows FROM ({MERGED_PANEL})) f
"""

MISSING_VALUES = f"""
WITH cells AS ({_CELLS}),
wide AS (SELECT DISTINCT * EXCLUDE (indicator, number) FROM cells),
listed(feed, column_name, indicator) AS (
    SELECT feed, unnest(['country_code', 'country_name', 'year']), NULL
    FROM (VALUES ('hdi'), ('wdi')) feeds(feed)
    UNION ALL VALUES ('hdi', 'hdi_value', 'hdi'), ('hdi', 'life_expectancy', 'le'),
                     ('hdi', 'education_years', 'mys')
    UNION ALL SELECT DISTINCT feed, indicator, indicator FROM cells WHERE feed = 'wdi'
), counted AS (
    SELECT feed, column_name, (SELECT count(*) FROM wide WHERE feed = l.feed) AS row_count,
           (SELECT count(*) - count(number) FROM cells
            WHERE feed = l.feed AND indicator = l.indicator)
           + (SELECT count(*) - count(year) FROM wide
              WHERE feed = l.feed AND l.column_name = 'year') AS null_count
    FROM listed l
)
FROM counted
UNION ALL SELECT feed, NULL, max(row_count), sum(null_count)::BIGINT FROM counted GROUP BY feed
"""

COVERAGE = f"""
WITH counted AS (
    SELECT feed, indicator, count(*) AS observations, count(DISTINCT {_COUNTRY_CODE}) AS countries,
           min({_YEAR}) AS first_year, max({_YEAR}) AS last_year
    FROM ({_OBSERVATIONS}) WHERE indicator IS NOT NULL
    GROUP BY GROUPING SETS ((feed, indicator), (feed))
)
FROM counted
UNION ALL SELECT feed, NULL, 0, 0, NULL, NULL FROM (VALUES ('hdi'), ('wdi')) feeds(feed)
WHERE feed NOT IN (SELECT feed FROM counted)
"""

CONFLICTS = f"""
SELECT feed, {_COUNTRY_CODE} AS country_code, {_YEAR} AS year, indicator, count(*) AS observations,
       arg_min(number, line_no) AS first_value, min(number) AS min_value, max(number) AS max_value
FROM ({_OBSERVATIONS})
WHERE country_code IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL AND number IS NOT NULL
GROUP BY ALL HAVING min_value < max_value
"""

YEAR_GAPS = f"""
SELECT country_code, year + 1 AS first_missing,
       lead(year) OVER (PARTITION BY country_code ORDER BY year) - 1 AS last_missing,
       last_missing - year AS missing_years
FROM (SELECT DISTINCT country_code, year FROM ({COMPLETE_HDI})) QUALIFY missing_years > 0
"""

LEVEL_COUNTS = f"""
SELECT hdi_level, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, hdi_level)::INTEGER AS row_no
FROM ({CURATED_PANEL}) GROUP BY hdi_level
"""

LONGEST_COUNTRY_TREND = f"""
WITH panel AS ({CURATED_PANEL})
SELECT country_code, country_name, year, hdi_value, fdi_net_inflows FROM panel
WHERE country_code = (
    SELECT country_code FROM panel GROUP BY ALL ORDER BY count(*) DESC, country_code LIMIT 1
)
"""

CORRELATION = f"""
SELECT year, count(*) AS points, avg(hdi_value) AS mean_hdi, avg(fdi_net_inflows) AS mean_fdi,
       CASE WHEN count(DISTINCT hdi_value) > 1 AND count(DISTINCT fdi_net_inflows) > 1
            THEN corr(hdi_value, fdi_net_inflows) END AS correlation
FROM ({CURATED_PANEL}) GROUP BY ROLLUP (year)
"""

TRACKED_DETAILS = f"""
SELECT nullif(country_name, '') AS country_name, year, hdi_value, fdi_net_inflows, hdi_level
FROM ({CURATED_PANEL})
WHERE year BETWEEN 2000 AND 2020 AND country_code IN (SELECT country_code FROM tracked_countries)
"""

YEARLY_RANKS = f"""
WITH ranked AS (
    SELECT country_code, year, hdi_value, gdp_per_capita,
           dense_rank() OVER (PARTITION BY year ORDER BY hdi_value DESC) AS hdi_rank,
           dense_rank() OVER (PARTITION BY year ORDER BY gdp_per_capita DESC) AS gdp_rank
    FROM ({CURATED_PANEL})
)
SELECT r.*, p.hdi_rank AS previous_hdi_rank
FROM ranked r LEFT JOIN ranked p ON p.country_code = r.country_code AND p.year = r.year - 1
"""

YEARLY_GROWTH = f"""
WITH panel AS ({CURATED_PANEL})
SELECT r.country_code, r.year, r.hdi_value - p.hdi_value AS hdi_change,
       (r.gdp_per_capita - p.gdp_per_capita) / nullif(p.gdp_per_capita, 0) AS gdp_growth,
       (SELECT avg(s.fdi_net_inflows) FROM panel s
        WHERE s.country_code = r.country_code AND s.year BETWEEN r.year - 4 AND r.year)
           AS fdi_mean_5_years
FROM panel r LEFT JOIN panel p ON p.country_code = r.country_code AND p.year = r.year - 1
"""

LEVEL_TRANSITIONS = f"""
WITH panel AS ({CURATED_PANEL})
SELECT r.year, p.hdi_level AS from_level, r.hdi_level AS to_level, count(*) AS countries
FROM panel r JOIN panel p ON p.country_code = r.country_code AND p.year = r.year - 1 GROUP BY ALL
"""

HDI_FORECAST = f"""
WITH points AS (
    SELECT country_code, year, avg(hdi_value) AS value FROM ({COMPLETE_HDI})
    WHERE hdi_value > 0 AND hdi_value <= 1 GROUP BY ALL
), lines AS (
    SELECT country_code, count(*) AS training_years,
           unnest(generate_series(max(year) + 1, max(year) + 5)) AS future,
           regr_intercept(value, year) AS intercept, regr_slope(value, year) AS slope
    FROM points GROUP BY country_code HAVING training_years >= 5
)
SELECT country_code, future AS year,
       least(greatest(intercept + slope * future, 0), 1) AS forecast_hdi, training_years
FROM lines
"""
