"""Small input tables covering edge cases.

All names, places and figures are synthetic, and the malformed JSON and CSV is intentional. IDs and
other required columns omitted from a row are filled in when it is written.
"""

import json
from datetime import date, datetime
from itertools import cycle
from math import inf, nan

MARK = "\N{BYTE ORDER MARK}"
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

EDGE_CASE_TEXTS = [
    "Plain",
    'Comma, "quote"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    " padded ",
    "",
    "NA",
    "null",
    "#hash",
    "Phở \N{STEAMING BOWL}",
    "e\N{COMBINING ACUTE ACCENT}",
    None,
]


def _at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def _make_place_file(
    day: int, attempt: int, body, object_name: str = "raw/places.json"
) -> dict:
    return {
        "object_name": object_name,
        "run_date": date(2025, 3, day),
        "attempt": attempt,
        "uploaded_at": _at(day, 2, 30),
        "body": (
            json.dumps(body, indent=attempt - 1) if isinstance(body, list) else body
        ),
    }


def _make_scored_places(*scores) -> list[dict]:
    return [{"totalScore": score} for score in scores]


_CRAWLED_PLACES = [
    {
        "placeId": f"id{n}",
        "title": text,
        "address": text,
        "totalScore": score,
        "reviewsCount": count,
        "location": location,
        "categories": categories,
        "reviews": reviews,
        "further": {"ignored": [1, 2]},
    }
    for n, text, score, count, location, categories, reviews in zip(
        range(60),
        cycle(EDGE_CASE_TEXTS),
        cycle([4.5, 4.5, 5, 0, -1, 47, "4.5", True, None, [4], 4.1]),
        cycle([10, 10, 2.9, -2.9, "7", None, 1e3]),
        cycle(
            [
                {"lat": 1.5, "lng": -2},
                {"lat": "1.5", "lng": None},
                "1,2",
                None,
                [1, 2],
                {},
            ]
        ),
        cycle(
            [
                ["A", "B"],
                ["B", "A"],
                ["A", None, "B"],
                "A, B",
                [],
                [None],
                None,
                7,
                {"a": 1},
            ]
        ),
        cycle(
            [
                [{"name": text, "stars": 5} for text in EDGE_CASE_TEXTS],
                [{"stars": stars} for stars in (5.0, 4.5, "5", True, None, 0, 99)],
                [None, 3, "text", {}, {}],
                [],
                None,
                "none yet",
                {"name": "not a list"},
            ]
        ),
    )
]

PLACE_FILES = [
    _make_place_file(1, 1, _CRAWLED_PLACES),
    _make_place_file(
        1,
        1,
        [None, 3, "text", [{"totalScore": 1}], {}, *_CRAWLED_PLACES[:3]],
        "raw/raw/a.json.json",
    ),
    _make_place_file(2, 1, _make_scored_places(4.0, 0, None, "4.5"), "RAW/upper.json"),
    _make_place_file(2, 2, _make_scored_places("4", "", "0", False, True, [], {}, [0])),
    _make_place_file(3, 1, _make_scored_places(1, 1)),
    _make_place_file(3, 2, _make_scored_places(4.0, 4.25)),
    _make_place_file(4, 1, _make_scored_places(2.675)),
    _make_place_file(5, 1, _make_scored_places(-4.135)),
    *[
        _make_place_file(6, 1, body)
        for body in (
            None,
            "",
            " ",
            "null",
            "[]",
            "[1]",
            '{"a": 1}',
            '[{"a": 1}',
            "[{}] x",
            "<p>",
        )
    ],
    _make_place_file(9, 1, _CRAWLED_PLACES[:2], "raw/no_suffix"),
    _make_place_file(9, 1, _CRAWLED_PLACES[:2], "raw/no_suffix"),
    _make_place_file(9, 1, _CRAWLED_PLACES[:2], "backup/raw/100%.JSON"),
]


def _make_place_record(
    place_id,
    scraped_at,
    score,
    reviews_count=1,
    title="Shop",
    lat=10.0,
    lng=20.0,
    **overrides,
) -> dict:
    return {
        "place_id": place_id,
        "scraped_at": scraped_at,
        "title": title,
        "total_score": score,
        "reviews_count": reviews_count,
        "location": {"lat": lat, "lng": lng},
        "categories": ["Restaurant"],
        **overrides,
    }


_PLACE_RECORDS = [
    *[
        _make_place_record(
            f"t{n}",
            _at(9, n % 4),
            score,
            count,
            text,
            address=text,
            categories=categories,
        )
        | {
            "reviews": [
                {"name": name, "stars": n % 7} for name in EDGE_CASE_TEXTS[n % 5 :]
            ]
        }
        for n, text, score, count, categories in zip(
            range(60),
            cycle(EDGE_CASE_TEXTS),
            cycle([4.5, 4.5, 3.0, 0.0, -1.0, 47.0, nan, inf, None, 5.0, 1.5]),
            cycle([10, 10, None, 0, -3, 2**40, 7]),
            cycle(
                [
                    ["A", "B"],
                    ["B", "A"],
                    ["A", None, "A"],
                    [],
                    [None],
                    None,
                    [""],
                    ["RESTAURANT"],
                ]
            ),
        )
    ],
    *[
        _make_place_record("often", _at(1, n // 4, n % 4 * 10), score)
        for n, score in enumerate([4, 4, 5, 4, 4, 4, 4, 4, 4, nan, None, 3, 2, 3, 2, 3])
    ],
    _make_place_record("tied", _at(2), 1.0),
    _make_place_record(
        "tied", _at(2), 2.0, reviews=[None, {"name": None, "stars": None}]
    ),
    _make_place_record("lapsed", _at(3), None, reviews=[]),
    _make_place_record("lapsed", _at(2), 5.0),
    _make_place_record(
        "long s", _at(2), 4.0, categories=["re\N{LATIN SMALL LETTER LONG S}taurant"]
    ),
    _make_place_record(None, _at(4), nan, location=None),
    _make_place_record("", _at(2), 4.0, title=NO_BREAK, lat=None),
    _make_place_record(WIDE_SPACE, _at(2), 4.0, lat=nan),
    _make_place_record("far north", _at(2), 4.0, lat=90.5),
    _make_place_record("east", _at(2), 4.0, title="Date Line", lng=179.9999),
    _make_place_record("west", _at(2), 4.0, title=f"date{NO_BREAK}line", lng=-180.0),
]
_PLACE_RECORDS_WITH_IDS = [
    {**row, "record_id": 700 * n} for n, row in enumerate(_PLACE_RECORDS)
]
PLACES_RAW = [*_PLACE_RECORDS_WITH_IDS, *_PLACE_RECORDS_WITH_IDS[::4]]

_HEADER = "author_name,rating"
STAGED_FILES = [
    *[
        {"object_name": "staging/transformed_reviews_1.csv", "body": body}
        for body in (
            f'{MARK}{_HEADER}\r\nAnn,5\r\n\r\n"Bo, ""B""\r\n\r\nZed",4\r\nNA,\r\n,3\r\n"",""\r\n',
            f"{_HEADER}\nAnn,5.0\nAnn,5.0\n pad , 4 \nback\\,-1\n,\nlast,1e1",
            f'\n{_HEADER}\nhalf,4.5\nword,five\nalone\nthree,1,2\nblank, \n""\n',
            f'{_HEADER}\nbig,9223372036854775807\n"quoted","+2"\n',
            f"{_HEADER}\ntoo big,9223372036854775808\n",
            f"{_HEADER}\nunrated,\n",
            _HEADER,
            MARK,
            "",
            None,
        )
    ],
    {
        "object_name": "staging/transformed_reviews_1.csv.tmp",
        "body": f"{_HEADER}\nAnn,5\n",
    },
    {"object_name": "staging/transformedXreviewsX1.csv", "body": f"{_HEADER}\nAnn,5\n"},
]

METRIC_LOADS = [
    dict(zip(["loaded_at", "metric_date", "average_rating", "total_places"], load))
    for load in (
        (datetime(2024, 12, 30), date(2024, 12, 30), 4.0, 10),
        (datetime(2024, 12, 31), None, 4.1, 11),
        (datetime(2025, 1, 20), date(2024, 12, 30), 3.9, None),
        (datetime(2025, 1, 12), None, 4.2, 12),
        (datetime(2025, 1, 12), None, 4.3, 13),
        (datetime(2025, 1, 11), date(2025, 1, 12), 1.0, 1),
        (datetime(2025, 1, 21), date(2025, 1, 12), nan, 14),
        (datetime(2025, 1, 22), None, None, 15),
        (datetime(2025, 1, 23), None, inf, 16),
    )
]

# Fields: country code, name, year, HDI, life expectancy, schooling, FDI inflow, GDP per capita.
_COUNTRY_YEARS = [
    *[
        (
            "AAA",
            'Aland, "the" Isles',
            str(2008 + n),
            hdi,
            "70",
            "9",
            fdi_inflow,
            1000.0 + 900 * n * n,
        )
        for n, hdi, fdi_inflow in zip(
            [0, 1, 2, 3, 4, 7, 8, 9, 10, 13],
            ["-1", "0", "0.549", "0.55", " 0.7 ", "8e-1", "1.0", "1.01", ".6", "0.65"],
            cycle([1e9, -2e8, 0.0]),
        )
    ],
    ("BBB", "", "1990", None, "60", "5", None, 0.0),
    ("BBB", "", "1991", "0.4", "61", "5", 1.0, 0.0),
    ("BBB", "", "1992", "0.5", "62", "5", 1.0, 5.0),
    ("BBB", "", "1993", "..", "NaN", "", nan, inf),
    ("BBB", "", "1993", "0.9", "99", "9", 2.0, 6.0),
    ("BBB", "", "2000.0", "0.6", "1d", "0,78", None, 7.0),
    ("BBB", "", " 2001 ", "1e-300", "65", "6", 1e12, 8.0),
    ("BBB", "", "latest", "0.7", "66", "7", 3.0, 9.0),
    ("CCC", "NA", "2001", "0.5", "50", "4", 1.0, 2.0),
    (f"{WIDE_SPACE}c cc\t", "NA", "2001", "0.50", "51", "4", None, None),
    ("CCC", "NA", "2002", "0.5", "50", "4", 1.0, 2.0),
    ("CCC", "Renamed", "2002", None, None, None, 1.0, 2.0),
    ("ccc", "NA", "2003", "0.5", "50", "4", 1.0, 2.0),
    ("CCC", "NA", "2003.5", "0.5", "50", "4", 1.0, 2.0),
    ("CCC", "NA", "n/a", "0.5", "50", "4", 1.0, 2.0),
    ("DDD", "Only\nindex", "2001", "0.5", "50", "4", None, None),
    ("DDD", "Only\nindex", "2002", "n/a", "51", "4", None, None),
    ("DDD", "Only\nindex", "2004", "0.6", "53", "4", None, None),
    ("EEE", "Only output", "2001", None, None, None, 1.0, 2.0),
    ("FFF", "No schooling", "2001", "0.5", "50", None, 1.0, 2.0),
    (" ", "Blank code", "2001", "0.6", "50", "4", 1.0, 2.0),
    (None, "No code", "2001", "0.5", "50", "4", 1.0, 2.0),
    ("GGG", None, "2001", "0.5", "50", "4", 1.0, 2.0),
    ("GGG", "No year", None, "0.5", "50", "4", 1.0, 2.0),
]

HDI_RAW = [
    {
        "country_iso_code": code,
        "country": name,
        "year": year,
        "indicator_code": indicator,
        "value": value,
    }
    for code, name, year, *values in _COUNTRY_YEARS
    for indicator, value in [
        *zip(["hdi", "le", "mys"], values),
        ("HDI", "0.1"),
        (None, "0.2"),
    ]
]

# Indicator names that are problematic as column names.
_EDGE_CASE_INDICATORS = [
    "Trade, est. (% of `output`)",
    "gdp_per_capita",
    "Year",
    "",
    None,
]
WDI_RAW = [
    {
        "country_code": code,
        "country_name": name,
        "year": year,
        "indicator_name": indicator,
        "value": value,
    }
    for code, name, year, *values in _COUNTRY_YEARS
    for indicator, value in zip(
        ["FDI_Net_Inflows", "GDP_Per_Capita", *_EDGE_CASE_INDICATORS], cycle(values[3:])
    )
]

_HDI_RECORDS = [
    {
        "countryIsoCode": row["country_iso_code"],
        "indicatorCode": row["indicator_code"],
        **row,
    }
    for row in HDI_RAW
]
_INVALID_RESPONSES = [
    {"body": body} for body in (None, "", "[]", '{"error": 1}', '[{"a":', "<p>")
]
HDI_RESPONSES = [
    {"body": json.dumps([{**_HDI_RECORDS[0], "value": "0.99"}]), "status_code": 500},
    {"body": json.dumps(_HDI_RECORDS[:70])},
    {
        "body": json.dumps(
            [None, 7, *_HDI_RECORDS[60:], {}, {"year": 2020, "value": -0.25}]
        )
    },
    *_INVALID_RESPONSES,
]

_WDI_RECORDS = {
    indicator: [
        {
            "countryiso3code": row["country_code"],
            "country": {"value": row["country_name"]},
            "indicator": {"id": "X.1"},
            "date": row["year"],
            "value": row["value"] if row["value"] not in (nan, inf) else "12",
        }
        for row in WDI_RAW
        if row["indicator_name"] == indicator
    ]
    for indicator in ("FDI_Net_Inflows", "GDP_Per_Capita")
}


def _make_page_response(request_id, page, pages, total, records, **overrides) -> dict:
    pagination = {"page": page, "pages": pages, "total": total}
    return {
        "request_id": request_id,
        "body": json.dumps([pagination, records]),
        **overrides,
    }


_GDP_RECORDS = _WDI_RECORDS["GDP_Per_Capita"]
_REVISED_RECORD = {
    "countryiso3code": "AAA",
    "country": None,
    "indicator": "X",
    "date": "2008",
}
WDI_RESPONSES = [
    _make_page_response(1, 1, 2, len(_GDP_RECORDS), _GDP_RECORDS[:3]),
    _make_page_response(1, 1, 2, len(_GDP_RECORDS), _GDP_RECORDS[:9]),
    _make_page_response(1, 2.0, 2, len(_GDP_RECORDS), _GDP_RECORDS[9:]),
    _make_page_response(
        2, 1, 2, 99, _WDI_RECORDS["FDI_Net_Inflows"], indicator_name="FDI_Net_Inflows"
    ),
    _make_page_response(
        3,
        1,
        1,
        3,
        [None, _REVISED_RECORD | {"value": 1}, _REVISED_RECORD | {"value": 2}],
        fetched_at=_at(9),
    ),
    _make_page_response(
        4, "1", 1, 1, [_REVISED_RECORD | {"value": 3}], fetched_at=_at(5)
    ),
    _make_page_response(
        4, 1, 1, 1, [_REVISED_RECORD | {"value": None}], fetched_at=_at(20)
    ),
    _make_page_response(
        5,
        1,
        1,
        1,
        [_REVISED_RECORD | {"value": 4}],
        fetched_at=_at(20),
        status_code=503,
    ),
    _make_page_response(6, 1, 1, 0, None),
    _make_page_response(7, 1, 1, 0, []),
    *[
        {**response, "request_id": 8}
        for response in [*_INVALID_RESPONSES, {"body": '[{"message": 1}]'}]
    ],
]

TRACKED_COUNTRIES = [
    {"country_code": code} for code in ("AAA", "AAA", "BBB", "CCC", "ZZZ")
]

_ORDERS = [
    {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_id": product_id,
        "order_date": order_date,
        "quantity": quantity,
        "loaded_at": datetime(2024, 1 + n // 20, 1),
    }
    for n, order_id, customer_id, product_id, order_date, quantity in zip(
        range(240),
        cycle([*range(40), 2**40, 2**40, None]),
        cycle([1, 1, 2, 3, 4, 99, None, 2**40, 1]),
        cycle(["p1", "p1", "p2", "p3", "p4", "p5", "P1", None]),
        cycle(
            [
                "2024-02-29",
                " 2024-03-01 ",
                "2024-03-31",
                "2024-11-05",
                "2023-12-31",
                None,
            ]
            * 4
            + [
                "2023-02-29",
                "2024-3-1",
                "17/05/2024",
                "2024-03-01T10",
                "0000-01-01",
                "",
                "2024",
            ]
        ),
        cycle(
            ["1", "2", " 3 ", "2.5", "-1.5", "0.4", "1e2", "+7", None, "2147483647.4"]
            * 3
            + ["2147483647.5", "two", "1,000", "", "NaN", "1d", "0x1"]
        ),
    )
]
RAW_ORDERS = [*_ORDERS, *_ORDERS[::7]]

RAW_CUSTOMERS = [
    {"customer_id": customer_id, "customer_name": name, "city": city}
    for customer_id, name, city in zip(
        [1, 1, 1, 2, 2, 3, 4, 5, None, None, 2**40],
        EDGE_CASE_TEXTS,
        ["bay", "Bay", None, "Cove", "Cove", None, "", "Dale", "Edge", None, " Bay"],
    )
]

RAW_PRODUCTS = [
    {"product_id": product_id, "product_name": name, "price": price}
    for product_id, name, price in zip(
        ["p1", "p2", "p2", "p2", "p3", "p4", "p5", "p5", "p6", None],
        EDGE_CASE_TEXTS,
        [1_000_000, 10, 12, None, None, 0, 5, 5, 8, 9],
    )
]

TABLES = {
    "place_files": PLACE_FILES,
    "places_raw": PLACES_RAW,
    "staged_files": STAGED_FILES,
    "metric_loads": METRIC_LOADS,
    "hdi_responses": HDI_RESPONSES,
    "wdi_responses": WDI_RESPONSES,
    "hdi_raw": HDI_RAW,
    "wdi_raw": WDI_RAW,
    "tracked_countries": TRACKED_COUNTRIES,
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
}
