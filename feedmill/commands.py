"""Run jobs that load input data into a data lake, or query the lake's tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from feedmill import storage
from feedmill.plans.indicators import jobs as indicator_jobs
from feedmill.plans.indicators import reports as indicator_reports
from feedmill.plans.indicators.rules import Rules
from feedmill.plans.metrics import jobs as metric_jobs
from feedmill.plans.metrics import table as metric_table
from feedmill.plans.places import jobs as place_jobs
from feedmill.plans.places import snapshots
from feedmill.plans.places.ranking import get_ordered_ranking
from feedmill.plans.reviews import history
from feedmill.plans.reviews import jobs as review_jobs
from feedmill.plans.reviews.flatten import with_reviews
from feedmill.plans.sales import incremental
from feedmill.plans.sales import jobs as sales_jobs
from feedmill.plans.sales.models import CHECKS
from feedmill.registry import QUERIES
from feedmill.running import DataError, JobResult, finish_job
from feedmill.sinks.lake import Lake
from feedmill.sources.declarations import read_checks
from feedmill.sources.inputs import read_location, stream_location
from feedmill.streaming import arrivals, tables


def _read_inputs(lake: Lake, **locations: str) -> list[DataFrame]:
    return [
        read_location(lake.spark, location, table)
        for table, location in locations.items()
    ]


def _validate_stream_location(lake: Lake, location: str) -> str:
    if storage.is_inside(lake.spark, lake.root, location):
        raise DataError(
            f"The lake lies inside {location}, so its own files would keep arriving."
        )
    return location


def _read_stream(lake: Lake, location: str, table: str) -> DataFrame:
    return stream_location(lake.spark, _validate_stream_location(lake, location), table)


def _is_upload_folder(location: str) -> bool:
    return not location.rstrip("/").endswith((".parquet", ".jsonl"))


def publish_places(lake: Lake, place_files: str) -> JobResult:
    """Clean crawled JSON files and publish the places table and a CSV export."""
    return place_jobs.publish_place_files(
        *_read_inputs(lake, place_files=place_files), lake
    )


def rank_places(lake: Lake, word: str | None = None) -> DataFrame:
    """Show the stored places ranked within each category string."""
    return get_ordered_ranking(lake.table(place_jobs.PLACES_TABLE), word)


def publish_changes(lake: Lake, place_files: str) -> JobResult:
    """Publish the places added, removed or changed in each daily snapshot."""
    return snapshots.publish_changes(*_read_inputs(lake, place_files=place_files), lake)


def validate_places(lake: Lake, places_raw: str) -> JobResult:
    """Validate crawl records and quarantine those that fail."""
    return place_jobs.validate_place_records(
        *_read_inputs(lake, places_raw=places_raw), lake
    )


def update_metrics(
    lake: Lake, place_files: str, run_dates: Sequence[date] | None = None
) -> JobResult:
    """Store the mean rating per crawl date. For raw files, process only new uploads by default."""
    if run_dates is None and _is_upload_folder(place_files):
        return process_uploads(lake, place_files)
    return metric_jobs.update_daily_metrics(
        *_read_inputs(lake, place_files=place_files), lake, run_dates
    )


def store_snapshot(lake: Lake, place_files: str, on: date) -> JobResult:
    """Treat the input files, if any, as the given date's snapshot and store its mean rating."""
    files_df = read_location(lake.spark, place_files, "place_files", missing_ok=True)
    return metric_jobs.update_daily_metrics(
        files_df.withColumn("run_date", lit(on)), lake
    )


def merge_metrics(lake: Lake, metric_loads: str) -> JobResult:
    """Upsert precomputed metric loads into the daily metrics table."""
    dates_stored = metric_table.upsert_loads(
        *_read_inputs(lake, metric_loads=metric_loads), lake
    )
    return finish_job(
        "merge_metrics", metric_table.read_metrics(lake), dates_stored=dates_stored
    )


def show_metrics(lake: Lake, on: date | None = None) -> DataFrame:
    """Show the daily metrics, latest first, optionally filtered to one date."""
    return metric_table.read_metrics(lake, on).orderBy(desc("metric_date"))


def stage_reviews(lake: Lake, place_files: str) -> JobResult:
    """Flatten reviews from crawled JSON files into a single timestamped staging export."""
    (files_df,) = _read_inputs(lake, place_files=place_files)
    return review_jobs.stage_crawl_reviews(with_reviews(files_df), lake)


def stage_record_reviews(lake: Lake, places_raw: str) -> JobResult:
    """Flatten reviews from typed crawl records into a single timestamped staging export."""
    return review_jobs.stage_crawl_reviews(
        *_read_inputs(lake, places_raw=places_raw), lake
    )


def load_reviews(lake: Lake, staged_files: str) -> JobResult:
    """Append staged review files that haven't been loaded yet to the reviews table."""
    return review_jobs.load_staged_reviews(
        *_read_inputs(lake, staged_files=staged_files), lake
    )


def merge_reviews(lake: Lake, places_raw: str) -> JobResult:
    """Merge newly delivered crawl records into the deduplicated reviews table."""
    return history.merge_reviews(*_read_inputs(lake, places_raw=places_raw), lake)


def load_streamed_reviews(lake: Lake) -> JobResult:
    """Append reviews staged by stream-uploads since the last load to the reviews table."""
    return review_jobs.load_flattened_reviews(arrivals.read_staged_reviews(lake), lake)


def ingest_hdi(lake: Lake, hdi_responses: str) -> JobResult:
    """Parse landed HDI responses into the raw zone."""
    return indicator_jobs.ingest_hdi(
        *_read_inputs(lake, hdi_responses=hdi_responses), lake
    )


def ingest_wdi(lake: Lake, wdi_responses: str, tracked_countries: str) -> JobResult:
    """Parse landed WDI pages for the tracked countries into the raw zone."""
    input_dfs = _read_inputs(
        lake, wdi_responses=wdi_responses, tracked_countries=tracked_countries
    )
    return indicator_jobs.ingest_wdi(*input_dfs, lake)


def clean_hdi(lake: Lake, hdi_raw: str, rules: Rules = Rules()) -> JobResult:
    """Build the cleaned HDI panel from the raw feed."""
    return indicator_jobs.clean_hdi(*_read_inputs(lake, hdi_raw=hdi_raw), lake, rules)


def clean_wdi(lake: Lake, wdi_raw: str, rules: Rules = Rules()) -> JobResult:
    """Build the cleaned WDI panel, with one column per indicator in the raw feed."""
    return indicator_jobs.clean_wdi(*_read_inputs(lake, wdi_raw=wdi_raw), lake, rules)


def integrate(lake: Lake, rules: Rules = Rules()) -> JobResult:
    """Join the lake's cleaned HDI and WDI panels one-to-one."""
    return indicator_jobs.integrate(lake, rules)


def derive(lake: Lake, rules: Rules = Rules()) -> JobResult:
    """Add the configured derived columns to the lake's merged panel and publish it."""
    merged_df = indicator_jobs.read_panel(lake, "merged", "indicators")
    return indicator_jobs.derive(merged_df, lake, rules.formulas)


def categorize(lake: Lake, rules: Rules = Rules()) -> JobResult:
    """Label the published panel with development levels, in place."""
    return indicator_jobs.categorize_in_place(lake, rules)


def curate(lake: Lake, hdi_raw: str, wdi_raw: str, rules: Rules = Rules()) -> JobResult:
    """Build the curated panel from the raw HDI and WDI feeds in one step."""
    return indicator_jobs.curate(
        *_read_inputs(lake, hdi_raw=hdi_raw, wdi_raw=wdi_raw), lake, rules
    )


def refresh_indicators(
    lake: Lake,
    hdi_responses: str,
    wdi_responses: str,
    tracked_countries: str,
    rules: Rules = Rules(),
) -> JobResult:
    """Process landed responses through the raw, cleaned and curated zones."""
    response_dfs = _read_inputs(
        lake, hdi_responses=hdi_responses, wdi_responses=wdi_responses
    )
    (countries_df,) = _read_inputs(lake, tracked_countries=tracked_countries)
    return indicator_jobs.refresh(*response_dfs, countries_df, lake, rules)


def show_trend(lake: Lake, code: str | None = None) -> DataFrame:
    """Show one country's index and inflow by year from the curated panel."""
    return indicator_reports.get_country_trend(
        lake.table(indicator_jobs.CURATED_TABLE), code
    )


def correlate(lake: Lake) -> DataFrame:
    """Publish the curated panel's scatter plot data and show how index and inflow correlate."""
    panel_df = lake.table(indicator_jobs.CURATED_TABLE)
    return indicator_reports.publish_correlation(panel_df, lake).rows.orderBy("year")


def export_details(
    lake: Lake,
    codes: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> JobResult:
    """Export the curated panel's detail table as CSV, filtered by country and year."""
    panel_df = lake.table(indicator_jobs.CURATED_TABLE)
    return indicator_reports.export_details(panel_df, lake, codes, names, years)


def load_seeds(lake: Lake, seeds: str) -> JobResult:
    """Load a folder of CSV seeds as named, typed tables."""
    return sales_jobs.load_seeds(seeds, lake)


def load_sales(
    lake: Lake, raw_orders: str, raw_products: str, raw_customers: str
) -> JobResult:
    """Load the three raw sales inputs as named, typed tables."""
    raw_dfs = _read_inputs(
        lake,
        raw_orders=raw_orders,
        raw_products=raw_products,
        raw_customers=raw_customers,
    )
    return sales_jobs.load_tables(dict(zip(sales_jobs.RAW_TABLES, raw_dfs)), lake)


def build_marts(lake: Lake, strict: bool = False) -> JobResult:
    """Build the staged orders, customer dimension and sales fact from the loaded tables."""
    return sales_jobs.build_marts(lake, strict)


def check_marts(lake: Lake, tests: str | None = None) -> JobResult:
    """Run data tests on the lake's tables and store the test report."""
    return sales_jobs.check_marts(lake, read_checks(tests) if tests else CHECKS)


def merge_orders(
    lake: Lake, raw_orders: str, raw_products: str, before: datetime | None = None
) -> JobResult:
    """Merge newly loaded orders into the incremental sales fact table."""
    input_dfs = _read_inputs(lake, raw_orders=raw_orders, raw_products=raw_products)
    return incremental.merge_new_orders(*input_dfs, lake, before)


def process_uploads(
    lake: Lake,
    place_files: str,
    every: str | None = None,
    folder_per_file: bool = False,
) -> JobResult | None:
    """Stage reviews and update the daily metrics from new raw files in an upload folder."""
    folder = _validate_stream_location(lake, place_files)
    if every:
        return arrivals.watch_upload_folder(folder, lake, every, folder_per_file)
    return arrivals.process_upload_folder(folder, lake, folder_per_file)


def stream_uploads(
    lake: Lake,
    place_files: str,
    every: str | None = None,
    folder_per_file: bool = False,
) -> DataFrame:
    """Stage reviews from place files as they arrive, and archive the files."""
    if _is_upload_folder(place_files):
        process_uploads(lake, place_files, every, folder_per_file)
    else:
        files_df = _read_stream(lake, place_files, "place_files")
        arrivals.stage_arriving_files(files_df, lake, every, folder_per_file)
    return arrivals.read_file_ledger(lake)


def stream_metrics(lake: Lake, place_files: str, every: str | None = None) -> DataFrame:
    """Update the daily metrics table as place files arrive."""
    if not _is_upload_folder(place_files):
        return tables.maintain_daily_metrics(
            _read_stream(lake, place_files, "place_files"), lake, every
        )
    process_uploads(lake, place_files, every)
    return metric_table.read_metrics(lake)


def stream_places(lake: Lake, places_raw: str, every: str | None = None) -> DataFrame:
    """Maintain one current row per place as crawl records arrive."""
    records_df = _read_stream(lake, places_raw, "places_raw")
    return tables.maintain_current_places(records_df, lake, every)


def stream_ratings(lake: Lake, places_raw: str, every: str | None = None) -> DataFrame:
    """Update the hourly ratings table as crawl records arrive."""
    records_df = _read_stream(lake, places_raw, "places_raw")
    return tables.maintain_hourly_ratings(records_df, lake, every)


def stream_observations(
    lake: Lake, wdi_responses: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest value of each economic observation as WDI responses arrive."""
    responses_df = _read_stream(lake, wdi_responses, "wdi_responses")
    return tables.maintain_latest_observations(responses_df, lake, every)


def stream_sales(
    lake: Lake, raw_orders: str, raw_products: str, every: str | None = None
) -> DataFrame:
    """Update daily units and revenue per product as orders arrive."""
    orders_df = _read_stream(lake, raw_orders, "raw_orders")
    return tables.maintain_daily_sales(
        orders_df, *_read_inputs(lake, raw_products=raw_products), lake, every
    )


def query(lake: Lake, name: str, data: str) -> DataFrame:
    """Run a named query over a folder of inputs and store its result as a table of that name."""
    lake.replace_table(name, QUERIES[name](lake.spark, data))
    return lake.table(name)


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run SQL against the lake's tables."""
    return lake.sql(statement)


def list_superseded(lake: Lake) -> None:
    """Print the folders of old table versions, which may be removed once no reader uses them."""
    for name in lake.table_names():
        for folder in lake.versioned(name).superseded_folders():
            print(folder)
