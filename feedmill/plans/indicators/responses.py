"""Decode the landed responses from the HDI and WDI APIs.

Each decoder returns one row per response, with its ``records`` and a ``status`` that is either
'ok' or the reason no records were decoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    lit,
    posexplode,
    when,
)

from feedmill.functions.variants import json_number, json_whole_number
from feedmill.operators.columns import all_not_null
from feedmill.operators.latest import get_latest_records
from feedmill.sources.json_arrays import (
    decode_arrays,
    decode_tuples,
    quote_numeric_fields,
)

# Record schemas, using each API's field names.
_HDI_RECORD_SCHEMA = (
    "struct<countryIsoCode: string, country: string, year: string, indicatorCode: string,"
    " value: string>"
)
_WDI_RECORD_SCHEMA = (
    "struct<countryiso3code: string, country: struct<value: string>, date: string,"
    " indicator: struct<id: string>, value: variant>"
)
# WDI schema for jobs that need neither nested struct, since Spark can't prune them automatically.
FLAT_WDI_RECORD_SCHEMA = "struct<countryiso3code: string, date: string, value: variant>"
_WDI_PAGING_SCHEMA = "struct<page: variant, pages: variant, total: variant>"


def _is_successful() -> Column:
    return col("status_code") == 200


def _explode_records(decoded_df: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per JSON object, with a 1-based ``record_no``."""
    records_df = decoded_df.select(
        "*", posexplode("records").alias("record_no", "record")
    )
    return records_df.filter(all_not_null("record")).withColumn(
        "record_no", col("record_no") + 1
    )


def decode_hdi(responses_df: DataFrame) -> DataFrame:
    """Decode response bodies as arrays of flat records, preserving numbers' original text."""
    body = quote_numeric_fields(when(_is_successful(), col("body")))
    status = when(_is_successful(), col("body_status")).otherwise("failed")
    decoded_df = decode_arrays(responses_df, body, _HDI_RECORD_SCHEMA).withColumn(
        "status", status
    )
    return decoded_df.withColumnRenamed("items", "records").drop("body", "body_status")


def extract_hdi_observations(decoded_df: DataFrame) -> DataFrame:
    """Flatten decoded HDI responses to long format without trimming, validation or deduplication."""
    return _explode_records(decoded_df).select(
        "response_id",
        "record_no",
        col("record.countryIsoCode").alias("country_iso_code"),
        "record.country",
        "record.year",
        col("record.indicatorCode").alias("indicator_code"),
        "record.value",
    )


def decode_wdi(
    responses_df: DataFrame, record_type: str = _WDI_RECORD_SCHEMA
) -> DataFrame:
    """Decode response bodies of the form ``[paging, [records]]``."""
    body = when(_is_successful(), col("body"))
    envelopes_df = decode_tuples(
        responses_df, body, paging=_WDI_PAGING_SCHEMA, records=f"array<{record_type}>"
    )
    status = (
        when(~_is_successful(), "failed")
        .when(col("items").isNotNull() & col("items.records").isNull(), "no_records")
        .otherwise(col("body_status"))
    )
    decoded_df = envelopes_df.select("*", "items.*", status.alias("status"))
    return decoded_df.drop("body", "body_status", "items")


def extract_wdi_observations(
    decoded_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Flatten decoded WDI pages to long format, keeping records whose value is a JSON number.

    String columns are omitted if their source field is not in the decoded schema.
    """
    records_df = _explode_records(decoded_df)
    decoded_fields = records_df.schema["record"].dataType.names
    field_exprs = {
        "countryiso3code": col("record.countryiso3code").alias("country_code"),
        "country": col("record.country.value").alias("country_name"),
        "date": col("record.date").alias("year"),
        "indicator": col("record.indicator.id").alias("indicator_code"),
    }
    observations = records_df.select(
        "response_id",
        "record_no",
        *[expr for field, expr in field_exprs.items() if field in decoded_fields],
        "indicator_name",
        json_number(col("record.value")).alias("value"),
        *passthrough_columns,
    )
    return observations.filter(col("value").isNotNull())


def audit_pagination(responses_df: DataFrame) -> DataFrame:
    """Compare expected and received page and record counts for each WDI request.

    Pages are deduplicated by keeping the latest response.
    """
    page, pages, total = (
        json_whole_number(col("paging")[name]).alias(name)
        for name in ("page", "pages", "total")
    )
    paging_columns = ["page", "pages", "total", "records"]
    pages_df = decode_wdi(responses_df, record_type="struct<>").select(
        "request_id",
        "response_id",
        page,
        pages,
        total,
        array_size("records").alias("records"),
    )
    # Null out the paging values of invalid responses, keeping the row so the request is reported.
    is_valid = forall(array(*paging_columns), isnotnull)
    masked_df = pages_df.withColumns(
        {name: when(is_valid, col(name)) for name in paging_columns}
    )
    deduplicated_df = get_latest_records(
        masked_df, ["request_id", "page"], ["response_id"], paging_columns[1:]
    )
    audit_df = deduplicated_df.groupBy("request_id").agg(
        F.max("pages").alias("pages_expected"),
        count("page").alias("pages_received"),
        F.max("total").alias("records_expected"),
        coalesce(F.sum("records"), lit(0)).alias("records_received"),
    )
    has_all_pages = col("pages_received").eqNullSafe(col("pages_expected"))
    has_all_records = col("records_received").eqNullSafe(col("records_expected"))
    return audit_df.withColumn("is_complete", has_all_pages & has_all_records)
