"""Declared schemas of the raw scrape tables, their JSON payloads and the register."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


AWARD_LISTING = StructType(
    [StructField("internal_id", LongType(), False)]
    + _strings("tender_id", "ref_no", "detail_url", "portal_type")
    + [StructField("year", IntegerType(), True)]
    + _strings("title", "org_name", "closing_date")
)

AWARD_DETAIL = StructType(
    [StructField("internal_id", LongType(), False)] + _strings("details_json", "scraped_at")
)

NOTICE_LISTING = StructType(
    [StructField("internal_id", LongType(), False)]
    + _strings(
        "tender_id", "detail_url", "status", "portal_type", "title", "organisation_name",
        "corrigendum_url", "e_published_date", "tender_opening_date",
        "bid_submission_closing_date", "scraped_at",
    )
)

NOTICE_DETAIL = StructType(
    [StructField("internal_id", LongType(), False)] + _strings("details_json")
)

# Keys of an award's JSON detail blob; every value is text.
AWARD_JSON = StructType(_strings(
    "Tender Description", "Tender Type", "Contract Value", "Number of bids received",
    "Name of the selected bidder(s)", "Address of the selected bidder(s)",
    "Organisation Name", "Tender Ref. No.", "Published Date", "Contract Date",
))

# Keys of a notice's JSON detail blob; every value is text.
NOTICE_JSON = StructType(_strings(
    "Work Description", "Tender Category", "Tender Type", "Organisation Type",
    "Product Category", "Product Sub-Category", "Location", "EMD", "Tender Fee",
    "ePublished Date", "Bid Opening Date", "Bid Submission Start Date",
    "Bid Submission End Date", "Document Download Start Date", "Document Download End Date",
))

# The company register export: 17 columns, all text apart from the two capital figures.
COMPANY_REGISTER = StructType(
    _strings(
        "CORPORATE_IDENTIFICATION_NUMBER", "COMPANY_NAME", "COMPANY_STATUS", "COMPANY_CLASS",
        "COMPANY_CATEGORY", "COMPANY_SUB_CATEGORY", "DATE_OF_REGISTRATION", "REGISTERED_STATE",
    )
    + [StructField("AUTHORIZED_CAP", DoubleType(), True), StructField("PAIDUP_CAPITAL", DoubleType(), True)]
    + _strings(
        "INDUSTRIAL_CLASS", "PRINCIPAL_BUSINESS_ACTIVITY_AS_PER_CIN", "REGISTERED_OFFICE_ADDRESS",
        "REGISTRAR_OF_COMPANIES", "EMAIL_ADDR", "LATEST_YEAR_ANNUAL_RETURN",
        "LATEST_YEAR_FINANCIAL_STATEMENT",
    )
)

GEO_ALIAS = StructType(_strings("state", "geo"))
GEO_REGIONS = StructType(_strings("geo"))

RAW_SCHEMAS = {
    "award_listing": AWARD_LISTING,
    "award_detail": AWARD_DETAIL,
    "notice_listing": NOTICE_LISTING,
    "notice_detail": NOTICE_DETAIL,
    "company_register": COMPANY_REGISTER,
    "geo_alias": GEO_ALIAS,
    "geo_regions": GEO_REGIONS,
}
