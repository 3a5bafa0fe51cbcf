"""Staging: listing rows joined to their JSON detail and typed.

Each JSON blob is parsed once, by ``from_json`` with a declared schema, right
after the listing-detail join; Catalyst prunes the parse to the keys a job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens import rules as R
from tenderlens.functions.text import (
    blank_to_null,
    clean_text,
    money,
    portal_timestamp,
    repair_url,
    trim_spaces,
    whole,
)
from tenderlens.sources import schemas as S


def _j(key: str) -> Column:
    return F.col("j").getField(key)


# A bare number that is a field's value, after whole strings and whatever else precedes it.  It ends at the first nested value.
BARE_NUMBER = (r'\G((?:\A\s*\{)?(?:[^"0-9{\[-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}])")
AT_END = "read_to_the_end"
# An object that ends at its only closing brace and has no bare numbers as values.
PLAIN_OBJECT = r'\A(?:[^}"]++|"(?!\s*:\s*-?[0-9]))*+\}\z'


def parsed_json(name: str, schema: StructType) -> Column:
    """A JSON object with its declared keys, all text, as written; numbers too keep their written form.

    NULL or NULL fields for malformed or single-quoted text and for text that goes on after the object.
    """
    text = F.rtrim(name, F.lit(" \t\r\n"))
    text = F.when(text.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)
    # The parser stops at the end of the first object.  Where more than one brace closes, a last field shows if it got to the end.
    marked = F.concat(F.left(text, F.length(text) - 1), F.lit(f', "{AT_END}": "yes"}}'))
    reaches_end = text.endswith("}") & F.get_json_object(marked, f"$.{AT_END}").isNotNull()
    whole_object = (F.instr(text, "}") == F.length(text)) | reaches_end
    readable = F.when(F.col(name).rlike(PLAIN_OBJECT), F.col(name)).when(whole_object, text)
    return F.from_json(readable, schema, {"allowSingleQuotes": "false"})


def parse_award_detail(detail: DataFrame) -> DataFrame:
    """Award detail rows with the JSON blob parsed into struct ``j``; malformed JSON gives NULL fields."""
    return detail.select(
        "internal_id",
        parsed_json("details_json", S.AWARD_JSON).alias("j"),
        F.col("scraped_at").alias("detail_scraped_at"),
        F.lit(True).alias("detail_present"),
    )


def parse_notice_detail(detail: DataFrame) -> DataFrame:
    """Notice detail rows with the JSON blob parsed into struct ``j``."""
    return detail.select(
        "internal_id",
        parsed_json("details_json", S.NOTICE_JSON).alias("j"),
        F.lit(True).alias("detail_present"),
    )


def _join_detail(listing: DataFrame, detail: DataFrame, json_schema, extra=()) -> DataFrame:
    """Listing rows left-joined to their raw detail, then the JSON parsed once per joined row.

    Both sides grow with the data, so they are joined by a shuffle on
    internal_id (never a broadcast, whose size estimate would come from the
    compressed files).  Parsing and cleaning then run in every post-shuffle
    task, however few files or row groups the inputs have.
    """
    d = detail.select("internal_id", "details_json", *extra, F.lit(True).alias("detail_present"))
    joined = listing.join(d.hint("merge"), "internal_id", "left")
    return joined.withColumn("j", parsed_json("details_json", json_schema)).drop("details_json")


def portal_ref_no(json_ref: Column, listing_ref: Column) -> Column:
    """Reference number: the first non-NULL of the JSON and listing values, trimmed; empty gives NULL.

    A present but empty JSON value wins, so the listing value is then not used.
    """
    return blank_to_null(trim_spaces(F.coalesce(json_ref, listing_ref, F.lit(""))))


def stage_awards(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Award staging table: one typed row per award listing row.

    Detail rows without a listing row are ignored.  Contract value and tender
    type stay raw text here; they are graded and normalised in the fact table.
    """
    s = _join_detail(listing, detail.withColumnRenamed("scraped_at", "detail_scraped_at"), S.AWARD_JSON,
                     ("detail_scraped_at",))
    return type_award_rows(s)


def type_award_rows(s: DataFrame, *also: Column) -> DataFrame:
    """Typed award staging columns from listing columns joined to parsed detail ``j``.

    ``s`` carries the listing columns, the parsed JSON struct ``j``,
    ``detail_scraped_at`` and ``detail_present`` (NULL without a detail row).
    Columns of ``s`` named in ``also`` come last.
    """
    return s.select(
        F.col("internal_id"),
        F.col("tender_id"),
        repair_url("detail_url").alias("source_url"),
        F.col("portal_type"),
        F.col("year").alias("award_year"),
        clean_text("title").alias("title"),
        clean_text("org_name").alias("org_name_raw"),
        clean_text(_j("Tender Description")).alias("description"),
        _j("Tender Type").alias("tender_type_raw"),
        _j("Contract Value").alias("contract_value_raw"),
        whole(_j("Number of bids received")).alias("bids_received"),
        clean_text(_j("Name of the selected bidder(s)")).alias("winner_name_raw"),
        clean_text(_j("Address of the selected bidder(s)")).alias("winner_addr_raw"),
        clean_text(_j("Organisation Name")).alias("org_name_detail"),
        portal_ref_no(_j("Tender Ref. No."), F.col("ref_no")).alias("ref_no"),
        portal_timestamp(_j("Published Date")).alias("published_at"),
        portal_timestamp(_j("Contract Date")).alias("contract_at"),
        portal_timestamp("closing_date").alias("closing_at"),
        F.col("detail_scraped_at").alias("scraped_at"),
        F.col("detail_present").isNotNull().alias("has_detail"),
        *also,
    )


def stage_notices(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Notice staging table: one typed row per notice listing row.

    Publication, bid-opening and bid-closing times fall back to the listing's
    text when the detail value is missing or does not parse.
    """
    s = _join_detail(listing, detail, S.NOTICE_JSON)
    return type_notice_rows(s)


def type_notice_rows(s: DataFrame) -> DataFrame:
    """Typed notice staging columns from listing columns joined to parsed detail ``j``."""
    return s.select(
        F.col("internal_id"),
        F.col("tender_id"),
        repair_url("detail_url").alias("source_url"),
        F.col("status"),
        F.col("portal_type"),
        clean_text("title").alias("title"),
        clean_text("organisation_name").alias("org_name_raw"),
        clean_text("corrigendum_url").isNotNull().alias("has_corrigendum"),
        clean_text(_j("Work Description")).alias("work_description"),
        _j("Tender Category").alias("tender_category"),
        _j("Tender Type").alias("tender_type_raw"),
        _j("Organisation Type").alias("org_type_raw"),
        clean_text(_j("Product Category")).alias("product_category"),
        clean_text(_j("Product Sub-Category")).alias("product_subcat"),
        clean_text(_j("Location")).alias("location"),
        money(_j("EMD")).alias("emd_inr"),
        money(_j("Tender Fee")).alias("tender_fee_inr"),
        F.coalesce(portal_timestamp(_j("ePublished Date")),
                   portal_timestamp("e_published_date")).alias("epublished_at"),
        F.coalesce(portal_timestamp(_j("Bid Opening Date")),
                   portal_timestamp("tender_opening_date")).alias("bid_open_at"),
        portal_timestamp(_j("Bid Submission Start Date")).alias("bid_start_at"),
        F.coalesce(portal_timestamp(_j("Bid Submission End Date")),
                   portal_timestamp("bid_submission_closing_date")).alias("bid_end_at"),
        portal_timestamp(_j("Document Download Start Date")).alias("doc_dl_start_at"),
        portal_timestamp(_j("Document Download End Date")).alias("doc_dl_end_at"),
        F.col("scraped_at"),
        F.col("detail_present").isNotNull().alias("has_detail"),
    )


# ---------------------------------------------------------------------------
# Column-level jobs over staged or raw rows.


def clean_award_text(listing: DataFrame) -> DataFrame:
    """Cleaned free-text columns and repaired links of award listing rows."""
    return listing.select(
        "internal_id",
        clean_text("title").alias("title"),
        clean_text("org_name").alias("org_name"),
        repair_url("detail_url").alias("source_url"),
    )


def is_standard_tender_id(tender_id: Column | str) -> Column:
    """True when a tender id has the portal's standard form (year, underscore, letter)."""
    c = F.col(tender_id) if isinstance(tender_id, str) else tender_id
    return F.coalesce(c.rlike(R.STANDARD_TENDER_ID), F.lit(False))


def with_portal_ids(df: DataFrame) -> DataFrame:
    """Add portal_id and portal_id_kind from tender_id and ref_no.

    A standard tender id is the best searchable identifier; otherwise the
    reference number; the kind says which one was used, or ``none``.
    """
    std = is_standard_tender_id("tender_id")
    return df.withColumns({
        "portal_id": F.when(std, F.col("tender_id")).otherwise(F.col("ref_no")),
        "portal_id_kind": F.when(std, F.lit("Tender ID"))
        .when(F.col("ref_no").isNotNull(), F.lit("Reference Number"))
        .otherwise(F.lit("none")),
    })


def award_tender_type(raw: Column | str) -> tuple[Column, Column]:
    """Canonical award tender type and the misaligned-scrape flag.

    An all-digit tender type means the scraper shifted columns: the type is
    then NULL and the row is flagged.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = trim_spaces(raw)
    t = F.lower(F.coalesce(trimmed, F.lit("")))
    digits_only = F.coalesce(trimmed.rlike(r"\A[0-9]+\z"), F.lit(False))
    out = F.when(t == "", F.lit(None).cast("string"))
    for k, v in R.TENDER_TYPE_CANON.items():
        out = out.when(t == k, F.lit(v))
    out = out.when(digits_only, F.lit(None).cast("string")).otherwise(trimmed)
    return out, digits_only


def notice_tender_type(raw: Column | str) -> Column:
    """Canonical notice tender type; ``open/advertised`` also reads as Open."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = trim_spaces(raw)
    t = F.lower(F.coalesce(trimmed, F.lit("")))
    out = F.when(t == "", F.lit(None).cast("string"))
    for k, v in {**R.TENDER_TYPE_CANON, **R.NOTICE_TENDER_TYPE_EXTRA}.items():
        out = out.when(t == k, F.lit(v))
    return out.otherwise(trimmed)


def org_type(raw: Column | str) -> Column:
    """Canonical organisation type of a notice; unknown spellings pass through trimmed."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = trim_spaces(raw)
    t = F.lower(F.coalesce(trimmed, F.lit("")))
    out = F.when(t == "", F.lit(None).cast("string"))
    for k, v in R.ORG_TYPE_CANON.items():
        out = out.when(t == k, F.lit(v))
    return out.otherwise(trimmed)
