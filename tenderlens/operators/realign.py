"""Award scrapes whose detail fields slid into each other's keys, put back in place.

A tender type made of digits alone shows that a scrape slid.  How far it slid follows from what its fields look like:
each known layout says what every key then holds, and a row takes the first layout that all of its fields fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import blank_to_null, trim_spaces
from tenderlens.operators import staging
from tenderlens.operators.model import join_by_id
from tenderlens.sources.schemas import AWARD_JSON

TYPE, VALUE, BIDS = "Tender Type", "Contract Value", "Number of bids received"
WINNER, ADDRESS, SIGNED = "Name of the selected bidder(s)", "Address of the selected bidder(s)", "Contract Date"

# What each key holds in a scrape that slid, by layout.
LAYOUTS = (
    # The value is lost: the page left it out, and the date of the contract came before the address.
    {TYPE: BIDS, VALUE: WINNER, BIDS: SIGNED, WINNER: ADDRESS},
    # The type is lost, and every later field stands one key early.
    {TYPE: VALUE, VALUE: BIDS, BIDS: WINNER, WINNER: ADDRESS},
)

NUMBER = r"(?i)\A(₹|rs\.?|inr)?\s*[0-9][0-9,]*(\.[0-9]+)?(\s*/-)?\z"
DATE = r"\A([0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b"
NOTHING = r"(?i)\A(n/?a|-+)?\z"
# House numbers, parts set off by commas, or a postal code.
PLACE = r"\A[0-9]+[ ,/]|,|\b[0-9]{6}\z"


def _looks_like(field: str, text: Column) -> Column:
    number, date = text.rlike(NUMBER), text.rlike(DATE)
    if field in (VALUE, BIDS):
        return number
    if field == SIGNED:
        return date
    if field == ADDRESS:
        return text.rlike(PLACE) & ~number & ~date
    return text.rlike(r"\p{L}") & ~number & ~date


def _fits(j: Column, layout: dict[str, str]) -> Column:
    """Whether every key holds what the layout says; only the winner must be there."""
    fits = F.lit(True)
    for key, field in layout.items():
        text = trim_spaces(F.coalesce(j[key], F.lit("")))
        empty = text.rlike(NOTHING)
        fits &= (~empty & _looks_like(field, text)) if field == WINNER else (empty | _looks_like(field, text))
    return fits


def realigned_detail(j: Column) -> tuple[Column, Column]:
    """The detail struct with each field under its own key, and whether anything moved.

    Fields that a layout has lost become NULL.  A field that also stands under its own key, as addresses and contract
    dates do at times, is taken from there if the other place is empty.  Scrapes that did not slid, or fit no layout,
    stay as they are.
    """
    _, slid = staging.award_tender_type(j[TYPE])
    fixed, moved = j, F.lit(False)
    for layout in reversed(LAYOUTS):
        fits = slid & _fits(j, layout)
        place = {field: j[key] for key, field in layout.items()}
        fields = []
        for name in AWARD_JSON.fieldNames():
            own = F.lit(None).cast("string") if name in layout else j[name]
            there = F.when(~trim_spaces(place[name]).rlike(NOTHING), place[name]) if name in place else own
            fields.append(F.coalesce(there, own).alias(name))
        fixed, moved = F.when(fits, F.struct(*fields)).otherwise(fixed), fits | moved
    return fixed, F.coalesce(moved, F.lit(False))


# What repeated scrapes of one award share, whether or not they slid.
SAME_AWARD = ("tender_id", "ref_no", "org_name_raw", "title", "winner_name_raw", "contract_at", "bids_received")


def with_values_of_copies(staged: DataFrame) -> DataFrame:
    """Moved rows without a value take that of the same award's sound scrapes, if these agree on one."""
    award = F.to_json(F.struct(*SAME_AWARD))
    no_value = blank_to_null("contract_value_raw").isNull()
    lost = F.col("realigned") & no_value
    sound = staged.where(~F.col("realigned") & ~no_value).select(award.alias("award"), "contract_value_raw")
    values = (sound.join(staged.where(lost).select(award.alias("award")), "award", "left_semi").groupBy("award")
              .agg(F.min("contract_value_raw").alias("found"), F.max("contract_value_raw").alias("high"))
              .where("found = high").select("award", "found"))
    found = staged.where(lost).select("internal_id", award.alias("award")).join(values, "award").select("internal_id", "found")
    return (join_by_id(staged, found, "left").withColumn("contract_value_raw", F.coalesce("found", "contract_value_raw"))
            .select(staged.columns))


def stage_realigned_awards(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """The award staging table with slid scrapes put in order, and ``realigned``, true for rows that changed."""
    fixed, moved = realigned_detail(F.col("j"))
    parsed = staging.parse_award_detail(detail).withColumns({"j": fixed, "realigned": moved})
    joined = listing.join(parsed.hint("merge"), "internal_id", "left")
    return staging.type_award_rows(joined, F.coalesce("realigned", F.lit(False)).alias("realigned"))
