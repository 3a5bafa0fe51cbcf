"""Entity resolution, de-duplication, fact tables and red flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.grading import is_excluded_tier, value_quality
from tenderlens.functions.text import (
    blank_to_null,
    canonical_org_name,
    display_org_name,
    md5_id,
    money,
    trim_spaces,
    vendor_name_key,
)
from tenderlens.operators.staging import (
    award_tender_type,
    notice_tender_type,
    org_type,
    with_portal_ids,
)
from tenderlens.rules import DEFAULT_RULES, Rules


# ---------------------------------------------------------------------------
# Joins that keep NULL keys out of a single task.


def left_join_present_key(left: DataFrame, right: DataFrame, left_key: Column,
                          right_key: str, spread_by: str) -> DataFrame:
    """Left equi-join that never sends rows with a NULL key to one task.

    Rows whose key is NULL cannot match; a plain join would still hash them all
    to the same shuffle partition.  Here they get a unique stand-in key taken
    from ``spread_by`` plus a flag that no right row carries, so they spread
    evenly and still find no partner.  The right side's key must be unique.
    """
    lk = left.withColumns({
        "_jk_missing": left_key.isNull(),
        "_jk": F.coalesce(left_key, F.col(spread_by).cast("string")),
    })
    rk = right.withColumns({"_jk_missing": F.lit(False), "_jk": F.col(right_key).cast("string")})
    if right_key not in left.columns:
        rk = rk.drop(right_key)
    out = lk.join(rk, ["_jk_missing", "_jk"], "left")
    return out.drop("_jk_missing", "_jk")


def join_by_id(awards: DataFrame, fields: DataFrame, how: str = "inner") -> DataFrame:
    """Whole awards with a few more fields of each, joined by award id without sorting the awards.

    The few fields are hashed in memory, so however many awards a task gets, none of them spill to disk.
    """
    return awards.join(fields.hint("shuffle_hash"), "internal_id", how)


# ---------------------------------------------------------------------------
# Keys.


def canonical_org_keys(names: DataFrame, name_col: str = "name_raw") -> DataFrame:
    """Distinct non-NULL buyer names with their canonical name and hashed org id."""
    d = names.select(F.col(name_col).alias("name_raw")).where(F.col("name_raw").isNotNull()).distinct()
    norm = canonical_org_name("name_raw")
    return d.select("name_raw", norm.alias("name_norm"), md5_id(norm).alias("org_id"))


def vendor_name_keys(names: DataFrame, name_col: str = "name_raw") -> DataFrame:
    """Distinct non-NULL winner names with the aggressive key and the vendor id (NULL for an empty key)."""
    d = names.select(F.col(name_col).alias("name_raw")).where(F.col("name_raw").isNotNull()).distinct()
    key = vendor_name_key("name_raw")
    return d.select("name_raw", key.alias("name_norm"),
                    F.when(key != "", md5_id(key)).alias("vendor_id"))


# ---------------------------------------------------------------------------
# Dimensions.


def build_dim_org(stg_award: DataFrame, stg_tender: DataFrame) -> DataFrame:
    """One canonical buyer per canonical name, with its type and government level.

    Names come from both awards (which carry no type) and notices, before
    de-duplication.  The type is the most frequent non-NULL one, ties going to
    the smallest.  The level follows the type when it names one, else the
    largest portal type of the group (so ``state`` beats ``central``).

    Buyer names repeat across millions of rows, so rows are first counted per
    distinct (name, type, portal) with a hash aggregate; the name rules and
    the picks then run over those few distinct triples only.
    """
    names = (stg_award.select(F.col("org_name_raw").alias("name"),
                              F.lit(None).cast("string").alias("org_type"), "portal_type")
             .unionByName(stg_tender.select(F.col("org_name_raw").alias("name"),
                                            org_type("org_type_raw").alias("org_type"), "portal_type"))
             .where(F.col("name").isNotNull()))
    triples = (names.groupBy("name", "org_type", "portal_type").agg(F.count(F.lit(1)).alias("n"))
               .withColumns({"name_norm": canonical_org_name("name"), "display": display_org_name("name")}))
    per_name = triples.groupBy("name_norm").agg(F.min("display").alias("org_name_raw"),
                                                F.max("portal_type").alias("max_portal"))
    type_counts = (triples.where(F.col("org_type").isNotNull())
                   .groupBy("name_norm", "org_type").agg(F.sum("n").alias("n")))
    # Most frequent type, ties to the smallest: the minimum of (-count, type).
    type_pick = (type_counts.groupBy("name_norm")
                 .agg(F.min(F.struct(F.negative("n").alias("neg_n"), F.col("org_type"))).alias("p"))
                 .select("name_norm", F.col("p.org_type").alias("org_type")))
    grouped = per_name.join(type_pick, "name_norm", "left")
    level = (F.when(F.col("org_type").isin(*R.LEVEL_TYPES), F.lower("org_type"))
             .when(F.col("max_portal").isin("central", "state"), F.col("max_portal"))
             .otherwise(F.lit("other")))
    return grouped.select(md5_id("name_norm").alias("org_id"), "org_name_raw", "name_norm",
                          "org_type", level.alias("govt_level"))


def build_dim_vendor(stg_award: DataFrame) -> DataFrame:
    """One vendor per aggressive name key, with one name and one address.

    The name and the address are the smallest of the group and may come from
    different scraped rows; the address hash is of the lower-cased address,
    with a missing address hashed as the empty string.  Distinct (name,
    address) pairs are taken first with a hash aggregate, so the name key is
    computed once per pair rather than once per award.
    """
    pairs = (stg_award.select("winner_name_raw", "winner_addr_raw").where(F.col("winner_name_raw").isNotNull())
             .distinct())
    grouped = (pairs.withColumn("name_norm", vendor_name_key("winner_name_raw"))
               .where(F.col("name_norm") != "")
               .groupBy("name_norm")
               .agg(F.min("winner_name_raw").alias("name_raw"),
                    F.min("winner_addr_raw").alias("address_raw")))
    return grouped.select(
        md5_id("name_norm").alias("vendor_id"), "name_raw", "name_norm", "address_raw",
        md5_id(F.lower(F.coalesce(F.col("address_raw"), F.lit("")))).alias("address_hash"))


# ---------------------------------------------------------------------------
# Awards.

# Columns that identify repeated scrapes of one award.
COPY_KEY = ("org_name_raw", "tender_id", "ref_no", "title", "winner_name_raw",
            "contract_value_raw", "contract_at", "bids_received")


def scrape_preference() -> list[Column]:
    """Order of preference among copies: with detail, latest scrape, lowest id."""
    return [F.col("has_detail").desc(), F.col("scraped_at").desc_nulls_last(), F.col("internal_id").asc()]


def dedupe_awards(stg_award: DataFrame) -> DataFrame:
    """Keep one staged award per copy group (NULL equal to NULL).

    ``row_number() == 1`` lets Spark run a partial group limit before the
    shuffle, so a group with many copies does not swamp one task.
    """
    w = Window.partitionBy(*COPY_KEY).orderBy(*scrape_preference())
    return stg_award.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def preferred_copies(awards: DataFrame, group: str) -> DataFrame:
    """The preferred one of the awards that share a ``group``."""
    w = Window.partitionBy(group).orderBy(*scrape_preference())
    return awards.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def kept_scrapes(stg_award: DataFrame) -> DataFrame:
    """Ids and winner names of the awards that :func:`dedupe_awards` keeps.

    Only these fields and a digest of the copy key are sorted and shuffled, not whole awards.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*COPY_KEY)), 256))
    few = stg_award.select("internal_id", "has_detail", "scraped_at", "winner_name_raw", digest.alias("_copy_key"))
    return preferred_copies(few, "_copy_key").select("internal_id", "winner_name_raw")


def grade_values(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add contract_value_inr, value_quality and value_is_suspect from contract_value_raw."""
    return (df.withColumn("contract_value_inr", money("contract_value_raw"))
            .withColumn("value_quality", value_quality("contract_value_raw", rules))
            .withColumn("value_is_suspect", is_excluded_tier("value_quality")))


def vendor_id_by_name(winner: str) -> Column:
    """The vendor that a winner's name key stands for; NULL for names without a key."""
    key = vendor_name_key(winner)
    return F.when(F.col(winner).isNotNull() & (key != ""), md5_id(key))


FACT_AWARD_COLUMNS = (
    "internal_id", "tender_id", "ref_no", "portal_id", "portal_id_kind", "source_url", "portal_type",
    "org_id", "vendor_id", "title", "description", "tender_type", "misaligned_scrape",
    "contract_value_raw", "contract_value_inr", "value_quality", "bids_received", "published_at",
    "contract_at", "closing_at", "award_year", "scraped_at", "has_detail", "value_is_suspect",
    "winner_name_raw", "winner_addr_raw",
)


def build_fact_award(stg_award: DataFrame, dim_vendor: DataFrame, *, vendor_link: str = "raw",
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """De-duplicated award facts with graded values, portal ids, types, buyer and vendor.

    The buyer id is the hash of the canonical name; the buyer dimension holds
    every canonical name of the staged awards, so no join is needed for it.
    With ``vendor_link="raw"`` an award links to the vendor whose kept spelling
    equals its winner name exactly, so other spellings stay unlinked; with
    ``"normalized"`` it links by the aggressive name key instead.

    Copies and vendors are settled on a few fields of each award; whole awards are
    shuffled once, to meet the result.
    """
    kept = kept_scrapes(stg_award)
    if vendor_link == "raw":
        links = left_join_present_key(kept, dim_vendor.select(F.col("name_raw"), "vendor_id"),
                                      F.col("winner_name_raw"), "name_raw", "internal_id")
    elif vendor_link == "normalized":
        links = kept.withColumn("vendor_id", vendor_id_by_name("winner_name_raw"))
    else:
        raise ValueError(f"vendor_link must be 'raw' or 'normalized', not {vendor_link!r}")
    ttype, misaligned = award_tender_type("tender_type_raw")
    norm = canonical_org_name("org_name_raw")
    facts = grade_values(with_portal_ids(join_by_id(stg_award, links.select("internal_id", "vendor_id"))), rules).withColumns({
        "tender_type": ttype,
        "misaligned_scrape": misaligned,
        "org_id": F.when(F.col("org_name_raw").isNotNull(), md5_id(norm)),
    })
    return facts.select(*FACT_AWARD_COLUMNS)


FACT_TENDER_COLUMNS = (
    "internal_id", "tender_id", "source_url", "status", "org_id", "title", "work_description",
    "tender_category", "tender_type", "product_category", "product_subcat", "location", "emd_inr",
    "tender_fee_inr", "epublished_at", "bid_open_at", "bid_start_at", "bid_end_at", "doc_dl_start_at",
    "doc_dl_end_at", "has_corrigendum", "scraped_at", "has_detail", "bid_window_days",
)


def build_fact_tender(stg_tender: DataFrame) -> DataFrame:
    """Notice facts (not de-duplicated) with buyer id, canonical category and type, and bid window."""
    norm = canonical_org_name("org_name_raw")
    return stg_tender.withColumns({
        "org_id": F.when(F.col("org_name_raw").isNotNull(), md5_id(norm)),
        "tender_category": blank_to_null(trim_spaces("tender_category")),
        "tender_type": notice_tender_type("tender_type_raw"),
        "bid_window_days": F.datediff(F.to_date("bid_end_at"), F.to_date("epublished_at")).cast("bigint"),
    }).select(*FACT_TENDER_COLUMNS)


def collapse_notices(fact_tender: DataFrame) -> DataFrame:
    """One representative notice per non-blank tender id, so awards join to at most one notice.

    Preference: with detail, then earliest publication (NULL last), then lowest id.
    """
    w = Window.partitionBy("tender_id").orderBy(
        F.col("has_detail").desc(), F.col("epublished_at").asc_nulls_last(), F.col("internal_id").asc())
    return (fact_tender.where(F.col("tender_id").isNotNull() & (F.col("tender_id") != ""))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("tender_id", "internal_id", "has_detail", "epublished_at", "bid_window_days",
                    "emd_inr", "tender_fee_inr", "has_corrigendum"))


# ---------------------------------------------------------------------------
# Flags.

FLAG_COLUMNS = ("f_single_bid", "f_zero_bid", "f_value_suspect", "f_short_window", "f_low_emd",
                "f_high_fee", "f_corrigendum")


def flag_columns(bids: Column, value: Column, suspect: Column, window_days: Column, emd: Column,
                 fee: Column, amended: Column, *, null_safe: bool = False,
                 rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The seven red flags and the weighted risk score as columns.

    ``window_days``, ``emd``, ``fee`` and ``amended`` are NULL for an award
    without a matching notice.  A NULL low-EMD flag makes the score NULL unless
    ``null_safe``.
    """
    flags = {
        "f_single_bid": bids == 1,
        "f_zero_bid": bids == 0,
        "f_value_suspect": suspect,
        "f_short_window": F.coalesce(window_days < rules.short_window_days, F.lit(False)),
        "f_low_emd": F.when(emd.isNull(), F.lit(False)).otherwise(
            (value > F.lit(rules.low_emd_min_value)) & (emd < value * F.lit(rules.low_emd_ratio))),
        "f_high_fee": fee > F.lit(rules.high_fee),
        "f_corrigendum": F.coalesce(amended, F.lit(False)),
    }
    w = rules.weights

    def term(name: str, keep_null: bool = False) -> Column:
        v = flags[name].cast("int")
        if not keep_null:
            v = F.coalesce(v, F.lit(0))
        return v * F.lit(w[name])

    score = (term("f_single_bid") + term("f_zero_bid") + term("f_short_window")
             + term("f_low_emd", keep_null=not null_safe) + term("f_high_fee") + term("f_corrigendum"))
    return {**flags, "risk_score": score.cast("int")}


def attach_flags(fact_award: DataFrame, notices: DataFrame, *, null_safe: bool = False,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Award facts with the seven red flags and the risk score appended.

    ``notices`` is :func:`collapse_notices` output, unique per tender id, so
    the left join yields exactly one row per award.  Blank and NULL tender ids
    cannot match and are spread instead of shuffled to one task.
    """
    n = notices.select(F.col("tender_id").alias("n_tender_id"), F.col("bid_window_days").alias("n_window"),
                       F.col("emd_inr").alias("n_emd"), F.col("tender_fee_inr").alias("n_fee"),
                       F.col("has_corrigendum").alias("n_amended"))
    j = left_join_present_key(fact_award, n, blank_to_null(F.col("tender_id")), "n_tender_id", "internal_id")
    cols = flag_columns(F.col("bids_received"), F.col("contract_value_inr"), F.col("value_is_suspect"),
                        F.col("n_window"), F.col("n_emd"), F.col("n_fee"), F.col("n_amended"),
                        null_safe=null_safe, rules=rules)
    return j.select(*fact_award.columns, *[cols[c].alias(c) for c in (*FLAG_COLUMNS, "risk_score")])


FLAG_AWARD_COLUMNS = ("internal_id", "tender_id", "org_id", "vendor_id", *FLAG_COLUMNS, "risk_score")


def flag_awards(fact_award: DataFrame, notices: DataFrame, *, null_safe: bool = False,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seven red flags and a risk score for every award, from its collapsed notice."""
    return attach_flags(fact_award, notices, null_safe=null_safe, rules=rules).select(*FLAG_AWARD_COLUMNS)
