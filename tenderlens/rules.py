"""Thresholds, weights, patterns and lookup tables of the procurement model.

Every value here is a default that a caller may replace by passing another
``Rules`` instance to the jobs.  They are written out plainly because the
published tables are only comparable across builds when these stay fixed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from types import MappingProxyType

# Mangled HTML ampersand entities left by the scraper ("&amp;", "&ampamp#x0d", ...).
AMP_DEBRIS = r"&[a-z]*amp[a-z]*#?x?[0-9a-fA-F]*;?"
# Runs of ASCII whitespace collapsed by the text cleaner: space, tab, LF, CR, form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
# Leading or trailing Unicode space separators, removed by every trim.
EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"
# A portal tender id in the standard form: year, underscore, then a letter.
STANDARD_TENDER_ID = r"^(19|20)[0-9]{2}_[A-Za-z]"
# The literal token the scraper wrote in place of "/" in links.
URL_SLASH_TOKEN = "A13h1"
# Separator between levels of a buyer chain "Top||Sub||Office".
CHAIN_SEPARATOR = "||"
# Raw contract-value text that marks a typed-in digit sequence.
SEQUENCE_SIGNATURE = "1234567"

# Canonical spellings of state names, keyed by the lower-case variants seen in scrapes.
STATE_NAME_ALIASES = MappingProxyType({
    "telegana": "telangana",
    "telengana": "telangana",
    "orissa": "odisha",
    "pondicherry": "puducherry",
    "uttaranchal": "uttarakhand",
    "chattisgarh": "chhattisgarh",
})

# Display form of the aliased state names, used by the state hierarchy map.
STATE_DISPLAY_ALIASES = MappingProxyType({
    "telegana": "Telangana",
    "telengana": "Telangana",
    "orissa": "Odisha",
    "pondicherry": "Puducherry",
    "uttaranchal": "Uttarakhand",
    "chattisgarh": "Chhattisgarh",
})

# Organisation-type spellings of notices (lower case, trimmed) and their canonical type.
ORG_TYPE_CANON = MappingProxyType({
    "central govt. ministry/department": "Central",
    "public sector undertakings": "PSU",
    "public sector banks": "Bank",
    "state govt. and ut": "State",
    "state government": "State",
    "autonomous bos": "Autonomous Body",
    "autonomous bodies": "Autonomous Body",
    "statutory bos": "Statutory Body",
    "statutory bodies": "Statutory Body",
    "other govt. organization": "Other",
})

# Organisation types that name a government level directly.
LEVEL_TYPES = ("Central", "State", "PSU", "Bank")
# Government levels a buyer can have.
GOVT_LEVELS = ("central", "state", "psu", "bank", "other")

# Canonical tender types, keyed by their lower-case spelling.
TENDER_TYPE_CANON = MappingProxyType({
    "works": "Works",
    "goods": "Goods",
    "services": "Services",
    "limited": "Limited",
    "open": "Open",
})
# Extra notice-side tender-type spellings.
NOTICE_TENDER_TYPE_EXTRA = MappingProxyType({"open/advertised": "Open"})

# Words and word pairs dropped from winner names to build the aggressive vendor key.
VENDOR_NAME_STOPWORDS = (
    "m s", "messrs", "pvt", "private", "ltd", "limited", "llp", "inc", "co",
    "company", "and co", "enterprises", "enterprise", "constructions",
    "construction", "industries", "india", "the",
)

# Leading "M/s" form removed before building the conservative company key.
COMPANY_MS_PREFIX = r"^[ \t\n\r\f]*m[ \t\n\r\f]*[/.]?[ \t\n\r\f]*s[.,]?[ \t\n\r\f]+"
# Legal-form words and phrases dropped from company names for the conservative key.
COMPANY_LEGAL_FORMS = (
    "private limited", "pvt ltd", "pvt limited", "private ltd", "p ltd", "opc",
    "llp", "limited", "ltd", "pvt", "private", "company", "co", "corporation",
    "corp", "incorporated", "inc",
)

# Register status codes of companies that no longer trade.
DEAD_COMPANY_STATUSES = ("STOF", "UPSO", "ULQD", "AMAL", "DISD", "CLLD")
# Readable labels of register status codes; an unknown code is shown as it is.
COMPANY_STATUS_LABELS = MappingProxyType({
    "ACTV": "Active",
    "STOF": "Struck Off",
    "UPSO": "Under process of striking off",
    "AMAL": "Amalgamated",
    "ULQD": "Under Liquidation",
    "DISD": "Dissolved",
    "CLLP": "Converted to LLP",
    "CLLD": "Converted to LLP & Dissolved",
    "NAEF": "Not available for e-filing",
    "D455": "Dormant (u/s 455)",
})

# Contract-value quality tiers in the order they are tested.
VALUE_TIERS = (
    "missing", "too_small", "junk_magnitude", "junk_sequence", "review",
    "suspect_placeholder", "clean",
)
# Tiers whose values are left out of every money total.
EXCLUDED_TIERS = ("missing", "too_small", "junk_magnitude", "junk_sequence")
# Tiers listed for human review of contract values.
ANOMALY_TIERS = ("junk_magnitude", "junk_sequence", "review", "suspect_placeholder")
# Integer parts that mark a typed-in placeholder value.
PLACEHOLDER_INTPARTS = ("123456", "1123456")

# The six reportable red flags: display label and flag column.
RED_FLAGS = MappingProxyType({
    "Single bid": "f_single_bid",
    "Zero bids": "f_zero_bid",
    "Short window": "f_short_window",
    "Low EMD": "f_low_emd",
    "High fee": "f_high_fee",
    "Corrigendum": "f_corrigendum",
})

# Month abbreviations for month numbers 1 to 12.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# MD5 of the empty string: the address hash of a vendor without an address.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


@dataclass(frozen=True)
class Rules:
    """Numeric thresholds and weights of value grading and red flags."""

    min_value: Decimal = Decimal("100")
    junk_magnitude: Decimal = Decimal("1e11")
    review_magnitude: Decimal = Decimal("1e10")
    placeholder_min_repeat: int = 6
    short_window_days: int = 7
    low_emd_min_value: Decimal = Decimal("1e6")
    low_emd_ratio: Decimal = Decimal("0.005")
    high_fee: Decimal = Decimal("10000")
    round_number_unit: Decimal = Decimal("100000")
    weights: MappingProxyType = field(default_factory=lambda: MappingProxyType({
        "f_single_bid": 3,
        "f_zero_bid": 2,
        "f_short_window": 2,
        "f_low_emd": 2,
        "f_high_fee": 1,
        "f_corrigendum": 1,
    }))
    hhi_high: float = 2500.0
    hhi_moderate: float = 1500.0
    disclosure_majority_pct: float = 50.0


DEFAULT_RULES = Rules()
