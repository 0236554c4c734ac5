"""Business rules of the marketplace as reusable Column expressions.

Every rule here is a plain Spark SQL expression, so it stays inside
whole-stage code generation and can be pushed into scans where Catalyst
allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as a completed sale; compared exactly, so a
# status that differs in case or spacing is not completed.
COMPLETED_STATUSES = ("delivered", "shipped", "processing", "invoiced", "approved")
CANCELED_STATUS = "canceled"
DELIVERED_STATUS = "delivered"

# Time zone in which purchase periods (days, weeks, months, quarters) are cut.
LOCAL_TZ = "America/Sao_Paulo"

# Brazilian state codes by geographic region; any other code is "Unknown".
REGIONS = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Northeast": ("BA", "CE", "PE", "MA", "PB", "PI", "RN", "AL", "SE"),
    "Central-West": ("DF", "GO", "MT", "MS"),
    "North": ("AM", "PA", "AC", "RO", "RR", "AP", "TO"),
}
UNKNOWN_REGION = "Unknown"
REGION_NAMES = tuple(REGIONS) + (UNKNOWN_REGION,)

# English product categories by department; any other category is "Other".
DEPARTMENTS = {
    "Electronics": (
        "computers_accessories", "electronics", "computers", "tablets_printing_image",
        "telephony", "consoles_games", "fixed_telephony", "signaling_and_security",
    ),
    "Home & Living": (
        "furniture_decor", "garden_tools", "housewares", "bed_bath_table", "home_confort",
        "home_comfort_2", "home_construction", "kitchen_dining_laundry_garden_furniture",
        "furniture_living_room", "furniture_bedroom", "furniture_mattress_and_upholstery",
        "office_furniture", "bathroom_items",
    ),
    "Health & Beauty": ("health_beauty", "perfumery", "diapers_and_hygiene"),
    "Sports & Leisure": ("sports_leisure", "fashion_sport"),
    "Fashion & Accessories": (
        "fashion_bags_accessories", "fashion_shoes", "fashion_underwear_beach",
        "fashion_male_clothing", "fashion_childrens_clothes", "watches_gifts",
        "luggage_accessories", "cool_stuff",
    ),
    "Auto & Industry": ("auto", "industry_commerce_and_business"),
    "Food & Drink": ("food", "drinks", "food_drink"),
    "Books & Media": (
        "books_general_interest", "books_technical", "books_imported", "dvds_blu_ray",
        "cds_dvds_musicals", "music", "arts_and_craftmanship",
    ),
    "Baby & Toys": ("baby", "toys"),
    "Tools & Construction": (
        "construction_tools_construction", "construction_tools_lights",
        "construction_tools_safety", "construction_tools_garden",
    ),
    "Pet": ("pet_shop",),
    "Stationery & Party": ("stationery", "party_supplies"),
}
OTHER_DEPARTMENT = "Other"
DEPARTMENT_NAMES = tuple(DEPARTMENTS) + (OTHER_DEPARTMENT,)
UNCATEGORIZED = "uncategorized"

# Accepted values of the raw status, payment type and review score columns.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
# Labels of review scores 1 to 5.
SCORE_LABELS = {1: "Terrible", 2: "Poor", 3: "Neutral", 4: "Good", 5: "Excellent"}

# Text that stands for a NULL part of a surrogate key, so that ('a', NULL)
# and (NULL, 'a') hash differently; the same placeholder as the widely used
# SQL surrogate-key macro, so keys agree with warehouses built that way.
KEY_NULL = "_dbt_utils_surrogate_key_null_"


def is_completed(status: Column, statuses=COMPLETED_STATUSES) -> Column:
    """True for a completed status, False otherwise, NULL for a NULL status."""
    return status.isin(*statuses)


def is_status(status: Column, value: str) -> Column:
    """Exact status test; NULL stays NULL."""
    return status == F.lit(value)


def region_of(state: Column, regions=None) -> Column:
    """Region of a two-letter state code, exact and case-sensitive; else Unknown."""
    regions = regions or REGIONS
    expr = None
    for name, codes in regions.items():
        cond = state.isin(*codes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_REGION))


def department_of(category_english: Column, departments=None) -> Column:
    """Department of an English category name; anything else is Other."""
    departments = departments or DEPARTMENTS
    expr = None
    for name, cats in departments.items():
        cond = category_english.isin(*cats)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_DEPARTMENT))


def to_local(ts_utc: Column, tz: str = LOCAL_TZ) -> Column:
    """Naive UTC timestamp to naive local wall-clock time, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts_utc)


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of a naive timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def quarter_label(ts: Column) -> Column:
    """'YYYY-Qn' of a naive timestamp or date."""
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def day_diff(later: Column, earlier: Column) -> Column:
    """Calendar days between the dates of two timestamps, later minus earlier."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'."""
    texts = [F.coalesce(p.cast("string"), F.lit(KEY_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


#: Goes before ids that are not 32 hex digits, so that none of them is 16 bytes long.
_AS_TEXT = bytes(17)


def packed_id(text: Column) -> Column:
    """An id as bytes, for joins and groupings that move many of them: 16 bytes for
    32 lower-case hex digits, any other text as it is behind a mark. Different ids
    stay different; NULL stays NULL."""
    return F.when(text.rlike("^[0-9a-f]{32}\\z"), F.unhex(text)).otherwise(F.concat(F.lit(_AS_TEXT), text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The text that :func:`packed_id` was given."""
    return F.when(F.octet_length(packed) == 16, F.lower(F.hex(packed))).otherwise(
        F.substring(packed, len(_AS_TEXT) + 1, 2**31 - 1).cast("string"))


def zip_prefix(code: Column) -> Column:
    """Postal prefix as 5-character text: zero-padded, cut to 5 if longer."""
    return F.lpad(code.cast("string"), 5, "0")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous as double; NULL on a zero or NULL base."""
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))


def score_label(score: Column) -> Column:
    expr = None
    for value, label in SCORE_LABELS.items():
        expr = F.when(score == value, F.lit(label)) if expr is None else expr.when(score == value, F.lit(label))
    return expr
