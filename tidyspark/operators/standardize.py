"""Standardisation of client, catalog and sales columns.

Each ``*_expr`` function builds a native Column expression from a raw text column (null
tokens already null). All are narrow
projections: no shuffle, whole-stage code generation, no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.dates import parse_day_first_date, parse_exact_timestamp
from tidyspark.functions.numbers import (
    MINUS_DECIMAL,
    MONEY,
    UNROUNDED,
    UNSIGNED_DECIMAL,
    USD_TO_EUR,
    parse_decimal,
    parse_plain_number,
    round_money,
)
from tidyspark.functions.text import digits_only, strip, title_case

# An address is local@domain.tld; local and domain are word characters (Unicode letters,
# digits, underscore), dots or hyphens; the top-level domain is word characters.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+$"

# Country aliases: stripped, lower-cased text -> standard name ("ch" maps to lower-case
# "suisse", as the original rules have it).
COUNTRY_ALIASES = {
    "fr": "France",
    "france": "France",
    "french republic": "France",
    "be": "Belgique",
    "belgique": "Belgique",
    "ch": "suisse",
}

DEFAULT_COUNTRY_CODE = "33"
POUND_IN_KG = "0.453592"
DOLLAR_LABELS = ["USD", "$"]
EURO = "€"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- clients -------------------------------------------------------------------------

def email_expr(c: Column | str) -> Column:
    """Stripped, lower-cased address, or null unless shaped like local@domain.tld."""
    e = F.lower(strip(_c(c)))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def country_expr(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Alias lookup on the stripped, lower-cased text; otherwise the raw text title-cased."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    key = F.lower(strip(_c(c)))
    return F.coalesce(F.try_element_at(lookup, key), title_case(_c(c)))


def phone_expr(c: Column | str, country_code: str = DEFAULT_COUNTRY_CODE) -> Column:
    """Digits only; the country code is put in front of 9 or fewer digits."""
    d = digits_only(_c(c))
    return F.when(F.length(d) <= 9, F.concat(F.lit(country_code), d)).otherwise(d)


def phone_international_expr(c: Column | str, country_code: str = DEFAULT_COUNTRY_CODE) -> Column:
    """One international form per number: null below 9 digits; a leading 00 is dropped,
    a leading 0 becomes the country code, 9 digits get the code in front."""
    d = digits_only(_c(c))
    return (
        F.when(F.length(d) < 9, F.lit(None).cast("string"))
        .when(d.startswith("00"), F.substring(d, 3, 1 << 30))
        .when(d.startswith("0"), F.concat(F.lit(country_code), F.substring(d, 2, 1 << 30)))
        .when(F.length(d) == 9, F.concat(F.lit(country_code), d))
        .otherwise(d)
    )


def birth_date_expr(c: Column | str) -> Column:
    return parse_day_first_date(_c(c))


# --- catalog -------------------------------------------------------------------------

def weight_from_text_expr(c: Column | str) -> Column:
    """Kilograms from weights with the unit in the text (``500g``, ``2 lbs``, ``1.5 kg``).

    Lower-case and delete spaces; the first unit found decides: ``kg`` (deleted), ``g``
    (deleted, / 1000), ``lb`` (keep digits and dots, x 0.453592); otherwise a bare number
    is kilograms. Anything that is not then a plain number is null.
    """
    w = F.regexp_replace(F.lower(_c(c)), " ", "")
    kg = parse_plain_number(strip(F.replace(w, F.lit("kg"), F.lit(""))))
    g = parse_plain_number(strip(F.replace(w, F.lit("g"), F.lit("")))) / 1000
    lb = parse_plain_number(F.regexp_replace(w, r"[^0-9.]", "")) * float(POUND_IN_KG)
    bare = parse_plain_number(strip(w))
    return (
        F.when(w.contains("kg"), kg)
        .when(w.contains("g"), g)
        .when(w.contains("lb"), lb)
        .otherwise(bare)
    )


def weight_from_unit_expr(weight: Column | str, unit: Column | str) -> Column:
    """Kilograms from a plain number and a separate unit column (kg, g, lb, lbs)."""
    w = parse_plain_number(strip(_c(weight)))
    u = F.lower(strip(_c(unit)))
    return (
        F.when(u == "kg", w)
        .when(u == "g", w / 1000)
        .when(u.isin("lb", "lbs"), w * float(POUND_IN_KG))
    )


def is_dollar_text(c: Column | str) -> Column:
    return _c(c).contains("$") | F.lower(_c(c)).contains("usd")


def price_expr(c: Column | str, usd_rate: str = USD_TO_EUR) -> Column:
    """Euro price from price text: commas become dots, only digits and dots are kept, and
    text mentioning ``$`` or ``usd`` is converted at ``usd_rate``. Rounded half-up to cents;
    signs are lost; unreadable text (no digits, two dots) is null."""
    digits = F.regexp_replace(F.replace(_c(c), F.lit(","), F.lit(".")), r"[^0-9.]", "")
    value = parse_decimal(digits, UNSIGNED_DECIMAL, UNROUNDED)
    converted = F.when(is_dollar_text(c), value * F.lit(usd_rate).cast("decimal(10,4)")) \
        .otherwise(value)
    return round_money(converted)


def sku_expr(c: Column | str) -> Column:
    """Stripped, upper-cased SKU; a missing SKU becomes the text ``NAN`` (one shared key)."""
    return F.upper(strip(F.coalesce(_c(c), F.lit("nan"))))


# --- sales ---------------------------------------------------------------------------

def amount_expr(amount: Column | str, currency: Column | str, usd_rate: str = USD_TO_EUR,
                signed: bool = True) -> Column:
    """Euro amount: keep digits, dots (and minus signs when ``signed``) and read a number
    (optional leading minus, digits with at most one dot). Dollar currencies (stripped,
    upper-cased ``USD`` or ``$``) are converted and rounded half-up to cents; others are
    kept unrounded."""
    keep = r"[^0-9.-]" if signed else r"[^0-9.]"
    text = F.regexp_replace(_c(amount), keep, "")
    value = parse_decimal(text, MINUS_DECIMAL if signed else UNSIGNED_DECIMAL, UNROUNDED)
    dollar = F.upper(strip(_c(currency))).isin(*DOLLAR_LABELS)
    rated = round_money(value * F.lit(usd_rate).cast("decimal(10,4)"))
    return F.when(dollar, rated).otherwise(value.try_cast(MONEY))


def order_time_expr(c: Column | str) -> Column:
    return parse_exact_timestamp(_c(c))


def normalize_sales_keys(df: DataFrame, id_col: str = "order_id",
                         email_col: str = "customer_email") -> DataFrame:
    """Strip order ids (case kept); strip and lower-case e-mails without validating them."""
    return df.withColumns({id_col: strip(F.col(id_col)), email_col: F.lower(strip(F.col(email_col)))})
