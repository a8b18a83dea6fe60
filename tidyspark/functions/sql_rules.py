"""The standardisation rules written a second time, as SQL text in the DuckDB dialect.

These templates build the reference SQL of the queries (``*_sql`` modules beside the
jobs): an independent statement of what each job computes, used to check the Spark jobs
on the same tables. They are not used by the jobs themselves.
"""

from __future__ import annotations

from tidyspark.functions.dates import BIRTH_DATE_SHAPE, ORDER_TIME
from tidyspark.functions.numbers import MINUS_DECIMAL, SIGNED_NUMBER, UNSIGNED_DECIMAL
from tidyspark.functions.text import EDGE_WHITESPACE, LETTER_RUNS, NULL_TOKENS, ONLY_WHITESPACE

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
EMAIL = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+$"
MONEY = "DECIMAL(28,8)"


def nt(x: str) -> str:
    """Null when the value is a null token."""
    return f"(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END)"


def is_token(x: str) -> str:
    return f"({x} IN ({TOKENS}))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_WHITESPACE}', '', 'g')"


def is_blank(x: str) -> str:
    return f"regexp_matches({x}, '{ONLY_WHITESPACE}')"


def is_padded(x: str) -> str:
    return f"(regexp_matches({x}, '{EDGE_WHITESPACE}') AND NOT {is_blank(x)})"


def email(x: str) -> str:
    e = f"lower({strip(x)})"
    return f"(CASE WHEN regexp_matches({e}, '{EMAIL}') THEN {e} END)"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '{LETTER_RUNS}'), "
            f"lambda t: upper(t[1]) || lower(t[2:])), '')")


def country(x: str) -> str:
    k = f"lower({strip(x)})"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {k} IN ('fr', 'france', 'french republic') "
            f"THEN 'France' WHEN {k} IN ('be', 'belgique') THEN 'Belgique' WHEN {k} = 'ch' "
            f"THEN 'suisse' ELSE {title(x)} END)")


def digits(x: str) -> str:
    return f"regexp_replace({x}, '\\P{{Nd}}', '', 'g')"


def phone(x: str) -> str:
    d = digits(x)
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({d}) <= 9 THEN '33' || {d} ELSE {d} END)"


def phone_strict(x: str) -> str:
    d = digits(x)
    return (f"(CASE WHEN {x} IS NULL OR length({d}) < 9 THEN NULL "
            f"WHEN starts_with({d}, '00') THEN substr({d}, 3) "
            f"WHEN starts_with({d}, '0') THEN '33' || substr({d}, 2) "
            f"WHEN length({d}) = 9 THEN '33' || {d} ELSE {d} END)")


def birth_date(x: str) -> str:
    s = strip(x)
    layouts = [("%d/%m/%Y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
               ("%Y-%m-%d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
               ("%d-%m-%Y", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
               ("%m/%d/%Y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")]
    tries = ", ".join(
        f"CASE WHEN regexp_matches({s}, '{p}') THEN CAST(try_strptime({s}, '{f}') AS DATE) END"
        for f, p in layouts)
    d = f"coalesce({tries})"
    return f"(CASE WHEN regexp_matches({s}, '{BIRTH_DATE_SHAPE}') AND year({d}) >= 1 THEN {d} END)"


def order_time(x: str) -> str:
    t = f"try_strptime({x}, '%Y-%m-%d %H:%M:%S')"
    return (f"(CASE WHEN regexp_matches({x}, '{ORDER_TIME}') AND year({t}) >= 1 "
            f"THEN CAST({t} AS TIMESTAMP) END)")


def amount(a: str, cur: str, signed: bool = True) -> str:
    keep, pattern = ("[^0-9.-]", MINUS_DECIMAL) if signed else ("[^0-9.]", UNSIGNED_DECIMAL)
    t = f"regexp_replace({a}, '{keep}', '', 'g')"
    v = f"(CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST({t} AS {MONEY}) END)"
    return (f"(CASE WHEN upper({strip(cur)}) IN ('USD', '$') "
            f"THEN TRY_CAST(round({v} * 0.92, 2) AS {MONEY}) ELSE {v} END)")


def number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{SIGNED_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def weight_text(x: str) -> str:
    w = f"replace(lower({x}), ' ', '')"
    kg = number(f"replace({w}, 'kg', '')")
    g = number(f"replace({w}, 'g', '')")
    lb = number(f"regexp_replace({w}, '[^0-9.]', '', 'g')")
    return (f"(CASE WHEN contains({w}, 'kg') THEN {kg} WHEN contains({w}, 'g') THEN {g} / 1000 "
            f"WHEN contains({w}, 'lb') THEN {lb} * 0.453592 ELSE {number(w)} END)")


def weight_unit(w: str, u: str) -> str:
    n = number(w)
    k = f"lower({strip(u)})"
    return (f"(CASE WHEN {k} = 'kg' THEN {n} WHEN {k} = 'g' THEN {n} / 1000 "
            f"WHEN {k} IN ('lb', 'lbs') THEN {n} * 0.453592 END)")


def price(x: str) -> str:
    t = f"regexp_replace(replace({x}, ',', '.'), '[^0-9.]', '', 'g')"
    v = f"(CASE WHEN regexp_matches({t}, '{UNSIGNED_DECIMAL}') THEN TRY_CAST({t} AS {MONEY}) END)"
    dollar = f"(contains({x}, '$') OR contains(lower({x}), 'usd'))"
    return (f"TRY_CAST(round(CASE WHEN {dollar} THEN {v} * 0.92 ELSE {v} END, 2) AS {MONEY})")


def sku(x: str) -> str:
    return "upper(" + strip(f"coalesce({x}, 'nan')") + ")"
