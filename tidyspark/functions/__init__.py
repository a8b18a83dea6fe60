"""Column-expression builders shared by every job. All are native Spark expressions."""

from tidyspark.functions.text import (
    NULL_TOKENS,
    WHITESPACE_CLASS,
    digits_only,
    is_blank,
    is_null_token,
    is_padded,
    null_if_token,
    strip,
    title_case,
)
from tidyspark.functions.numbers import (
    MONEY,
    USD_TO_EUR,
    parse_decimal,
    parse_plain_number,
)
from tidyspark.functions.dates import (
    hour_of,
    parse_day_first_date,
    parse_exact_timestamp,
)
