"""Parsing and checking of feed field text as Spark column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlane import schema as S

# Anchored patterns (\A and \z, so a trailing newline never slips through;
# [0-9] rather than \d, so only ASCII digits count).
MERCHANT_ID_PATTERN = r"\A[0-9]{1,18}\z"
BATCH_REF_PATTERN = r"\A[0-9]{1,24}\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_merchant_id(c) -> Column:
    """1 to 18 ASCII digits and nothing else; null is not a merchant id."""
    return F.coalesce(_c(c).rlike(MERCHANT_ID_PATTERN), F.lit(False))


def is_batch_ref(c) -> Column:
    """1 to 24 ASCII digits; leading zeros are part of the reference."""
    return F.coalesce(_c(c).rlike(BATCH_REF_PATTERN), F.lit(False))


def parse_merchant_id(c) -> Column:
    return F.when(is_merchant_id(c), _c(c).cast("bigint"))


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    c = _c(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_amount(c) -> Column:
    """Optional minus, digits, optional point and digits; rounded half up to cents.

    A value whose rounded magnitude reaches 10^16 does not fit DECIMAL(18,2)
    and gives null, as does any other text.
    """
    c = _c(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(18,2)"))


def char_length(c) -> Column:
    """Length in code points (Spark's length counts characters, not UTF-16 units)."""
    return F.length(_c(c))


def empty_if_null(c) -> Column:
    return F.coalesce(_c(c), F.lit(""))


def type_key(c) -> Column:
    """Matching key of a card or transaction type name (null counts as empty)."""
    return F.collate(empty_if_null(c), S.TYPE_COLLATION)


def record_status(strict: bool = False, header_ok: Column | None = None) -> Column:
    """First failing validation rule of a feed record, or ``ok``.

    Expects the nine text fields as columns. ``header_ok`` is a boolean column
    saying whether the record's file passed the header check.
    """
    mx_tt = S.STRICT_MAX_TRANSACTION_TYPE if strict else S.MAX_TYPE_NAME
    mx_ct = S.STRICT_MAX_CARD_TYPE if strict else S.MAX_TYPE_NAME
    too_long = (
        (F.coalesce(char_length("merchant_name"), F.lit(0)) > S.MAX_MERCHANT_NAME)
        | (F.coalesce(char_length("card_number"), F.lit(0)) > S.MAX_CARD_NUMBER)
        | (F.coalesce(char_length("transaction_type"), F.lit(0)) > mx_tt)
        | (F.coalesce(char_length("card_type"), F.lit(0)) > mx_ct)
    )
    chain = F.when(~is_merchant_id("merchant_id"), S.BAD_MERCHANT_ID)
    if header_ok is not None:
        chain = F.when(~F.coalesce(header_ok, F.lit(False)), S.BAD_HEADER).when(
            ~is_merchant_id("merchant_id"), S.BAD_MERCHANT_ID
        )
    return (
        chain.when(~is_batch_ref("batch_ref_num"), S.BAD_BATCH_REF_NUM)
        .when(parse_date("batch_date").isNull(), S.BAD_BATCH_DATE)
        .when(parse_date("transaction_date").isNull(), S.BAD_TRANSACTION_DATE)
        .when(parse_amount("amount").isNull(), S.BAD_AMOUNT)
        .when(too_long, S.TOO_LONG)
        .otherwise(S.OK)
    )


def batch_fingerprint(date_col, ref_col, merchant_col) -> Column:
    """Text label of a batch key, equal exactly when the keys are equal.

    The three parts are written unambiguously (ISO date, the reference as
    digits, the merchant id as digits, separated by ':' which none of them
    contains), so the label itself is injective; it is not a hash and cannot
    collide.
    """
    return F.concat_ws(
        ":",
        F.date_format(_c(date_col), "yyyy-MM-dd"),
        _c(ref_col),
        _c(merchant_col).cast("string"),
    )


def csv_quote(c) -> Column:
    """Field in double quotes with inner quotes doubled; null becomes an empty field."""
    c = _c(c)
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def strip_enclosing_quotes(c) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    c = _c(c)
    return F.when(
        (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)
