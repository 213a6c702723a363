"""Header checks of feed files: required names present, and where each field sits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions.fields import strip_enclosing_quotes


class MappingError(ValueError):
    """The field-to-header mapping itself is unusable."""


class HeaderError(ValueError):
    """A feed file lacks a mapped header name."""


def check_mapping(mapping: Mapping[str, str]) -> list[str]:
    """Header names of the nine fields in field order; every field must be mapped."""
    missing = [f for f in S.FIELDS if not mapping.get(f)]
    unknown = [f for f in mapping if f not in S.FIELDS]
    if missing or unknown:
        raise MappingError(f"mapping must name all nine fields; missing {missing}, unknown {unknown}")
    return [mapping[f] for f in S.FIELDS]


def header_names(header: Column) -> Column:
    """Header line split at commas, each name without one pair of enclosing quotes."""
    return F.transform(F.split(header, ",", -1), strip_enclosing_quotes)


def header_status(files: DataFrame, mapping: Mapping[str, str] = S.DEFAULT_MAPPING) -> DataFrame:
    """One row per file: ``file_id, status, missing``.

    ``status`` is ``empty_file`` for a file without a header line,
    ``missing_header`` when a mapped name is absent (exact match, case counts)
    and ``ok`` otherwise; ``missing`` lists the absent names in field order.
    """
    wanted = check_mapping(mapping)
    names = header_names(F.col("header"))
    absent = F.filter(F.array(*[F.lit(n) for n in wanted]), lambda x: ~F.array_contains(names, x))
    status = (
        F.when(F.col("header").isNull(), S.EMPTY_FILE)
        .when(F.size(absent) > 0, S.MISSING_HEADER)
        .otherwise(S.HEADER_OK)
    )
    return files.select(
        "file_id",
        status.alias("status"),
        F.when(status == S.MISSING_HEADER, absent)
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
    )


def column_positions(files: DataFrame, mapping: Mapping[str, str] = S.DEFAULT_MAPPING) -> DataFrame:
    """One row per passing file and field: the 0-based header position of the field."""
    wanted = check_mapping(mapping)
    ok = header_status(files, mapping).where(F.col("status") == S.HEADER_OK).select("file_id")
    names = header_names(F.col("header"))
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), (F.array_position(names, F.lit(n)) - 1).cast("int").alias("position"))
            for f, n in zip(S.FIELDS, wanted)
        ]
    )
    return (
        files.join(ok, "file_id", "left_semi")
        .select("file_id", F.inline(pairs))
    )


def _header_status_sql(names: list[str]) -> str:
    wanted = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    return f"""
WITH named AS (
  SELECT file_id, header,
         list_transform(string_split(header, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS names
  FROM feed_files
), absent AS (
  SELECT file_id, header,
         list_filter([{wanted}], lambda w: NOT list_contains(names, w)) AS missing
  FROM named
)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'empty_file'
            WHEN len(missing) > 0 THEN 'missing_header' ELSE 'ok' END AS status,
       CASE WHEN header IS NOT NULL AND len(missing) > 0 THEN missing ELSE []::VARCHAR[] END AS missing
FROM absent
"""


# Reference SQL (DuckDB) for the header check under the default names.
HEADER_STATUS_SQL = _header_status_sql(list(S.DEFAULT_HEADERS))

# Reference SQL (DuckDB) for the header check when the amount header is spelled
# "Transaction amount".
LOWERCASE_AMOUNT_HEADER_STATUS_SQL = _header_status_sql(list(S.DEFAULT_HEADERS[:-1]) + ["Transaction amount"])

# Reference SQL (DuckDB): header position of each field in passing files.
COLUMN_POSITIONS_SQL = """
WITH named AS (
  SELECT file_id, header,
         list_transform(string_split(header, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS names
  FROM feed_files
), fields AS (
  SELECT * FROM (VALUES
    ('merchant_id', 'Merchant ID'), ('merchant_name', 'Merchant Name'), ('batch_date', 'Batch Date'),
    ('batch_ref_num', 'Batch Reference Number'), ('transaction_date', 'Transaction Date'),
    ('transaction_type', 'Transaction Type'), ('card_type', 'Transaction Card Type'),
    ('card_number', 'Transaction Card Number'), ('amount', 'Transaction Amount')) t(field, name)
), passing AS (
  SELECT * FROM named
  WHERE header IS NOT NULL AND list_has_all(names, (SELECT list(name) FROM fields))
)
SELECT p.file_id, f.field, CAST(list_position(p.names, f.name) - 1 AS INTEGER) AS position
FROM passing p CROSS JOIN fields f
"""
