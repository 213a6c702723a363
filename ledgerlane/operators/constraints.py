"""The store as a database would have accepted it: rows taken in order, each against those before it.

A row is refused when a required value is null, when a row that it refers to was not accepted, or when
an accepted row has its key. A refused row leaves its key free for later rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.functions import fields as FX
from ledgerlane.operators.integrity import TABLE_NAMES
from ledgerlane.session import materialize

MISSING_VALUE = "missing_value"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"

# References of each table: column -> table that must hold the id.
PARENTS = {
    "batches": {"merchant_id": "merchants"},
    "transactions": {"batch_id": "batches", "type_id": "transaction_types", "card_type_id": "card_types"},
}
# Text columns in which a null is stored as empty text.
EMPTY_TEXT = {"merchants": ["name"], "transactions": ["card_number"]}


def first_come(rows: DataFrame, order: Sequence[str], keys: Sequence[Sequence[str]]) -> DataFrame:
    """Distinct rows with ``accepted``: in the given order, those that share no key with an accepted row.

    ``order`` must tell all rows apart. Rows that share no key with any other are accepted at once. Among
    the rest, every round accepts the rows that come first on all their keys and refuses those that share
    a key with them, until none is left.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    rows = rows.select("*", F.struct(*order).alias("_at"), *[F.struct(*key).alias(n) for n, key in zip(names, keys)])
    shared = rows
    for name in names:
        shared = shared.join(rows.groupBy(name).agg((F.count(F.lit(1)) > 1).alias(f"{name}_shared")), name)
    shared = shared.select(*rows.columns, reduce(Column.__or__, [F.col(f"{n}_shared") for n in names]).alias("_open"))
    shared = materialize(shared)
    done = [shared.where(~F.col("_open")).select(*rows.columns, F.lit(True).alias("accepted"))]
    left = shared.where("_open").select(*rows.columns)
    while not left.isEmpty():
        ranked = left
        for name in names:
            ranked = ranked.join(left.groupBy(name).agg(F.min("_at").alias(f"{name}_first")), name)
        first = reduce(Column.__and__, [F.col(f"{n}_first") == F.col("_at") for n in names])
        ranked = materialize(ranked.select(*rows.columns, first.alias("accepted")))
        accepted = ranked.where("accepted")
        others = ranked.where("NOT accepted")
        for name in names:
            taken = accepted.select(name).distinct().withColumn(f"{name}_taken", F.lit(True))
            others = others.join(taken, name, "left")
        refused = F.coalesce(*[F.col(f"{n}_taken") for n in names], F.lit(False))
        others = materialize(others.select(*rows.columns, refused.alias("_refused")))
        done += [accepted, others.where("_refused").select(*rows.columns, F.lit(False).alias("accepted"))]
        left = others.where("NOT _refused").select(*rows.columns)
    return reduce(DataFrame.unionByName, done).drop("_at", *names)


def _with_copies(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Rows with ``reason``, null where accepted. Of equal rows, at most one is accepted."""
    columns = rows.columns
    once = first_come(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), columns, keys)
    reason = F.when(F.col("accepted") & (F.col("_copy") == 1), F.lit(None)).otherwise(DUPLICATE_KEY)
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(
        *columns, reason.alias("reason")
    )


def _judge_merchants(rows: DataFrame) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("name").asc_nulls_last()))
    return rows.withColumn("reason", F.when(place > 1, DUPLICATE_KEY))


def _judge_types(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("_match", FX.type_key("name"))
    return _with_copies(keyed, [["id"], ["_match"]]).drop("_match")


def _judge_transactions(rows: DataFrame) -> DataFrame:
    """Ids are counted alone, so whole rows are compared only where an id repeats."""
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    again = _with_copies(rows.join(repeated, "id", "left_semi"), [["id"]])
    return rows.join(repeated, "id", "left_anti").withColumn("reason", F.lit(None).cast("string")).unionByName(again)


JUDGES = {
    "merchants": _judge_merchants,
    "card_types": _judge_types,
    "transaction_types": _judge_types,
    "batches": lambda rows: _with_copies(rows, [["id"], ["date", "ref_num"]]),
    "transactions": _judge_transactions,
}


@dataclass
class Enforced:
    """Accepted rows by table, and the refused ones with their ``reason``."""

    accepted: dict[str, DataFrame]
    refused: dict[str, DataFrame]


def enforce_constraints(store: dict[str, DataFrame]) -> Enforced:
    """Take the rows of all tables into an empty store, parents first, each table in ascending id.

    Of merchants with one id, the smallest name that is not null is taken. Type names are equal
    when they match as in an import.
    """
    out = Enforced({}, {})
    for name, judge in JUDGES.items():
        rows = store[name]
        columns = rows.columns
        nullable = {*EMPTY_TEXT.get(name, []), *(["name"] if "types" in name else [])}
        reason = F.when(reduce(Column.__or__, [F.col(c).isNull() for c in columns if c not in nullable]), MISSING_VALUE)
        for column, parent in PARENTS.get(name, {}).items():
            ids = out.accepted[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_{column}"))
            rows = rows.join(ids, column, "left")
            reason = reason.when(F.col(f"_{column}").isNull(), MISSING_PARENT)
        rows = rows.select(*columns, reason.alias("reason"))
        judged = judge(rows.where(F.col("reason").isNull()).select(*columns))
        if name != "transactions":
            judged = materialize(judged)
        filled = {c: FX.empty_if_null(c) for c in EMPTY_TEXT.get(name, [])}
        out.accepted[name] = judged.where(F.col("reason").isNull()).select(*columns).withColumns(filled)
        out.refused[name] = rows.unionByName(judged).where(F.col("reason").isNotNull())
    return out


def refused_rows(refused: dict[str, DataFrame]) -> DataFrame:
    """Per table, id and reason, the number of refused rows."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy("id", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(TABLE_NAMES[name]).alias("table"), "id", "reason", "rows"
        )
        for name, rows in refused.items()
    ])


# Reference SQL (DuckDB) for stores whose type names match only when equal and whose rows with one id are copies.
REFUSED_ROWS_SQL = """
WITH b AS (
  SELECT *, merchant_id IN (SELECT id FROM store_merchants) AS has_parent,
         row_number() OVER (PARTITION BY merchant_id IN (SELECT id FROM store_merchants), date, ref_num ORDER BY id) AS place
  FROM store_batches
), kept AS (SELECT id FROM b WHERE has_parent AND place = 1)
SELECT 'store_merchants' AS "table", id, 'duplicate_key' AS reason, count(*) - 1 AS rows
FROM store_merchants GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'store_batches', id, CASE WHEN has_parent THEN 'duplicate_key' ELSE 'missing_parent' END, count(*)
FROM b WHERE NOT (has_parent AND place = 1) GROUP BY ALL
UNION ALL
SELECT 'store_txns', id, 'missing_parent', count(*) FROM store_txns
WHERE batch_id NOT IN (SELECT id FROM kept) OR type_id NOT IN (SELECT id FROM store_txn_types)
   OR card_type_id NOT IN (SELECT id FROM store_card_types)
GROUP BY id
"""
