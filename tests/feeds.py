"""Small feeds built in memory for tests. The 13 golden records are a fixed sample import; other values are made up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.operators.validate import with_status

DEFAULT_HEADER = ",".join('"' + h + '"' for h in S.DEFAULT_HEADERS)

M1, M2 = "344858307505959269", "79524081202206784"
REFS = {1: "307965163216534420635657", 2: "713911985564755663442139", 3: "32021449192915738278018",
        4: "865311392860455095554114"}
BATCH_MERCHANT = {1: M1, 2: M1, 3: M1, 4: M2}
# (batch, transaction type, card type, card number, amount) of the 13 golden records.
GOLDEN = [
    (1, "Sale", "VI", "803158******3281", "20.94"),
    (1, "Sale", "VI", "922314******7463", "92.73"),
    (1, "Sale", "VI", "742388******8047", "31.29"),
    (2, "Sale", "VI", "821278******8615", "64.98"),
    (2, "Sale", "DC", "909582******9260", "4.04"),
    (2, "Sale", "DC", "308958******7061", "31.97"),
    (3, "Sale", "DC", "774118******2006", "32.85"),
    (4, "Sale", "VI", "437054******9193", "68.26"),
    (4, "Refund", "VI", "877098******7670", "-56.27"),
    (4, "Sale", "VI", "498879******3771", "59.62"),
    (4, "Sale", "AX", "607735******0567", "11.13"),
    (4, "Sale", "VI", "150304******4396", "70.74"),
    (4, "Sale", "AX", "613570******2082", "68.66"),
]


def record(mid, name, bdate, ref, tdate, ttype, ctype, card, amount):
    return (mid, name, bdate, ref, tdate, ttype, ctype, card, amount)


def golden_records():
    return [
        record(BATCH_MERCHANT[b], f"Merchant #{BATCH_MERCHANT[b]}", "2018-05-05", REFS[b], "2018-05-04", t, c, n, a)
        for b, t, c, n, a in GOLDEN
    ]


def feed(spark: SparkSession, files: list[tuple[int, str | None, list[tuple]]], start_record: int = 1):
    """(feed_files, feed_records) from [(file_id, header, [nine-field tuples])]."""
    frows, rrows = [], []
    rid = start_record
    for fid, header, recs in files:
        frows.append((fid, f"in/{fid}.csv", header))
        for i, r in enumerate(recs):
            rrows.append((rid, fid, i + 2) + tuple(r))
            rid += 1
    fdf = spark.createDataFrame(frows, "file_id bigint, file_name string, header string").withColumn(
        "arrived_at", F.to_timestamp(F.lit("2025-01-01 00:00:00"))
    ).select("file_id", "file_name", "arrived_at", "header")
    rdf = spark.createDataFrame(rrows, S.FEED_RECORDS)
    return fdf, rdf


def staged(files: DataFrame, records: DataFrame, strict: bool = False) -> DataFrame:
    return with_status(files, records, strict).withColumn("ord", F.col("record_id"))
