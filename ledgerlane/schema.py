"""Field names, header names, table schemas and status codes of the settlement store."""

from pyspark.sql import types as T

# The nine feed fields, in their default column order.
FIELDS = (
    "merchant_id",
    "merchant_name",
    "batch_date",
    "batch_ref_num",
    "transaction_date",
    "transaction_type",
    "card_type",
    "card_number",
    "amount",
)

# Default header name of each feed field (the layout card processors send).
DEFAULT_HEADERS = (
    "Merchant ID",
    "Merchant Name",
    "Batch Date",
    "Batch Reference Number",
    "Transaction Date",
    "Transaction Type",
    "Transaction Card Type",
    "Transaction Card Number",
    "Transaction Amount",
)

DEFAULT_MAPPING = dict(zip(FIELDS, DEFAULT_HEADERS))

# Field length limits (code points). The relaxed limits follow the store's column
# widths; the strict ones follow the documented field limits.
MAX_MERCHANT_NAME = 100
MAX_CARD_NUMBER = 20
MAX_TYPE_NAME = 255
STRICT_MAX_TRANSACTION_TYPE = 20
STRICT_MAX_CARD_TYPE = 2

# Collation under which card and transaction type names are the same type:
# primary strength (case, accents and width ignored) after trailing spaces are removed.
TYPE_COLLATION = "UNICODE_CI_AI_RTRIM"

# Record statuses, in the order the rules are checked.
OK = "ok"
MALFORMED_RECORD = "malformed_record"
BAD_HEADER = "bad_header"
BAD_MERCHANT_ID = "bad_merchant_id"
BAD_BATCH_REF_NUM = "bad_batch_ref_num"
BAD_BATCH_DATE = "bad_batch_date"
BAD_TRANSACTION_DATE = "bad_transaction_date"
BAD_AMOUNT = "bad_amount"
TOO_LONG = "too_long"
BATCH_KEY_CONFLICT = "batch_key_conflict"
ALREADY_IMPORTED = "already_imported"
LOADED = "loaded"

# Header statuses of a feed file.
HEADER_OK = "ok"
EMPTY_FILE = "empty_file"
MISSING_HEADER = "missing_header"

MERCHANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
BATCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("ref_num", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
])
TYPE_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("card_type_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

# Store table name -> schema. The names are the folder names under a store root.
STORE_TABLES = {
    "merchants": MERCHANTS,
    "batches": BATCHES,
    "card_types": TYPE_TABLE,
    "transaction_types": TYPE_TABLE,
    "transactions": TRANSACTIONS,
}

FEED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
])

FEED_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FIELDS]
)

# Per-record outcome of an import.
IMPORT_RESULT = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("card_type_id", T.LongType()),
])
