"""Record layouts and domain constants shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The nine trailing horizons of the activity features: suffix used in column names and
# length in seconds.  A month is exactly 30 days.
HORIZONS: tuple[tuple[str, int], ...] = (
    ("1Min", 60),
    ("5Min", 300),
    ("10Min", 600),
    ("1h", 3600),
    ("24h", 86400),
    ("1Month", 2592000),
    ("2Month", 5184000),
    ("3Month", 7776000),
    ("6Month", 15552000),
)
HORIZON_NAMES = tuple(name for name, _ in HORIZONS)
HORIZON_SECONDS = tuple(sec for _, sec in HORIZONS)


def total_count_col(horizon: str) -> str:
    """Total-count column name; the three minute horizons use the plural 'operations'."""
    prefix = "operationsCount" if horizon.endswith("Min") else "operationCount"
    return f"{prefix}Last{horizon}"


def debit_count_col(horizon: str) -> str:
    return f"debitCountLast{horizon}"


def credit_count_col(horizon: str) -> str:
    return f"creditCountLast{horizon}"


def debit_sum_col(horizon: str) -> str:
    return f"debitSumLast{horizon}"


TOTAL_COUNT_COLS = tuple(total_count_col(h) for h in HORIZON_NAMES)
DEBIT_COUNT_COLS = tuple(debit_count_col(h) for h in HORIZON_NAMES)
CREDIT_COUNT_COLS = tuple(credit_count_col(h) for h in HORIZON_NAMES)
DEBIT_SUM_COLS = tuple(debit_sum_col(h) for h in HORIZON_NAMES)
COUNT_FEATURES = TOTAL_COUNT_COLS + DEBIT_COUNT_COLS + CREDIT_COUNT_COLS
FEATURE_COLS = COUNT_FEATURES + DEBIT_SUM_COLS

# The six input fields of an operation and the investigators' fraud flag.
INPUT_FIELDS = ("id", "montant", "sign", "accountNumber", "libelle", "date")
OPERATION_FIELDS = INPUT_FIELDS + FEATURE_COLS + ("fraude",)

DEBIT = "DEBIT"
CREDIT = "CREDIT"

# Text layout of operation dates in payloads and stored documents.
DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Label printed before every decoded operation on the console tap.
CONSOLE_LABEL = "Transaction : "

# Names of the two document tables (search indexes in the original deployment).
PLAIN_INDEX = "operations"
ENRICHED_INDEX = "raw_operations"

OPERATION_HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("montant", T.DoubleType()),
    T.StructField("sign", T.StringType()),
    T.StructField("accountNumber", T.StringType()),
    T.StructField("libelle", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fraude", T.BooleanType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


# Ledger transaction: field name and Spark type, in record order.
LEDGER_FIELDS: tuple[tuple[str, str], ...] = (
    ("pk", "bigint"), ("cdate", "timestamp"), ("accountnumber", "string"),
    ("accountcode", "string"), ("accountpk", "string"), ("closed", "boolean"),
    ("code", "string"), ("creditamount", "double"), ("currencycode", "string"),
    ("currencypk", "int"), ("debitamount", "double"), ("filtrereport", "boolean"),
    ("fxrate", "tinyint"), ("grossamount", "double"), ("grossamountacccur", "double"),
    ("lockoperationreference", "string"), ("netamount", "double"),
    ("netamountacccur", "double"), ("opeinfo", "string"), ("operationtypecode", "string"),
    ("operationtypepk", "string"), ("originopecode", "string"), ("originopepk", "string"),
    ("originopetype", "string"), ("processed", "boolean"), ("reference", "string"),
    ("relatedoperation", "string"), ("reservationreference", "string"),
    ("reversed", "boolean"), ("reversedfinancialopecode", "string"),
    ("reversedfinancialopepk", "string"), ("sign", "string"), ("totalcomission", "bigint"),
    ("totalcommissionacccur", "bigint"), ("totalfracccur", "bigint"),
    ("totalfiscalretention", "bigint"), ("totalstamp", "bigint"), ("totaltaf", "bigint"),
    ("totalvat", "bigint"), ("totalvatacccur", "bigint"), ("tradedate", "timestamp"),
    ("unitcode", "string"), ("unitpk", "string"), ("udate", "timestamp"),
    ("valuedate", "timestamp"), ("versionnum", "int"), ("totalcss", "bigint"),
    ("totalcssacccur", "bigint"), ("mailsent", "boolean"), ("smssent", "boolean"),
    ("whatsappsent", "boolean"), ("force", "boolean"),
)


@dataclass(frozen=True)
class Horizon:
    name: str
    seconds: int


def horizons() -> list[Horizon]:
    return [Horizon(n, s) for n, s in HORIZONS]
