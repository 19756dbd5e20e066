"""Decoding and validation of operation messages.

A message payload is UTF-8 JSON holding one operation.  Decoding follows the
coercions of a default JSON object binder: missing numbers default to zero, quoted
numbers are read as numbers, numbers given for text fields become their text, and the
date is read by the fixed layout or as epoch milliseconds.  Whatever the binder would
refuse is rejected with the first reason that applies, in this order:

    null_payload   value is null or the JSON literal null
    malformed      not UTF-8, not JSON (a bare NaN included), empty, or not an object
    unknown_key    a key outside the 43 operation fields (case-sensitive)
    bad_value      a known key whose value cannot be read: text fields holding an object or
                   array, an amount that is not a number or numeric text, a date in another
                   layout or an impossible one, a non-boolean fraud flag, a non-numeric feature
    missing_date   the date is null or missing

Everything is one projection over the topic (no shuffle beyond removing rows that
were landed twice), so it runs inside a single stage on every executor.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions.json import DECIMAL_TEXT, WHOLE_JSON
from acctflow.functions.time import DATE_PREFIX
from acctflow.sources.topic import dedupe_messages

TEXT_FIELDS = ("id", "sign", "accountNumber", "libelle")
KNOWN_KEYS = S.OPERATION_FIELDS
NON_FINITE_TEXT = ("NaN", "Infinity", "-Infinity")
# Largest epoch-millisecond value that a timestamp can hold, in microseconds.
MAX_EPOCH_MILLIS = 9223372036854775

# The fields of a VARIANT that holds an object, by name.
FIELDS_OF = "try_variant_get({0}, '$', 'map<string,variant>')"

REASONS = ("null_payload", "malformed", "unknown_key", "bad_value", "missing_date")


def _kind_sql(fv: str, t: str | None = None) -> str:
    """The kind of a value; ``t`` is the column holding its ``schema_of_variant``, if there is one."""
    t = t or f"schema_of_variant({fv})"
    return (f"CASE WHEN {fv} IS NULL THEN 'missing' WHEN is_variant_null({fv}) THEN 'null' "
            f"WHEN {t} = 'STRING' THEN 'string' "
            f"WHEN {t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 'integer' "
            f"WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN 'fraction' "
            f"WHEN {t} = 'BOOLEAN' THEN 'boolean' WHEN {t} LIKE 'OBJECT%' THEN 'object' "
            f"WHEN {t} LIKE 'ARRAY%' THEN 'array' ELSE 'other' END")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "\\'") + "'" for v in values)


def _feature_value_sql(f: str, fv: str, typ: str) -> str:
    """A supplied feature: counts as long (fractions truncated), sums as double.

    ``typ`` is the column holding ``schema_of_variant`` of the value, computed once.
    """
    integer = f"{typ} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
    fraction = f"({typ} LIKE 'DECIMAL%' OR {typ} IN ('DOUBLE', 'FLOAT'))"
    if f in S.COUNT_FEATURES:
        return (f"CASE WHEN {integer} THEN try_variant_get({fv}, '$', 'bigint') "
                f"WHEN {fraction} THEN try_cast(try_variant_get({fv}, '$', 'double') AS BIGINT) END")
    return f"CASE WHEN {integer} OR {fraction} THEN try_variant_get({fv}, '$', 'double') END"


def parse_operation_messages(messages: DataFrame, forgiving: bool = False) -> DataFrame:
    """Decode every message of the operations topic and say why it is rejected, if it is.

    Returns the message coordinates (topic, partition, offset, timestamp, key),
    ``value_text``, ``reason`` (null when accepted), the decoded operation fields
    (``id, montant, sign, accountNumber, libelle, date, fraude``), ``date_text``,
    ``is_object`` and ``payload``, the parsed VARIANT (see :func:`supplied_features`).
    Rows are not de-duplicated here; see :func:`dedupe_messages`.

    With ``forgiving``, three harmless faults pass: an object alone in an array is read as the
    object, unknown keys are left out unless they are a known one in other letter case, and a
    null or missing date becomes the broker's timestamp.
    """
    fields = ["id", "montant", "sign", "accountNumber", "libelle", "date", "fraude"]
    step1 = messages.selectExpr(
        "topic", "partition", "offset", "timestamp", "key",
        "CAST(value AS STRING) AS value_text",
        "value IS NULL AS _null_value")
    step2 = step1.selectExpr(
        "*", f"{WHOLE_JSON.format('value_text')} AS _v")
    unknown = f"exists(_keys, k -> k NOT IN ({_sql_list(KNOWN_KEYS)}))"
    if forgiving:
        alone = "try_variant_get(_v, '$', 'array<variant>')"
        step2 = step2.withColumn("_v", F.expr(
            f"CASE WHEN size({alone}) = 1 AND schema_of_variant(get({alone}, 0)) LIKE 'OBJECT%' THEN get({alone}, 0) ELSE _v END"))
        lower = f"translate(k, '{ascii_uppercase}', '{ascii_lowercase}')"
        unknown = f"exists(_keys, k -> k NOT IN ({_sql_list(KNOWN_KEYS)}) AND {lower} IN ({_sql_list(k.lower() for k in KNOWN_KEYS)}))"
    # An object is taken apart once; for anything else the map is null.
    step3 = step2.selectExpr("*", f"{FIELDS_OF.format('_v')} AS _fields").selectExpr(
        "*", "map_keys(_fields) AS _keys", *[f"element_at(_fields, '{f}') AS `_f_{f}`" for f in fields])
    # What is used more than once gets a column of its own, so that it is computed once.
    typed = step3.selectExpr("*", *[f"schema_of_variant(`_f_{f}`) AS `_t_{f}`" for f in fields])
    step4 = typed.selectExpr("*", *[f"{_kind_sql(f'`_f_{f}`', f'`_t_{f}`')} AS `_k_{f}`" for f in fields],
                             *[f"variant_get(`_f_{f}`, '$', 'string') AS `_s_{f}`" for f in ("montant", "date")])

    def k(f):
        return f"`_k_{f}`"

    def fv(f):
        return f"`_f_{f}`"

    montant_text, date_text = "_s_montant", "_s_date"
    date_millis = f"try_variant_get({fv('date')}, '$', 'bigint')"
    pattern_time = (f"CASE WHEN {date_text} RLIKE '{DATE_PREFIX}' THEN "
                    f"try_to_timestamp(substring({date_text}, 1, 19), \"{S.DATE_PATTERN}\") END")
    date_value = (f"CASE WHEN {k('date')} = 'string' THEN {pattern_time} "
                  f"WHEN {k('date')} = 'integer' AND abs({date_millis}) <= {MAX_EPOCH_MILLIS} "
                  f"THEN timestamp_millis({date_millis}) END")
    montant_ok_text = (f"({montant_text} = '' OR {montant_text} IN ({_sql_list(NON_FINITE_TEXT)}) "
                       f"OR {montant_text} RLIKE '{DECIMAL_TEXT}')")
    # A supplied feature must be a number (or null); checked with one expression over payloads that supply any.
    feature_type = "schema_of_variant(e.value)"
    bad_feature = (
        f"CASE WHEN exists(_keys, k -> k IN ({_sql_list(S.FEATURE_COLS)})) THEN "
        "exists(map_entries(_fields), "
        f"e -> e.key IN ({_sql_list(S.FEATURE_COLS)}) AND NOT ("
        f"is_variant_null(e.value) OR {feature_type} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT') "
        f"OR {feature_type} LIKE 'DECIMAL%') "
        # A count must fit a long, as its value is read.
        f"OR e.key IN ({_sql_list(S.COUNT_FEATURES)}) AND NOT is_variant_null(e.value) "
        f"AND try_cast(try_variant_get(e.value, '$', 'double') AS BIGINT) IS NULL) ELSE false END")
    bad = [f"{k(f)} IN ('object', 'array', 'other')" for f in TEXT_FIELDS]
    bad.append(f"({k('montant')} IN ('boolean', 'object', 'array', 'other') OR "
               f"({k('montant')} = 'string' AND NOT {montant_ok_text}))")
    bad.append(f"({k('date')} NOT IN ('missing', 'null') AND _date IS NULL)")
    bad.append(f"{k('fraude')} NOT IN ('missing', 'null', 'boolean')")
    bad.append(bad_feature)
    reason = (
        "CASE WHEN _null_value OR (_v IS NOT NULL AND is_variant_null(_v)) THEN 'null_payload' "
        "WHEN _keys IS NULL THEN 'malformed' "
        f"WHEN {unknown} THEN 'unknown_key' "
        f"WHEN {' OR '.join(bad)} THEN 'bad_value' "
        f"WHEN {k('date')} IN ('missing', 'null') AND {not forgiving} THEN 'missing_date' END")

    def text(f):
        return f"CASE WHEN {k(f)} NOT IN ('missing', 'null') THEN variant_get({fv(f)}, '$', 'string') END"

    montant = (f"CASE WHEN {k('montant')} IN ('missing', 'null') THEN 0.0D "
               f"WHEN {k('montant')} = 'string' THEN CASE WHEN {montant_text} = '' THEN 0.0D "
               f"ELSE try_cast({montant_text} AS DOUBLE) END "
               f"ELSE try_variant_get({fv('montant')}, '$', 'double') END")
    # A generated column: a filter on the reason is not moved below it, where it would parse each payload anew.
    # It only copies a column, as Spark compiles no generator with a lambda in it.
    judged = (step4.selectExpr("*", f"{date_value} AS _date").selectExpr("*", f"{reason} AS _reason")
              .selectExpr("*", "explode(array(_reason)) AS reason"))
    return judged.selectExpr(
        "topic", "partition", "offset", "timestamp", "key", "value_text", "reason",
        f"{text('id')} AS id",
        f"{montant} AS montant",
        f"{text('sign')} AS sign",
        f"{text('accountNumber')} AS accountNumber",
        f"{text('libelle')} AS libelle",
        f"CASE WHEN {k('date')} IN ('missing', 'null') AND {forgiving} THEN timestamp ELSE _date END AS date",
        f"coalesce(CASE WHEN {k('fraude')} = 'boolean' THEN variant_get({fv('fraude')}, '$', 'boolean') END, false)"
        " AS fraude",
        f"CASE WHEN {k('date')} NOT IN ('missing', 'null') THEN {date_text} END AS date_text",
        "_keys IS NOT NULL AS is_object",
        "_v AS payload")


def supplied_features(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the 36 features as the payload supplied them (null when absent)."""
    fv = [f"element_at(_fields, '{f}') AS `_f_{f}`" for f in S.FEATURE_COLS]
    types = [f"schema_of_variant(`_f_{f}`) AS `_t_{f}`" for f in S.FEATURE_COLS]
    return (parsed.selectExpr(*[f"`{c}`" for c in keep], f"{FIELDS_OF.format('payload')} AS _fields")
            .selectExpr(*[f"`{c}`" for c in keep], *fv)
            .selectExpr("*", *types)
            .selectExpr(*[f"`{c}`" for c in keep],
                        *[f"{_feature_value_sql(f, f'`_f_{f}`', f'`_t_{f}`')} AS {f}" for f in S.FEATURE_COLS]))


def accepted_operations(parsed: DataFrame) -> DataFrame:
    """Decoded operations of the messages that pass validation."""
    return parsed.filter(F.col("reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected messages with their reason and payload text."""
    return parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value_text")


def decode_operations(messages: DataFrame) -> DataFrame:
    """One typed operation per accepted message, keyed by (partition, offset)."""
    parsed = parse_operation_messages(dedupe_messages(messages))
    return accepted_operations(parsed).select(
        "partition", "offset", "timestamp", "id", "montant", "sign", "accountNumber", "libelle", "date",
        "fraude")


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Every rejected message with the first reason that applies."""
    return rejected_messages(parse_operation_messages(dedupe_messages(messages)))


def fail_on_rejection(parsed: DataFrame) -> DataFrame:
    """Fail-fast mode: the job stops at the first rejected message instead of quarantining it."""
    return parsed.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("rejected operation message at partition "),
                                      F.col("partition").cast("string"), F.lit(" offset "),
                                      F.col("offset").cast("string"), F.lit(": "), F.col("reason")))))


def parse_event_time(messages: DataFrame) -> DataFrame:
    """Event time of every message whose payload is a JSON object.

    ``date_text`` is the date as JSON text (strings without quotes); ``event_time`` is
    the first 19 characters read by the fixed layout in UTC, or epoch milliseconds for
    an integer; anything else gives null.
    """
    parsed = parse_operation_messages(dedupe_messages(messages))
    return parsed.filter("is_object").select("partition", "offset", "date_text", F.col("date").alias("event_time"))


def decode_nonfinite(messages: DataFrame) -> DataFrame:
    """Amounts under the strict rule: quoted NaN and infinities are doubles, other text is refused.

    Only payloads that are JSON objects with a non-null ``montant`` are returned.  A
    JSON number gives its double; the exact strings NaN, Infinity and -Infinity give
    those doubles; any other string gives null with ``accepted`` false.
    """
    base = dedupe_messages(messages).selectExpr(
        "partition", "offset",
        f"{WHOLE_JSON.format('CAST(value AS STRING)')} AS _v")
    fv = "variant_get(_v, '$.montant')"
    with_kind = base.selectExpr(
        "partition", "offset", f"{fv} AS _m",
        "_v IS NOT NULL AND NOT is_variant_null(_v) AND schema_of_variant(_v) LIKE 'OBJECT%' AS _obj")
    typed = with_kind.selectExpr("partition", "offset", "_m", "_obj", f"{_kind_sql('_m')} AS _k")
    txt = "variant_get(_m, '$', 'string')"
    return (typed.where("_obj AND _k NOT IN ('missing', 'null')")
            .selectExpr(
                "partition", "offset",
                f"CASE WHEN _k IN ('integer', 'fraction') THEN try_variant_get(_m, '$', 'double') "
                f"WHEN _k = 'string' AND {txt} IN ({_sql_list(NON_FINITE_TEXT)}) THEN CAST({txt} AS DOUBLE) "
                f"END AS montant",
                f"_k IN ('integer', 'fraction') OR (_k = 'string' AND {txt} IN ({_sql_list(NON_FINITE_TEXT)})) "
                f"AS accepted"))
