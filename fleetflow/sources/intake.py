"""Raw scan payloads: parse JSON text into typed scan fields with a declared schema.

``from_json`` reads each payload against ``SCAN_PAYLOAD_SCHEMA`` in PERMISSIVE mode with
partial results: a field whose JSON value does not fit its declared type (a quoted
``location_id``, a text latitude, a number where text belongs) becomes NULL while the other
fields are still read.  Only a whole JSON object counts: single quotes, raw control
characters or text after the object make a payload malformed; of a repeated key the last
value counts.  ``json_object_keys`` tells a key that is present with a JSON null apart from
an absent key.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCAN_KEYS = ["trolley_id", "user_id", "location_id", "action", "event_ts", "latitude", "longitude",
             "condition", "source"]

TEXT_KEYS = ("trolley_id", "user_id", "action", "event_ts", "condition", "source")

# Declared payload schema.  Text fields are read with their JSON type, so that only text is
# taken for text; event_ts is then parsed by parse_iso_instant.
SCAN_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("trolley_id", T.VariantType()),
    T.StructField("user_id", T.VariantType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("action", T.VariantType()),
    T.StructField("event_ts", T.VariantType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("condition", T.VariantType()),
    T.StructField("source", T.VariantType()),
])
# Numbers must be JSON numbers: no quoted NaN/Infinity, no leading zeros.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false",
                "allowSingleQuotes": "false"}
_END = "end of payload"


def is_json_object(text: Column) -> Column:
    """Whether the text is one whole JSON object: it must also stand as the first of two array elements."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')), "array<string>", JSON_OPTIONS)
    whole = (F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == _END)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))

# ISO 8601 date-time: 'T' separator, optional seconds and fraction, optional Z or +hh:mm offset.
ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text to an instant; no offset means UTC; anything else gives NULL."""
    with_zone = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TS), F.try_to_timestamp(with_zone)).cast("timestamp")


def parse_scan_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``parse_ok``, the nine typed scan fields, ``missing_keys`` and presence flags.

    Presence flags ``has_<key>`` (key present, even with a JSON null) and
    ``location_id_ok`` (absent, JSON null or a JSON integer) are kept for validation;
    callers project them away.
    """
    raw = F.col(payload)
    out = df.withColumns({
        "_j": F.from_json(raw, SCAN_PAYLOAD_SCHEMA, JSON_OPTIONS),
        "_keys": F.json_object_keys(raw),
    })
    out = out.withColumn("parse_ok", F.col("_keys").isNotNull() & is_json_object(raw))
    out = out.withColumns({f"has_{k}": F.col("parse_ok") & F.array_contains("_keys", F.lit(k)) for k in SCAN_KEYS})
    fields = {k: F.when(F.col("parse_ok"), F.col("_j")[k]) for k in SCAN_KEYS}
    for k in TEXT_KEYS:
        fields[k] = F.when(F.schema_of_variant(fields[k]) == "STRING", fields[k].cast("string"))
    fields["event_ts"] = parse_iso_instant(fields["event_ts"])
    out = out.withColumns(fields)
    # a present, non-null location_id that did not read as a 64-bit integer is malformed
    out = out.withColumn("location_id_ok", ~F.col("has_location_id") | F.col("location_id").isNotNull()
                         | F.get_json_object(raw, "$.location_id").isNull())
    missing = F.array_compact(F.array(*[F.when(~F.col(f"has_{k}"), F.lit(k)) for k in SCAN_KEYS]))
    out = out.withColumn("missing_keys", F.when(F.col("parse_ok"), missing))
    return out.drop("_j", "_keys")


PARSED_COLUMNS = ["parse_ok", *SCAN_KEYS, "missing_keys"]


def scan_payload_parse(intake: DataFrame) -> DataFrame:
    """Each raw scan (repeats kept) with its typed fields and the keys it omitted."""
    parsed = parse_scan_payloads(intake)
    return parsed.select("batch_id", "received_at", "role", "payload", *PARSED_COLUMNS)


def parsed_intake_sql(source: str = "scan_intake") -> str:
    """Check SQL (DuckDB) for the parsed payload fields of the rows of ``source``.

    Adds ``parse_ok``, the nine fields, ``has_<key>`` presence flags, ``location_id_ok``
    and ``missing_keys``; mirrors ``parse_scan_payloads``.
    """
    def text(k):
        return (f"CASE WHEN parse_ok AND json_type(pj, '$.{k}') = 'VARCHAR' "
                f"THEN pj->>'$.{k}' END AS {k}")

    def number(k):
        return (f"CASE WHEN parse_ok AND json_type(pj, '$.{k}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(pj->>'$.{k}' AS DOUBLE) END AS {k}")

    has = ", ".join(f"coalesce(parse_ok AND json_exists(pj, '$.{k}'), false) AS has_{k}" for k in SCAN_KEYS)
    missing = ", ".join(f"CASE WHEN NOT has_{k} THEN '{k}' END" for k in SCAN_KEYS)
    return f"""
    (WITH c0 AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM {source}),
     p0 AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS parse_ok FROM c0),
     p1 AS (SELECT *, {text('trolley_id')}, {text('user_id')}, {text('action')}, {text('condition')},
                   {text('source')}, {number('latitude')}, {number('longitude')},
                   CASE WHEN parse_ok AND json_type(pj, '$.location_id') IN ('UBIGINT', 'BIGINT')
                        THEN TRY_CAST(pj->>'$.location_id' AS BIGINT) END AS location_id,
                   CASE WHEN parse_ok AND json_type(pj, '$.event_ts') = 'VARCHAR'
                        THEN pj->>'$.event_ts' END AS ts_text, {has}
            FROM p0)
     SELECT *,
            CASE WHEN regexp_full_match(ts_text, '{ISO_TS[1:-1]}')
                 THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '{_HAS_ZONE}') THEN ts_text ELSE ts_text || 'Z' END
                               AS TIMESTAMPTZ) END AS event_ts,
            NOT has_location_id OR location_id IS NOT NULL OR json_type(pj, '$.location_id') = 'NULL'
              AS location_id_ok,
            CASE WHEN parse_ok THEN list_filter([{missing}], lambda x: x IS NOT NULL) END AS missing_keys
     FROM p1)"""


SCAN_PAYLOAD_PARSE_SQL = f"""
SELECT batch_id, received_at, role, payload, parse_ok, trolley_id, user_id, location_id, action, event_ts,
       latitude, longitude, condition, source, missing_keys
FROM {parsed_intake_sql()}
"""
