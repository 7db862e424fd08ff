"""Declared schemas for every landed response, parsed body and stored table.

Nothing is inferred: JSON bodies are parsed with these schemas and stored
tables are read with them, so a drifted file fails loudly instead of
changing column types.  Scalar JSON leaves that arrive with mixed types
(booleans sent as text or numbers) are declared as strings here and
converted explicitly, because one mistyped field would otherwise void
the whole parsed record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed HTTP responses: one row per response as it arrived.
LANDED = T.StructType(
    [
        T.StructField("request_key", T.StringType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

# Change-feed page body, with its updates parsed or, where one of them is no object, as raw JSON.
FEED_UPDATE = "oppdateringsid STRING, dato STRING, organisasjonsnummer STRING, endringstype STRING"
FEED_PAGE_BODY = f"_embedded STRUCT<oppdaterteEnheter: ARRAY<STRUCT<{FEED_UPDATE}>>>"
FEED_PAGE_RAW = "_embedded STRUCT<oppdaterteEnheter: ARRAY<STRING>>"

# Company document.  Dates and booleans stay text until validated.
ENTITY_BODY = (
    "organisasjonsnummer STRING, navn STRING, respons_klasse STRING, "
    "organisasjonsform STRUCT<kode: STRING>, "
    "naeringskode1 STRUCT<kode: STRING, beskrivelse: STRING>, "
    "forretningsadresse STRUCT<adresse: ARRAY<STRING>, postnummer: STRING, "
    "poststed: STRING, kommunenummer: STRING>, "
    "konkurs STRING, underAvvikling STRING, "
    "registreringsdatoEnhetsregisteret STRING, slettedato STRING"
)

# Search page: hits stay raw JSON so each can be parsed field by field.
SEARCH_PAGE_BODY = "_embedded STRUCT<enheter: ARRAY<STRING>>"
SEARCH_HIT = "organisasjonsnummer STRING, naeringskode1 STRUCT<kode: STRING>"
# Typed on its own: a hit whose flag is text or a number must not lose its
# other fields, and must not count as a boolean true either.
SEARCH_HIT_KONKURS = "konkurs BOOLEAN"
SEARCH_HIT_IN_GROUP = "erIKonsern BOOLEAN"

STAGING = T.StructType(
    [
        T.StructField("entity_id", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("legal_form", T.StringType()),
        T.StructField("industry_code", T.StringType()),
        T.StructField("industry_desc", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("postal_place", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("bankrupt", T.BooleanType()),
        T.StructField("in_liquidation", T.BooleanType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("deleted_on", T.DateType()),
    ]
)

# Columns the deletion migration added to staging, with their defaults.
STAGING_DELETION_DEFAULTS = {"is_deleted": False, "deleted_on": None}

HISTORY = T.StructType(
    [
        T.StructField("version_id", T.LongType(), False),
        T.StructField("entity_id", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("legal_form", T.StringType()),
        T.StructField("industry_code", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("postal_place", T.StringType()),
        T.StructField("bankrupt", T.BooleanType()),
        T.StructField("in_liquidation", T.BooleanType()),
        T.StructField("valid_from", T.TimestampType(), False),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType(), False),
    ]
)

# The attributes whose change opens a new history version, in report order.
TRACKED_TEXT = ["name", "legal_form", "industry_code", "address", "postal_code", "postal_place"]
TRACKED_FLAGS = ["bankrupt", "in_liquidation"]
TRACKED = TRACKED_TEXT + TRACKED_FLAGS

EDGES = T.StructType(
    [
        T.StructField("parent_id", T.StringType(), False),
        T.StructField("child_id", T.StringType(), False),
        T.StructField("basis", T.StringType()),
    ]
)

CURSOR = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("last_id", T.LongType()),
    ]
)

FEED_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType(), False),
        T.StructField("entity_id", T.StringType(), False),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
    ]
)

STORED_TABLES = {
    "entity_staging": STAGING,
    "entity_history": HISTORY,
    "group_edges": EDGES,
    "load_cursor": CURSOR,
}

# Key columns of each stored table.
TABLE_KEYS = {
    "entity_staging": ["entity_id"],
    "entity_history": ["version_id"],
    "group_edges": ["parent_id", "child_id"],
    "load_cursor": ["source"],
}

LANDED_TABLES = ("feed_pages", "entity_responses", "search_pages", "group_documents")
