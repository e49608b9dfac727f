"""Declared schemas of the input tables and the promises they carry.

``SCHEMAS`` fixes every column's name and type.  ``KEYS`` names the columns that
identify a row, ``NOT_NULL`` the columns that are never NULL, and
``COPIES_BY`` the tables whose rows may be sent more than once (rows equal in
those columns are copies of one another).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(18, 2)


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "encounters": _struct(
        ("encounter_id", _L),
        ("contact_date", _D),
        ("encounter_type_code", _I),
        ("appt_status_code", _I),
        ("visit_type_id", _S),
        ("visit_provider_id", _S),
        ("department_id", _L),
        ("checkin_time", _TS),
        ("close_time", _TS),
        ("effective_time", _TS),
        ("los_cpt_code", _S),
        ("los_procedure_id", _L),
        ("calculated_levels", T.ArrayType(_I)),
        ("extract_time", _TS),
    ),
    "appointments": _struct(
        ("appointment_id", _L),
        ("encounter_id", _L),
        ("contact_date", _D),
        ("provider_id", _S),
        ("appt_status_code", _I),
    ),
    "notes": _struct(
        ("note_id", _L),
        ("encounter_id", _L),
        ("author_user_id", _S),
        ("note_type", _S),
        ("created_time", _TS),
        ("ambient_session_ids", T.ArrayType(_S)),
        ("attribution_sources", T.ArrayType(_I)),
        ("note_text", _S),
    ),
    "data_elements": _struct(
        ("value_id", _L),
        ("encounter_id", _L),
        ("element_id", _S),
        ("element_values", T.ArrayType(_S)),
        ("recorded_time", _TS),
    ),
    "received_documents": _struct(
        ("document_id", _L),
        ("encounter_id", _L),
        ("sender_org", _S),
        ("received_time", _TS),
        ("section_names", T.ArrayType(_S)),
    ),
    "transactions": _struct(
        ("transaction_id", _L),
        ("encounter_id", _L),
        ("post_date", _D),
        ("tx_type", _I),
        ("proc_code", _S),
        ("work_rvu", _DEC),
        ("pos_id", _L),
        ("amount", _DEC),
    ),
    "accounts": _struct(
        ("account_id", _L),
        ("primary_encounter_id", _L),
        ("account_class", _S),
        ("created_date", _D),
    ),
    "invoices": _struct(
        ("invoice_id", _L),
        ("account_id", _L),
        ("invoice_number", _S),
        ("invoice_date", _D),
    ),
    "denials": _struct(
        ("denial_id", _L),
        ("invoice_id", _L),
        ("initial_denial_yn", _S),
        ("denial_code", _S),
        ("denial_date", _D),
    ),
    "providers": _struct(
        ("provider_id", _S),
        ("provider_name", _S),
        ("npi", _S),
        ("cids", T.ArrayType(_L)),
        ("user_id", _S),
    ),
    "departments": _struct(
        ("department_id", _L),
        ("department_name", _S),
        ("specialty", _S),
        ("pos_id", _L),
    ),
    "codes": _struct(
        ("code_set", _S),
        ("code", _S),
        ("name", _S),
        ("type_code", _I),
    ),
    "encounter_loads": _struct(
        ("load_row_id", _L),
        ("load_id", _L),
        ("encounter_id", _L),
        ("extract_time", _TS),
    ),
    "report_requests": _struct(
        ("request_id", _L),
        ("start_date", _D),
        ("end_date", _D),
        ("encounter_type_codes", T.ArrayType(_I)),
        ("visit_type_ids", T.ArrayType(_S)),
        ("provider_ids", T.ArrayType(_S)),
    ),
}

# Columns that identify one row of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "encounters": ("encounter_id",),
    "appointments": ("appointment_id",),
    "notes": ("note_id",),
    "data_elements": ("value_id",),
    "received_documents": ("document_id",),
    "transactions": ("transaction_id",),
    "accounts": ("account_id",),
    "invoices": ("invoice_id",),
    "denials": ("denial_id",),
    "providers": ("provider_id",),
    "departments": ("department_id",),
    "codes": ("code_set", "code"),
}

# Columns promised never to be NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "encounters": ("contact_date", "effective_time", "encounter_id", "extract_time"),
    "appointments": ("appointment_id", "contact_date"),
    "notes": ("created_time", "note_id", "note_text", "note_type"),
    "data_elements": ("element_id", "recorded_time", "value_id"),
    "received_documents": ("document_id", "received_time", "sender_org"),
    "transactions": ("amount", "post_date", "transaction_id", "tx_type"),
    "accounts": ("account_id", "created_date"),
    "invoices": ("invoice_date", "invoice_id", "invoice_number"),
    "denials": ("denial_code", "denial_date", "denial_id", "invoice_id"),
    "providers": ("provider_id",),
    "departments": ("department_id", "department_name", "specialty"),
    "codes": ("code", "code_set", "name"),
}

# Tables that may hold the same row more than once; rows equal in these
# columns are copies, so one copy stands for all.
COPIES_BY: dict[str, tuple[str, ...]] = {
    "encounters": ("encounter_id", "extract_time"),
    "transactions": ("transaction_id",),
    "codes": ("code_set", "code"),
}

# Child tables and the column that names their encounter.
ENCOUNTER_REFERENCES: dict[str, str] = {
    "appointments": "encounter_id",
    "notes": "encounter_id",
    "data_elements": "encounter_id",
    "received_documents": "encounter_id",
    "transactions": "encounter_id",
    "accounts": "primary_encounter_id",
}

TABLE_NAMES = tuple(SCHEMAS)
