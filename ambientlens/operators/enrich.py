"""Descriptive lookups: code names, departments and providers.

The reference tables (``providers``, ``departments``, ``codes``) are small
next to the facts, but nothing here forces a broadcast: Spark broadcasts a
lookup only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the measured size
at run time), so a lookup that outgrows the limit is joined by shuffle instead
of overloading every executor.  A key missing from a lookup gives NULL
columns, never a lost row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCOUNTER_TYPE = "encounter_type"
VISIT_TYPE = "visit_type"
PROCEDURE = "procedure"
PLACE_OF_SERVICE = "place_of_service"


def code_lookup(codes: DataFrame, code_set: str, key: str, name: str) -> DataFrame:
    """One row per code of ``code_set``: ``key``, the code as text, and ``name``.

    Facts are compared with it as text: ``0101`` and ``101`` are different codes.

    Codes promise one row per (code_set, code); copies are collapsed so a
    repeated row cannot multiply the facts it is joined to.
    """
    return (
        codes.where(F.col("code_set") == code_set)
        .dropDuplicates(["code_set", "code"])
        .select(F.col("code").alias(key), F.col("name").alias(name))
        .where(F.col(key).isNotNull())
    )


def place_type_lookup(codes: DataFrame, key: str = "pos_id", type_col: str = "pos_type_code") -> DataFrame:
    """Place-of-service id, as text, to its place type code."""
    return (
        codes.where(F.col("code_set") == PLACE_OF_SERVICE)
        .dropDuplicates(["code_set", "code"])
        .select(F.col("code").alias(key), F.col("type_code").alias(type_col))
        .where(F.col(key).isNotNull())
    )


def with_encounter_type_name(df: DataFrame, codes: DataFrame) -> DataFrame:
    lookup = code_lookup(codes, ENCOUNTER_TYPE, "_type_code", "encounter_type_name")
    return df.join(lookup, df["encounter_type_code"].cast("string") == lookup["_type_code"], "left").drop("_type_code")


def with_visit_type_name(df: DataFrame, codes: DataFrame) -> DataFrame:
    lookup = code_lookup(codes, VISIT_TYPE, "_visit_type_id", "visit_type_name")
    return df.join(lookup, df["visit_type_id"] == lookup["_visit_type_id"], "left").drop("_visit_type_id")


def with_procedure_name(df: DataFrame, codes: DataFrame, key: str = "los_procedure_id", name: str = "cpt_description") -> DataFrame:
    lookup = code_lookup(codes, PROCEDURE, "_procedure_id", name)
    return df.join(lookup, df[key].cast("string") == lookup["_procedure_id"], "left").drop("_procedure_id")


def department_lookup(departments: DataFrame) -> DataFrame:
    return (
        departments.select(
            F.col("department_id").alias("_department_id"),
            "department_name",
            "specialty",
            F.col("pos_id").alias("department_pos_id"),
        )
    )


def with_department(df: DataFrame, departments: DataFrame, columns=("department_name", "specialty")) -> DataFrame:
    lookup = department_lookup(departments).select("_department_id", *columns)
    return df.join(lookup, df["department_id"] == lookup["_department_id"], "left").drop("_department_id")


def with_visit_provider_name(df: DataFrame, providers: DataFrame, name: str = "provider_name") -> DataFrame:
    lookup = (
        providers.select(F.col("provider_id").alias("_visit_provider"), F.col("provider_name").alias(name))
    )
    return df.join(lookup, df["visit_provider_id"] == lookup["_visit_provider"], "left").drop("_visit_provider")
