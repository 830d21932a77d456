"""Operators over run manifests: last write per run, defaults and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.rules import manifest_rules, violations

# Manifest defaults for an absent value.
DEFAULT_PROFILE = "local"
DEFAULT_SEED = 42
DEFAULT_SETTINGS_JSON = "{}"

_MANIFEST_VALUES = ["season", "week", "profile", "seed", "settings_json", "started_at"]


def latest_manifest_writes(manifests: DataFrame) -> DataFrame:
    """The last write of every run id (highest write_seq), run ids compared as exact text."""
    last = F.max(F.struct("write_seq", *_MANIFEST_VALUES)).alias("last")
    return manifests.groupBy("run_id").agg(last).select(
        "run_id", *[f"last.{c}" for c in _MANIFEST_VALUES], "last.write_seq"
    )


def with_manifest_defaults(manifests: DataFrame) -> DataFrame:
    """Fill profile 'local', seed 42 and settings '{}' where they are NULL."""
    return manifests.withColumns(
        {
            "profile": F.coalesce("profile", F.lit(DEFAULT_PROFILE)),
            "seed": F.coalesce("seed", F.lit(DEFAULT_SEED)).cast("int"),
            "settings_json": F.coalesce("settings_json", F.lit(DEFAULT_SETTINGS_JSON)),
        }
    )


def conform_manifests(manifests: DataFrame) -> DataFrame:
    """Every manifest write with defaults filled and the rules it breaks listed."""
    columns = [f.name for f in S.MANIFEST]
    return with_manifest_defaults(manifests).select(
        *columns, violations(manifest_rules()).alias("violations")
    )


def runs_from_manifests(manifests: DataFrame) -> DataFrame:
    """One runs row per run id from its last manifest write, defaults filled."""
    return with_manifest_defaults(latest_manifest_writes(manifests)).select(*S.RUN_COLUMNS)


def parse_settings(manifests: DataFrame) -> DataFrame:
    """Typed fields of each manifest's JSON settings, flagging text that is not one JSON object.

    NULL settings mean '{}'. ``confidence_floor`` and ``kelly_scale`` are
    taken only when numeric and ``books`` only when an array of strings;
    anything else, or invalid text, gives NULL fields.
    """
    text = F.coalesce("settings_json", F.lit(DEFAULT_SETTINGS_JSON))
    # The parser stops after the first value. Inside brackets and as a field's value, anything after it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    parsed = manifests.select("write_seq", "run_id", F.when(alone, F.try_parse_json(text)).alias("v"))
    kind = F.expr("schema_of_variant(v)")
    is_object = F.col("v").isNotNull() & kind.startswith("OBJECT")

    def numeric(field: str) -> F.Column:
        value_kind = F.expr(f"schema_of_variant(variant_get(v, '$.{field}', 'variant'))")
        is_number = value_kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | value_kind.startswith("DECIMAL")
        return F.when(is_object & is_number, F.expr(f"try_variant_get(v, '$.{field}', 'double')"))

    books_kind = F.expr("schema_of_variant(variant_get(v, '$.books', 'variant'))")
    books = F.when(
        is_object & books_kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
        F.expr("try_variant_get(v, '$.books', 'array<string>')"),
    )
    return parsed.select(
        "write_seq", "run_id",
        is_object.alias("valid"),
        numeric("confidence_floor").alias("confidence_floor"),
        numeric("kelly_scale").alias("kelly_scale"),
        books.alias("books"),
    )
