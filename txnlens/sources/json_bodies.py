"""Turn landed JSON bodies (API responses or JSON files) into transaction rows.

Each body is parsed once into a variant, so invalid, truncated or trailing text is caught without
Python.  Arrays are exploded into their elements, and the 14 transaction fields are read from each.
Every body is handled on its own, so the work spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.parsing import parse_amount_text
from txnlens.schema import INPUT_COLUMNS


def _record_columns(element: Column) -> list[Column]:
    """The fields of one parsed element; all are null unless it is an object."""
    out = []
    for c in INPUT_COLUMNS:
        v = F.try_variant_get(element, f"$.{c}", "string")
        if c == "amount_inr":
            v = parse_amount_text(v)
        elif c == "fraud_flag":
            word = F.lower(v)
            v = F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
        out.append(v.alias(c))
    return out


def parse_json_bodies(
    responses: DataFrame,
    *,
    id_column: str = "response_id",
    unwrap_data: bool,
    require_status: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Rows and rejects of JSON bodies.

    A top-level array gives one row per element (a non-object element gives a row of
    nulls).  An object gives one row -- or, with ``unwrap_data``, one row per element of its
    ``data`` array when it has a ``data`` key.  Anything else (a scalar, ``null``, invalid or
    truncated JSON, a non-array ``data``) rejects the body.  With ``require_status`` only
    bodies of that HTTP status are parsed; others are rejected.
    """
    body = F.col("body")
    # The parser stops after the first value.  Within a larger object, text behind that value is an error,
    # or shows as a missing or additional key.
    enclosed = F.concat(F.lit('{"body":'), body, F.lit(',"end of body":0}'))
    content = F.when(F.size(F.json_object_keys(enclosed)) == 2, F.try_variant_get(F.try_parse_json(enclosed), "$.body", "variant"))
    kind = F.schema_of_variant(content)
    is_array = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    has_data = is_object & F.array_contains(F.json_object_keys(body), "data") if unwrap_data else F.lit(False)
    data_is_array = F.coalesce(F.schema_of_variant(F.try_variant_get(content, "$.data", "variant")).startswith("ARRAY"), F.lit(False))
    status_ok = F.col("http_status") == require_status if require_status is not None else F.lit(True)
    reason = (
        F.when(~status_ok, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
        .when(is_array, F.lit(None).cast("string"))
        .when(has_data & ~data_is_array, F.lit("data_not_array"))
        .when(is_object, F.lit(None).cast("string"))
        .otherwise(F.lit("not_array_or_object"))
    )
    elements = (
        F.when(is_array, F.try_variant_get(content, "$", "array<variant>"))
        .when(has_data, F.try_variant_get(content, "$.data", "array<variant>"))
        .otherwise(F.array(content))
    )
    classified = responses.select(F.col(id_column), reason.alias("reason"), elements.alias("_elements"))
    accepted = classified.where(F.col("reason").isNull())
    rows = accepted.select(F.col(id_column), F.explode("_elements").alias("_e")).select(
        F.col(id_column), *_record_columns(F.col("_e"))
    )
    rejects = classified.where(F.col("reason").isNotNull()).select(F.col(id_column), "reason")
    return rows, rejects


def read_api_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """API responses: status 200 only, ``data`` envelopes unwrapped."""
    return parse_json_bodies(responses, unwrap_data=True, require_status=200)


def read_json_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON file contents: arrays give rows, an object gives one row and is not unwrapped."""
    return parse_json_bodies(files, unwrap_data=False, require_status=None)
