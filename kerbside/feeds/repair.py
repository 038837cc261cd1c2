"""Repairs for formatting errors in quarantined messages. Values are never imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.decoding import RepairRule, with_envelope
from kerbside.operators.frames import with_columns_evaluated_once

_UP_TO_NEXT_OBJECT = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"}]++|\}(?!\s*+\{))*+\})'
_LENIENT_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def repair_quarantined(
    quarantined_df: DataFrame, rules: Sequence[RepairRule] = ()
) -> DataFrame:
    """Repair quarantined rows and return them as messages for revalidation.

    Single-quoted, array-wrapped or concatenated objects become one strict JSON message each, and
    the feed's `rules` are then applied. Payloads that neither step repairs are left unchanged.
    """
    payload, parsed = F.col("payload"), F.col("found")
    comma_separated = F.regexp_replace(payload, _UP_TO_NEXT_OBJECT, "$1,")
    bracketed = F.concat(F.lit("["), comma_separated, F.lit("]"))
    json_array = F.when(payload.rlike(r"\A\s*+\["), payload).otherwise(bracketed)
    wrapped = F.concat(F.lit('{"objects":'), json_array, F.lit("}"))
    parse_expr = F.from_json(
        wrapped, "objects array<string>, error string", _LENIENT_OPTIONS
    )
    is_object_array = (
        parsed["error"].isNull()
        & (F.array_size(parsed["objects"]) > 0)
        & F.forall(parsed["objects"], lambda text: text.startswith("{"))
    )
    payloads = F.when(is_object_array, parsed["objects"]).otherwise(F.array(payload))
    repaired = F.col("text")
    for pattern, replacement in rules:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return (
        with_columns_evaluated_once(
            with_envelope(quarantined_df),
            found=F.when(F.col("reason") == "malformed", parse_expr),
        )
        .select("*", F.posexplode_outer(payloads).alias("place", "text"))
        .withColumns({"pos": F.coalesce("pos", "place"), "payload": repaired})
        .select("seq", "snapshot_id", "pos", "received_at", "payload")
    )
