"""Enforcing the event contract on the topic.

A contract names the keys that every message must have and their JSON types.  Messages that
keep it are passed on as typed columns; the others are set aside with their original bytes
and every key that breaks it.  Values are not judged, only their types.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS
from .tables import path_exists
from .topic import END_FIELD, MARKED_NAN, NUMBER_TYPES, body_text, with_marked_nan, with_object

#: The event that producers build: an amount in figures, all else text.
EVENT_CONTRACT = {field: "number" if field == "amount" else "string" for field in EVENT_FIELDS}


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _typed(value: Column, kind: str) -> Column:
    """A value that has the type the contract asks for, as a column of that type."""
    if kind == "string":
        return _text(value)
    return F.when(_text(value) == MARKED_NAN, F.lit(float("nan"))).otherwise(F.try_variant_get(value, "$", "double"))


def _problem(value: Column, kind: str) -> Column:
    """``missing``, ``wrong_type`` (null included) or null for one key's value."""
    found = F.schema_of_variant(value)
    bare_nan = (found == "STRING") & (_text(value) == MARKED_NAN)
    fits = found.rlike(NUMBER_TYPES) | bare_nan if kind == "number" else (found == "STRING") & ~bare_nan
    return F.when(value.isNull(), "missing").when(~fits, "wrong_type")


def with_breaches(messages: DataFrame, contract: Mapping[str, str] = EVENT_CONTRACT) -> DataFrame:
    """Add ``event``, the typed values, and ``breaches``, an array of ``field, problem``.

    The array is empty for messages that keep the contract.  A body that is no JSON object has
    the single breach ``unreadable`` without a field.  Where a key repeats, its last value counts.
    """
    text = body_text(F.col("value"))
    parsed = ", ".join([*(f"`{field}`: VARIANT" for field in contract), f"{END_FIELD}: STRING"])
    read = with_object(messages.withColumn("_text", F.when(F.is_valid_utf8(text), with_marked_nan(text))),
                       "_text", f"STRUCT<{parsed}>", "_event")
    event = F.col("_event")
    judged = F.array(*[F.struct(F.lit(field).alias("field"), _problem(event[field], kind).alias("problem"))
                       for field, kind in contract.items()])
    unreadable = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("unreadable").alias("problem")))
    breaches = F.when(event.isNull(), unreadable).otherwise(F.filter(judged, lambda b: b.problem.isNotNull()))
    typed = F.struct(*[_typed(event[field], kind).alias(field) for field, kind in contract.items()])
    # An exploded array of one is a step of its own: filters on it don't parse the message again.
    return (read.withColumn("_result", F.explode(F.array(F.struct(typed.alias("event"), breaches.alias("breaches")))))
            .select(*messages.columns, "_result.*"))


def enforce_contract(messages: DataFrame, folder: str, version: int = 1,
                     contract: Mapping[str, str] = EVENT_CONTRACT) -> DataFrame:
    """Sort messages into ``folder``/accepted and ``folder``/quarantine; return the quarantined ones.

    The contract itself is kept under ``folder``/contracts by its version.  A version can't be
    given another content later, so stored messages can always be read by the contract they met.
    Both tables are divided by ``contract_version`` and appended to.
    """
    spark = messages.sparkSession
    path, content = f"{folder}/contracts/version={version}", json.dumps(dict(contract), sort_keys=True)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(content,)], "contract string").write.mode("overwrite").text(path)
    elif spark.read.text(path).first()[0] != content:
        raise ValueError(f"contract version {version} is already stored with another content")
    judged = with_breaches(messages, contract).withColumn("contract_version", F.lit(version))
    position = ["msg_partition", "msg_offset"]
    write = lambda rows, name: rows.write.mode("append").partitionBy("contract_version").parquet(f"{folder}/{name}")
    write(judged.where(F.size("breaches") == 0).select(*position, "event.*", "contract_version"), "accepted")
    quarantined = judged.where(F.size("breaches") > 0).select(*position, "value", "breaches", "contract_version")
    write(quarantined, "quarantine")
    return spark.read.schema(quarantined.schema).parquet(f"{folder}/quarantine")


def contract_breaches(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined message and key that breaks the contract."""
    return quarantined.select("msg_partition", "msg_offset", F.inline("breaches"))
