"""Decoding and encoding event-topic messages.

A message body is UTF-8 JSON text of one event object.  Decoding uses Spark's
JSON reader (``from_json``) against a declared schema, in permissive mode, so that one
bad message never fails a job:

* a body that is null, not valid UTF-8, not JSON or not an object is
  *unreadable*: every field is null and ``corrupt`` is true;
* otherwise each field takes its key; text fields take strings as they are and
  any other JSON value as its JSON text; ``amount`` takes a number (``NaN`` or
  the string ``"NaN"`` give NaN), and any other value gives null and sets
  ``corrupt``.

Encoding is the inverse: ``to_json`` of the event fields, with null fields left
out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS, TEXT_EVENT_FIELDS

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
END_FIELD = "end_of_message"

# Every field read as text: only a body that is not a JSON object is corrupt.
_TEXT_SCHEMA = "STRUCT<" + ", ".join(f"`{f}`: STRING" for f in (*EVENT_FIELDS, END_FIELD)) + ">"
# The event schema used for decoding: text fields, and the amount as a variant
# so that its JSON type (number, string, boolean, null) is known after one parse.
_EVENT_SCHEMA = "STRUCT<" + ", ".join(
    f"`{f}`: {'VARIANT' if f == 'amount' else 'STRING'}" for f in (*EVENT_FIELDS, END_FIELD)) + ">"
# Variant types that hold a JSON number.
NUMBER_TYPES = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"

# Bare JSON number tokens that Spark's reader accepts but strict JSON does not.
_NUMBER_TOKENS = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity")

# Stands before bare tokens that were put in quotes; a private-use character, which no JSON syntax has.
_MARK = "\ue000"
_NUMBER = "-?[0-9][0-9.eE+-]*+"
MARKED_NAN = f"{_MARK}NaN"


def body_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 is kept as is, so check it apart."""
    return value.cast("string")


def _once(value: Column) -> Column:
    """The value as a step of its own, so that a filter on it doesn't repeat the parsing it stands on."""
    return F.explode(F.array(value))


def with_object(df: DataFrame, text: str, kind: str, out: str) -> DataFrame:
    """Add ``out``: the JSON object that is the whole of column ``text``, as type ``kind``, or null.

    Spark's reader stops after the first value that it finds.  So the text is read as the only
    entry of an array, and an entry that holds the text's own hash must follow: whatever else
    the text holds breaks the arrays, adds an entry or hides the hash.
    """
    end = F.col("_end_mark")
    wrapped = F.concat(F.lit("[["), F.col(text), F.lit(f'],[{{"{END_FIELD}":"'), end, F.lit('"}]]'))
    event, closing = F.get("_found", F.lit(0)), F.get(F.get("_found", F.lit(1)), F.lit(0))
    return (df.withColumn("_end_mark", F.xxhash64(text).cast("string"))
            .withColumn("_found", F.from_json(wrapped, f"ARRAY<ARRAY<{kind}>>", _JSON_OPTIONS))
            .withColumn(out, F.when((F.size(event) == 1) & (closing[END_FIELD].cast("string") == end), F.get(event, F.lit(0))))
            .drop("_end_mark", "_found"))


def _quoted(text: Column, token: str) -> Column:
    """JSON text with the bare tokens that match ``token`` put in quotes, after a mark; strings stay."""
    start = "N" if token == "NaN" else "0-9-"
    return F.regexp_replace(text, rf'\G((?:[^"{start}]|"(?:[^"\\]|\\.)*+")*+)({token})', rf'$1"{_MARK}$2"')


def with_marked_nan(text: Column) -> Column:
    """JSON text in which the bare token ``NaN`` has become the string :data:`MARKED_NAN`."""
    return F.when(text.contains("NaN") & ~text.contains(_MARK), _quoted(text, "NaN")).otherwise(text)


def _with_numbers_as_sent(text: Column) -> Column:
    """JSON text whose numbers are marked strings, where a text field may hold one; else null.

    The reader would rewrite numbers, as ``1.50`` to ``1.5``.
    """
    elsewhere = text.rlike(r'"(?<!"amount")\s*:\s*[\[-]*[0-9]')
    return F.when(elsewhere & ~text.contains(_MARK), _quoted(text, _NUMBER))


def _unmarked(value: Column) -> Column:
    """A value read from marked text, as it was sent."""
    return F.replace(F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1"), F.lit(_MARK), F.lit(""))


def with_null_named(df: DataFrame, value: str, field: str, out: str) -> DataFrame:
    """Add ``out``: whether a readable body holds ``field`` with a JSON null, rather than not at all."""
    text = df.withColumn("_text", F.when(F.is_valid_utf8(body_text(F.col(value))), body_text(F.col(value))))
    return (with_object(text, "_text", f"STRUCT<`{field}`: VARIANT, {END_FIELD}: STRING>", "_named")
            .withColumn(out, F.coalesce(F.is_variant_null(F.col("_named")[field]), F.lit(False))).drop("_text", "_named"))


def with_decoded(df: DataFrame, value: Column, out: str = "_e", nan: str = "NaN") -> DataFrame:
    """Add struct ``out``: the eleven event fields plus ``readable`` and ``corrupt``.

    ``value`` is the binary message body.  The body is parsed once, in its own
    projected column, however many fields are read from it; one with a number where text
    belongs is parsed again, to give the number as it was sent.  ``nan`` is the string that
    counts as an amount that is no number, as the bare token always does.
    """
    text = F.col("_text")
    staged = (df.withColumn("_body", value)
              .withColumn("_text", body_text(F.col("_body")))
              .withColumn("_utf8", F.is_valid_utf8(text)))
    staged = with_object(staged, "_text", _EVENT_SCHEMA, "_parsed").withColumn("_marked", _with_numbers_as_sent(text))
    staged = with_object(staged, "_marked", _TEXT_SCHEMA, "_sent")
    parsed = F.col("_parsed")
    readable = F.coalesce(
        F.col("_body").isNotNull() & F.col("_utf8") & parsed.isNotNull(), F.lit(False))
    staged = (staged.withColumn("_readable", readable)
              .withColumn("_amount", F.when(F.col("_readable"), parsed["amount"])))
    raw_amount = F.col("_amount")
    kind = F.schema_of_variant(raw_amount)
    amount = (F.when(kind.rlike(NUMBER_TYPES), F.try_variant_get(raw_amount, "$", "double"))
              .when((kind == F.lit("STRING"))
                    & (F.try_variant_get(raw_amount, "$", "string") == F.lit(nan)),
                    F.lit(float("nan"))))
    present = raw_amount.isNotNull() & ~F.is_variant_null(raw_amount)
    staged = staged.withColumn("_amount_value", amount)
    bad_amount = present & F.col("_amount_value").isNull()
    as_sent = lambda f: F.coalesce(_unmarked(F.col("_sent")[f]), parsed[f] if nan == "NaN" else _unmarked(parsed[f]))
    fields = [F.when(F.col("_readable"), as_sent(f)).alias(f) for f in TEXT_EVENT_FIELDS]
    decoded = F.struct(*fields, F.col("_amount_value").alias("amount"),
                       F.col("_readable").alias("readable"),
                       (~F.col("_readable") | bad_amount).alias("corrupt"))
    return staged.withColumn(out, _once(decoded)).drop(
        "_body", "_text", "_utf8", "_parsed", "_marked", "_sent", "_readable", "_amount", "_amount_value")


def with_body_problem(messages: DataFrame) -> DataFrame:
    """Add ``problem``: why a body cannot be read as a JSON object, or null when it can.

    ``null_body``, ``not_utf8``, ``not_json`` (empty text included) or
    ``not_object`` (valid JSON such as an array, ``null`` or a number; the bare
    token ``NaN`` counts as a number).
    """
    text = F.col("_text")
    valid_json = (F.try_parse_json(text).isNotNull() & ~F.ltrim(text).startswith("{")
                  | F.trim(text).isin(*_NUMBER_TOKENS))
    problem = (F.when(F.col("value").isNull(), F.lit("null_body"))
               .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
               .when(F.col("_event").isNotNull(), F.lit(None).cast("string"))
               .when(valid_json, F.lit("not_object"))
               .otherwise(F.lit("not_json")))
    return (with_object(messages.withColumn("_text", body_text(F.col("value"))), "_text", _TEXT_SCHEMA, "_event")
            .withColumn("problem", _once(problem)).drop("_text", "_event"))


def wire_decode(messages: DataFrame) -> DataFrame:
    """One row per message: position, the eleven event fields and ``corrupt``.

    ``timestamp`` is returned as ``event_time``.
    """
    d = with_decoded(messages.select("msg_partition", "msg_offset", "value"), F.col("value"), "e")
    cols = [F.col(f"e.{f}").alias("event_time" if f == "timestamp" else f)
            for f in EVENT_FIELDS]
    return d.select("msg_partition", "msg_offset", *cols, F.col("e.corrupt").alias("corrupt"))


def encode_event(landed: DataFrame) -> Column:
    """JSON text of one wire event built from landing-table columns.

    A key is present exactly when its column is not null.  JSON has no infinite numbers, so
    these are written as numbers too large for a double, which readers take as infinite.
    """
    parts = []
    for f in EVENT_FIELDS:
        src = "event_timestamp" if f == "timestamp" else f
        parts.append(F.col(src).alias(f))
    text = F.to_json(F.struct(*parts))
    for sign in ("", "-"):
        text = F.replace(text, F.lit(f'"amount":"{sign}Infinity"'), F.lit(f'"amount":{sign}1e999'))
    return text


def wire_publish(landed: DataFrame) -> DataFrame:
    """Encode landed rows as wire message bodies (``value`` as UTF-8 text)."""
    return landed.select(encode_event(landed).alias("value"))


def publish(landed: DataFrame, path: str, fmt: str = "text", **options) -> None:
    """Write encoded events, unkeyed, to a folder (``text``) or a topic (``kafka``)."""
    writer = wire_publish(landed).write.format(fmt).options(**options)
    if fmt == "text":
        writer.mode("append").save(path)
    else:
        writer.save()


def wire_roundtrip(landed: DataFrame) -> DataFrame:
    """Encode landed rows and decode them again; the result equals the input."""
    encoded = landed.select(F.encode(encode_event(landed), "UTF-8").alias("value"))
    d = with_decoded(encoded, F.col("value"), "e")
    cols = [F.col(f"e.{f}").alias("event_timestamp" if f == "timestamp" else f)
            for f in EVENT_FIELDS]
    return d.select(*cols)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is not a readable JSON object, with the kind of fault."""
    return (with_body_problem(messages.select("msg_partition", "msg_offset", "value"))
            .select("msg_partition", "msg_offset", "problem", "value")
            .filter(F.col("problem").isNotNull()))


def topic_redeliveries(messages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Messages whose body repeats, byte for byte, an earlier message.

    Earlier means by ``broker_ts``, then partition, then offset.  Bodies are
    grouped by a digest (two independent hashes plus the length) so that body
    bytes never travel through the shuffle; copy numbers are computed per time
    bucket (see ``sequence.ordinal_in_group``), so a body re-sent very often
    does not gather in one task.
    """
    from ..operators.sequence import ordinal_in_group
    keyed = (messages.filter(F.col("value").isNotNull())
             .select("msg_partition", "msg_offset", "broker_ts",
                     F.xxhash64("value").alias("_h1"),
                     F.sha2(F.col("value"), 256).alias("_h2"),
                     F.length("value").alias("_len")))
    numbered = ordinal_in_group(keyed, ["_h1", "_h2", "_len"], "broker_ts",
                                ["msg_partition", "msg_offset"], "copy_number", "_first",
                                bucket_seconds)
    return (numbered.filter(F.col("copy_number") >= 2)
            .select("msg_partition", "msg_offset",
                    F.col("_first.msg_partition").alias("first_partition"),
                    F.col("_first.msg_offset").alias("first_offset"),
                    "copy_number"))


def topic_schema_profile(messages: DataFrame) -> DataFrame:
    """The keys of readable messages with their JSON types: how often and since when they occur.

    ``share`` is the part of the readable messages; ``expected`` tells whether the decoder
    reads the key in that type.  Of a key that one object repeats, the last value counts.
    """
    texts = messages.select("broker_ts", body_text(F.col("value")).alias("text")).where(F.is_valid_utf8("text"))
    readable = with_object(texts, "text", "MAP<STRING, VARIANT>", "event").drop("text").where(F.col("event").isNotNull())
    entries = F.transform(F.array_distinct(F.map_keys("event")), lambda key: F.struct(
        key.alias("field"), F.element_at(F.filter(F.map_entries("event"), lambda e: e.key == key), -1).value.alias("value")))
    found = readable.select("broker_ts", F.inline(entries))
    kind = F.schema_of_variant("value")
    json_type = (F.when(F.col("value").isNull() | F.is_variant_null("value"), "null")
                 .when(kind.rlike(NUMBER_TYPES), "number")
                 .otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0))))
    expected = F.col("field").isin(*EVENT_FIELDS) & (
        F.col("json_type") == F.when(F.col("field") == "amount", "number").otherwise("string"))
    total = readable.agg(F.count("*")).scalar()
    return (found.groupBy("field", json_type.alias("json_type"))
            .agg(F.count("*").alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
            .select("field", "json_type", "messages", (F.col("messages") / total).alias("share"),
                    "first_seen", "last_seen", expected.alias("expected")))


def landing_fidelity_audit(landed: DataFrame) -> DataFrame:
    """Per field, how many landed rows hold what their stored payload says, and how others differ.

    An amount that is absent from the payload may have landed as NaN, which is counted apart.
    An unreadable payload has no fields.
    """
    rows = with_decoded(landed, F.col("raw_payload").cast("binary"), "sent")

    def outcome(field: str) -> Column:
        column, sent = F.col("event_timestamp" if field == "timestamp" else field), F.col(f"sent.{field}")
        return (F.when(column.eqNullSafe(sent), "same")
                .when(sent.isNull(), F.when(F.isnan(column), "nan_for_absent").otherwise("added")
                      if field == "amount" else F.lit("added"))
                .when(column.isNull(), "lost").otherwise("changed"))

    classes = ("same", "nan_for_absent", "added", "lost", "changed")
    counts = rows.select(*[outcome(f).alias(f) for f in EVENT_FIELDS]).agg(
        *[F.struct(*[F.count_if(F.col(f) == c).alias(c) for c in classes]).alias(f) for f in EVENT_FIELDS])
    named = [F.struct(F.lit("event_timestamp" if f == "timestamp" else f).alias("field"), F.col(f"{f}.*"))
             for f in EVENT_FIELDS]
    return counts.select(F.inline(F.array(*named)))
