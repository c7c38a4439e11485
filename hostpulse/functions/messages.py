"""Encoding wide samples as topic messages and decoding message payloads.

A message is a UTF-8 JSON object. The producer writes one per family with the
keys ``ts``, ``server_id`` and the family's measures, all present, measures as
JSON numbers or null. A consumer accepts a payload when it is a JSON object
holding those keys, in any order, with any spacing, extra keys and ``\\u``
escapes. String ``ts`` and ``server_id`` values are taken as they are; a
measure is a JSON number or a string of decimal text, and anything else
(``NaN``, ``Infinity``, null, other types) is null.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.functions.parsing import parse_double
from hostpulse.model import FAMILIES, MEASURES, Family

# Status of a decoded message.
STATUS_OK = "ok"
STATUS_NOT_JSON = "not_json"
STATUS_MISSING_KEY = "missing_key"

# Every field a payload may carry, read as raw text.
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ("ts", "server_id") + MEASURES]
)

# Bare non-finite number tokens, which Spark's JSON reader accepts but its
# object-key listing does not; they are read as null for key detection.
_NON_FINITE_TOKEN = r"(?<=[:\[,])(\s*)[+-]?(NaN|Infinity)(?=\s*[,}\]])"

# Raw field text that may come from a JSON number or boolean.
_SCALAR = r"^(-?[0-9][0-9.eE+-]*|true|false)$"

# Marks the end of a payload in the text that is parsed.
_END_MARK = "end of payload"

# Values of a plain payload: text without quotes, control characters or bytes that are no valid UTF-8 (which read as
# U+FFFD), and numbers that a double holds exactly as written. Few character ranges keep the match fast.
_PLAIN_TEXT = r'"[ #-\uFFFC]*+"'
_PLAIN_NUMBER = r"(?:null|-?(?:0|[1-9][0-9]{0,8})(?:\.[0-9]{1,6})?)"


def encode_payload(family: Family, row: dict[str, Column] | None = None) -> Column:
    """The family's message payload as UTF-8 JSON bytes, every key present.

    ``row`` maps column names to the typed columns to encode; by default the
    columns of the current DataFrame named ``ts``, ``server_id`` and the
    family's measures.
    """
    row = row or {}
    fields = [row.get(name, F.col(name)).alias(name) for name in family.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def payload_text(value: Column | str = "msg_value") -> Column:
    """The payload bytes decoded as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _finite_text(text: Column) -> Column:
    """The payload with bare ``NaN`` and ``Infinity`` values replaced by null."""
    return F.regexp_replace(text, _NON_FINITE_TOKEN, "$1null")


def payload_keys(text: Column) -> Column:
    """Top-level keys of a JSON object payload; null when the text is not a JSON object."""
    return F.coalesce(F.json_object_keys(text), F.json_object_keys(_finite_text(text)))


def parsed_payload(text: Column) -> Column:
    """The payload parsed once, as an array that ``payload_fields`` reads.

    The parser ignores what follows a complete value. So the payload is read as
    the first element of an array whose last element is a mark: text that
    closes the array early hides the mark, and a second object moves it.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"ts":"{_END_MARK}"}}]')), T.ArrayType(_PAYLOAD_SCHEMA), {"allowSingleQuotes": "false"})


def payload_fields(parsed: Column, text: Column) -> Column:
    """All known payload fields as raw text, in a struct; null unless the text is valid UTF-8 and exactly one JSON object."""
    return F.when((F.size(parsed) == 2) & (parsed[1]["ts"] == _END_MARK) & F.is_valid_utf8(text), parsed[0])


def is_plain_payload(topic: Column, text: Column) -> Column:
    """Whether a payload holds just the keys of its topic, in the producer's order, with plain values.

    Such a payload is known to be valid, and its values lie between its quotes, so it needs no JSON parser.
    """
    expr = F.lit(False)
    for fam in FAMILIES:
        pairs = [f' *"{name}" *: *{_PLAIN_NUMBER if name in fam.measures else _PLAIN_TEXT} *' for name in fam.columns]
        expr = F.when(topic == fam.topic, text.rlike(r"^ *\{" + ",".join(pairs) + r"\} *\z")).otherwise(expr)
    return F.coalesce(expr & ~text.contains("\\"), F.lit(False))


def _topic_measure(topic: Column, parts: Column, fields: Column, i: int) -> Column:
    """Raw text of measure ``i`` of the topic's family: from the ``parts`` of a plain payload, else from the parsed ``fields``."""
    parsed = F.lit(None).cast("string")
    for fam in FAMILIES:
        if i < len(fam.measures):
            parsed = F.when(topic == fam.topic, fields[fam.measures[i]]).otherwise(parsed)
    # Two quotes before each key and value of text, then two for each measure's key.
    return F.when(parts.isNotNull(), F.btrim(F.get(parts, F.lit(10 + 2 * i)), F.lit(" :,}"))).otherwise(parsed)


def _string_field(raw: Column, text: Column, name: str) -> Column:
    # Spark renders numbers, booleans and nested values of a string field as
    # their JSON text. Only texts that could be such renderings are checked
    # against the payload's own value type. Clock text and most names are told
    # apart by their first character and a colon, without a pattern match.
    first = F.left(raw, F.lit(1))
    rendered = first.isin("{", "[") | (first.isin(*"-0123456789tf") & ~raw.contains(":") & raw.rlike(_SCALAR))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_finite_text(text)), f"$.{name}", "variant"))
    # Branches, as Spark may work out both sides of an "or" ahead of it.
    return F.when(~rendered, raw).when(F.coalesce(kind, F.lit("STRING")) == "STRING", raw)


def _has_required_values(topic: Column, fields: Column) -> Column:
    """Whether no key that ``topic`` requires is missing or null in ``fields``."""
    present = lambda names: reduce(and_, (fields[n].isNotNull() for n in names))
    expr = present(("ts", "server_id"))
    for fam in FAMILIES:
        expr = F.when(topic == fam.topic, present(fam.columns)).otherwise(expr)
    return expr


def required_keys(topic: Column) -> Column:
    """The keys a payload on ``topic`` must hold, as an array of strings."""
    expr = F.array(F.lit("ts"), F.lit("server_id"))
    for fam in reversed(FAMILIES):
        expr = F.when(topic == fam.topic, F.array(*[F.lit(k) for k in fam.columns])).otherwise(expr)
    return expr


def decode_messages(log, topic: str = "topic", value: str = "msg_value", parse_measure: Callable[[Column], Column] = parse_double):
    """Decode every message of a message-log DataFrame.

    Adds ``status`` ('ok', 'not_json', 'missing_key'), the raw ``ts`` and
    ``server_id`` strings and the five measures, as doubles unless
    ``parse_measure`` reads their text otherwise. Measures a topic
    does not carry are null, and every decoded field is null unless the status
    is 'ok'. The input's other columns are kept.
    """
    # Each step reads the columns of the one before, so that a payload is parsed
    # once, and only if it is not plain. A value shows that its key is there; only
    # payloads with a required value missing or null have their keys listed.
    fields, parts, text = F.col("_fields"), F.col("_parts"), F.col("_text")
    staged = (
        log.withColumn("_text", payload_text(value))
        .withColumn("_parts", F.when(is_plain_payload(F.col(topic), text), F.split(text, '"')))
        .withColumn("_parsed", F.when(parts.isNull(), parsed_payload(text)))
        .withColumn("_fields", payload_fields(F.col("_parsed"), text))
        .withColumn("_complete", _has_required_values(F.col(topic), fields))
        .withColumn("_keys", F.when(fields.isNotNull() & ~F.col("_complete"), payload_keys(text)))
    )
    status = (
        F.when(parts.isNotNull(), F.lit(STATUS_OK))
        .when(fields.isNull(), F.lit(STATUS_NOT_JSON))
        .when(F.col("_complete"), F.lit(STATUS_OK))
        .when(F.col("_keys").isNull(), F.lit(STATUS_NOT_JSON))
        .when(F.size(F.array_except(required_keys(F.col(topic)), F.col("_keys"))) > 0, F.lit(STATUS_MISSING_KEY))
        .otherwise(F.lit(STATUS_OK))
    )
    ok = F.col("status") == STATUS_OK
    # A topic carries few measures, so their text is read as its first, its second and so on.
    places = range(max(len(f.measures) for f in FAMILIES))
    staged = staged.withColumn("status", status)
    staged = staged.withColumns({f"_text_{i}": F.when(ok, _topic_measure(F.col(topic), parts, fields, i)) for i in places})
    staged = staged.withColumns({f"_value_{i}": parse_measure(F.col(f"_text_{i}")) for i in places})
    cols = [
        F.when(parts.isNotNull(), F.get(parts, F.lit(at))).when(ok, _string_field(fields[name], text, name)).alias(name)
        for name, at in (("ts", 3), ("server_id", 7))
    ]
    for m in MEASURES:
        family = next(f for f in FAMILIES if m in f.measures)
        cols.append(F.when(F.col(topic) == family.topic, F.col(f"_value_{family.measures.index(m)}")).alias(m))
    keep = [c for c in log.columns if c not in ("ts", "server_id", "status") + MEASURES]
    return staged.select(*keep, "status", *cols)
