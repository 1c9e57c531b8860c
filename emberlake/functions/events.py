"""Column expressions over raw game-event JSON lines.

A raw line is parsed once into a VARIANT column (``try_parse_json``), and every
test below reads that column, so the JSON text is scanned by the JVM once per
row and no Python runs.  JSON types are taken from ``schema_of_variant``:

* an integer literal is ``BIGINT`` when it fits 64 bits, and ``DECIMAL(p,0)``
  with ``p >= 19`` or ``DOUBLE`` beyond that;
* any other number is ``DECIMAL`` (``123.0`` reports ``DECIMAL(3,0)``) or
  ``DOUBLE`` (``1e3``);
* ``STRING``, ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<...>``, ``ARRAY<...>``.

Keys of the dynamic attribute keep their source order through
``json_object_keys`` on the attribute's own JSON text; the value of a repeated
key is the last one (``spark.sql.variant.allowDuplicateKeys``, set by
``emberlake.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The one accepted event-time text form.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A landing folder date inside a path: four digits, dash, two digits, dash, two digits.
PATH_DATE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
# Default bronze-zone prefix of landed event files.
BRONZE_PREFIX = "bronze-zone/event_info"


def _jtype(field: str) -> str:
    return f"coalesce(schema_of_variant(_v:{field}), '')"


def with_columns_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every later expression and
    pushed-down filter that reads it, so a JSON parse read by ten field
    tests would run ten times.  A generator's output is an attribute the
    optimizer cannot inline, so producing the columns through ``inline`` of
    a one-element array keeps each expensive value to one evaluation.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


# Follows the text inside a JSON list, to prove that the parser read up to its end.
_END_OF_TEXT = "end of text 7c1f"


def parse_json_once(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_v``, the text parsed once as VARIANT; null unless all of it is one JSON value.

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the first of two list items.  One generator does it all,
    for the reason that ``with_columns_once`` tells.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END_OF_TEXT}"]')))

    def first(both: Column) -> Column:
        whole = F.try_variant_get(both, "$[1]", "string") == _END_OF_TEXT
        return F.struct(F.when(whole, F.variant_get(both, "$[0]", "variant")).alias("_v"))

    return df.select("*", F.inline(F.transform(F.array(listed), first)))


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_v``, the line parsed once as VARIANT (null for empty, junk, truncated or trailing text)."""
    return parse_json_once(df, F.col(line))


def is_object() -> Column:
    """True when the parsed line is a JSON object."""
    return F.coalesce(F.expr("startswith(schema_of_variant(_v), 'OBJECT')"), F.lit(False))


def string_field(field: str) -> Column:
    """The field's string content when it is a JSON string, else null."""
    return F.expr(f"CASE WHEN {_jtype(field)} = 'STRING' THEN variant_get(_v:{field}, '$', 'string') END")


def text_field(field: str) -> Column:
    """The field as text: a string's content, any other scalar's JSON text, null when absent or null."""
    return F.expr(f"CASE WHEN {_jtype(field)} NOT IN ('', 'VOID') THEN variant_get(_v:{field}, '$', 'string') END")


def integer_field(field: str) -> Column:
    """The field as BIGINT when it is a JSON integer within 64 bits, else null."""
    return F.expr(f"CASE WHEN {_jtype(field)} = 'BIGINT' THEN variant_get(_v:{field}, '$', 'bigint') END")


def event_time_text() -> Column:
    return string_field("timestamp")


def event_time() -> Column:
    """Wall time without zone when ``timestamp`` is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time."""
    ts = event_time_text()
    return F.when(ts.rlike(EVENT_TIME_TEXT), F.expr("try_cast(variant_get(_v:timestamp, '$', 'string') AS timestamp_ntz)"))


def with_event_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``line`` and add the core event fields.

    Adds ``_v`` and ``ev_event_id``, ``ev_event_type``, ``ev_user_id``,
    ``ev_time`` (null unless each has its required JSON type and, for the
    time, the exact text form) and ``ev_usable``, true when all four are set.
    """
    out = parse_lines(df, line).select(
        "*",
        string_field("event_id").alias("ev_event_id"),
        string_field("event_type").alias("ev_event_type"),
        integer_field("user_id").alias("ev_user_id"),
        event_time().alias("ev_time"),
    )
    usable = (
        F.col("ev_event_id").isNotNull()
        & F.col("ev_event_type").isNotNull()
        & F.col("ev_user_id").isNotNull()
        & F.col("ev_time").isNotNull()
    )
    return out.withColumn("ev_usable", usable)


def usable_events(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line is a JSON object with string event_id and event_type, integer
    user_id and an exact, real ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return with_event_columns(df, line).where("ev_usable")


# --- the dynamic attribute -------------------------------------------------

_ATTR_KIND = "coalesce(schema_of_variant(_v:event_attribute), '')"

def value_type_sql(value_sql: str, literal_sql: str) -> str:
    """SQL for the JSON type of a VARIANT value: 'integer' (a number literal with
    no fraction or exponent), 'number', 'string', 'boolean', 'null', 'object' or 'array'.

    A VARIANT keeps no difference between huge integers and huge numbers with a
    fraction or exponent, so only for these is ``literal_sql``, the value's own
    JSON text, looked at.
    """
    t = f"schema_of_variant({value_sql})"
    huge = f"({t} RLIKE '^DECIMAL[(](19|[2-9][0-9]),0[)]$' OR {t} = 'DOUBLE' AND abs(variant_get({value_sql}, '$', 'double')) >= 1e18)"
    return (
        "CASE "
        f"WHEN {t} = 'BIGINT' THEN 'integer' "
        f"WHEN {huge} THEN if({literal_sql} RLIKE '^-?[0-9]+$', 'integer', 'number') "
        f"WHEN startswith({t}, 'DECIMAL') OR {t} IN ('DOUBLE', 'FLOAT') THEN 'number' "
        f"WHEN {t} = 'STRING' THEN 'string' "
        f"WHEN {t} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {t} = 'VOID' THEN 'null' "
        f"WHEN startswith({t}, 'OBJECT') THEN 'object' "
        f"WHEN startswith({t}, 'ARRAY') THEN 'array' "
        "END"
    )


def attribute_kind() -> Column:
    """'object', 'array', 'absent' or 'other' for the line's event_attribute."""
    return F.expr(
        f"CASE WHEN startswith({_ATTR_KIND}, 'OBJECT') THEN 'object' "
        f"WHEN startswith({_ATTR_KIND}, 'ARRAY') THEN 'array' "
        f"WHEN {_ATTR_KIND} = '' THEN 'absent' ELSE 'other' END"
    )


def with_attribute_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_am``, an object attribute as ``map<string, variant>`` (last value of a
    repeated key), and ``_ak``, its distinct keys in source order.  Needs ``_v``."""
    df = with_columns_once(
        df,
        _am=F.expr(
            f"CASE WHEN startswith({_ATTR_KIND}, 'OBJECT') "
            "THEN try_cast(_v:event_attribute AS map<string, variant>) END"
        ),
        _ak=F.expr(
            f"CASE WHEN startswith({_ATTR_KIND}, 'OBJECT') "
            f"THEN array_distinct(json_object_keys(get_json_object({line}, '$.event_attribute'))) END"
        ),
    )
    # One entry per distinct key: its last value and that value's JSON type, typed once.
    texts = f"map_entries(from_json(get_json_object({line}, '$.event_attribute'), 'map<string,string>'))"
    literal = f"element_at(filter({texts}, e -> e.key = k), -1).value"
    entries = F.expr(
        f"transform(_ak, k -> named_struct('k', k, 'v', _am[k], 't', {value_type_sql('_am[k]', literal)}))"
    )
    return with_columns_once(df, _ae=entries)


def attribute_entries(line: str = "line") -> Column:
    """Needs ``with_attribute_columns``.  For an object attribute, ``array<struct<attr_key,
    value_type>>`` in source order, one entry per distinct key typed by its last value; null otherwise."""
    return F.expr("transform(_ae, e -> named_struct('attr_key', e.k, 'value_type', e.t))")


def _slots(int_type: str, float_type: str) -> str:
    """SQL for one struct per attribute entry, its value in the slot of its JSON type."""
    return (
        "transform(_ae, e -> named_struct("
        "'key', e.k, "
        f"'int_value', CASE WHEN e.t = 'integer' THEN try_variant_get(e.v, '$', '{int_type}') END, "
        f"'float_value', CASE WHEN e.t = 'number' THEN CAST(variant_get(e.v, '$', 'double') AS {float_type}) END, "
        "'string_value', CASE WHEN e.t = 'string' THEN variant_get(e.v, '$', 'string') END, "
        "'bool_value', CASE WHEN e.t = 'boolean' THEN variant_get(e.v, '$', 'boolean') END))"
    )


def typed_attributes(line: str = "line", int_type: str = "int", float_type: str = "float") -> Column:
    """The attribute as an ordered list of typed slots (needs ``with_attribute_columns``).

    ``[]`` for any list and for ``{}``; for an object one struct per key in
    source order with exactly one of ``int_value`` (integer literal within
    ``int_type``), ``float_value`` (any other number), ``string_value`` or
    ``bool_value`` set.  Null when the attribute is absent, a scalar, JSON
    null, or an object holding a null, a nested object or list, or an
    integer beyond ``int_type``.  Gold slots have 32 bits; ``bigint`` and
    ``double`` give slots of 64.
    """
    # Accepted values: strings, booleans, non-integer numbers, integers that fit.
    ok = f"(e.t IN ('string', 'boolean', 'number') OR (e.t = 'integer' AND try_variant_get(e.v, '$', '{int_type}') IS NOT NULL))"
    body = (
        "CASE "
        f"WHEN startswith({_ATTR_KIND}, 'ARRAY') THEN array() "
        f"WHEN startswith({_ATTR_KIND}, 'OBJECT') AND forall(_ae, e -> {ok}) "
        f"THEN {_slots(int_type, float_type)} "
        "END"
    )
    return F.expr(body).cast(
        f"array<struct<key:string,int_value:{int_type},float_value:{float_type},string_value:string,bool_value:boolean>>"
    )


def number_slots() -> Column:
    """The object attribute's numbers in 64-bit slots, whatever its other keys hold
    (needs ``with_attribute_columns``); numbers beyond 64 bits are left out."""
    largest = "1.7976931348623157E308D"
    return F.expr(f"filter({_slots('bigint', 'double')}, s -> s.int_value IS NOT NULL OR abs(s.float_value) <= {largest})")


def quarantine_reason(line: str = "line") -> Column:
    """First reason a raw line fails the gold load, or null for a good line.

    ``not_json``, ``missing_field``, ``bad_timestamp``, ``bad_attribute`` in
    that order.  Needs ``with_event_columns`` and a ``gold_attributes`` column.
    """
    return F.expr(
        "CASE "
        "WHEN _v IS NULL OR NOT coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false) THEN 'not_json' "
        f"WHEN {_jtype('event_id')} != 'STRING' OR {_jtype('event_type')} != 'STRING' "
        f"  OR {_jtype('timestamp')} != 'STRING' OR {_jtype('user_id')} != 'BIGINT' "
        f"  OR NOT (startswith({_ATTR_KIND}, 'OBJECT') OR startswith({_ATTR_KIND}, 'ARRAY')) THEN 'missing_field' "
        "WHEN ev_time IS NULL THEN 'bad_timestamp' "
        "WHEN gold_attributes IS NULL THEN 'bad_attribute' "
        "END"
    )


def date_parts(ts: Column) -> list[Column]:
    """Integer year, month and day of a timestamp."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day")]


# --- landing paths -------------------------------------------------------------


def landing_date(path: Column) -> Column:
    """The date of the first ``dddd-dd-dd`` substring of a path, null when none or not a real date."""
    text = F.regexp_extract(path, PATH_DATE, 0)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def landed_path(path: Column, prefix: str = BRONZE_PREFIX) -> Column:
    """Bronze-zone path of a landed file: ``prefix/yyyy/MM/dd/<rest of the path after the date>``.

    ``data/2024-03-05/events-1.json`` becomes ``<prefix>/2024/03/05/events-1.json``;
    null when the path holds no ``dddd-dd-dd`` substring.
    """
    has_date = path.rlike(PATH_DATE)
    rewritten = F.regexp_replace(path, "^.*?" + PATH_DATE, prefix.replace("$", "\\$") + "/$1/$2/$3")
    return F.when(has_date, rewritten)
