"""Parsing and validation of raw feed lines.

A line is classified as exactly one of:

* ``blank``      - empty or only white space;
* ``malformed``  - not exactly one JSON object, or some field of the message
  schema holds a value of another JSON type (text in a number field, a number
  in a text field, a scalar where an object belongs), even a field no job
  reads.  Unknown keys are ignored and integers are accepted where decimals
  are expected;
* ``missing_id`` - a well-formed object whose ``id`` is absent or null (an
  empty string is an id);
* valid (reason NULL) - everything else.

Spark's JSON reader is lenient in two ways that matter here: it turns any
JSON value into text for a string field, and it ignores content after the
first value on a line.  Text fields are therefore read as variants, whose type
shows whether they really hold text, and the line is read a second time as an
array of texts ``[<line>, <end marker>]``, which has the marker as its second
and last element only if the line holds exactly one value.  A key that occurs
twice in an object counts with its last value.  Both parses are native
expressions evaluated once per line; no Python runs per row.  A single text
field may hold up to 128 MiB, the limit of a variant; a line with a longer one
is ``malformed`` and kept whole in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from feedyard.schema import EVENTS_COLUMNS, MESSAGE_TYPE

CORRUPT_COLUMN = "_corrupt_record"


def _with_variants(kind: DataType) -> DataType:
    """``kind`` with a variant for every text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_variants(f.dataType)) for f in kind.fields])
    return VariantType() if isinstance(kind, StringType) else kind


_PARSE_TYPE = StructType([*_with_variants(MESSAGE_TYPE).fields, StructField(CORRUPT_COLUMN, StringType())])

# Strict JSON: no single quotes, no NaN/Infinity, no leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

# White space as Java's \s defines it: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \\t\\n\\x0B\\f\\r"
BLANK_PATTERN = f"^[{WHITE_SPACE}]*\\z"

# Second element appended to every line before the second parse (a JSON
# string holding a NUL character and a word).
END_MARKER_JSON = '"\\u0000end"'
END_MARKER = "\u0000end"


def _texts(parsed: Column, kind: StructType) -> list[Column]:
    """Every text field of the message, as a variant."""
    found = []
    for field in kind.fields:
        if isinstance(field.dataType, StructType):
            found += _texts(parsed[field.name], field.dataType)
        elif isinstance(field.dataType, StringType):
            found.append(parsed[field.name])
    return found


def _plain(parsed: Column, kind: DataType) -> Column:
    """The message with its texts as text."""
    if isinstance(kind, StructType):
        fields = [_plain(parsed[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(parsed.isNotNull(), F.struct(*fields))
    return F.try_variant_get(parsed, "$", "string") if isinstance(kind, StringType) else parsed


def _as_array(text: Column) -> Column:
    """The line read as the first element of an array that ends with the marker."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{END_MARKER_JSON}]")), "array<string>", JSON_OPTIONS)


def _single_value(wrapped: Column) -> Column:
    """Whether a line read by :func:`_as_array` holds exactly one value."""
    return (F.size(wrapped) == 2) & F.get(wrapped, F.lit(1)).eqNullSafe(F.lit(END_MARKER))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (NULL for a valid line) and ``message`` to feed lines.

    ``message`` holds the typed message for valid and ``missing_id`` lines
    and is NULL for blank and malformed ones.  Every input row is kept, so
    valid plus rejected lines always equal the input.
    """
    text = F.col(value)
    # Both parses sit inside a generator: a filter on the result is then kept
    # above the parse instead of being pushed below it with the parse copied
    # into the filter, so each line is parsed exactly once.
    parses = F.struct(
        F.from_json(text, _PARSE_TYPE, JSON_OPTIONS).alias("_typed"),
        _as_array(text).alias("_wrapped"),
    )
    staged = lines.select("*", F.inline(F.array(parses)))
    typed = F.col("_typed")
    texts_ok = F.lit(True)
    for field in _texts(typed, MESSAGE_TYPE):
        texts_ok = texts_ok & F.coalesce(F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(True))
    well_formed = typed.isNotNull() & typed[CORRUPT_COLUMN].isNull() & _single_value(F.col("_wrapped")) & texts_ok
    blank = text.isNull() | text.rlike(BLANK_PATTERN)
    # Both flags are computed once here and read twice below.
    flagged = staged.withColumn("_blank", blank).withColumn(
        "_ok", F.coalesce(well_formed, F.lit(False)) & ~F.col("_blank")
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_ok"), F.lit("malformed"))
        .when(F.try_variant_get(typed["id"], "$", "string").isNull(), F.lit("missing_id"))
    )
    message = F.when(F.col("_ok"), _plain(typed, MESSAGE_TYPE))
    return (
        flagged.withColumn("reason", reason)
        .withColumn("message", message)
        .drop("_typed", "_wrapped", "_blank", "_ok")
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    """Lines that are well-formed messages with an id."""
    return classified.where(F.col("reason").isNull())


def well_formed_lines(classified: DataFrame) -> DataFrame:
    """Lines that parse as messages, with or without an id."""
    return classified.where(F.col("message").isNotNull())


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot become an event message."""
    return classified.where(F.col("reason").isNotNull())


# What stands before the next number of a line, whole strings included, and the number.  Possessive, so that Java
# matches long strings in a loop instead of recursively.
NUMBER_PATTERN = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def _event_fields(leaf: DataType) -> StructType:
    """The message fields behind the events table, each of type ``leaf``."""
    paths = [path.split(".") for _, path in EVENTS_COLUMNS]
    nested = [StructField(p[0], StructType([StructField(p[1], leaf)])) for p in paths if len(p) == 2]
    return StructType([*[StructField(p[0], leaf) for p in paths if len(p) == 1], *nested])


def _field_type(path: str) -> DataType:
    kind = MESSAGE_TYPE
    for name in path.split("."):
        kind = kind[name].dataType
    return kind


def recover_lines(classified: DataFrame, value: str = "value") -> DataFrame:
    """Events-table rows, with ``line_id``, of malformed lines that are one JSON object and have an id.

    A mistyped field is converted where its text allows it: a whole number written as text fills a number field,
    and a number or truth value fills a text field as it is written.  Anything else counts as NULL.
    """
    text = F.col(value)
    # The reader would write 12.50 as 12.5; numbers are quoted to keep their form.
    quoted = F.regexp_replace(text, NUMBER_PATTERN, '$1"$2"')
    parses = F.struct(
        F.from_json(quoted, _event_fields(StringType()), JSON_OPTIONS).alias("_texts"),
        F.from_json(quoted, _event_fields(VariantType()), JSON_OPTIONS).alias("_variants"),
        _as_array(text).alias("_wrapped"),
    )
    objects = classified.where((F.col("reason") == "malformed") & text.rlike(r"^[ \t\r\n]*\{"))
    columns = []
    for name, path in EVENTS_COLUMNS:
        written = F.col(f"_texts.{path}")
        if isinstance(_field_type(path), StringType):
            # The reader gives objects and arrays as text too; only what starts like one needs a look at its type.
            is_text = F.schema_of_variant(F.col(f"_variants.{path}")).eqNullSafe(F.lit("STRING"))
            column = F.when(~written.rlike(r"^[\[{]") | is_text, written)
        else:
            column = F.when(written.rlike(r"^-?(0|[1-9][0-9]*)\z"), written.try_cast("bigint"))
        columns.append(column.alias(name))
    rows = objects.select("line_id", F.inline(F.array(parses))).where(_single_value(F.col("_wrapped")))
    return rows.select("line_id", *columns).where("event_id is not null")


def expand_message(classified: DataFrame, *keys: str) -> DataFrame:
    """Key columns followed by the message fields at top level."""
    return classified.select(*keys, "message.*")
