"""Expressions for text formats: CSV content, delimited lists, label maps and key-value arguments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxframe.functions.numbers import let

LIST_SEPARATOR = ";"

# RFC 4180 CSV. The quantifiers are possessive so that long fields need no backtracking stack.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Escape sequences for quoted strings in protobuf text format. The backslash must come first.
_ESCAPES = {"\\": "\\\\", '"': '\\"', "'": "\\'", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_csv_records(content: Column) -> Column:
    """Split UTF-8 CSV content into record strings, skipping blank lines. A quoted line break does not end a record."""
    text = F.regexp_replace(
        F.make_valid_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted, untrimmed fields. A backslash is not an escape character."""

    def unquote(field: Column) -> Column:
        inner, rest = (
            F.regexp_extract(field, rf"(?s){_QUOTED_PATTERN}(.*)", group)
            for group in (1, 2)
        )
        return F.when(
            field.startswith('"'),
            F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def join_list(items: Column) -> Column:
    """Join an array into a ';'-delimited string. A null or empty array gives ''."""
    return F.concat_ws(LIST_SEPARATOR, items.cast("array<string>"))


def split_list(text: Column) -> Column:
    """Split a ';'-delimited string into an array. Null and '' both give an empty array."""
    return F.when(text != "", F.split(text, LIST_SEPARATOR)).otherwise(F.array())


def quote_proto_string(text: Column) -> Column:
    """Escape and quote text as a string literal in protobuf text format."""
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))


def label_map_item(name: Column, class_id: Column) -> Column:
    """Format one ``item`` block of a label map."""
    return F.format_string(
        "item {\n  name: %s\n  id: %d\n}\n", quote_proto_string(name), class_id
    )


def args_to_map(args: Column) -> Column:
    """Convert an array of alternating keys and values to a map, sorted by key.

    An unpaired trailing element and pairs containing a null are dropped. Duplicate keys keep their last value.
    """

    def make_pair(key: Column, index: Column) -> Column:
        return F.struct(
            key.alias("key"),
            index.alias("index"),
            F.get(args, index + 1).alias("value"),
        )

    def is_valid_pair(pair: Column) -> Column:
        return (
            (pair["index"] % 2 == 0)
            & pair["key"].isNotNull()
            & pair["value"].isNotNull()
        )

    def deduplicate_keys(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, index: ~pair["key"].eqNullSafe(F.get(pairs, index + 1)["key"]),
        )

    pairs = F.sort_array(
        F.filter(F.transform(F.coalesce(args, F.array()), make_pair), is_valid_pair)
    )
    return let(
        let(pairs, deduplicate_keys),
        lambda entries: F.map_from_arrays(entries["key"], entries["value"]),
    )


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    return F.map_concat(
        F.map_filter(
            base, lambda key, _: ~F.array_contains(F.map_keys(overrides), key)
        ),
        overrides,
    )
