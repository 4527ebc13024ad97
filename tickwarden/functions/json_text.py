"""Strict JSON parsing and exact JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    concat,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from tickwarden.functions.evaluation import let

# Spark's parser limits numbers to 1,000 characters, nesting to 1,000 levels, and field names to 50,000 characters.
_PARSER_LIMIT, _NAME_LIMIT = 990, 50_000

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_ESCAPE_OR_PLAIN_RUN = r"\\u[0-9A-F]{4}|\\.|[^\\]+"
_STRING_MARK = "s"

# Strings without escapes, and short numbers without an exponent. A bare "-0" is excluded: the parser reads it as 0.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_NUMBER = r"((?!-0[^.])-?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,24}+)?+)"
_GAP = r"[ \t\r\n]*+"

# Each match is anchored to the end of the previous one, so matching never starts inside a string.
_VALID_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_UP_TO_NEXT_VALUE = (
    rf'\G(?<skipped>(?:[^"1-9]++|"{_VALID_CHARACTERS}"\s*+:)*+)'
    rf'(?:(?<opening>"){_VALID_CHARACTERS}(?<closing>")|[1-9]\d*+)'
)


def _parse_whole(text: Column, ddl_type: str) -> Column:
    """Parse ``text`` as exactly one JSON object, returning null for anything else.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel element that it cannot forge. The sentinel is only reached if nothing comes between them.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped, f"array<{ddl_type}>", _STRICT)

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(get(parsed, 1)["_seal"] == sentinel, get(parsed, 0))

    return let(elements, unwrap_if_valid)


def parse_object(text: Column, fields: str, verbatim: Sequence[str] = ()) -> Column:
    """Parse a complete JSON object into a struct with the DDL ``fields``, returning null for any other text.

    Unquoted ``NaN`` and ``Infinity`` are accepted as numbers. A non-string field read as a string returns its JSON
    text. Long field names, long numbers and deep nesting do not cause parsing to fail.

    Args:
        verbatim: Fields whose fractional numbers must keep their original text instead of being formatted as doubles.
    """

    def sanitize(doc: Column) -> Column:
        size = octet_length(doc)
        max_depth = regexp_count(doc, lit(r"[\[{]"))
        may_exceed_limit = (
            (size > _NAME_LIMIT)
            | (max_depth > _PARSER_LIMIT)
            | doc.rlike(rf"[\d.eE+-]{{{_PARSER_LIMIT}}}")
        )
        return when(
            (size > _PARSER_LIMIT) & may_exceed_limit, _enforce_parser_limits(doc)
        ).otherwise(doc)

    if verbatim:
        field_pattern = (
            rf'("(?<!\\")(?:{"|".join(verbatim)})"\s*+:\s*+)(?=-?\d++[.eE])({_NUMBER})'
        )
        text = regexp_replace(text, field_pattern, '$1"$2"')
    return let(
        let(text, sanitize),
        lambda doc: _parse_whole(doc, f"struct<{fields}, _seal: string>"),
    )


def parse_record(
    text: Column,
    names: Sequence[str],
    verbatim: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> Column:
    """Parse the named fields as strings, like ``parse_object`` but with a regex fast path.

    The fast path handles objects with exactly these fields in order: a plain string followed by plain numbers. It is
    much cheaper than the JSON parser and preserves the original number text. Other input falls back to the parser.

    Args:
        flags: Names of optional trailing boolean fields that the fast path accepts. They are not returned.
    """
    value_patterns = [_PLAIN_STRING, *[_PLAIN_NUMBER] * (len(names) - 1)]
    fields_pattern = ",".join(
        f'{_GAP}"{name}"{_GAP}:{_GAP}{value}{_GAP}'
        for name, value in zip(names, value_patterns)
    )
    fields_pattern += "".join(
        f'(?:,{_GAP}"{name}"{_GAP}:{_GAP}(?:true|false){_GAP})?+' for name in flags
    )
    # Plain values never contain a double quote, so it is a safe delimiter. Other input leaves all groups empty.
    replacement = '"'.join(f"${index + 1}" for index in range(len(names)))
    delimited = regexp_replace(
        text, rf"\A(?:{_GAP}\{{{fields_pattern}\}}{_GAP}\z|(?s:.*+))", replacement
    )
    fallback = parse_object(
        text, ", ".join(f"{name}: string" for name in names), verbatim
    )

    def build_record(parts: Column) -> Column:
        record = struct(
            *[parts[index].alias(name) for index, name in enumerate(names)],
            lit("").alias("_seal"),
        )
        return when(parts[len(names) - 1] != "", record).otherwise(fallback)

    return let(split(delimited, '"'), build_record)


def _enforce_parser_limits(text: Column) -> Column:
    """Quote oversized numbers, blank out oversized field names, and replace values nested too deeply with 0."""
    token_pattern = (
        rf'"{_VALID_CHARACTERS}"(?:\s*+:)?|[\[\]{{}}]|[-+.\w]++|[^"\[\]{{}}\w-]++|"'
    )

    def sanitize_token(token: Column) -> Column:
        return (
            when(octet_length(token) <= _PARSER_LIMIT, token)
            .when(token.rlike(f"^{_NUMBER}$"), concat(lit('"'), token, lit('"')))
            .when(token.startswith('"') & token.endswith(":"), '"":')
            .otherwise(token)
        )

    def truncate_nesting(tokens: Column) -> Column:
        def track_depth(acc: Column, token: Column) -> Column:
            depth = (
                acc["depth"]
                + token.isin("[", "{").cast("int")
                - token.isin("]", "}").cast("int")
            )
            crossed_limit = (depth > _PARSER_LIMIT) != (acc["depth"] > _PARSER_LIMIT)
            bounds = when(
                crossed_limit, concat(acc["cuts"], array(acc["place"] + 1))
            ).otherwise(acc["cuts"])
            return struct(
                (acc["place"] + 1).alias("place"),
                depth.alias("depth"),
                bounds.alias("cuts"),
            )

        def join_segments(bounds: Column) -> Column:
            def get_segment(index: Column) -> Column:
                return array_join(
                    F.slice(
                        tokens, bounds[index] + 1, bounds[index + 1] - bounds[index] - 1
                    ),
                    "",
                )

            return array_join(
                transform(sequence(lit(0), F.size(bounds) - 2, lit(2)), get_segment),
                "0",
            )

        initial = expr("named_struct('place', 0, 'depth', 0, 'cuts', array(0))")
        return let(
            concat(
                aggregate(tokens, initial, track_depth)["cuts"],
                array(F.size(tokens) + 1),
            ),
            join_segments,
        )

    return let(
        transform(regexp_extract_all(text, lit(token_pattern), 0), sanitize_token),
        truncate_nesting,
    )


def json_shape(text: Column) -> Column:
    """Replace string values and digit sequences with "1", so documents with the same shape compare equal.

    Field names and types are preserved, and the result is valid JSON if and only if ``text`` is.
    """
    return regexp_replace(text, _UP_TO_NEXT_VALUE, "${skipped}${opening}1${closing}")


def parse_typed_members(text: Column) -> Column:
    """Return a complete JSON object's fields as an array of ``(name, json_type, nested)``, or null for other text.

    For a field that is itself an object, ``nested`` lists the ``(name, json_type)`` of its children. For duplicate
    keys, the last occurrence is kept.
    """
    # Parsing to a map of strings loses the distinction between 1 and "1", so prefix every string with a marker first.
    marked = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARK}$1"')

    def with_nested(entry: Column) -> Column:
        nested = when(
            entry["value"].startswith("{"),
            from_json(entry["value"], "map<string, string>", _STRICT),
        )
        return _describe_entry(entry).withField(
            "nested", transform(_deduplicate_entries(nested), _describe_entry)
        )

    return transform(
        _deduplicate_entries(_parse_whole(marked, "map<string, string>")), with_nested
    )


def _deduplicate_entries(field_map: Column) -> Column:
    """Deduplicate a parsed object's entries by key, keeping the last occurrence."""

    def keep_last(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        deduplicated = F.filter(
            reversed_entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        return when(
            F.size(array_distinct(keys)) == F.size(keys), reversed_entries
        ).otherwise(deduplicated)

    return let(reverse(map_entries(field_map)), keep_last)


def _describe_entry(entry: Column) -> Column:
    first_char = substring(entry["value"], 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARK, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(entry["key"], lit(len(_STRING_MARK) + 1)).alias("name"),
        json_type.alias("json_type"),
    )


def json_string(text: Column | str) -> Column:
    """Encode ``text`` as a quoted JSON string, leaving non-ASCII characters unescaped."""
    return _strip_brackets(to_json(array(text)))


def ascii_json_string(text: Column | str) -> Column:
    """Encode ``text`` as a JSON string using only printable ASCII, with lowercase hex escapes."""
    quoted = _strip_brackets(
        to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    )
    tokens = regexp_extract_all(quoted, lit(_ESCAPE_OR_PLAIN_RUN), 0)
    normalized = transform(
        tokens,
        lambda token: when(token.startswith("\\u"), lower(token)).otherwise(token),
    )
    return replace(array_join(normalized, ""), lit("\x7f"), lit("\\u007f"))


def _strip_brackets(json_array: Column) -> Column:
    return btrim(json_array, lit("[]"))


def series_key(entityname: Column | str, windowtime: Column) -> Column:
    """Build a series' output record key: the entity as a JSON string followed by the window size, e.g. ``"ab"5``."""
    return concat(json_string(entityname), windowtime.cast("string"))
