"""Strict parsing of individual CSV and JSON lines.

Spark's file readers accept some malformed lines: they pad short CSV lines, parse ``1e5`` and ``NaN``
as numbers and ignore trailing text after a JSON object. Each format is parsed in two steps, field
extraction and type conversion. Apply them in successive ``select`` calls so each line is split only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterlake.functions.text import parse_strict_date, parse_strict_number
from musterlake.functions.values import eval_once
from musterlake.schemas import EMPLOYEE_FIELDS

# One RFC 4180 field. Possessive quantifiers keep the match linear on very long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end of line"
_JSON_FIELDS = ", ".join(
    f"`{name}`: string" for name in (*EMPLOYEE_FIELDS, _SENTINEL_FIELD)
)
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Possible first characters of each non-numeric JSON type.
_JSON_TYPE_FIRST_CHARS = {
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "object": "{",
    "array": "[",
}

# Spark's parser converts fractional numbers to strings via a double. This pattern matches any such string.
_REFORMATTED_NUMBER_PATTERN = r"[0-9]\.[0-9]|Infinity"


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or null on invalid quoting. Most lines have no quotes and use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    unquoted = F.when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, _unquote_csv_field)
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def csv_record(fields: Column) -> Column:
    """Convert ``csv_fields`` output to a typed record, treating empty fields as null.

    Return null if there are not exactly ten fields, or the salary or hire date is invalid.
    """
    raw_values = {
        name: F.nullif(F.get(fields, index), F.lit(""))
        for index, name in enumerate(EMPLOYEE_FIELDS)
    }
    return _build_record(
        F.size(fields) == len(EMPLOYEE_FIELDS),
        raw_values,
        parse_strict_number(raw_values["salary"]),
    )


def json_fields(line: Column) -> Column:
    """Return a struct of the raw ``line`` and its employee fields as strings in ``texts``.

    ``texts`` is null unless the line is exactly one JSON object.
    """

    def extract_raw_fields(members: Column) -> Column:
        return F.struct(
            *[
                json_text(get_member_value(members, name)).alias(name)
                for name in EMPLOYEE_FIELDS
            ]
        )

    def restore_number_literals(parsed: Column) -> Column:
        combined_text = F.concat_ws(
            " ", *[parsed[name] for name in EMPLOYEE_FIELDS if name != "salary"]
        )
        reparsed = F.when(
            combined_text.rlike(_REFORMATTED_NUMBER_PATTERN),
            eval_once(_split_members(line), extract_raw_fields),
        )
        return reparsed.otherwise(parsed.dropFields(f"`{_SENTINEL_FIELD}`"))

    return F.struct(
        line.alias("line"),
        eval_once(
            _parse_single_object(line, _JSON_FIELDS), restore_number_literals
        ).alias("texts"),
    )


def json_record(fields: Column) -> Column:
    """Convert ``json_fields`` output to a typed record, or null if salary is not a JSON number or the date is invalid."""
    line = fields["line"]
    raw_values = {name: fields["texts"][name] for name in EMPLOYEE_FIELDS}
    # 7 and "7" parse to the same string. Reparse only the few lines where the salary might be quoted.
    may_be_quoted = line.contains(
        F.concat(F.lit('"'), raw_values["salary"], F.lit('"'))
    ) | line.contains("\\")
    reparsed_salary = F.from_json(line, "salary double", _STRICT_JSON_OPTIONS)["salary"]
    salary = F.when(may_be_quoted, reparsed_salary).otherwise(
        raw_values["salary"].try_cast("double")
    )
    return _build_record(fields["texts"].isNotNull(), raw_values, salary)


def parse_json_members(line: Column) -> Column:
    """Return each member's ``key`` and raw ``value``, or null unless the line is exactly one JSON object."""
    return F.when(
        _parse_single_object(line, f"`{_SENTINEL_FIELD}`: string").isNotNull(),
        _split_members(line),
    )


def get_member_value(members: Column, key: str) -> Column:
    """Look up ``key`` in ``parse_json_members`` output. Return null if absent, or the last value if duplicated."""
    reverse_position = F.array_position(F.reverse(members["key"]), key).cast("int")
    return F.get(members, F.size(members) - reverse_position)["value"]


def json_type(value: Column) -> Column:
    """Return the type of a raw JSON value: string, number, boolean, null, object or array."""
    first_char = F.left(value, F.lit(1))
    return F.coalesce(
        *[
            F.when(first_char.isin(*chars), name)
            for name, chars in _JSON_TYPE_FIRST_CHARS.items()
        ],
        F.lit("number"),
    )


def json_text(value: Column) -> Column:
    """Decode JSON strings, convert JSON null to SQL null, and return other values as minified JSON."""
    minified = F.regexp_replace(value, rf"({_JSON_STRING_PATTERN})|\s++", "$1")
    return F.when(value.startswith('"'), _decode_json_string(value)).when(
        value != "null", minified
    )


def _parse_single_object(line: Column, fields: str) -> Column:
    """Parse the line as the first element of an array, followed by a sentinel derived from the line's hash.

    The sentinel parses as the second element only if the line is one complete value with no trailing content.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit("["), line, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
    return eval_once(
        values,
        lambda parsed: F.when(
            F.get(parsed, 1)[_SENTINEL_FIELD] == sentinel, F.get(parsed, 0)
        ),
    )


def _split_members(valid_object: Column) -> Column:
    """Split a JSON object on top-level commas. Spark's parsers would reformat numbers or reject duplicate nested keys."""
    body = F.regexp_extract(valid_object, r"(?s)\A\s*+\{\s*+(.*)\}", 1)
    fragments = F.regexp_extract_all(
        body, F.lit(f'(?:{_JSON_STRING_PATTERN}|[^",]++)++'), 0
    )

    def scan_fragment(acc: Column, fragment: Column) -> Column:
        open_brackets, close_brackets = (
            F.regexp_replace(fragment, f'{_JSON_STRING_PATTERN}|[^"{brackets}]++', "")
            for brackets in (r"\[{", r"\]}")
        )
        depth = acc["depth"] + F.length(open_brackets) - F.length(close_brackets)
        position = acc["seen"] + 1
        starts = F.when(
            acc["depth"] == 0, F.array_append(acc["starts"], position)
        ).otherwise(acc["starts"])
        return F.struct(
            depth.alias("depth"), position.alias("seen"), starts.alias("starts")
        )

    def merge_nested_fragments(parts: Column) -> Column:
        def build_members(starts: Column) -> Column:
            def build_member(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(starts, index + 1), F.size(parts) + 1)
                return F.array_join(F.slice(parts, start, end - start), ",")

            return F.transform(starts, build_member)

        initial_state = F.struct(F.lit(0), F.lit(0), F.array()).cast(
            "struct<depth: int, seen: int, starts: array<int>>"
        )
        return eval_once(
            F.aggregate(parts, initial_state, scan_fragment)["starts"], build_members
        )

    def parse_member(member: Column) -> Column:
        key = F.regexp_extract(member, _JSON_STRING_PATTERN, 0)
        value = F.btrim(
            F.regexp_extract(member, rf"(?s){_JSON_STRING_PATTERN}\s*+:(.*)", 1),
            F.lit(" \t\r\n"),
        )
        return F.struct(
            eval_once(key, _decode_json_string).alias("key"), value.alias("value")
        )

    is_nested = valid_object.contains("[") | valid_object.like("%{%{%")
    return F.transform(
        F.when(is_nested, eval_once(fragments, merge_nested_fragments)).otherwise(
            fragments
        ),
        parse_member,
    )


def _decode_json_string(string: Column) -> Column:
    unescaped = F.from_json(F.concat(F.lit("["), string, F.lit("]")), "array<string>")[
        0
    ]
    return F.when(string.contains("\\"), unescaped).otherwise(
        string.substr(F.lit(2), F.length(string) - 2)
    )


def _unquote_csv_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _build_record(
    is_well_formed: Column, raw_values: dict[str, Column], salary: Column
) -> Column:
    typed_values = {
        "salary": salary,
        "hire_date": parse_strict_date(raw_values["hire_date"]),
    }
    is_valid = is_well_formed
    for name, value in typed_values.items():
        is_valid &= raw_values[name].isNull() | value.isNotNull()
    return F.when(
        is_valid,
        F.struct(
            *[value.alias(name) for name, value in (raw_values | typed_values).items()]
        ),
    )
