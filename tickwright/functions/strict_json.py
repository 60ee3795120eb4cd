"""Strict, lossless JSON parsing using Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Group 1 captures the text since the previous match, skipping over strings. Group 2 captures the next unquoted number.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\dNI-]++|"(?:[^"\\]++|\\.)*+")*+)({NUMBER}|NaN|-?Infinity)(?!\s*+:)'
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the given fields, returning null unless `text` is exactly one complete JSON object.

    `from_json` ignores trailing content, so the text is wrapped in an array and followed by a sentinel that must parse
    as the second element. The sentinel is the input's own MD5 digest, so the input cannot contain it.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit('{"_items":['), text, F.lit(',{"_end":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        f"_items array<struct<{fields_ddl}, _end string>>, _corrupt string",
        _STRICT_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        items = result["_items"]
        is_valid = (
            result["_corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["_end"] == sentinel)
        )
        return F.when(is_valid, F.get(items, 0).dropFields("_end"))

    return evaluate_once(parsed, extract_single_object)


def _strip_tag(value: Column, tag: Column) -> Column:
    untagged_json = F.regexp_replace(
        value, F.concat(F.lit('"'), tag, F.lit('([^"]*+)"')), F.lit("$1")
    )
    return (
        F.when(~value.contains(tag), value)
        .when(value.startswith(tag), F.replace(value, tag))
        .otherwise(untagged_json)
    )


def extract_fields_as_text(text: Column, field_names: list[str]) -> Column:
    """Extract fields from a JSON object as strings, preserving numeric literals verbatim.

    Unquoted numbers, NaN and Infinity are converted to tagged strings for parsing, then stripped of the tag and quotes.
    Invalid input returns null, as in `parse_object`.
    """

    def parse_with_tag(tag: Column) -> Column:
        def untag_fields(fields: Column) -> Column:
            return F.when(
                fields.isNotNull(),
                F.struct(
                    *[_strip_tag(fields[name], tag).alias(name) for name in field_names]
                ),
            )

        quoted = F.regexp_replace(
            text, F.lit(_NEXT_NUMBER_PATTERN), F.concat(F.lit('$1"'), tag, F.lit('$2"'))
        )
        schema = ", ".join(f"{name} string" for name in field_names)
        return evaluate_once(
            evaluate_once(quoted, lambda json: parse_object(json, schema)), untag_fields
        )

    return evaluate_once(F.md5(text), parse_with_tag)


def parse_double(text: Column) -> Column:
    """Parse a single JSON number to the nearest double, returning null for any other input."""
    return F.when(text.rlike(rf"\A{NUMBER}\z"), text.try_cast("double"))


def parse_integer_part(text: Column) -> Column:
    """Parse a single JSON number as a bigint, truncating toward zero. Return null on invalid input or overflow.

    The decimal point is shifted with string operations because a double would lose precision and a decimal would round.
    """
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )
    point_position = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    integer_length = F.greatest(
        F.lit(0), F.least(point_position, F.length(digits) + 19)
    ).cast("int")
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    return (
        F.when(text.rlike(r"\A-?(?:0|[1-9]\d*+)\z"), text)
        .when(
            text.rlike(rf"\A{NUMBER}\z"),
            F.concat(sign, F.rpad(digits, integer_length, "0")),
        )
        .try_cast("bigint")
    )
