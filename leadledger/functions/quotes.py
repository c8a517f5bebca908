"""Extract insurer quotes from an estimate's JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.functions.basics import ColumnOrName, as_column, case_when

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_AMOUNT = r"^\d{1,18}\z"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|[^ \t\r\n]"
)
# Matches a complete array or object once strings are encoded as "s" and other values as "v".
_CONTAINER = r"(\[([sv](,[sv])*+)?\]|\{(s:[sv](,s:[sv])*+)?\})\z"
# Spark's JSON parser has a nesting depth limit of 1,000.
_BRACKET_THRESHOLD = 900


def _sanitize_numbers(text: Column) -> Column:
    """Truncate long numbers that Spark's parser could reject, and stop -0 from parsing as 0."""
    truncated = F.regexp_replace(text, rf"({_STRING})|(\d{{19}})\d++", "$1$2")
    negative_zero_pattern = rf'\G((?:[^"-]++|{_STRING}|-(?!0[\s,}}]))*+)-0'
    return F.regexp_replace(truncated, negative_zero_pattern, "$1-1")


def _nullify_nested_containers(text: Column) -> Column:
    """Replace nested arrays and objects with JSON null; return null if any is malformed."""

    def consume_token(state: Column, token: Column) -> Column:
        output, stack = state["kept"], state["outline"]
        is_nested = (stack != "") | (token.isin("[", "{") & (output != ""))
        symbol = case_when(
            [
                (token.isin(*"[]{},:"), token),
                (token.rlike('^".'), "s"),
                (token.rlike(r"\d|.."), "v"),
            ],
            "?",
        )
        reduced = F.regexp_replace(F.concat(stack, symbol), _CONTAINER, "v")
        emitted = case_when([(~is_nested, token), (reduced == "v", "null")])
        new_stack = F.when(is_nested & (reduced != "v"), reduced).otherwise("")
        return F.struct(
            F.concat_ws(" ", output, emitted).alias("kept"), new_stack.alias("outline")
        )

    initial = F.struct(F.lit("").alias("kept"), F.lit("").alias("outline"))
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.aggregate(
        tokens,
        initial,
        consume_token,
        lambda acc: F.when(acc["outline"] == "", acc["kept"]),
    )


def sanitize_json(text: ColumnOrName) -> Column:
    """Rewrite JSON values that Spark's parser mishandles, preserving the insurer quotes."""
    text = as_column(text)
    may_be_deep = (
        F.length(text) - F.length(F.translate(text, "[{", "")) > _BRACKET_THRESHOLD
    )
    is_long = F.octet_length(text) > _BRACKET_THRESHOLD
    flat_json = F.when(
        is_long & may_be_deep, _nullify_nested_containers(text)
    ).otherwise(text)
    return F.when(
        is_long | text.contains("-0"), _sanitize_numbers(flat_json)
    ).otherwise(text)


def json_object_entries(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level (key, value) entries in order, or null for other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array that ends with a sentinel object holding the input's hash.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":'), sentinel, F.lit("}]"))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)

    def extract_entries(objects: Column) -> Column:
        return F.when(F.get(objects, 1)["end"] == sentinel, F.map_entries(objects[0]))

    return F.transform(F.array(parsed), extract_entries)[0]


def extract_quotes(entries: ColumnOrName) -> Column:
    """Extract quotes as (amount, insurer) structs, sorted by ascending amount.

    A quote is an entry whose value is 1 to 18 digits. For duplicate keys, the last value is used.
    """
    entries = as_column(entries)
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(keys), entry["key"]) == F.size(entries) - index
        )

    all_distinct = F.size(F.array_distinct(keys)) == F.size(entries)
    deduplicated = F.when(all_distinct, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    quotes = F.transform(
        F.filter(deduplicated, lambda entry: entry["value"].rlike(_AMOUNT)),
        lambda entry: F.struct(
            entry["value"].cast("long").alias("amount"), entry["key"].alias("insurer")
        ),
    )
    return F.sort_array(quotes)
