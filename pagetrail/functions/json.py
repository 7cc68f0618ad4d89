"""JSON column expressions over payload text.

Payloads stay strings end to end: Spark's VARIANT sorts object keys and
refuses duplicate keys, while the event store keeps payloads exactly in
document order.  Parsing uses ``from_json`` (Jackson inside the JVM), and the
any-depth key search runs as a regular expression over the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token, written as an unrolled loop with possessive quantifiers
# so that very long strings cannot exhaust the regex engine's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The start of any JSON value: a whole string or scalar, or the opening
# bracket of an object or array.
_JSON_VALUE_HEAD = _JSON_STRING + r"|-?[0-9][0-9.eE+\-]*|true|false|null|[\[{]"


#: Options for ``from_json`` that refuse what JSON does not allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parsing to text rewrites numbers (1.10 becomes 1.1) and makes a string that
# holds an object look like one.  Before parsing, such numbers become strings
# that start with one mark, and such strings get another in front.
NUMBER_MARK, BRACE_MARK = "\ue000", "\ue001"
_INEXACT = r"[:\[,]\s*+-?[0-9]++[.eE]"
_TO_INEXACT = (r'\G((?:[^"0-9-]++|' + _JSON_STRING + r"|-?[0-9]++(?![.eE0-9]))*+)"
               r"(-?[0-9]++[.eE][0-9.eE+-]*+)")
_BRACED = r'([:\[,]\s*+)"(\{|\\u007[bB])'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_numbers(json_text: Column | str) -> Column:
    """JSON text whose numbers with a fraction or exponent survive parsing as written."""
    text = _col(json_text)
    return F.when(text.rlike(_INEXACT), F.regexp_replace(
        text, _TO_INEXACT, f'$1"{NUMBER_MARK}$2"')).otherwise(text)


def mark_braced(json_text: Column | str) -> Column:
    """JSON text whose strings that start with a brace differ from objects once parsed."""
    text = _col(json_text)
    # Looking for plain text first is many times faster, and hardly any text has such strings.
    return F.when(text.contains('"{') | text.contains('"\\u007'), F.regexp_replace(
        text, _BRACED, f'$1"{BRACE_MARK}$2')).otherwise(text)


def unmarked(parsed: Column | str) -> Column:
    """Parsed text without the marks of :func:`keep_numbers` and :func:`mark_braced`."""
    text = _col(parsed)
    plain = F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*+)"', "$1")
    plain = F.regexp_replace(plain, rf'^{NUMBER_MARK}|(?:^|(?<=")){BRACE_MARK}(?=\{{)', "")
    return F.when(text.contains(NUMBER_MARK) | text.contains(BRACE_MARK), plain).otherwise(text)


def only_value(json_text: Column | str, kind: str) -> Column:
    """The text parsed as one value of type ``kind``; null if it is not just one JSON value."""
    wrapped = F.concat(F.lit('{"b":['), _col(json_text), F.lit("]}"))
    values = F.from_json(wrapped, f"b array<{kind}>", STRICT)["b"]
    return F.get(F.get(F.filter(F.array(values), lambda x: F.size(x) == 1), 0), 0)


def key_value_pattern(key: str) -> str:
    """Regex matching ``"<key>":<value head>`` where the key is a real object key.

    Inside a JSON string every quote is escaped, so a quote preceded by ``{``
    or ``,`` (and optional white space) can only open an object key.
    """
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in key)
    return r'[{,]\s*+"' + escaped + r'"\s*+:\s*+(' + _JSON_VALUE_HEAD + ")"


def find_key_values(json_text: Column | str, key: str) -> Column:
    """All values (raw JSON heads) of ``key`` at any depth, in document order."""
    return F.regexp_extract_all(_col(json_text), F.lit(key_value_pattern(key)), 1)


# An escape sequence is real only when preceded by an even number of
# backslashes (each pair is an escaped backslash).
_REAL_ESCAPE = r"(?<!\\)(?:\\\\)*"
_SURROGATE_PAIR = _REAL_ESCAPE + r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_UPPER_CONTROL = _REAL_ESCAPE + r"\\u00[01][A-F]"


def plain_unicode(json_text: Column | str) -> Column:
    """Normalise the escapes Jackson's UTF-8 writer leaves in compact JSON.

    When ``from_json`` copies a nested value to text, characters outside the
    Basic Multilingual Plane (emoji, for example) come out as escaped
    surrogate pairs (``\\uD83D\\uDCCA``), which JSON does not need: each
    distinct pair is decoded once and replaced by the character.  Control
    characters come out with upper-case hex (``\\u000B``); those digits are
    written in lower case.  Only texts holding ``\\u`` pay for the search.
    """
    text = _col(json_text)
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0))

    def decode(m):
        slashes = F.regexp_extract(m, r"^((?:\\\\)*)", 1)
        escape = F.substr(m, F.length(slashes) + 1)
        decoded = F.from_json(F.concat(F.lit('["'), escape, F.lit('"]')), "array<string>")[0]
        return F.concat(slashes, decoded)

    fixed = F.aggregate(pairs, text, lambda acc, m: F.replace(acc, m, decode(m)))
    controls = F.array_distinct(F.regexp_extract_all(fixed, F.lit(_UPPER_CONTROL), 0))
    fixed = F.aggregate(controls, fixed, lambda acc, m: F.replace(acc, m, F.lower(m)))
    return F.when(text.contains("\\u"), fixed).otherwise(text)


def decode_json_string(token: Column) -> Column:
    """Decode a JSON string token (with quotes) to its text."""
    return F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0]


def single_scalar_text(matches: Column) -> Column:
    """Text of the only match when it is a string, number or boolean; else null."""
    first = F.get(matches, 0)
    is_string = first.startswith('"')
    is_scalar = ~(first.isin("null", "{", "["))
    return (F.when(F.size(matches) != 1, F.lit(None).cast("string"))
            .when(is_string, decode_json_string(first))
            .when(is_scalar, first)
            .otherwise(F.lit(None).cast("string")))


def single_string_text(matches: Column) -> Column:
    """Decoded text of the only match when it is a JSON string; else null."""
    first = F.get(matches, 0)
    return F.when((F.size(matches) == 1) & first.startswith('"'),
                  decode_json_string(first))


def payload_entries(json_text: Column | str) -> Column:
    """Top-level members of a JSON object as an ordered array of (key, value).

    Values come back as text: strings decoded, numbers and booleans as their
    JSON text, objects and arrays as compact JSON, JSON null as SQL null.
    Duplicate keys are kept.  Null when the text is not a JSON object.
    """
    return F.map_entries(only_value(json_text, "map<string,string>"))


def expand_payload(json_text: Column | str) -> Column:
    """Payload attributes as ``map<string,string>``.

    Keys are lower-cased; when several keys fold to one name the later one in
    the document wins; JSON null becomes ``''``.  Null when the text is not a
    JSON object.

    Higher-order functions run interpreted and evaluate an expression wherever
    it stands, so the parsed entries are handed to a lambda, which parses each
    text once.  Only payloads with colliding names take the fold that keeps the
    last of each name, and only values that parsing changed are restored.
    """
    def text_of(e):
        text = F.coalesce(e["value"], F.lit(""))
        changed = text.contains(NUMBER_MARK) | text.contains(BRACE_MARK) | text.contains("\\u")
        return F.when(changed, plain_unicode(unmarked(text))).otherwise(text)

    empty = F.array().cast("array<struct<key:string,value:string>>")

    def step(acc, e):
        name, value = F.lower(e["key"]), text_of(e)
        return F.concat(F.filter(acc, lambda y: y["key"] != name),
                        F.array(F.struct(name.alias("key"), value.alias("value"))))

    def attributes(entries):
        names = F.transform(entries, lambda e: F.lower(e["key"]))
        distinct = F.size(F.array_distinct(names)) == F.size(entries)
        return (F.when(distinct, F.map_from_arrays(names, F.transform(entries, text_of)))
                .otherwise(F.map_from_entries(F.aggregate(entries, empty, step))))

    return F.get(F.transform(F.array(payload_entries(keep_numbers(json_text))), attributes), 0)


def compact_payload(json_text: Column | str) -> Column:
    """Re-serialise a JSON value without white space outside strings,
    keeping key order, duplicates and non-ASCII text (null when invalid)."""
    wrapped = keep_numbers(F.concat(F.lit('{"v":'), _col(json_text), F.lit("}")))
    return plain_unicode(unmarked(F.from_json(wrapped, "v string")["v"]))
