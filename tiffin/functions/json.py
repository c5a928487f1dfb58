"""Strict JSON parsing, canonicalization, and unwrapping of Extended JSON exports."""

from collections.abc import Mapping

_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'fault')"""
_END_SENTINEL = "tiffin_end_of_text"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN = rf'"{_STRING_BODY}"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
# Numbers that a variant would store as a double: those with an exponent or more than 38 digits.
_WIDE_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]++[eE]|[0-9.]{39})"
# Variant keys use UTF-16 order, which sorts these characters after astral ones (e.g. emoji) instead of before.
_HIGH_BMP_CHARACTER = r"[\x{E000}-\x{FFFF}]|\\u[eEfF]"
_ASTRAL_CHARACTER = r"[\x{10000}-\x{10FFFF}]"

# Match $date and $oid wrappers anywhere except at the start of the text. $date must hold a valid timestamp.
_LEAP_YEAR = (
    "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_MONTH_AND_DAY = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_VALID_DATE = f"(?!0000)(?:[0-9]{{4}}-{_MONTH_AND_DAY}|{_LEAP_YEAR}-02-29)"
_VALID_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_WRAPPER = (
    rf'\{{(?<!^.)"\$date":"({_VALID_DATE})[T ]({_VALID_TIME})(?:\.[0-9]{{1,6}})?Z"\}}'
)
_ID_WRAPPER = rf'\{{(?<!^.)"\$oid":("{_STRING_BODY}")\}}'


def parse_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse top-level ``fields`` (name to ``string`` or ``variant``) into a struct, or null if malformed.

    The input must be exactly one standard JSON object. Spark's parser ignores trailing content after
    the first value, so the input is wrapped in an array that ends with a sentinel.
    The sentinel is a hash of the input, so the input cannot spoof it.
    """
    fields_ddl = "".join(f"`{name}`: {sql_type}, " for name, sql_type in fields.items())
    schema = f"framed array<struct<{fields_ddl}{_END_SENTINEL}: string>>, fault string"
    wrapped = f"""concat('{{"framed":[', {text}, ',{{"{_END_SENTINEL}":"', {_sentinel_value(text)}, '"}}]}}')"""
    return f"""transform(array(from_json({wrapped}, '{schema}', {_STRICT_OPTIONS})), parsed ->
        CASE WHEN parsed.fault IS NULL AND array_size(parsed.framed) = 2
            AND get(parsed.framed, 1).{_END_SENTINEL} = {_sentinel_value(text)}
        THEN parsed.framed[0] END)[0]"""


def array_length(text: str) -> str:
    """Return the number of elements, or null if the input is not exactly one JSON array."""
    return f"array_size({_parse_array(text)})"


def array_elements(text: str) -> str:
    """Return each element as canonical JSON, or null if the input is not exactly one JSON array."""
    lossless = f"transform({_parse_array(_encode_numbers(text))}, element -> {_decode_numbers('to_json(element)')})"
    return f"""CASE WHEN NOT {text} RLIKE r'{_WIDE_NUMBER}'
        THEN transform({_parse_array(text)}, element -> to_json(element))
        WHEN {_parse_array(text)} IS NOT NULL THEN {lossless} END"""


def canonicalize(text: str) -> str:
    """Canonicalize valid JSON so that two inputs match if and only if they are equal by value.

    Sorts keys recursively, resolves escapes, removes whitespace and normalizes number formatting.
    """
    slow_path = _decode_numbers(
        _sort_keys_by_code_point(_reserialize(_encode_numbers(text)))
    )
    return f"if({text} RLIKE r'{_WIDE_NUMBER}|{_HIGH_BMP_CHARACTER}', {slow_path}, {_reserialize(text)})"


def unwrap_export(text: str) -> str:
    """Canonicalize a valid export line and replace nested ``$oid`` and ``$date`` wrappers with strings.

    Fractional seconds are dropped. In canonical JSON a wrapper has a single representation and cannot
    occur inside a string, so a regex can match it at any depth without a schema.
    """
    dates_as_ids = rf"""regexp_replace({canonicalize(text)}, r'{_DATE_WRAPPER}', r'{{"\$oid":"$1 $2"}}')"""
    return f"regexp_replace({dates_as_ids}, r'{_ID_WRAPPER}', '$1')"


def json_type(value: str) -> str:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    return f"""decode(left(coalesce(schema_of_variant({value}), 'VOID'), 4), 'STRI', 'string',
        'OBJE', 'object', 'ARRA', 'array', 'BOOL', 'boolean', 'VOID', 'null', 'number')"""


def _sentinel_value(text: str) -> str:
    return f"string(xxhash64({text}))"


def _reserialize(text: str) -> str:
    return f"to_json(try_parse_json({text}))"


def _sort_keys_by_code_point(text: str) -> str:
    """Re-sort keys by code point, temporarily prefixing astral characters with U+FFFF so they sort last."""
    prefixed = f"regexp_replace({text}, r'{_ASTRAL_CHARACTER}', '￿$0')"
    return f"regexp_replace({_reserialize(prefixed)}, r'￿({_ASTRAL_CHARACTER})', '$1')"


def _parse_array(text: str) -> str:
    wrapped = (
        f"""try_parse_json(concat('[', {text}, ',"', {_sentinel_value(text)}, '"]'))"""
    )
    return f"""transform(array({wrapped}), parsed ->
        CASE WHEN try_variant_get(parsed, '$[1]', 'string') = {_sentinel_value(text)}
        THEN try_variant_get(parsed, '$[0]', 'array<variant>') END)[0]"""


def _encode_numbers(text: str) -> str:
    """Encode numbers as ``n``-prefixed strings to avoid precision loss in parsing; prefix real strings with ``s``."""
    return f"""array_join(transform(regexp_extract_all({text}, r'{_TOKEN}', 0), token -> CASE
        WHEN startswith(token, '"') THEN concat('"s', substr(token, 2))
        WHEN token RLIKE '^-?[0-9]' THEN concat('"n', {_normalize_number("token")}, '"')
        ELSE token END), '')"""


def _decode_numbers(text: str) -> str:
    return f"""regexp_replace({text}, r'"n([^"]*+)"|(")s({_STRING_BODY}")', '$1$2$3')"""


def _normalize_number(number: str) -> str:
    """Format a JSON number like a variant decimal, or as ``0.<digits>e<n>`` if that would be too long."""
    mantissa = f"regexp_extract({number}, '[0-9.]+', 0)"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    scale = rf"length(regexp_extract({number}, r'\.([0-9]+)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)', 1) AS decimal(30, 0)), 0)"
    parts = f"""named_struct(
        'sign', if(startswith({number}, '-'), '-', ''),
        'digits', trim(TRAILING '0' FROM {digits}),
        'point', length({digits}) - {scale} + {exponent})"""
    return f"""transform(array({parts}), n -> CASE
        WHEN n.digits = '' THEN '0'
        WHEN abs(n.point) > 40 THEN concat(n.sign, '0.', n.digits, 'e', n.point)
        WHEN n.point <= 0 THEN concat(n.sign, '0.', repeat('0', int(-n.point)), n.digits)
        WHEN n.point >= length(n.digits) THEN concat(n.sign, rpad(n.digits, int(n.point), '0'))
        ELSE concat(n.sign, overlay(n.digits, '.', int(n.point) + 1, 0)) END)[0]"""
