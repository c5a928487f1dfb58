"""SQL expressions for splitting strings, parsing addresses and generating surrogate keys."""

from tiffin.functions.numbers import parse_integer

MAX_NAME_LENGTH = 255


def split_part(text: str, separator: str, position: int) -> str:
    """Split on a separator and return the part at the 1-based ``position``; null if there are too few parts."""
    return f"try_element_at(split({text}, '{separator}', {position + 1}), {position})"


def to_address(text: str) -> str:
    """Parse an address like ``'Тамивая, 5, кв. 12'`` into a struct of street, house and flat; null if any is invalid.

    The flat number follows a four-character prefix. Parts after the third are ignored.
    """
    parsed = f"""transform(array(split({text}, ',', 4)), pieces -> named_struct(
        'street_name', pieces[0],
        'house_num', {parse_integer("get(pieces, 1)", "smallint")},
        'flat_num', {parse_integer("substr(get(pieces, 2), 5)", "smallint")}))"""
    return f"""get(filter({parsed}, parts -> length(parts.street_name) <= {MAX_NAME_LENGTH}
        AND parts.house_num IS NOT NULL AND parts.flat_num IS NOT NULL), 0)"""


def surrogate_key(*parts: str) -> str:
    """Hash a natural key into a 128-bit surrogate key; null if any part is null.

    The result depends only on the natural key, so it is stable across reloads and needs no lookup.
    A 64-bit hash is too small: collisions become likely at a few billion keys.
    """
    length_prefixed = ", ".join(
        f"octet_length(cast({part} AS string)), ':', cast({part} AS string)"
        for part in parts
    )
    return f"unhex(md5(concat({length_prefixed})))"
