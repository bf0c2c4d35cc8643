"""JSON handling for the out-of-stock feed: validating, exploding and reading records.

A response *succeeds* when its HTTP status is 200 and its body is a JSON array (an
empty array included). Everything else fails with one of three reasons:

* ``no_response`` - no answer came (status is NULL);
* ``http_error``  - any status other than 200;
* ``bad_body``    - status 200 but the body is NULL, truncated or otherwise invalid
  JSON, or JSON that is not an array (an object, ``null``, a number).

Records stay JSON text so fields the loader does not know survive untouched; fields
are typed only on request (``product_id``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failure reasons, in the order they are tested.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
# A good answer whose requested day can't be read, so that it has no place in the store.
BAD_DAY = "bad_day"

# The record field that names the product; the key is matched with its exact case.
PRODUCT_KEY = "Product_id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _elements(body: Column | str, element: str) -> Column:
    """The elements of ``body`` if it is exactly one JSON array by the strict grammar, else NULL.

    The body is read as the first of two elements of an outer array, whose second one holds
    the body's hash. Text after a complete array would hide or change it.
    """
    text = _col(body)
    mark = F.xxhash64(text).cast("string")
    outer = F.from_json(
        F.concat(F.lit("["), text, F.lit(",["), mark, F.lit("]]")),
        f"array<array<{element}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(F.get(F.get(outer, F.lit(1)), F.lit(0)).cast("string") == mark, F.get(outer, F.lit(0)))


def array_length(body: Column | str) -> Column:
    """Number of elements when ``body`` is exactly one JSON array, else NULL."""
    return F.array_size(_elements(body, "string"))


def _as_json(text: Column) -> Column:
    """JSON text of an element that was read as a plain string."""
    quoted = F.to_json(F.array(text))
    plain = text.rlike(r"^(\{.*\}|\[.*\]|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false)$")
    return F.when(text.isNull(), F.lit("null")).when(plain, text).otherwise(F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def _finite(element: Column, body: Column) -> Column:
    """Numbers too large for a double are read as the text ``Infinity``; write them as a number again."""
    again = F.replace(F.replace(element, F.lit('"Infinity"'), F.lit("1e999")), F.lit('"-Infinity"'), F.lit("-1e999"))
    return F.when(F.contains(element, F.lit("Infinity")) & ~F.contains(body, F.lit("Infinity")), again).otherwise(element)


def failure_reason(status: Column | str, length: Column | str) -> Column:
    """Why a response failed, or NULL when it succeeded; ``length`` is its body's ``array_length``."""
    s = _col(status)
    return (
        F.when(s.isNull(), F.lit(NO_RESPONSE))
        .when(s != F.lit(200), F.lit(HTTP_ERROR))
        .when(_col(length).isNull(), F.lit(BAD_BODY))
    )


def parse_records(body: Column | str) -> Column:
    """The array's elements as JSON text, in order, repeats and all fields kept.

    Strings keep their quotes and decimals their digits. Objects that repeat a key have no
    typed form; an array that holds one is read as plain text.
    """
    typed = F.transform(_elements(body, "variant"), lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    return F.transform(F.coalesce(typed, F.transform(_elements(body, "string"), _as_json)), lambda e: _finite(e, _col(body)))


def element_text(pos: Column | str, element: Column | str) -> Column:
    """An exploded element's JSON text; a JSON ``null`` element is the text ``null``.

    Parsing yields SQL NULL for a ``null`` element, so it is written back as text
    wherever the element exists (``pos`` is set).
    """
    return F.when(_col(pos).isNotNull(), F.coalesce(_col(element), F.lit("null")))


def product_id(record: Column | str, key: str = PRODUCT_KEY) -> Column:
    """The record's product id as ``bigint``.

    Accepts a JSON integer or a string holding one; a missing key, ``null``, a
    fraction, other text or a nested value gives NULL, as does a differently cased
    key such as ``product_id``.
    """
    raw = F.get_json_object(_col(record), f"$.{key}")
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object, writing NULL values as JSON ``null``."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
