"""Locating the record array inside an API response body, whatever its envelope.

The rule: a top-level array is the records; in an object, the first of the entity's own name,
``data``, ``rows``, ``result``, ``items``, ``list`` whose value is an array (an empty one counts);
failing those, the first array-valued key in document order; otherwise there are no records.
Only the top level is searched.

All of it works on the body's text. A body is never turned into a variant as a whole, as a variant
ends at 128 MiB while a body may be of any size that fits a row. JSON path results under a wildcard keep the
quotes of strings, which is how a text that merely looks like an array is told from one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope keys tried, in this order, after the entity's own name.
PREFERRED_ENVELOPE_KEYS = ("data", "rows", "result", "items", "list")
# JSON as the standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(body) -> Column:
    """True when the text is one JSON document; keys may repeat."""
    # The body becomes the first of two elements. The second is its own checksum, so no body can hold it, and
    # whatever ends the array early or adds an element is noticed.
    b = _col(body)
    pair = F.from_json(F.concat(F.lit("["), b, F.lit(',"'), F.sha1(b), F.lit('"]')), "array<string>", STRICT)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def value_text(body, key) -> Column:
    """JSON text of a top-level value, strings in quotes; null when the key is absent."""
    b, k = _col(body), _col(key)
    found = F.call_function("get_json_object", F.concat(F.lit("["), b, F.lit("]")),
                            F.concat(F.lit("$[*]['"), k, F.lit("']")))
    # A path cannot name these keys. Their strings come without quotes.
    return F.when(k.rlike("['?]"), F.try_element_at(F.from_json(b, "map<string,string>"), k)).otherwise(found)


def is_array_body(body) -> Column:
    """True when the (valid JSON) body is a top-level array."""
    return _col(body).rlike(r"^\s*\[")


def record_array(body, entity) -> Column:
    """The record array as ``struct<key, text>``: its key (``array`` for a bare array body) and its JSON text;
    null if there is none."""
    b = _col(body)
    keys = F.json_object_keys(b)
    preferred = F.array(_col(entity).cast("string"), *[F.lit(k) for k in PREFERRED_ENVELOPE_KEYS])

    def first_array(candidates: Column) -> Column:
        values = F.transform(candidates, lambda k: F.struct(k.alias("key"), value_text(b, k).alias("text")))
        return F.try_element_at(F.filter(values, lambda x: x["text"].startswith("[")), F.lit(1))

    whole = F.struct(F.lit("array").alias("key"), F.get_json_object(b, "$").alias("text"))
    return F.when(is_array_body(b), whole).otherwise(
        F.coalesce(first_array(F.array_intersect(preferred, keys)), first_array(keys)))


def split_array(array_text) -> Column:
    """Elements of a JSON array as text; strings lose their quotes."""
    return F.from_json(_col(array_text), "array<string>")


def element_texts(array_text, raw=None) -> Column:
    """Elements of a JSON array as compact JSON text in document field order.

    Objects and arrays keep their field order; scalars are written as JSON (strings quoted, JSON null as
    ``null``). ``raw`` is the result of ``split_array`` where the caller has it. If the elements all
    look like objects and fill the text, none was a string, and they are returned as they are. Otherwise every element's
    type decides.
    """
    a = _col(array_text)
    raw = split_array(a) if raw is None else _col(raw)
    filled = F.aggregate(raw, F.lit(1).cast("long"), lambda n, x: n + 1 + F.length(x))
    objects = F.forall(raw, lambda x: x.startswith("{")) & (filled == F.length(a))

    def pick(text: Column, value: Column) -> Column:
        as_json = F.to_json(value)
        return F.when(F.substring(as_json, 1, 1).isin("{", "["), text).otherwise(F.coalesce(as_json, F.lit("null")))

    # An element that repeats a key has no variant; then the texts have to do.
    typed = F.coalesce(F.zip_with(raw, F.from_json(a, "array<variant>"), pick), raw)
    return F.when(F.coalesce(objects, F.lit(False)), raw).otherwise(typed)


def canonical_json(text) -> Column:
    """JSON text normalised for comparison as a JSON value: sorted keys, compact, numbers by value."""
    return F.to_json(F.try_parse_json(_col(text)))
