"""Reading USD to CLP quotes out of landed exchange-rate responses.

The body is parsed once into a VARIANT (``try_parse_json`` gives NULL for text
that is not JSON), and JSON types are read from the variant, so a quote given
as text or a boolean is told apart from a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FACTOR = 0.19      # BRL to USD factor applied to the USD to CLP quote
DEFAULT_FALLBACK = 180.0   # BRL to CLP rate used when no quote can be read

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _parsed(body: Column) -> Column:
    """The body inside an array: one element means that it is one complete JSON document."""
    return F.call_function("try_parse_json", F.concat(F.lit("["), body, F.lit("]")))


def quote_outcome(status: Column, body: Column) -> Column:
    """Why a quote can or cannot be read from one response.

    One of no_response, http_error, not_json, no_serie, empty_serie,
    bad_first_quote or quote; the first that applies wins.
    """
    parsed = _parsed(body)
    documents = F.size(F.call_function("try_variant_get", parsed, F.lit("$"), F.lit("array<variant>")))
    doc_type = F.call_function("schema_of_variant", F.call_function("variant_get", parsed, F.lit("$[0]")))
    serie = F.call_function("variant_get", parsed, F.lit("$[0].serie"))
    serie_type = F.call_function("schema_of_variant", serie)
    serie_len = F.size(F.call_function("try_variant_get", parsed, F.lit("$[0].serie"), F.lit("array<variant>")))
    first_type = F.call_function("schema_of_variant",
                                 F.call_function("variant_get", parsed, F.lit("$[0].serie[0]")))
    valor_type = F.call_function("schema_of_variant",
                                 F.call_function("variant_get", parsed, F.lit("$[0].serie[0].valor")))
    is_object = doc_type.startswith("OBJECT") & (documents == 1)
    return (F.when(status.isNull(), F.lit("no_response"))
            .when((status < 200) | (status > 299), F.lit("http_error"))
            .when(body.isNull() | parsed.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
            .when(serie.isNull() | ~F.coalesce(serie_type.startswith("ARRAY"), F.lit(False)), F.lit("no_serie"))
            .when(serie_len == 0, F.lit("empty_serie"))
            .when(~F.coalesce(first_type.startswith("OBJECT"), F.lit(False)), F.lit("bad_first_quote"))
            .when(~F.coalesce(valor_type.rlike(_NUMBER_TYPES), F.lit(False)), F.lit("bad_first_quote"))
            .otherwise(F.lit("quote")))


def first_quote(status: Column, body: Column) -> Column:
    """The ``valor`` of the first ``serie`` element as DOUBLE, else NULL."""
    parsed = _parsed(body)
    value = F.call_function("try_variant_get", parsed, F.lit("$[0].serie[0].valor"), F.lit("double"))
    return F.when(quote_outcome(status, body) == "quote", value).cast("double")


def has_series(status: Column, body: Column) -> Column:
    """True for a successful response whose body is one JSON object with a non-empty ``serie`` array."""
    return quote_outcome(status, body).isin("quote", "bad_first_quote")


def series_elements(body: Column) -> Column:
    """The elements of ``serie``, as an array of variants."""
    return F.call_function("try_variant_get", _parsed(body), F.lit("$[0].serie"), F.lit("array<variant>"))


def element_quote(element: Column) -> Column:
    """The ``valor`` of one element when it is a JSON number, else NULL."""
    kind = F.call_function("schema_of_variant", F.call_function("variant_get", element, F.lit("$.valor")))
    value = F.call_function("try_variant_get", element, F.lit("$.valor"), F.lit("double"))
    return F.when(kind.rlike(_NUMBER_TYPES), value)


def quote_day(element: Column) -> Column:
    """The date that the ``fecha`` text of one element begins with, else NULL."""
    kind = F.call_function("schema_of_variant", F.call_function("variant_get", element, F.lit("$.fecha")))
    text = F.call_function("try_variant_get", element, F.lit("$.fecha"), F.lit("string"))
    return F.when((kind == "STRING") & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10)).try_cast("date")


def cross_rate(quote: Column, factor: float = DEFAULT_FACTOR) -> Column:
    """BRL to CLP rate: the USD to CLP quote times the BRL to USD factor."""
    return quote * F.lit(float(factor))


def rate_or_fallback(quote: Column, factor: float = DEFAULT_FACTOR,
                     fallback: float = DEFAULT_FALLBACK) -> Column:
    """The cross rate, or the fallback (already BRL to CLP) when no quote."""
    return F.when(quote.isNotNull(), cross_rate(quote, factor)).otherwise(F.lit(float(fallback)))
