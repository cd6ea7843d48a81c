"""Column expressions that read the JSON documents the corpus stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of a parser document that the chunker reads.
PARSED_DOC_SCHEMA = "document struct<elements: array<struct<id: string, type: string, content: string>>>"

# The same document with its elements still as text.
_RAW_ELEMENTS_SCHEMA = "document struct<elements: array<string>>"
_ELEMENT_SCHEMA = "id string, type string, content string"

# The parts of a served response that hold the answer text.
RESPONSE_SCHEMA = "output array<struct<type: string, role: string, content: array<struct<type: string, text: string>>>>"

# The parts of a served request that hold the conversation.
REQUEST_SCHEMA = (
    "input array<struct<role: string, content: string>>, "
    "custom_inputs struct<session_id: string, request_id: string>"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(col: Column | str) -> Column:
    """True when the whole text is one JSON object; false for null, arrays, scalars, broken text and text after the object.

    The readers stop behind the first value, so the text is also read as a member of a larger object.
    """
    around = F.concat(F.lit('{"text":'), _c(col), F.lit(',"end":0}'))
    whole = F.json_object_keys(around) == F.array(F.lit("text"), F.lit("end"))
    return F.coalesce(F.json_object_keys(_c(col)).isNotNull() & whole, F.lit(False))


def parse_document(col: Column | str) -> Column:
    """Parser document struct; null unless the text is a JSON object."""
    return F.when(is_json_object(col), F.from_json(_c(col), PARSED_DOC_SCHEMA))


def document_elements(col: Column | str) -> Column:
    """Elements of a parser document; null when the text is not a JSON object or has no array of elements.

    One item that is not an object makes the typed reader give up on the array.
    Then each item is read by itself, and only such items come out empty.
    """
    raw = F.when(is_json_object(col), F.from_json(_c(col), _RAW_ELEMENTS_SCHEMA))["document"]["elements"]
    single = F.transform(raw, lambda item: F.from_json(item, _ELEMENT_SCHEMA))
    return F.coalesce(parse_document(col)["document"]["elements"], single)


def parse_response(col: Column | str) -> Column:
    """Served response struct; null unless the text is a JSON object."""
    return F.when(is_json_object(col), F.from_json(_c(col), RESPONSE_SCHEMA))


def answer_text(response: Column | str) -> Column:
    """Text of the first content part of the first output item; null when absent or unreadable."""
    parsed = parse_response(response)
    return F.try_element_at(F.try_element_at(parsed["output"], F.lit(1))["content"], F.lit(1))["text"]


def output_item_count(response: Column | str) -> Column:
    """Number of output items of a readable response."""
    return F.size(parse_response(response)["output"])


def last_user_question(request: Column | str) -> Column:
    """Content of the last input message whose role is 'user'; null when the request is unreadable."""
    parsed = F.when(is_json_object(request), F.from_json(_c(request), REQUEST_SCHEMA))
    users = F.filter(parsed["input"], lambda m: m["role"] == F.lit("user"))
    return F.try_element_at(users, F.lit(-1))["content"]
