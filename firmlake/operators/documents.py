"""Extract JSON documents from the file content in upload notifications.

Blank content yields no documents, a JSON array yields one per element, and anything else yields
one. Arrays are split into element strings that are parsed independently, so an unparseable element
does not affect the others and a file may exceed the VARIANT size limit.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from firmlake.functions.json_values import JSON_STRING_PATTERN, parse_document

UPLOAD_KEYS = ["upload_id", "file_name"]

_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_ARRAY_START_PATTERN = r"\A[ \t\r\n]*+\["
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
# Matches content that Spark's JSON parser would alter: it unquotes string elements, which could
# then be mistaken for objects, and it rounds decimals to doubles.
_LOSSY_PARSE_PATTERN = (
    r'[\[,:](?:(?<!:)\s*+"\s*+[{\\]|\s*+(?:-?(?=[0-9]*+\.)[0-9.]{17}|[-0-9.]++[eE]))'
)
_TOKEN_PATTERN = rf'(?:[^"\[\]{{}},]++|{JSON_STRING_PATTERN})++|.'


@cache
def _extract_document_texts() -> Column:
    """Return an array of the document strings in ``content``, or null if it is blank."""
    content = col("content")
    fast_path = when(
        ~content.rlike(_LOSSY_PARSE_PATTERN),
        from_json(content, "array<string>", _STRICT_JSON_OPTIONS),
    )
    elements = coalesce(
        fast_path, when(_is_well_formed(content), _split_json_array(content))
    )
    return coalesce(
        when(content.rlike(_ARRAY_START_PATTERN), elements),
        when(~content.rlike(_BLANK_PATTERN), array(content)),
    )


def split_documents(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per document, with ``doc_no``, ``text`` and ``document``.

    ``document`` is a VARIANT, or null if the text cannot be parsed.
    """
    passthrough_cols = files.drop("content").columns
    texts = posexplode(_extract_document_texts()).alias("doc_no", "text")
    return (
        files.select(*passthrough_cols, texts)
        .withColumn("doc_no", col("doc_no") + 1)
        .withColumn("document", parse_document(col("text")))
    )


def extract_json_objects(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one ``text`` row per well-formed JSON object, regardless of size."""
    texts = explode(_extract_document_texts()).alias("text")
    documents = files.select(*files.drop("content").columns, texts)
    return documents.filter(
        col("text").rlike(_OBJECT_START_PATTERN) & _is_well_formed(col("text"))
    )


def _is_well_formed(content: Column) -> Column:
    """Return whether ``content`` is a well-formed JSON object or array.

    The content is wrapped in a field that the parser skips, which validates syntax without building
    the value. The trailing sentinel field is only reached if the content is one complete value.
    """
    wrapped = concat(lit('{"skipped":[{"value":'), content, lit('}],"reached":true}'))
    parsed = from_json(
        wrapped, "reached boolean", _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS
    )
    return parsed.reached & content.rlike(r"[\]}][ \t\r\n]*+\z")


def _split_json_array(json_array: Column) -> Column:
    """Split a well-formed JSON array into verbatim element strings, with no nesting limit."""

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = state.depth + depth_delta
        position = state.position + 1
        is_delimiter = (state.depth + depth == 1) | ((depth == 1) & (token == ","))
        split_points = when(is_delimiter, array_append(state.cuts, position)).otherwise(
            state.cuts
        )
        return struct(
            depth.alias("depth"), position.alias("position"), split_points.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_elements(state: Column) -> Column:
            def extract_text(end: Column, index: Column) -> Column:
                start = get(state.cuts, index) + 1
                raw_text = array_join(F.slice(tokens, start, end - start), "")
                return btrim(raw_text, lit(" \t\r\n"))

            return transform(
                F.slice(state.cuts, 2, array_size(state.cuts)), extract_text
            )

        initial_state = expr(
            "struct(0 AS depth, 0 AS position, CAST(array() AS array<int>) AS cuts)"
        )
        return aggregate(tokens, initial_state, scan_token, extract_elements)

    # Bind the tokens to a lambda argument so the regex runs once rather than on every reference.
    return get(
        transform(
            array(regexp_extract_all(json_array, lit(_TOKEN_PATTERN), 0)), split_tokens
        ),
        0,
    )
