"""Field counts for batches of JSON documents stored in the ``text`` column.

Each function is a map-side partial aggregation, so tasks emit only counts.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# JSON value types. A long is a number written without a fraction or exponent.
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "long",
    float: "double",
}
_SCALARS = {str, bool, int, float}
_TOKEN_PATTERN = r'("(?:[^"\\]|\\.)*")(\s*:)?|[\[\]{}]|[^\s,\[\]{}]+'


def count_kinds(batches: Batches) -> Batches:
    """Count values per (field_path, kind) and record each pair's earliest ``modified_at``."""
    for batch in batches:
        counts, first_seen = Counter(), []
        for document in batch.sort_by("modified_at").to_pylist():
            counts.update(_typed_paths(document["text"], "[]"))
            first_seen += [document["modified_at"]] * (len(counts) - len(first_seen))
        yield from _as_batch(
            (
                _sanitize_surrogates(path),
                JSON_TYPE_NAMES.get(value_type, ""),
                count,
                first_seen_at,
            )
            for ((path, value_type), count), first_seen_at in zip(
                counts.items(), first_seen
            )
        )


def count_deliveries(batches: Batches) -> Batches:
    """Count documents with a scalar value per (feed, field_path). Paths omit array markers."""
    for batch in batches:
        counts_by_feed: dict[str, Counter] = {}
        for document in batch.to_pylist():
            typed_paths = _typed_paths(document["text"], "")
            path_counts = counts_by_feed.setdefault(document["feed"], Counter())
            path_counts.update(
                {path for path, value_type in typed_paths if value_type in _SCALARS}
            )
        yield from _as_batch(
            (feed, _sanitize_surrogates(path), count)
            for feed, path_counts in counts_by_feed.items()
            for path, count in path_counts.items()
        )


def _typed_paths(text: str, array_suffix: str) -> Iterable[tuple[str, type]]:
    """Return a (path, type) pair for every value in a well-formed JSON object.

    Paths are dot-separated keys, with ``array_suffix`` appended for array elements. Only types are
    needed, so integers are never converted and can be arbitrarily long.
    """
    try:
        document, _ = json.JSONDecoder(parse_int=len).raw_decode(text, text.index("{"))
    except RecursionError:
        return _typed_paths_by_tokens(text, array_suffix)
    queue = list(document.items())
    for path, value in queue:
        if type(value) is dict:
            queue += [(f"{path}.{key}", member) for key, member in value.items()]
        elif type(value) is list:
            queue += zip(repeat(path + array_suffix), value)
    return [(path, type(value)) for path, value in queue]


def _typed_paths_by_tokens(text: str, array_suffix: str) -> Iterator[tuple[str, type]]:
    """Yield (path, type) pairs without recursion, for objects nested too deeply for the parser."""
    # Stack of open containers: an object's member path prefix, or an array's element path.
    prefixes, key = [""], ""
    for token in re.compile(_TOKEN_PATTERN).finditer(text, text.index("{") + 1):
        if token[2]:
            key = json.loads(token[1])
        elif token[0] in ("]", "}"):
            prefixes.pop()
            if not prefixes:
                return
        else:
            path, key = prefixes[-1] + key, ""
            value_type = type(
                json.loads(
                    {"{": "{}", "[": "[]"}.get(token[0], token[0]), parse_int=len
                )
            )
            yield path, value_type
            if value_type in (dict, list):
                prefixes.append(path + ("." if value_type is dict else array_suffix))


def _sanitize_surrogates(path: str) -> str:
    """Replace lone surrogates, which escaped JSON keys can contain but UTF-8 columns cannot."""
    return path.encode(errors="replace").decode()


def _as_batch(rows: Iterable[tuple]) -> Batches:
    columns = [pa.array(column) for column in zip(*rows)]
    if columns:
        yield pa.record_batch(
            columns, names=[str(index) for index in range(len(columns))]
        )
