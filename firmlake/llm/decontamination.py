"""Finding benchmark items in documents, also when their numbers, names or units were changed.

Both sides are reduced to *templates*: lower-case words, with typed placeholders in those *slots*.
A slot may span several words, so "Mary Jane" can stand for "Tom" and "twenty-five" for "3". Windows
of the templates are joined by hash. A document then counts as a re-parameterised item only if it
fills the slots consistently; a window with the very same words always counts.

Everything is built-in expressions. Documents stream past the benchmark's windows, and only the
hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firmlake.llm.frames import (
    typed_column,
    select_id_and_text,
    require_positive,
    pack_row,
)
from firmlake.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
VERBATIM, TEMPLATE = "verbatim", "template"
MAX_BROADCAST_BYTES = 256 << 20

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft
    foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce
    ounces lb lbs pound pounds ml l liter liters litre litres cup cups gallon gallons ms sec second
    seconds min minute minutes h hour hours day days week weeks month months year years $ € £ ¥ usd
    eur cent cents dollar dollars euro euros yen % percent degree degrees
""".split()
# Words that are capitalised because they open a sentence, not because they name something.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute does each every find for from given he
    her his how i if in is it its let no of on or she so solve suppose that the their then there
    these they this to we what when where which while who why with you
""".split()

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*|\p{N}(?:[\p{N}.,]*\p{N})?|[\p{Sc}%]"
_WINDOWS_PER_SEGMENT = 256
_BYTES_PER_STORED_WORD = 48


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_item_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row: its id, whether it is ``contaminated``, and its best match if so.

    That is the ``item_id`` of the benchmark (item_id, text) with the most matching windows in one
    place, the kind of ``match`` (verbatim or template), and the number of those windows. A window
    that several items have is credited to the least of them.

    Case and punctuation are ignored. An item shorter than ``window`` must occur whole, and one
    shorter than ``min_item_words`` is ignored, since clean prose would contain it. Null and empty
    texts, and all texts under an empty benchmark, are clean. Each row is judged by its own text,
    whether its id is null or repeated.
    """
    texts = _with_row_key(select_id_and_text(docs, id_col, text_col))
    matches = _find_best_matches(texts, benchmark, window, min_item_words)
    return texts.join(matches, "owner", "left").select(
        col("owner.id").alias(id_col),
        col("match").isNotNull().alias("contaminated"),
        "item_id",
        "match",
        coalesce("n_windows", lit(0)).alias("n_windows"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_item_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean."""
    texts = _with_row_key(select_id_and_text(docs, id_col, text_col))
    # Once stored, the matches are broadcast if they prove few, and no text is shuffled.
    matches = materialize(
        _find_best_matches(texts, benchmark, window, min_item_words).select("owner")
    )
    owner = _row_key(typed_column(id_col, "long"), typed_column(text_col, "string"))
    return (
        docs.select(pack_row(docs), owner)
        .join(matches, "owner", "left_anti")
        .select("row.*")
    )


def with_template(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with the lower-case ``words`` of their text, its ``template`` and its ``values``.

    The last two are aligned. Consecutive words of one type are one slot, which is ``<name>`` in the
    template and ``<name>mary_jane<name>`` among the values. Columns of these names are replaced.
    """

    def slot_or_word(token: Column, word: Column) -> Column:
        def enclosed(slot: str) -> Column:
            return concat(lit(slot), word, lit(slot))

        numeral = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        capitalised = F.ascii(token) != F.ascii(word)
        return (
            when(numeral, enclosed(NUMBER))
            .when(word.isin(UNIT_WORDS), enclosed(UNIT))
            .when(
                (token != word) & capitalised & ~word.isin(SENTENCE_OPENERS),
                enclosed(NAME),
            )
            .otherwise(word)
        )

    def pieces(line: Column) -> Column:
        return when(F.size("words") > 0, split(line, " ")).otherwise(col("words"))

    text = coalesce(typed_column(text_col, "string"), lit(""))
    line = concat_ws(" ", zip_with("values", "words", slot_or_word))
    return (
        rows.withColumn("values", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("values", lambda token: lower(token)))
        .withColumn("values", regexp_replace(line, r"<(\w+)> <\1>", "_"))
        .withColumn("template", pieces(regexp_replace("values", ">[^ ]+", ">")))
        .withColumn("values", pieces(col("values")))
    )


def _row_key(number: Column, text: Column) -> Column:
    """What tells rows apart even if their ids are null or repeated."""
    return struct(number.alias("id"), xxhash64(text).alias("text_hash")).alias("owner")


def _with_row_key(texts: DataFrame) -> DataFrame:
    return texts.select(_row_key(col("id"), col("text")), "text")


def _is_slot(template_word: Column) -> Column:
    return template_word.isin(NUMBER, NAME, UNIT)


def _explode_token_positions(texts: DataFrame, window: int) -> DataFrame:
    """A row per word (``verbatim``) and per template word, with its ``start`` among those.

    It lies ``at`` a place in a segment of that ``pattern``. Segments overlap by a window, and keep
    the rows narrow however long the text is.
    """

    def segments(verbatim: bool, pattern: Column, values: Column) -> Column:
        def segment(first: Column) -> Column:
            return struct(
                lit(verbatim).alias("verbatim"),
                F.size(pattern).alias("length"),
                first.alias("first"),
                F.slice(pattern, first + 1, _WINDOWS_PER_SEGMENT + window - 1).alias(
                    "pattern"
                ),
                F.slice(values, first + 1, _WINDOWS_PER_SEGMENT + window - 1).alias(
                    "values"
                ),
            )

        firsts = sequence(lit(0), F.size(pattern), lit(_WINDOWS_PER_SEGMENT))
        return transform(firsts, segment)

    of_words = segments(True, col("words"), array().cast("array<string>"))
    of_template = segments(False, col("template"), col("values"))
    last = greatest(lit(1), F.least(F.size("pattern"), lit(_WINDOWS_PER_SEGMENT)))
    return (
        with_template(texts)
        .select("owner", inline(concat(of_words, of_template)))
        .withColumn("at", explode(sequence(lit(1), last)))
        .withColumn("start", col("first") + col("at"))
    )


def _slice_window(of: str, size: Column | int) -> Column:
    return F.slice(of, col("at"), size)


def _window_hash(size: Column | int) -> Column:
    return xxhash64("verbatim", _slice_window("pattern", size))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_words: int
) -> DataFrame:
    """The distinct windows of the items' words and of their templates, each under its ``key``."""
    size = F.least("length", lit(window))
    windows = (
        _explode_token_positions(
            _with_row_key(select_id_and_text(benchmark, "item_id", "text")), window
        )
        .filter(col("length") >= min_item_words)
        .filter(col("start") + size - 1 <= col("length"))
        .select(
            _window_hash(size).alias("key"),
            col("owner").alias("item"),
            col("start").alias("item_start"),
            _slice_window("pattern", size).alias("item_pattern"),
            _slice_window("values", size).alias("item_values"),
        )
    )
    # A template that is mostly slots would fit any table of figures or list of names.
    telling = 2 * F.size(F.filter("item_pattern", _is_slot)) <= F.size("item_pattern")
    repetitions = transform(
        "item_values", lambda value: array_position("item_values", value)
    )
    least = F.min(struct("item", "item_start", "item_pattern", "item_values")).alias(
        "least"
    )
    return (
        windows.filter(telling)
        .groupBy("key", repetitions)
        .agg(least)
        .select("key", "least.*")
    )


def _build_document_windows(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    return (
        _explode_token_positions(texts, max(sizes))
        .withColumn("key", explode(array(*map(_window_hash, sizes))))
        .select(
            "owner",
            "verbatim",
            "start",
            "key",
            _slice_window("values", max(sizes)).alias("values"),
        )
    )


def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    """(owner, item_id, match, n_windows) for the contaminated rows."""
    require_positive(window=window, min_item_words=min_words)
    items = materialize(_build_benchmark_windows(benchmark, window, min_words))
    size = F.size("item_pattern")
    words = concat_ws("", "item_pattern", "item_values")
    stored = size * _BYTES_PER_STORED_WORD + octet_length(words)
    bytes_by_size = dict(items.groupBy(size).agg(F.sum(stored)).collect())
    if sum(bytes_by_size.values()) <= MAX_BROADCAST_BYTES:
        items = broadcast(items)

    aligned = arrays_zip(
        col("item_pattern").alias("type"),
        col("item_values").alias("was"),
        F.slice("values", 1, size).alias("now"),
    )
    slots = F.filter(aligned, lambda word: _is_slot(word.type))
    places = (
        _build_document_windows(texts, sorted(bytes_by_size) or [window])
        .join(items, "key")
        .groupBy("owner", "item", "verbatim", col("start") - col("item_start"))
        .agg(
            F.size(collect_set("start")).cast("long").alias("n_windows"),
            array_distinct(flatten(collect_set(slots))).alias("slots"),
        )
    )
    best = F.min(
        struct(-col("n_windows"), ~col("verbatim"), "item", "verbatim", "n_windows")
    )
    return (
        places.filter(col("verbatim") | _is_consistent_substitution(col("slots")))
        .groupBy("owner")
        .agg(best.alias("best"))
        .select(
            "owner",
            col("best.item.id").alias("item_id"),
            when(col("best.verbatim"), VERBATIM).otherwise(TEMPLATE).alias("match"),
            "best.n_windows",
        )
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Whether some value changed, equal ones stayed alike, and unlike names stayed different."""

    def agree(one: Column, other: Column) -> Column:
        merged_names = (one.type == NAME) & (one.now == other.now)
        return (
            when(one.was == other.was, _is_containment_match(one.now, other.now))
            .when(merged_names, _is_containment_match(one.was, other.was))
            .otherwise(True)
        )

    changed = F.filter(slots, lambda slot: slot.was != slot.now)
    agreeing = forall(
        changed, lambda one: forall(slots, lambda other: agree(one, other))
    )
    return (F.size(changed) > 0) & agreeing


def _is_containment_match(*values: Column) -> Column:
    """Whether one of two values holds the other's words, as "Mary Jane" does "Mary"."""
    one, other = (regexp_replace(value, r"<\w+>", "_") for value in values)
    return one.contains(other) | other.contains(one)
