"""Exact edit-distance self-join that avoids an all-pairs comparison within each group.

If a string is split into ``max_edits + 1`` segments, any ``max_edits`` edits leave at least one
segment intact near its original position (Li et al., "Pass-Join", 2011), so segments can serve as
blocking keys. Real names share segments such as a brand or a legal form, so oversized blocks are
split recursively on the remaining characters until every block is cheap to verify.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from firmlake.operators.skew import salted_join, get_shuffle_partitions
from firmlake.operators.union import union_all
from firmlake.scratch import materialize

COMPARISONS_PER_TEXT = 50
# Pairs are generated in tiles of roughly TILE_ROWS x TILE_ROWS rows.
TILE_ROWS = 500


def find_similar_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Find all pairs of rows with equal ``keys`` and an edit distance of at most ``max_edits``.

    Returns the keys, ``{id_col}_a`` < ``{id_col}_b`` and ``edits``, the Levenshtein distance over
    code points. Texts are deduplicated before the search. The IDs of each text are chunked on both
    sides of the join and the chunk pairs are distributed across tasks, so a very frequent text
    does not cause skew.
    """
    records = _materialize_keyed_texts(df, keys, id_col, text_col)
    texts = materialize(records.groupBy(*keys, "text").count())
    exact_matches = texts.filter("count > 1").selectExpr(
        *keys, "text", "text AS other_text", "0 AS edits"
    )
    matches = _find_similar_texts(texts.drop("count"), keys, max_edits).unionByName(
        exact_matches
    )
    chunks = materialize(
        salted_join(records, texts, [*keys, "text"])
        .withColumn("part", pmod(xxhash64("id"), ceil(col("count") / TILE_ROWS)))
        .groupBy(*keys, "text", "part")
        .agg(collect_list("id").alias("ids"))
    )
    other_chunks = chunks.toDF(*keys, "other_text", "other_part", "other_ids")
    return (
        matches.join(chunks.drop("ids"), [*keys, "text"])
        .join(other_chunks.drop("other_ids"), [*keys, "other_text"])
        .join(chunks, [*keys, "text", "part"])
        .join(other_chunks, [*keys, "other_text", "other_part"])
        .repartition(
            get_shuffle_partitions(df),
            *keys,
            "text",
            "part",
            "other_text",
            "other_part",
        )
        .withColumn("id", explode("ids"))
        .withColumn("other_id", explode("other_ids"))
        .filter("edits > 0 OR id < other_id")
        .select(
            least("id", "other_id").alias(f"{id_col}_a"),
            greatest("id", "other_id").alias(f"{id_col}_b"),
            *keys,
            "edits",
        )
    )


def build_similarity_edges(
    df: DataFrame, keys: Sequence[str], id_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Build an edge list of IDs with the same connected components as ``find_similar_pairs``.

    Rows with identical text link to a single representative rather than to each other, which
    avoids a quadratic number of edges.
    """
    records = _materialize_keyed_texts(df, keys, id_col, text_col)
    texts = materialize(
        records.groupBy(*keys, "text").agg(F.min("id").alias("first_id"))
    )
    other_texts = texts.withColumnsRenamed({"first_id": "id", "text": "other_text"})
    fuzzy_edges = (
        _find_similar_texts(texts.drop("first_id"), keys, max_edits)
        .join(texts, [*keys, "text"])
        .join(other_texts, [*keys, "other_text"])
    )
    exact_edges = salted_join(records, texts, [*keys, "text"])
    return union_all(
        edges.select("id", "first_id") for edges in (fuzzy_edges, exact_edges)
    )


def _materialize_keyed_texts(
    df: DataFrame, keys: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    return materialize(
        df.select(*keys, id_col, text_col).toDF(*keys, "id", "text").dropna()
    )


def _find_similar_texts(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    return (
        generate_candidate_pairs(texts, keys, max_edits)
        .withColumn("edits", levenshtein("text", "other_text", max_edits))
        .filter("edits >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Generate candidate pairs of distinct texts, including every pair within ``max_edits``.

    Each pair appears in one direction only, but may be duplicated. A block contains indexed texts
    of one length and probe texts that are ``gap`` characters longer. It is split as long as it
    needs more than ``comparisons_per_text`` comparisons per text. This setting trades passes for
    comparisons and does not affect which matches are found.
    """
    # Emit each text once as an index entry (null gap) and once as a probe for each length gap.
    gaps = array_prepend(sequence(lit(0), lit(max_edits)), lit(None))
    entries = (
        texts.withColumn("gap", explode(gaps))
        .withColumn("rest", col("text"))
        .withColumn("block", xxhash64(*keys, _block_length()))
    )
    n_indexed = count_if(col("gap").isNull())
    n_probes = count("gap")
    has_pairs = (
        (n_indexed > 0)
        & (n_probes > 0)
        & (F.min(xxhash64("text")) < F.max(xxhash64("text")))
    )
    can_split = F.min(length("rest")) > max_edits
    should_split = can_split & (
        n_indexed * n_probes > (n_indexed + n_probes) * comparisons_per_text
    )
    pairs = []
    while True:
        entries = _split_blocks(entries, max_edits)
        blocks = entries.groupBy("block").agg(
            when(has_pairs, should_split).alias("crowded"),
            ceil(n_indexed / TILE_ROWS).alias("parts"),
        )
        entries = materialize(salted_join(entries, blocks.dropna(), ["block"]))
        pairs.append(_pair_within_blocks(entries.filter(~col("crowded")), keys))
        entries = entries.filter("crowded").drop("crowded", "parts")
        if entries.isEmpty():
            return union_all(pairs)


def _block_length() -> Column:
    """Return the remaining length of a block's indexed (shorter) texts."""
    return length("rest") - zeroifnull("gap")


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-block per segment and remove that segment from ``rest``."""
    segment = col("segment")
    shift = col("shift")
    rest = col("rest")
    # At least one intact segment is preceded by as many edits as segments, which bounds its shift.
    is_valid_shift = (F.abs(shift) <= segment) & (
        F.abs(col("gap") - shift) <= max_edits - segment
    )
    start = floor(_block_length() * segment / (max_edits + 1)).cast("int") + shift
    end = floor(_block_length() * (segment + 1) / (max_edits + 1)).cast("int") + shift
    return (
        entries.withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(lit(-max_edits), lit(max_edits))))
        .filter(when(col("gap").isNull(), shift == 0).otherwise(is_valid_shift))
        .filter((start >= 0) & (end <= length(rest)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", segment, rest.substr(start + 1, end - start)
                ),
                "rest": concat(left(rest, start), substr(rest, end + 1)),
            }
        )
        .drop("segment", "shift")
    )


def _pair_within_blocks(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair texts within each block, salting the join so unsplittable blocks run in parallel."""
    text = col("text")
    other_text = col("other_text")
    indexed = entries.filter(col("gap").isNull()).select(
        "block", *keys, text, pmod(xxhash64(text), "parts").alias("part")
    )
    all_salts = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    probes = entries.dropna(subset="gap").select(
        "block", *keys, text.alias("other_text"), all_salts
    )
    is_ordered = (length(text) < length(other_text)) | (text < other_text)
    return (
        indexed.join(probes, ["block", "part", *keys])
        .filter(is_ordered)
        .drop("block", "part")
    )
