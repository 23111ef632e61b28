"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and skips those at its 0 positions (Ma, Tromp
and Li, 2002). The masks are chosen so that, wherever the allowed substitutions fall in a window, at
least one mask placement avoids them (Kucherov, Noé and Roytberg, "Multiseed lossless filtration",
2005). Joining on seeds therefore has no false negatives. Each hit is then verified word by word.

The implementation uses only built-in Spark expressions.
"""

import math
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    explode,
    expr,
    lower,
    size,
    split,
)

from airledger.operators.joins import skew_aware_join
from airledger.session import materialize

# Each mask hashes six words. Together they match any 13-word window with up to two substitutions.
DEFAULT_MASKS = ("1111101", "1011000111")

# (mask, shift) pairs, where shift is the mask's offset within a window.
Placements = list[tuple[str, int]]

# Split long texts into overlapping chunks so that exploded rows never carry the full text.
_CHUNK_WORDS = 512

_MERGED_SPANS_SQL = """
    zip_with(
        filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1),
        filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1),
        (first, last) -> named_struct('start', bigint(first), 'end', bigint(last) + 1))
"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    max_substitutions: int = 2,
    masks: Sequence[str] = DEFAULT_MASKS,
    max_broadcast_seeds: int = 4_000_000,
) -> DataFrame:
    """Find spans of document ``text`` that match a window of a benchmark item's ``text``.

    Text is tokenized into lower-cased runs of letters, marks and digits. A match is a sequence of
    ``window`` words that differs from an item's window in at most ``max_substitutions`` positions.
    Shorter items, down to a single word, must match over their full length, with the substitution
    limit scaled proportionally and rounded down. Each output row contains the ``doc_id``, the
    half-open word range from ``start`` to ``end``, the minimum ``substitutions`` for that span and
    the smallest ``item_id`` with that minimum.

    Null and empty texts never match, duplicate rows count once, and null IDs are treated as regular
    IDs. Other columns are ignored. The corpus is not shuffled: it is scanned once per block of about
    ``max_broadcast_seeds`` seed hashes, and only the context around each hit is passed downstream.
    """
    placements = {window: seed_placements(masks, window, max_substitutions)}
    passages = materialize(_benchmark_windows(benchmark, window))
    lengths = passages.select(size("expected")).distinct().collect()
    for length in sorted({length for (length,) in lengths} - {window}):
        scaled_limit = length * max_substitutions // window
        placements[length] = _short_item_placements(
            _distinct_masks(placements), length, scaled_limit
        )
    margin = max(shift for pairs in placements.values() for _, shift in pairs)
    windows = materialize(_seeded_windows(passages, placements))
    seeds = materialize(windows.select("seed").distinct())
    n_blocks = max(1, math.ceil(seeds.count() / max_broadcast_seeds))

    doc_seeds = _seeded_positions(docs, _distinct_masks(placements), window, margin)
    seed_blocks = (
        seeds.filter(f"pmod(seed, {n_blocks}) = {block}") for block in range(n_blocks)
    )
    hits = reduce(
        DataFrame.unionAll,
        (doc_seeds.join(broadcast(df), "seed", "semi") for df in seed_blocks),
    ).selectExpr(
        "doc_id",
        "seed",
        "origin + place AS position",
        f"least(place, {margin}) AS before",
        f"slice(words, greatest(place - {margin}, 0) + 1, {margin + window}) AS context",
    )
    mismatch_expr = "zip_with(found, expected, (one, other) -> one != other)"
    return (
        skew_aware_join(hits, windows, ["seed"])
        .filter("shift <= before AND before - shift + size(expected) <= size(context)")
        .withColumn(
            "found", expr("slice(context, abs(before - shift) + 1, size(expected))")
        )
        .withColumn(
            "substitutions", expr(f"size(array_remove({mismatch_expr}, false))")
        )
        .filter(f"substitutions <= size(expected) * {max_substitutions} div {window}")
        .groupBy(
            "doc_id",
            expr("position - shift AS start"),
            expr("position - shift + size(expected) AS end"),
        )
        .agg(expr("min(struct(substitutions, item_id)) AS closest"))
        .select("doc_id", "start", "end", "closest.*")
    )


def mark_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Annotate every document with the results of ``find_overlaps``.

    Adds or replaces the columns ``contaminated``, ``n_overlap_words`` and ``overlap_spans`` (the
    matches merged into half-open word ranges). Rows with the same ``doc_id``, including null, are
    treated as one document and get the same result. Empty input produces empty output.
    """
    doc_spans = (
        overlaps.selectExpr("doc_id", "explode(sequence(start, end - 1)) AS place")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_set(place)) AS places"))
        .selectExpr(
            "doc_id", "size(places) AS n_words", f"{_MERGED_SPANS_SQL} AS spans"
        )
    )
    df = docs.drop("contaminated", "n_overlap_words", "overlap_spans").alias("own")
    return df.join(
        doc_spans.alias("found"), expr("own.doc_id <=> found.doc_id"), "left"
    ).selectExpr(
        "own.*",
        "found.n_words IS NOT NULL AS contaminated",
        "bigint(coalesce(found.n_words, 0)) AS n_overlap_words",
        "coalesce(found.spans, array()) AS overlap_spans",
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, *, max_broadcast_ids: int = 2_000_000
) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``overlaps``, using a null-safe anti join.

    The documents are shuffled only if more than ``max_broadcast_ids`` of them are contaminated.
    """
    drop_ids = materialize(overlaps.select("doc_id").distinct()).alias("found")
    drop_ids = drop_ids.hint(
        "broadcast" if drop_ids.count() <= max_broadcast_ids else "merge"
    )
    return docs.alias("own").join(drop_ids, expr("own.doc_id <=> found.doc_id"), "anti")


def seed_placements(
    masks: Sequence[str], window: int, max_substitutions: int
) -> Placements:
    """Return all mask placements in a window, raising ``ValueError`` if they could miss a match."""
    placements = [
        (mask, shift) for mask in masks for shift in range(window - len(mask) + 1)
    ]
    offset_sets = [set(_mask_offsets(mask, shift)) for mask, shift in placements]
    for substituted in combinations(range(window), max_substitutions):
        if not any(offsets.isdisjoint(substituted) for offsets in offset_sets):
            raise ValueError(
                f"the masks would miss a window with substitutions at {substituted}"
            )
    return placements


def _short_item_placements(
    used_masks: Sequence[str], length: int, max_substitutions: int
) -> Placements:
    """Return the placements of the highest-weight lossless candidate mask for a short item.

    Some contiguous run of words is always free of substitutions, but an evenly spaced mask may hash
    more words. Ties go to a mask already in use, since the corpus is hashed for it anyway.
    """
    contiguous = "1" * (length // (max_substitutions + 1))
    spaced = [
        (("1" * gap + "0") * length)[: length - gap].rstrip("0")
        for gap in range(1, length)
    ]
    for mask in sorted([*used_masks, *spaced], key=lambda mask: -mask.count("1")):
        if mask.count("1") >= len(contiguous):
            with suppress(ValueError):
                return seed_placements([mask], length, max_substitutions)
    return seed_placements([contiguous], length, max_substitutions)


def _distinct_masks(placements: dict[int, Placements]) -> list[str]:
    return sorted({mask for pairs in placements.values() for mask, _ in pairs})


def _mask_offsets(mask: str, shift: int = 0) -> list[int]:
    return [shift + offset for offset, bit in enumerate(mask) if bit == "1"]


def _seed_hash_expr(mask: str, start: str) -> str:
    """Build SQL that hashes a mask and the ``hashes`` it selects, or is null if out of bounds."""
    args = ", ".join(
        f"get(hashes, {start} + {offset})" for offset in _mask_offsets(mask)
    )
    return f"if({start} + {len(mask)} <= size(hashes), xxhash64({int(mask, 2)}, {args}), NULL)"


def _explode_word_chunks(
    df: DataFrame, id_col: str, window: int, margin: int
) -> DataFrame:
    """Return one row per word, with its index ``place`` in a chunk of ``words`` and ``hashes``."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    # Spark evaluates a generator once, whereas a plain column expression is inlined at every use.
    return (
        df.select(id_col, explode(array(words)).alias("all_words"))
        .selectExpr(
            "*", f"explode(sequence(0, size(all_words), {_CHUNK_WORDS})) AS first"
        )
        .filter("first < size(all_words)")
        .withColumn("origin", expr(f"greatest(first - {margin}, 0)"))
        .selectExpr(
            id_col,
            "origin",
            "size(all_words) AS n_words",
            f"sequence(first - origin, least(first + {_CHUNK_WORDS}, n_words) - origin - 1) AS own",
            f"slice(all_words, origin + 1, {margin + _CHUNK_WORDS + window}) AS words",
        )
        .selectExpr(
            "*", "explode(array(transform(words, word -> xxhash64(word)))) AS hashes"
        )
        .selectExpr(
            id_col, "origin", "n_words", "words", "hashes", "explode(own) AS place"
        )
    )


def _seeded_positions(
    docs: DataFrame, masks: Sequence[str], window: int, margin: int
) -> DataFrame:
    seed_exprs = ", ".join(_seed_hash_expr(mask, "place") for mask in masks)
    return _explode_word_chunks(docs, "doc_id", window, margin).selectExpr(
        "doc_id", "origin", "words", "place", f"explode(array({seed_exprs})) AS seed"
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of all items. A shorter item forms a single window."""
    return (
        _explode_word_chunks(benchmark, "item_id", window, margin=0)
        .filter(f"origin + place <= greatest(n_words - {window}, 0)")
        .groupBy(expr(f"slice(words, place + 1, {window}) AS expected"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _seeded_windows(windows: DataFrame, placements: dict[int, Placements]) -> DataFrame:
    """Explode each window into one (``shift``, ``seed``) row per placement for its length."""

    def to_sql(pairs: Placements) -> str:
        return ", ".join(
            f"named_struct('shift', {shift}, 'seed', {_seed_hash_expr(mask, str(shift))})"
            for mask, shift in pairs
        )

    cases = " ".join(
        f"WHEN {length} THEN array({to_sql(pairs)})"
        for length, pairs in placements.items()
    )
    hashed = windows.withColumn(
        "hashes", expr("transform(expected, word -> xxhash64(word))")
    )
    return hashed.selectExpr(
        "item_id", "expected", f"inline(CASE size(expected) {cases} END)"
    )
