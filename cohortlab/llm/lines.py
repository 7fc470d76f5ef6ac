"""Line-level near-duplicate removal, using an exact set-similarity join built only from DataFrame operations.

The join is PPJoin (Xiao et al., WWW 2008). Each line's tokens are sorted from rare to frequent, and only a
prefix is indexed. Two lines become a candidate pair only if their prefixes share a token (prefix filter), their
lengths are close enough (length filter), and enough tokens follow the shared one in both (positional filter).
Candidates are verified against the full token sets. Tokens are compared by 64-bit hashes.

Sorting tokens by frequency is the expensive step, so the prefix filter first runs with an approximate ordering
that needs no counts. This prunes the vast majority of lines, which have no near-duplicate, with no false negatives.

Only the existence of an earlier match matters, which avoids generating all pairs in large clusters of similar
lines: exact duplicates are merged before the join, and a line that matches one of its cluster's most duplicated
lines skips further comparisons. Every other line is compared with its cluster in random batches of increasing
size, stopping at the first match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_union,
    bit_count,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortlab.functions import draws
from cohortlab.functions.columns import let_bind, column, existing_columns
from cohortlab.functions.parsing import ASCII_WHITE_SPACE
from cohortlab.llm.corpus import select_id_and_text, collapse_whitespace
from cohortlab.llm.similarity import JaccardThreshold
from cohortlab.operators.lookup import join_lookup
from cohortlab.session import settings
from cohortlab.sources.scratch import materialize, working_tables

# Number of hash bits used to bucket tokens for counting, so that the frequency table has a fixed size.
_RARITY_BITS = 16
# Number of lines per token that all other lines with that token are compared against first.
_FIRST_TRIES = 4
# Each later batch grows the total number of lines compared by at least this factor. A batch is larger if its
# pair count would be small relative to the index size, or too small to justify the task startup overhead.
_GROWTH = 4
_PAIRS_PER_ENTRY = 16
_PAIRS_PER_TASK = 100_000
# Approximate lines per side of a tile. The join for a skewed token is tiled to distribute it across tasks.
_TILE = 1024
_PARITY_COLUMNS = [f"parity_{number}" for number in range(4)]
# This many of the most frequent tokens in a sample are salted across all tasks. Affects performance, never results.
_HOT_TOKENS, _SAMPLED_ONE_IN = 10_000, 100
# Use a shuffled hash join if every measured partition is within this size, and a sort-merge join otherwise.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Intermediate tables hold distinct lines and hashes, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Upper bound on Spark's array length, and therefore on the number of lines in a text.
_MAX_LINES = 2**31


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that matches an earlier one, and add or replace ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and ordered by id and then position, so duplicates within a document are also
    removed. An earlier line counts as a match even if it is itself removed. A line's tokens are its distinct
    shingles of ``shingle_words`` lowercased words, or the whole line if it is shorter; with 1 they are its words.

    All rows and columns are preserved, and retained lines are unchanged. Blank lines are always retained.
    Null text stays null and has zero lines. Rows with a null id are excluded from matching and passed through.
    Rows with the same id and text count as one document and get the same output text. Empty input gives an
    empty result. Texts are never truncated, so a few copies of the longest one must fit in a task's memory.
    """
    jaccard = JaccardThreshold(threshold)
    with settings(docs.sparkSession, _NO_DICTIONARY_OPTIONS), working_tables(
        docs.sparkSession
    ) as checkpoint:
        lines = checkpoint(_distinct_lines(select_id_and_text(docs, id_col, text_col)))
        duplicates = _find_near_duplicate_lines(
            _find_candidate_lines(lines, jaccard, shingle_words, checkpoint),
            jaccard,
            shingle_words,
            checkpoint,
        )
        kept_line_numbers = materialize(_collect_kept_line_numbers(lines, duplicates))

    rows = docs.select(
        struct("*").alias("row"), column(id_col).cast("long").alias("doc_id")
    )
    rows = rows.join(kept_line_numbers.hint("shuffle_hash"), "doc_id", "left")
    rows = rows.withColumn(
        "rebuilt", let_bind(split(col("row")[text_col], "\n"), _rebuild_text)
    )
    output_cols = {
        name: col("row")[name] for name in docs.drop("n_lines", "n_removed").columns
    }
    output_cols |= {text_col: col("rebuilt.text")} | {
        name: col("rebuilt")[name] for name in ("n_lines", "n_removed")
    }
    return rows.select(*(value.alias(name) for name, value in output_cols.items()))


def _collect_kept_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect into ``kept``, per ``doc_id``, the line numbers of the distinct lines not in ``duplicates``."""
    removed = duplicates.select("place.doc_id", col("place.line_no").alias("gone"))
    line_numbers = lines.select("place.*").unionByName(
        removed, allowMissingColumns=True
    )
    kept_numbers = array_except(collect_list("line_no"), collect_list("gone"))
    # A task rarely holds two lines of the same document, so map-side partial aggregation would only add overhead.
    return (
        line_numbers.repartition("doc_id")
        .groupBy("doc_id")
        .agg(kept_numbers.alias("kept"))
    )


def _rebuild_text(lines: Column) -> Column:
    """Rebuild ``text`` from the ``kept`` lines and those exempt from matching, and return it with the line counts."""
    exempt_numbers = transform(
        lines, lambda line, line_no: when(isnull("doc_id") | _is_blank(line), line_no)
    )

    def build_result(line_numbers: Column) -> Column:
        n_lines, n_kept = (
            coalesce(array_size(array), lit(0)).cast("long")
            for array in (lines, line_numbers)
        )
        text = array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - n_kept).alias("n_removed"),
        )

    return let_bind(
        sort_array(
            array_union(array_compact(exempt_numbers), coalesce("kept", F.array()))
        ),
        build_result,
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(ASCII_WHITE_SPACE)) == ""


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalized ``line`` with its first occurrence (``place``) and count (``copies``)."""
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = (
        texts.filter(isnotnull("doc_id"))
        .select("doc_id", exploded)
        .filter(~_is_blank(col("line")))
    )
    has_other_whitespace = reduce(or_, map(col("line").contains, "\t\v\f\r"))
    normalized = lower(
        when(has_other_whitespace, collapse_whitespace(col("line"))).otherwise(
            col("line")
        )
    )
    # min() of a struct forces a sort aggregate on both sides of the shuffle; a number allows a hash aggregate.
    packed_position = col("doc_id").cast("decimal(19,0)") * _MAX_LINES + col("line_no")
    deduped = lines.groupBy(normalized.alias("line")).agg(
        F.min(packed_position).alias("first"), F.count("*").alias("copies")
    )
    line_no = pmod("first", lit(_MAX_LINES)).cast("int")
    doc_id = call_function("div", col("first") - line_no, lit(_MAX_LINES))
    return deduped.select(
        "line",
        struct(doc_id.alias("doc_id"), line_no.alias("line_no")).alias("place"),
        "copies",
    )


def _find_candidate_lines(
    lines: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the lines whose approximate prefix shares enough tokens with other prefixes to allow a match."""
    sampled = _approximate_prefixes(
        lines.filter(_line_key() % _SAMPLED_ONE_IN == 0), threshold, shingle_words
    )
    hot_tokens = (
        sampled.groupBy("token")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "token")
        .limit(_HOT_TOKENS)
    )
    flagged = _approximate_prefixes(lines, threshold, shingle_words).join(
        broadcast(checkpoint(hot_tokens)), "token", "left"
    )
    # Hot tokens are known to be shared, so salt them with a negative per-entry value to avoid partition skew.
    salted_token = when(isnull("count"), col("token")).otherwise(
        xxhash64("entry").bitwiseOR(-(2**63))
    )
    entries = flagged.select("entry", salted_token.alias("token"))

    # Spark reuses one exchange for both sides of the self-join, as long as neither side renames a column.
    is_shared = expr(
        "own.token = other.token AND (own.entry != other.entry OR own.token < 0)"
    )
    shared = entries.alias("own").join(entries.alias("other"), is_shared, "left_semi")
    line_key = shiftright("entry", 16)
    min_shared = shiftright("entry", 8).bitwiseAND(255)
    overlap_checks = shared.groupBy(line_key.alias("key")).agg(
        (F.count("*") >= F.min(min_shared)).alias("enough")
    )
    with settings(lines.sparkSession, _SHUFFLED_HASH_JOIN_CONF):
        candidate_keys = checkpoint(overlap_checks.filter("enough").select("key"))
    return checkpoint(
        join_lookup(
            lines.withColumn("key", _line_key()), candidate_keys, ["key"], "left_semi"
        )
    )


def _approximate_prefixes(
    lines: DataFrame, threshold: JaccardThreshold, shingle_words: int
) -> DataFrame:
    """Return one row per prefix ``token`` of each line, treating tokens with a longer first word as rarer.

    Tokens with different first words are distinct, so those starting with a line's p rarest words include its
    first p tokens, and only they need hashing. Prefixes are slightly extended so that matching lines must share
    several tokens (Wang, Li and Feng, SIGMOD 2012), which a single common phrase cannot satisfy.
    ``entry`` packs the line key, one byte for the required overlap, and one byte of the token position.
    """

    def prefix_extension(n_tokens: Column) -> Column:
        return least(shiftright(n_tokens, 5) + 1, lit(254))

    max_tokens = greatest(size("words") - shingle_words + 1, lit(1))
    min_tokens = size("levels")
    first_words = F.slice("words", 1, max_tokens)
    hashed = lines.select(
        _line_key().alias("key"), _hash_line_words(_length_ordered_hash)
    )
    hashed = hashed.withColumn("levels", sort_array(array_distinct(first_words)))
    prefix_length = threshold.prefix_length(max_tokens) + prefix_extension(max_tokens)
    min_overlap = min_tokens - threshold.prefix_length(min_tokens) + 1
    min_shared = least(min_overlap, prefix_extension(min_overlap) + 1)
    with_cutoff = hashed.select(
        shiftleft("key", 16).bitwiseOR(shiftleft(min_shared, 8)).alias("entry"),
        # If this were nullable, Spark would push a null check down to the scan and evaluate everything twice.
        coalesce(
            col("levels")[greatest(min_tokens - prefix_length, lit(0))], lit(0)
        ).alias("least"),
        "words",
    )
    prefix_words = with_cutoff.select(
        "*", posexplode_outer(first_words).alias("start", "word")
    ).filter("word >= least")
    start = coalesce("start", lit(0))
    entry = col("entry").bitwiseOR(start.bitwiseAND(255))
    return prefix_words.select(
        entry.alias("entry"),
        shiftrightunsigned(_shingle_hash(start, shingle_words), 1).alias("token"),
    )


def _line_key() -> Column:
    """Return a 48-bit hash of ``place``. A collision can only add a false-positive candidate."""
    return shiftright(xxhash64("place"), 16)


def _find_near_duplicate_lines(
    lines: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``place`` of every distinct line that matches an earlier one."""
    # A numeric join key sorts much faster than the place struct. Checkpointing makes the generated ids stable.
    sets = checkpoint(
        _build_sorted_token_sets(lines, shingle_words).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    with_size = sets.withColumn("size", size("tokens").cast("long"))
    prefix = F.slice("tokens", 1, threshold.prefix_length(col("size")))
    entries = with_size.select(
        "id", "place", "copies", "size", posexplode(prefix).alias("position", "token")
    )
    entries = entries.withColumn("rest", col("size") - col("position")).drop("position")
    # In the shorter line of a pair, the first shared token must be early enough to match a line of the same size.
    in_index_prefix = threshold.is_met(col("rest"), col("size"), col("size"))
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("n_lines"), bool_or(in_index_prefix).alias("is_early")
    )
    join_tokens = checkpoint(
        token_stats.filter("n_lines > 1 AND is_early").drop("is_early")
    )
    entries = checkpoint(entries.join(join_tokens.hint("shuffle_hash"), "token"))

    is_skewed = col("n_lines") > 2 * _FIRST_TRIES
    skewed = entries.filter(is_skewed)
    rank = row_number().over(
        Window.partitionBy("token").orderBy(desc("copies"), "place")
    )
    most_duplicated = (
        skewed.withColumn("rank", rank).filter(col("rank") <= _FIRST_TRIES).drop("rank")
    )
    first_batch = (
        entries.filter(~is_skewed).union(most_duplicated).withColumn("turn", lit(0))
    )
    matched = checkpoint(
        _verified(
            _generate_candidate_pairs(entries, first_batch, 1, threshold),
            sets,
            threshold,
        )
    )
    if join_tokens.filter(is_skewed).count() == 0:
        return matched
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_budget = max(_PAIRS_PER_ENTRY * entries.count(), _PAIRS_PER_TASK * n_tasks)
    return reduce(
        DataFrame.union,
        _match_skewed_tokens_in_batches(
            skewed, matched, sets, pair_budget, threshold, checkpoint
        ),
        matched,
    )


def _match_skewed_tokens_in_batches(
    skewed: DataFrame,
    matched: DataFrame,
    sets: DataFrame,
    pair_budget: int,
    threshold: JaccardThreshold,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield, batch by batch, the lines in ``skewed`` that have a match and are not already in ``matched``."""
    # ``turn`` is a line's random rank among a token's lines. Its relative rank is the same for all of its tokens.
    random_rank = floor(draws.uniform(col("id"), seed=0) * col("n_lines"))
    pending, n_compared, max_group_size = skewed, 0, math.inf
    while n_compared < max_group_size:
        pending = checkpoint(
            pending.filter(col("n_lines") > n_compared).join(
                matched.hint("merge"), "id", "left_anti"
            )
        )
        n_pending, max_group_size, n_pairs = pending.agg(
            F.count("*"), F.max("n_lines"), F.sum("n_lines")
        ).first()
        if not n_pending:
            return
        batch_size = max_group_size - n_compared
        if n_pairs - n_compared * n_pending > pair_budget:
            batch_size = min(
                batch_size, max((_GROWTH - 1) * n_compared, pair_budget // n_pending)
            )
            if not n_compared:
                # With this many pairs, it is worth pruning with the bitmap filter before joining the token sets.
                bitmaps = checkpoint(sets.select("id", *_parity_bitmaps())).hint(
                    "merge"
                )
                pending, skewed = (
                    checkpoint(entries.join(bitmaps, "id"))
                    for entries in (pending, skewed)
                )
        batch = skewed.withColumn("turn", random_rank - n_compared).filter(
            col("turn").between(0, batch_size - 1)
        )
        matched = checkpoint(
            _verified(
                _generate_candidate_pairs(pending, batch, batch_size, threshold),
                sets,
                threshold,
            )
        )
        n_compared += batch_size
        yield matched


def _parity_bitmaps() -> list[Column]:
    """Build XOR bitmaps in which each of the ``tokens`` flips one bit (Sandes et al., Information Systems 88, 2020).

    The Hamming distance between two lines' bitmaps is a lower bound on the number of tokens they differ in.
    """

    def build_bitmap(index: int) -> Column:
        def flip_bit(bitmap: Column, token: Column) -> Column:
            in_bitmap = (shiftright(token, 6) % len(_PARITY_COLUMNS) == index).cast(
                "long"
            )
            return bitmap.bitwiseXOR(
                call_function("shiftleft", in_bitmap, token.bitwiseAND(63).cast("int"))
            )

        return aggregate("tokens", lit(0).cast("long"), flip_bit)

    return [
        build_bitmap(index).alias(name) for index, name in enumerate(_PARITY_COLUMNS)
    ]


def _hash_line_words(hash_fn: Callable[[Column], Column]) -> Column:
    """Hash each word of ``line`` once into ``words``, casting to binary, which lambdas hash faster than strings."""
    hashes = transform(split("line", " "), lambda word: hash_fn(word.cast("binary")))
    # Inputs to a higher-order function run without codegen, so drop the empty words between spaces after hashing.
    return array_remove(hashes, hash_fn(lit(b""))).alias("words")


def _length_ordered_hash(word: Column) -> Column:
    """Return a cheap hash that sorts longer words last. A collision can only add a false-positive candidate."""
    return shiftleft(octet_length(word).cast("long"), 32).bitwiseOR(crc32(word))


def _shingle_starts(words: Column, shingle_words: int) -> Column:
    return sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))


def _shingle_hash(start: Column, shingle_words: int) -> Column:
    """Hash the shingle of ``words`` at ``start``. Out-of-range words are null, which the hash ignores."""
    return xxhash64(*(get("words", start + offset) for offset in range(shingle_words)))


def _build_sorted_token_sets(lines: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct ``tokens`` of each line, sorted from rare to frequent.

    Tokens are counted in buckets keyed by the leading bits of their hashes. Each token's top byte is then replaced
    by its quantized frequency rank, with the finest resolution for frequent tokens, so sorting orders by rarity.
    """
    hashed = lines.select("place", "copies", _hash_line_words(xxhash64))
    starts = _shingle_starts(col("words"), shingle_words)
    low_bits = 64 - _RARITY_BITS
    bucket_counts = hashed.select("words", explode(starts).alias("start"))
    bucket_counts = bucket_counts.groupBy(
        shiftrightunsigned(_shingle_hash(col("start"), shingle_words), low_bits).alias(
            "bucket"
        )
    ).count()
    table = bucket_counts.toArrow()
    counts = np.zeros(2**_RARITY_BITS, np.int64)
    counts[table["bucket"].to_numpy()] = table["count"].to_numpy()
    ranks = (-counts).argsort(stable=True).argsort() + 1
    frequency_levels = lit(
        (127 * (1 - np.log2(ranks) / _RARITY_BITS)).astype(np.uint8).tobytes()
    )

    def to_sort_key(token: Column) -> Column:
        level = F.ascii(
            substring(
                frequency_levels, shiftrightunsigned(token, low_bits).cast("int") + 1, 1
            )
        )
        return shiftleft(level.cast("long"), 56).bitwiseOR(token.bitwiseAND(2**56 - 1))

    tokens = transform(
        transform(starts, lambda start: _shingle_hash(start, shingle_words)),
        to_sort_key,
    )
    return hashed.select(
        "place", "copies", sort_array(array_distinct(tokens)).alias("tokens")
    )


def _generate_candidate_pairs(
    later: DataFrame, earlier: DataFrame, n_turns: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``(id, earlier_id)`` pairs that pass the prefix, length, positional and optional bitmap filters.

    Each token's join is split into a grid of tiles: ``later`` lines are partitioned into rows, and ``earlier``
    lines, whose ``turn`` is below ``n_turns``, into columns. A line is replicated to every tile in its row or
    column. Most tokens have a single tile.
    """

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    n_rows = ceil(col("n_lines") / max(_TILE, n_turns))
    n_columns = ceil(least("n_lines", lit(n_turns)) / _TILE)
    tile_key = xxhash64("token", "row", "column").alias("tile")
    later = later.withColumn("row", pmod(xxhash64("id"), n_rows)).withColumn(
        "column", explode_range(n_columns)
    )
    earlier = earlier.withColumn("column", floor(col("turn") / _TILE)).withColumn(
        "row", explode_range(n_rows)
    )
    parity_cols = existing_columns(later, _PARITY_COLUMNS)
    sizes = (col("size"), col("earlier_size"))
    hamming_distance = sum(
        (
            bit_count(col(name).bitwiseXOR(col(f"earlier_{name}")))
            for name in parity_cols
        ),
        lit(0),
    )
    fields = ["id", "place", "size", "rest", *parity_cols]
    earlier = earlier.select(
        tile_key, *(col(name).alias(f"earlier_{name}") for name in fields)
    )
    return (
        later.select(tile_key, *fields)
        .join(earlier.hint("merge"), "tile")
        .filter(col("earlier_place") < col("place"))
        .filter(threshold.is_enough(least(*sizes), greatest(*sizes)))
        .filter(
            threshold.is_met(
                least(
                    "rest", "earlier_rest", shiftright(sum(sizes) - hamming_distance, 1)
                ),
                *sizes,
            )
        )
        .select("id", "earlier_id")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Verify candidate pairs on their full token sets, and return the ``place`` and ``id`` of each matching line."""
    earlier = sets.selectExpr("id AS earlier_id", "tokens AS earlier_tokens")
    joined = pairs.join(earlier.hint("merge"), "earlier_id").join(
        sets.hint("merge"), "id"
    )
    matched = joined.filter(threshold.matches(col("tokens"), col("earlier_tokens")))
    # Avoid grouping by the join key, so that AQE can split the skewed partition of a line with many candidates.
    return matched.groupBy("place").agg(F.min("id").alias("id"))
