"""Exact deduplication with a two-pass Bloom filter prefilter, using only DataFrame operations.

The first pass inserts every text digest into a counting Bloom filter and retains the cells with a count
above one. The second pass probes each row against those cells. A row that maps to any cell with a count of
one is guaranteed unique and bypasses the shuffle; only the remaining candidates are shuffled and compared.

The filter build is sharded. Each task sends one batch per shard, with eight bytes per row in that shard.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    conv,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    min_by,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from cohortlab.functions.columns import column
from cohortlab.llm.corpus import collapse_whitespace, text_or_empty
from cohortlab.sources.scratch import materialize

# Blocked Bloom filter: each digest maps to one 64-bit word, and to one cell in each of that word's three lanes.
_LANES, _LANE_CELLS = 3, 21
# This load factor gives a false positive rate of about 1%.
_ROWS_PER_WORD = 4
# Maximum number of filter words whose counters are held by a single task.
_SHARD_WORDS = 1 << 18

MAX_FILTER_WORDS = 1 << 22


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    The smallest id in each duplicate group is kept. ``group_size`` counts rows, and rows with the same id and
    text get the same result. A null id is kept only if every id in its group is null. Other columns are ignored,
    and empty input yields empty output. Each task needs enough memory for a few copies of its longest text.

    Args:
        most_words: Maximum size of the broadcast filter, in 64-bit words. A larger filter is folded down to
            this size, which shuffles more rows but does not affect the result.
    """
    digests = materialize(
        docs.select(
            column(id_col).alias("doc_id"), _text_digest(text_col).alias("digest")
        )
    )
    unique, candidates = split_duplicate_candidates(digests, most_words)
    # Materialize first so that AQE can split the skewed join caused by a very large duplicate group.
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("size")
        )
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "size": lit(1).cast("long")}
    )
    return singletons.unionByName(
        candidates.join(groups.hint("merge"), "digest")
    ).select(
        "doc_id",
        "keep_id",
        col("size").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the smallest id. If several rows share that id, keep one."""
    sort_key = struct(column(id_col).isNull(), column(id_col))
    rows = docs.select(
        struct("*").alias("row"),
        sort_key.alias("order"),
        _text_digest(text_col).alias("digest"),
    )
    unique, candidates = split_duplicate_candidates(rows, most_words)
    deduplicated = candidates.groupBy("digest").agg(min_by("row", "order").alias("row"))
    return unique.select("row.*").union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    rows: DataFrame, most_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows by their hexadecimal ``digest`` into guaranteed unique rows and duplicate candidates."""
    n_words = rows.count() // _ROWS_PER_WORD + 1
    bloom_filter = materialize(
        _build_duplicate_filter(_shard_filter_codes(rows, n_words), most_words)
    )
    word, cells = _decode_filter_position(_encode_filter_position(n_words))
    probed = rows.join(
        broadcast(bloom_filter), word % most_words == col("word"), "left"
    )
    mask = sum(map(_bit_mask, cells))
    is_candidate = isnotnull("bits") & (col("bits").bitwiseAND(mask) == mask)
    return probed.filter(~is_candidate).select(rows.columns), probed.filter(
        is_candidate
    ).select(rows.columns)


def _encode_filter_position(n_words: int) -> Column:
    """Encode the filter word and cells that ``digest`` maps to as a single integer."""
    return conv(substring("digest", 1, 15), 16, 10).cast("long") % (
        n_words * _LANE_CELLS**_LANES
    )


def _decode_filter_position(code: Column) -> tuple[Column, list[Column]]:
    digits = [
        call_function("div", code, lit(_LANE_CELLS**lane)) for lane in range(_LANES + 1)
    ]
    return digits[-1], [
        (digits[lane] % _LANE_CELLS + lane * _LANE_CELLS).cast("int")
        for lane in range(_LANES)
    ]


def _shard_filter_codes(rows: DataFrame, n_words: int) -> DataFrame:
    """Collect ``codes`` per task and ``shard``, keeping each code at most twice so duplicates cannot skew a shard."""
    n_shards = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_words // _SHARD_WORDS + 1
    )
    encoded = rows.select(
        spark_partition_id().alias("task"),
        _encode_filter_position(n_words).alias("code"),
    )
    shard = _decode_filter_position(col("code"))[0] % n_shards
    batches = encoded.groupBy("task", shard.alias("shard")).agg(
        sort_array(collect_list("code")).alias("codes")
    )
    capped_codes = F.filter(
        "codes", lambda code, index: ~code.eqNullSafe(get("codes", index - 2))
    )
    return batches.select("shard", capped_codes.alias("codes"))


def _build_duplicate_filter(batches: DataFrame, most_words: int) -> DataFrame:
    """Build a ``bits`` mask per ``word`` of cells with a count above one. Drop words that lack one in any lane."""
    word, cells = _decode_filter_position(col("code"))
    # All cells of a word are in the same shard, so counting them needs no additional shuffle.
    codes = batches.repartition("shard").select(
        "shard", explode_outer("codes").alias("code")
    )
    hits = codes.select(
        "shard", word.alias("word"), explode(array(*cells)).alias("cell")
    )
    repeated_cells = hits.groupBy("shard", "word", "cell").count().filter("count > 1")
    words = repeated_cells.groupBy("shard", "word").agg(
        bit_or(_bit_mask(col("cell"))).alias("bits")
    )
    for lane in range(_LANES):
        words = words.filter(
            col("bits").bitwiseAND((2**_LANE_CELLS - 1) << lane * _LANE_CELLS) != 0
        )
    return words.groupBy((col("word") % most_words).alias("word")).agg(
        bit_or("bits").alias("bits")
    )


def _text_digest(text_col: str) -> Column:
    return sha2(collapse_whitespace(text_or_empty(text_col)), 256)


def _bit_mask(cell: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), cell)
