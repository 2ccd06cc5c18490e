"""Skew-resistant joins. Join keys are null-safe: null keys match each other."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedmill.operators.columns import (
    column,
    has_column,
    all_not_null,
    build_struct,
    union_by_name,
)
from feedmill.operators.sketches import find_frequent_values
from feedmill.running import DataError, cached, cleanup_shuffle_files, pinned_with
from feedmill.session import get_shuffle_partitions

LEFT_ROWS, RIGHT_ROWS = "left_rows", "right_rows"

# Session config key for the maximum broadcast size, and its default.
BROADCAST_LIMIT_KEY = "spark.feedmill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
# A table that is rebroadcast in every loop iteration may use only this fraction of the limit.
_LOOP_BROADCAST_FRACTION = 1 / 64
_BYTES_PER_FIELD = 24
# A key with this fraction of the rows is hot, so there are at most a few hundred hot keys.
_HOT_KEY_FRACTION = 0.005
# Salted joins sample one row in N and require a minimum number of samples per salt bucket.
_SALT_SAMPLE = 16
_MIN_SAMPLES_PER_SALT = 4
_SALTED_KEY_COLUMNS = ["_hash", "_key"]

_MEASURED_BYTES: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using a left join by default.

    The join is lazy. Adaptive execution can split a skewed partition only if the join shuffles
    both sides itself instead of inheriting an aggregate's partitioning. Joining on the keys as a
    single struct forces that shuffle.
    """
    join_key = struct(*keys)
    table = table.withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(table, "_key", how).drop("_key")


def balanced_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a skew-resistant ``lookup_join``. Materialize ``table`` first if it is costly to read.

    A small table is broadcast in full. For a larger one, only the entries for hot keys in ``rows``
    are broadcast and the rest are shuffled. Either way, no hot key is shuffled to a single task.
    """
    return prepare_lookup_join(rows, table, keys, how)(table)


def prepare_lookup_join(
    rows: DataFrame, like: DataFrame, keys: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Plan a ``balanced_lookup`` once, for reuse with tables no larger than ``like``."""
    if fits_broadcast(like):
        return lambda table: lookup_join(rows, broadcast(table), keys, how)

    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    hot_keys = find_frequent_values(
        rows.select(key_hash.alias("hash")), ["hash"], _HOT_KEY_FRACTION
    ).collect()
    is_hot = key_hash.isin([int(entry.key_value) for entry in hot_keys])
    if not hot_keys or not fits_broadcast(like.filter(is_hot)):
        return lambda table: lookup_join(rows, table, keys, how)

    def join_with_partial_broadcast(table: DataFrame) -> DataFrame:
        hot_df = lookup_join(
            rows.filter(is_hot), broadcast(table.filter(is_hot)), keys, how
        )
        return hot_df.unionByName(lookup_join(rows.filter(~is_hot), table, keys, how))

    return join_with_partial_broadcast


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` against a large table, salting hot keys to handle skew in ``rows``.

    A hot key's rows are hashed into salt buckets by ``spread_by``, and its lookup entries are
    replicated to each bucket. Neither side is broadcast. Detecting hot keys takes an extra scan of
    ``rows``, or of ``sized_by``: a cheaper table with the same keys and ``spread_by`` columns.
    """
    salted_df, replicate_lookup = _salt_join_sides(rows, keys, spread_by, sized_by)
    return salted_df.join(replicate_lookup(table), _SALTED_KEY_COLUMNS, how).drop(
        *_SALTED_KEY_COLUMNS
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    like: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    tasks: int,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly left-joining ``rows`` to tables the size of ``like``.

    Broadcasts are first collected on the driver and accumulate across iterations, so only very
    small tables are broadcast. Otherwise ``rows`` is salted, split by key into ``tasks``
    partitions and sorted once, and each iteration shuffles only its lookup table.
    """
    if fits_broadcast(like, _LOOP_BROADCAST_FRACTION):
        yield lambda table: lookup_join(rows, broadcast(table), keys)
        return

    salted_df, replicate_lookup = _salt_join_sides(rows, keys, spread_by)
    partitioned_df = salted_df.repartition(
        tasks, *_SALTED_KEY_COLUMNS
    ).sortWithinPartitions(*_SALTED_KEY_COLUMNS)
    with cached(partitioned_df.drop(*keys)) as cached_df:
        # Spark only uses a cached table's sort order once the cache is populated.
        cached_df.count()

        def look_up(table: DataFrame) -> DataFrame:
            cleanup_shuffle_files(rows.sparkSession)
            joined_df = cached_df.join(
                replicate_lookup(table).hint("merge"), _SALTED_KEY_COLUMNS, "left"
            )
            with_keys_df = joined_df.withColumns(
                {name: col("_key")[name] for name in keys}
            )
            return with_keys_df.select(
                *map(column, rows.columns + table.drop(*keys).columns)
            )

        yield look_up


def _salt_join_sides(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the salted rows and a function that replicates lookup entries for each salt."""
    join_key = struct(*keys)
    salt_hash = xxhash64(*spread_by)
    sample_df = (sized_by or rows).filter(pmod(F.hash(salt_hash), _SALT_SAMPLE) == 0)
    salt_counts = _estimate_salt_counts(
        sample_df.select(xxhash64(join_key).alias("_hash"))
    )

    def add_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumns({"_hash": xxhash64(join_key), "_key": join_key})
        if not salt_counts:
            return hashed_df
        salted_key_hash = col("_hash").bitwiseXOR(col("_salt"))
        return (
            hashed_df.withColumn("_salt", salt)
            .withColumn("_hash", salted_key_hash)
            .drop("_salt")
        )

    salt_count = _salt_count_column(salt_counts)
    key_casts = {name: col(name).cast(rows.schema[name].dataType) for name in keys}

    def replicate_lookup(table: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), salt_count - 1))
        return add_salted_key(table.withColumns(key_casts), all_salts).drop(*keys)

    return add_salted_key(rows, pmod(salt_hash, salt_count)), replicate_lookup


def _estimate_salt_counts(hashes: DataFrame) -> dict[int, int]:
    """Estimate salt counts by ``_hash`` for keys that fill more than half a partition.

    A key gets at most two salt buckets per shuffle partition.
    """
    spark = hashes.sparkSession
    counts = hashes.groupBy("_hash").count()
    half_partition = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(spark)
    )
    salt_count = ceil(
        col("count") / greatest(half_partition, lit(_MIN_SAMPLES_PER_SALT))
    )
    return dict(
        counts.select("_hash", salt_count.alias("_parts"))
        .filter(col("_parts") > 1)
        .collect()
    )


def _salt_count_column(salt_counts: dict[int, int]) -> Column:
    """Return each row's salt count. A fast set membership check guards the slower map lookup."""
    if not salt_counts:
        return lit(1)
    hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    entries = ", ".join(
        f"{key_hash}L, {count}L"
        for key_hash, count in Counter(salt_counts).most_common()
    )
    return expr(f"if(_hash IN ({hashes}), map({entries})[_hash], 1L)")


def pinned_for_lookup(table: DataFrame) -> DataFrame:
    """Materialize a table and record its size in one pass, saving ``fits_broadcast`` a scan."""
    materialized_df, metrics = pinned_with(table, size=_estimate_total_bytes(table))
    _MEASURED_BYTES[materialized_df] = metrics["size"]
    return materialized_df


def fits_broadcast(table: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether a table's uncompressed size is below ``fraction`` of the broadcast limit.

    This scans the table, unless it comes from ``pinned_for_lookup``.
    """
    limit = fraction * int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    if table in _MEASURED_BYTES:
        return _MEASURED_BYTES[table] < limit
    return table.agg(_estimate_total_bytes(table)).first()[0] < limit


def _estimate_total_bytes(table: DataFrame) -> Column:
    row_text = struct(*map(column, table.columns)).cast("string")
    row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * len(table.columns)
    return coalesce(F.sum(row_bytes), lit(0))


def filter_allowed_values(
    rows: DataFrame, col_name: str, allowed: DataFrame | Sequence
) -> DataFrame:
    """Keep rows whose column value is in ``allowed``, a list or a single-column DataFrame."""
    if not isinstance(allowed, DataFrame):
        return rows.filter(col(col_name).isin(list(allowed)))
    allowed_df = allowed.toDF(col_name).filter(all_not_null(col_name)).distinct()
    return balanced_lookup(rows, allowed_df, [col_name], "left_semi")


def align_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Align two DataFrames, returning one row per key present on either side.

    ``left_rows`` and ``right_rows`` hold each side's row count for the key; a side's values are
    meaningful only where its count is 1. Non-key columns on both sides get the ``suffixes``.

    This uses one aggregation instead of a join, so duplicate keys are reduced before the shuffle
    rather than fanning out, and one pass yields the matched, duplicate and unmatched keys.
    """
    key_names = {key.lower() for key in keys}

    def prepare_side(
        rows: DataFrame, other: DataFrame, suffix: str, count_col: str
    ) -> DataFrame:
        shared_cols = [
            n
            for n in rows.columns
            if has_column(other, n) and n.lower() not in key_names
        ]
        renamed_df = rows.withColumnsRenamed(
            {name: name + suffix for name in shared_cols}
        )
        return renamed_df.withColumn(count_col, lit(True))

    union_df = union_by_name(
        [
            prepare_side(left, right, suffixes[0], LEFT_ROWS),
            prepare_side(right, left, suffixes[1], RIGHT_ROWS),
        ]
    )
    value_cols = union_df.drop(*keys, LEFT_ROWS, RIGHT_ROWS).columns
    return union_df.groupBy(*keys).agg(
        *[first(column(name), ignorenulls=True).alias(name) for name in value_cols],
        F.count(LEFT_ROWS).alias(LEFT_ROWS),
        F.count(RIGHT_ROWS).alias(RIGHT_ROWS),
    )


def filter_one_to_one_matches(aligned_df: DataFrame) -> DataFrame:
    """Keep the keys that occur exactly once on each side, giving a one-to-one inner join."""
    is_one_to_one = (col(LEFT_ROWS) == 1) & (col(RIGHT_ROWS) == 1)
    return aligned_df.filter(is_one_to_one).drop(LEFT_ROWS, RIGHT_ROWS)


def repeated_keys(
    aligned_df: DataFrame,
    keys: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return (side, keys, row_count) for keys duplicated on either side, matched or not."""
    counts = [
        build_struct(side=lit(side), row_count=col(count_col))
        for side, count_col in zip(sides, (LEFT_ROWS, RIGHT_ROWS))
    ]
    per_side_df = aligned_df.select(*keys, inline(array(*counts)))
    return per_side_df.filter(col("row_count") > 1).select("side", *keys, "row_count")


def require_one_to_one(duplicates_df: DataFrame) -> None:
    """Raise ``DataError`` with a few examples if ``repeated_keys`` returned any rows."""
    examples = [row.asDict() for row in duplicates_df.take(3)]
    if examples:
        raise DataError(
            f"The join is not one to one; repeated keys include {examples}."
        )
