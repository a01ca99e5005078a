"""Union helpers and skew-resistant many-to-one joins."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallybook.session import get_shuffle_partitions

ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    One pass over the key columns finds the skewed keys, which are then salted: their rows are
    spread over many tasks, and only their lookup rows are replicated. Spark decides whether to
    broadcast `lookup_df`. `how` is 'left' or 'inner'.
    """
    # Cast both sides to the same types, as equal values of different types hash differently.
    key_hash = F.xxhash64(*[F.col(key).try_cast(dict(df.dtypes)[key]) for key in keys])
    num_salts = _salt_counts_by_hash(df.select(key_hash.alias("_salt")))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.withColumn("_salt", key_hash).withColumn("_salt", salt)

    salted_df = add_salt(
        df,
        F.when(
            num_salts > 1, F.pmod(_deterministic_salt(df, keys), num_salts)
        ).otherwise(0),
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_counts_by_hash(hashes_df: DataFrame) -> Column:
    """Return the salt count, a power of two, for each hash in the single-column `hashes_df`.

    At most one hash per shuffle partition is collected to the driver. Any other hash has fewer
    rows than an average partition and needs no salting.
    """
    (hash_col,), num_partitions = hashes_df.columns, get_shuffle_partitions(
        hashes_df.sparkSession
    )
    counts_df = (
        hashes_df.groupBy(hash_col).count().where(F.col("count") > ROWS_PER_SALT)
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in counts_df.orderBy(F.desc("count")).take(num_partitions):
        target_salts = min(
            row_count // ROWS_PER_SALT, num_partitions * SALTS_PER_PARTITION - 1
        )
        hashes_by_salt_count[2 ** target_salts.bit_length()].append(f"{key_hash}L")
    cases = [
        F.when(F.expr(f"{hash_col} IN ({', '.join(hashes)})"), n)
        for n, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def _deterministic_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies among the rows of a key but is stable across task retries.

    Hashing one non-key column is enough and lets Spark prune the rest. Including the partition id
    spreads even exact duplicates.
    """
    non_key_cols = [
        c.name
        for c in df.schema
        if c.name not in keys and isinstance(c.dataType, AtomicType)
    ]
    return F.hash(F.spark_partition_id(), *non_key_cols[:1])
