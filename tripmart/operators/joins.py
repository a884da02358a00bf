"""Joins from a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from tripmart.operators.checkpoints import Measured, checkpoint, ensure_measured
from tripmart.session import GROUP_ROWS, limit, task_count

# Only the most frequent keys are salted. Any other holds under 0.01% of the rows and joins unsalted.
_MAX_SALTED_KEYS = 10_000
# Hot keys are detected by sampling. A key at the row limit is sampled about this many times.
_SAMPLES_PER_HOT_KEY = 100


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join `rows` to `table`, which has few rows per key, without skew overloading one task.

    The table is measured first. If it fits the broadcast limit, `rows` is not shuffled at
    all. Otherwise both sides are shuffled, and each hot key of `rows` is salted across as many
    tasks as it needs. Key comparison is null-safe. `how` is `left`, `inner`, `semi` or
    `anti`, and `where` is an additional SQL join condition.
    """
    return KeyedRows(rows, on).lookup(table, how, where)


class KeyedRows:
    """The large side of `lookup`, reusable in loops that join the same rows to several tables.

    Hot keys are detected once, so adaptive query execution can reuse a single shuffle of the
    rows across the joins of one query.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)

    def lookup(
        self, table: DataFrame | Measured, how: str, where: str = "true"
    ) -> DataFrame:
        """Join the rows to `table`. See the module-level `lookup`."""
        table, keys = ensure_measured(table), self._keys
        if table.fits_broadcast:
            return _null_safe_join(self._rows, broadcast(table.df), keys, how, where)
        # Salting by input partition also spreads identical rows, and is stable across retries.
        salted = self._salt(self._rows, "spark_partition_id() % coalesce(_salts, 1)")
        replicated = self._salt(
            table.df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return _null_safe_join(salted, replicated, [*keys, "_salt"], how, where).drop(
            "_salt"
        )

    def _salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = _null_safe_join(
            df, broadcast(self._hot_keys), self._keys, "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop("_salts")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """The keys estimated to exceed the per-task row limit, with their salt counts (`_salts`).

        The estimate only affects partitioning, never the join result.
        """
        spark = self._rows.sparkSession
        max_rows = limit(spark, GROUP_ROWS)
        sample_threshold = min(_SAMPLES_PER_HOT_KEY, max_rows)
        num_salts = expr(
            f"int(least(ceil(_draws / {sample_threshold}), {task_count(spark)})) AS _salts"
        )
        return checkpoint(
            self._rows.select(*self._keys)
            .sample(sample_threshold / max_rows, seed=0)
            .groupBy(*self._keys)
            .agg(expr("count(*) AS _draws"))
            .filter(f"_draws > {sample_threshold}")
            .orderBy(desc("_draws"))
            .limit(_MAX_SALTED_KEYS)
            .select(*self._keys, num_salts)
        )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys`."""
    return df.select(*keys).distinct()


def missing_keys(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `child` missing from `parent`. Deduplicating first avoids skew."""
    return distinct_keys(child, keys).join(
        distinct_keys(parent, keys), list(keys), "anti"
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows known to be unique on `keys`, and possible duplicates.

    Duplicates are normally rare, and only 8-byte hashes are shuffled to find them. If there are
    too many duplicate hashes to broadcast, all rows are returned as possible duplicates.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = ensure_measured(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    if not duplicate_hashes.fits_broadcast:
        return df.filter("false"), df
    unique_rows, candidates = (
        lookup(hashed, duplicate_hashes, "_hash", how) for how in ("anti", "semi")
    )
    return unique_rows.drop("_hash"), candidates.drop("_hash")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: str = "true"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
