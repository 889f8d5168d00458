"""Deterministic sampling of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from vaxtally.operators.joins import as_lookup, null_safe_join
from vaxtally.operators.ranking import top_k_per_group
from vaxtally.operators.skew import deduplicate_rows


def stratified_sample(
    records_df: DataFrame,
    strata: Sequence[str] = ("region", "age_range"),
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` records per stratum, weighted by how many each represents.

    Each record gets a pseudorandom value between 0 and 1 (``lot``) from a hash of the seed and its
    ID, and the lowest values are selected. The sample is therefore independent of row order and
    partitioning. To reduce sorting, a prefilter keeps about ``4 * sample_size + 100`` candidates
    per stratum; the probability that too few pass is below 1 in 10^40.
    """
    record_ids_df = records_df.select("record_id", *strata)
    counts_df = as_lookup(
        deduplicate_rows(record_ids_df, "record_id").groupBy(*strata).count()
    )
    candidates_df = (
        null_safe_join(record_ids_df, counts_df, strata)
        .withColumn("lot", xxhash64(lit(seed), "record_id") / 2.0**64 + 0.5)
        .where(col("lot") * col("count") <= 4 * sample_size + 100)
        .distinct()
    )
    weight = greatest(col("count") / sample_size, lit(1.0))
    sample_df = top_k_per_group(
        candidates_df, strata, ["lot", "record_id"], sample_size
    )
    return sample_df.select("record_id", *strata, weight.alias("weight"))
