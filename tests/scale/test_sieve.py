from paystrata.operators.sieve import apply_bloom_filter


def test_bloom_filter_has_low_false_positive_rate_with_millions_of_keys(spark):
    keys_df = spark.range(9_000_000, numPartitions=2)
    unmatched_df = spark.range(-100_000, 0)
    assert apply_bloom_filter(unmatched_df, keys_df, ["id"]).count() < 4_000
