from vecpipe.plans.approximate import bernoulli_sample


def test_bernoulli_sample_ignores_partitioning(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "example_id")
    a = {r.example_id for r in bernoulli_sample(ids, "example_id", 0.1, 17).collect()}
    b = {r.example_id for r in bernoulli_sample(ids.repartition(13), "example_id", 0.1, 17).collect()}
    assert a == b
    assert abs(len(a) - 2000) <= 3 * (20000 * 0.09) ** 0.5
    other = {r.example_id for r in bernoulli_sample(ids, "example_id", 0.1, 18).collect()}
    assert other != a
