from marquee.session import cluster_conf


def test_cluster_conf_scales_partitions_with_input():
    small = cluster_conf(10 * 1024 ** 3, 64)
    large = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
