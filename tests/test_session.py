from tessera.session import scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * (1 << 40), total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    mid = scale_settings(1 << 40, total_cores=800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert mid["spark.sql.files.maxPartitionBytes"] == "256m"
