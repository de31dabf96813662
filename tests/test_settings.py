"""Work folders and session sizing."""

from ledgerloom.settings import new_run_dir, recommended_conf, work_root


def test_recommended_conf_scales_with_input():
    small = recommended_conf(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = recommended_conf(100 * 1024 ** 4, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (200 * 1024 * 1024)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_dirs_are_fresh_and_under_the_work_root(spark):
    a = new_run_dir(spark, "job")
    b = new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(work_root(spark))
