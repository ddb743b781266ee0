from transitpulse.session import new_run_dir, work_dir


def test_work_dir_is_stable(spark):
    first = work_dir(spark)
    assert first and work_dir(spark) == first
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(first)
