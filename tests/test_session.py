from clubpulse.session import REQUIRED_CONF, configure, scratch_path, work_dir


def test_work_dir_is_the_session_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second and first.startswith(folder + "/job-")


def test_configure_sets_required_settings(spark):
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
