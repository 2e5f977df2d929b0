from unfurl.session import ensure_checkpoint_dir, scratch_dir


def test_scratch_lives_under_the_session_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = ensure_checkpoint_dir(spark)
    if configured:
        assert configured.rstrip("/").split(":")[-1] in base
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
    assert first != second
