from hirelake.session import checkpoint_root, new_database, new_work_dir


def test_work_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_new_database_is_created(spark):
    name, location = new_database(spark, "probe")
    assert spark.catalog.databaseExists(name)
    assert location.startswith(checkpoint_root(spark).rstrip("/"))
