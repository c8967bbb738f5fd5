import os

from branchlytics.session import checkpoint_root, fresh_dir


def test_fresh_dirs_live_under_the_checkpoint_root_and_never_repeat(spark):
    root = checkpoint_root(spark)
    assert root
    local_root = root[len("file:"):] if root.startswith("file:") else root
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(os.path.join(local_root, "branchlytics", "job-"))
    assert not os.path.exists(a)
