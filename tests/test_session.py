"""Session defaults and work folders under the shared checkpoint root."""

from __future__ import annotations

from tablekit.session import checkpoint_root, fresh_folder


def test_fresh_folders_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = fresh_folder(spark, "export"), fresh_folder(spark, "export")
    assert a != b and a.startswith(root + "/export-") and b.startswith(root + "/export-")


def test_session_defaults(spark):
    conf = spark.conf
    assert conf.get("spark.sql.adaptive.enabled") == "true"
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
