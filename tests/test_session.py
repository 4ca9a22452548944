"""Tests that jobs apply the Spark defaults they rely on without overriding explicit settings."""

from millplan.session import apply_defaults
from tests.support import configured


def test_defaults_do_not_override_explicit_settings(spark):
    explicit_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "200",
    }
    with configured(spark, explicit_conf):
        apply_defaults(spark)
        assert {name: spark.conf.get(name) for name in explicit_conf} == explicit_conf
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
