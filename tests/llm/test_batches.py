import pyarrow.compute as pc
from pyspark import Broadcast

from factorframe.llm.batches import MAX_BATCH_BYTES_CONF, map_texts
from factorframe.plans.workspace import scratch_scope
from tests.llm.support import to_sorted_tuples, create_documents_df
from tests.support.frames import inject_failure_at_call


def test_scratch_scope_restores_conf_and_unpersists_broadcasts(spark, monkeypatch):
    unpersist_calls = inject_failure_at_call(monkeypatch, Broadcast, "unpersist", 0)
    documents_df = create_documents_df(spark, [(1, "é"), (2, None)])
    spark.conf.set(MAX_BATCH_BYTES_CONF, "999")
    for original_limit in ("999", None):
        with scratch_scope():
            lengths_df = documents_df.select(
                map_texts("text", lambda: pc.utf8_length, "int")
            )
            assert to_sorted_tuples(lengths_df) == [(0,), (1,)] and spark.conf.get(
                MAX_BATCH_BYTES_CONF, None
            )
        assert spark.conf.get(MAX_BATCH_BYTES_CONF, None) == original_limit
        spark.conf.unset(MAX_BATCH_BYTES_CONF)
    assert len(unpersist_calls) == 2
