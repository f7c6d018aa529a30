from fairtally.llm.passages import PassageSearchConfig
from fairtally.llm.plans import storage
from fairtally.llm.shared_text import find_shared_extents
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_sorted_rows, settings


def test_small_table_is_read_in_few_partitions_regardless_of_write_parallelism(spark):
    texts_df = make_documents_df(
        spark, [(n, generate_text(1, 60)) for n in range(3)]
    ).select("doc_id", "text")
    with settings(spark, {"spark.sql.shuffle.partitions": 40}):
        extents_df = find_shared_extents(texts_df, PassageSearchConfig().threshold)
    assert (
        extents_df.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    )
    exploded_df = extents_df.selectExpr("doc_id", "inline(extents)")
    assert collect_sorted_rows(exploded_df) == [(n, 0, 56) for n in range(3)]


def test_read_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(storage, "_READ_BYTES", 1200)
    stored_table = storage.stored(spark.range(1000, numPartitions=40), total="sum(id)")
    assert (
        stored_table.frame.rdd.getNumPartitions()
        == stored_table.size_bytes // 1200
        == 20
    )
    assert collect_sorted_rows(stored_table.frame) == [(n,) for n in range(1000)]
    assert stored_table.metrics == {"total": 499_500}
