import corpus_pipeline
from corpus import documents, prose
from tickwise.session import read_table


def test_stages_hand_on_what_they_keep(spark, tmp_path):
    item = prose(500, 30)
    texts = [(i, prose(i)) for i in range(40)] + [(100, prose(3)), (104, prose(4)), (101, prose(90) + " " + item), (102, "too short"), (103, None)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.dtypes == docs.dtypes
        docs = after
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}
    # A copy loses all its lines, and nothing of it is packed.
    assert {r["doc_id"] for r in packed} == {*range(40)}


def test_scraps_of_documents_that_lost_lines_are_not_packed(spark, tmp_path):
    shared = prose(7, 60)
    texts = [(1, shared + "\n" + prose(1)), (2, shared + "\nonly this is new"), (3, shared + "\n" + prose(3)), (None, shared), (None, prose(4))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, texts[0][1]), (3, prose(3)), (None, prose(4))}


def test_a_clean_row_without_id_survives_a_contaminated_one(spark, tmp_path):
    item = prose(500, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, prose(1)), (None, prose(2) + " " + item), (5, prose(3))])
    kept = corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path)).collect()
    assert {r["text"] for r in kept} == {prose(1), prose(3)}


def test_an_item_that_lost_a_repeated_line_is_still_dropped(spark, tmp_path):
    item = [prose(500, 20), prose(501, 20), prose(502, 20)]
    texts = [(1, prose(1) + "\n" + item[1]), (2, "\n".join([prose(2), *item])), (3, prose(3))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "\n".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {3}
