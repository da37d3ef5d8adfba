"""The corpus pipeline on small tables made up for the tests."""

import corpus_pipeline


def test_one_copy_of_a_large_group_stays(spark, docs_of, texts, tmp_path):
    clean = texts(0, 40) + "\n" + texts(40, 40)
    docs = docs_of(*[(i, clean) for i in range(30)], *[(100 + i, "Menu\n" + texts(1000 * (i + 1), 60)) for i in range(20)])
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found == {0: clean, **{100 + i: texts(1000 * (i + 1), 60) for i in range(20)}}


def test_copies_with_scattered_changes_count_as_similar(spark, docs_of, texts):
    words = texts(0, 1000).split()
    changed = ["new" if i % 50 == 25 else w for i, w in enumerate(words)]  # 82% of the five-word shingles, 89% of the three-word ones
    docs = docs_of((1, " ".join(words)), (2, " ".join(changed)), (3, texts(5000, 1000)))
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_rows_without_an_id_or_with_a_shared_one_are_documents_of_their_own(spark, docs_of, texts):
    rows = [(None, texts(0, 60)), (None, texts(100, 60)), (7, texts(200, 60)), (7, texts(300, 60)), (8, texts(300, 60)), (None, texts(300, 60))]
    # Columns with the names that the stages use inside.
    docs = docs_of(*rows, (9, None), (10, "")).selectExpr("*", "1 AS n_lines", "2 AS row", "3 AS key", "4 AS times", "5 AS n_dropped")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([*rows[:4], (9, None), (10, "")], key=str)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert {(r.n_lines, r.row, r.key, r.times, r.n_dropped) for r in mixed} == {(1, 2, 3, 4, 5)}
    assert {(r.doc_id, r.text) for r in mixed} == set(rows[:4]) and len(mixed) in (6, 7)


def test_a_folder_becomes_packed_sequences(spark, docs_of, texts, tmp_path):
    docs = docs_of(*[(i, texts(1000 * i, 300), "abc"[i % 3]) for i in range(1, 30)], (40, None), (41, ""), (42, texts(1000, 300)), (None, texts(90, 99)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= {None, *range(1, 30)} and len({r.doc_id for r in pieces}) > 20
    spans = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (sequence, offset, length), after in zip(spans, spans[1:]):
        assert after[:2] == (sequence, offset + length) or (after[0] > sequence and after[1] == 0)
    assert max(o + n for _, o, n in spans) <= 2048
