"""End-to-end pipeline tests on the sample corpus plus synthetic documents that target each stage."""

import corpus_pipeline
from hazecast.llm import queries
from hazecast.llm.tables import read_table
from hazecast.llm.tokenizing import decode_ids
from tests.llm.building import prose, stored, collect_sorted_tuples, write_corpus


def test_each_stage_drops_its_target_and_keeps_clean_documents(
    spark, tmp_path, small_data, monkeypatch
):
    benchmark = stored(small_data, "benchmark")
    injected_docs = {
        1000: prose(0, 200),
        1001: prose(1) + " stupid idiot moron loser",
        1002: f"{prose(0, 200)}!\n{prose(2)}",
        1003: prose(0, 200),
        1004: prose(0, 205),
        1005: f"{prose(5)} {' '.join(benchmark[0]['text'].split())}",
        1006: None,
        1007: "",
        None: prose(8),
    }
    rows = stored(small_data, "documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=stored(small_data, "labels"),
        benchmark=benchmark,
    )
    outputs = {}
    original_settle = corpus_pipeline.settle
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df, stage: outputs.setdefault(stage, original_settle(df, stage)),
    )
    result_df = corpus_pipeline.run(spark, data_dir)

    remaining_ids = set(injected_docs)
    for (stage, _), dropped_id in zip(corpus_pipeline.STAGES, [1001, 1003, 1004, 1005]):
        remaining_ids.remove(dropped_id)
        assert {row.doc_id for row in outputs[stage].collect()} & set(
            injected_docs
        ) == remaining_ids
        assert outputs[stage].dtypes == read_table(spark, data_dir, "documents").dtypes
    clean_df = outputs["decontamination"]
    assert collect_sorted_tuples(
        clean_df.where("doc_id = 1002").select("text", "n_chars")
    ) == [(prose(2), len(prose(2)))]
    assert clean_df.count() > 0.7 * len(rows)
    decoded_df = decode_ids(result_df, queries.load_piece_model()).select(
        "doc_id", "decoded"
    )
    assert collect_sorted_tuples(decoded_df) == collect_sorted_tuples(
        clean_df.select("doc_id", "text")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
