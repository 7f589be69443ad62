"""Test that each pipeline stage applies its changes and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_covering import (
    ONE_TILE_PER_BATCH,
    make_near_duplicate_chain,
    brute_force_components,
    fingerprint,
)
from tests.support import settings, collect_sorted_tuples
from wardlens.llm.documents import stage
from wardlens.sources.tables import local_table


def write_labels(spark, folder, rows):
    local_table(spark, rows, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # The low-quality text and the duplicates are synthetic.
    texts = {i: generate_text(i, 3000) for i in range(8)}
    passage = generate_text(20, 150)
    original_texts = dict(texts)
    texts[0] = "### ".join(texts[0].upper().split())
    texts[1] += "\nSubscribe to our newsletter"
    texts[2] += "\nSubscribe to our newsletter!"
    texts[4] = "Two more " + texts[3]
    texts[5] += f" {passage}"
    texts[6] = f"{passage} {texts[6]}"
    texts[8] = texts[7]
    write_labels(spark, tmp_path, [(i, int(i > 0)) for i in texts])

    docs = documents(spark, list(texts.items()))
    outputs = []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, str(tmp_path)))
        assert docs.filter("n_chars != length(text)").isEmpty()
        outputs.append(dict(collect_sorted_tuples(docs, "doc_id", "text")))
    assert outputs[0] == {i: texts[i] for i in range(1, 9)}
    assert outputs[1] == {i: texts[i] for i in range(1, 8)} | {2: original_texts[2]}
    assert outputs[2] == {i: text for i, text in outputs[1].items() if i != 4}
    assert outputs[3] == outputs[2] | {
        5: original_texts[5] + " ",
        6: " " + original_texts[6],
    }

    columns = "doc_id", "piece", "ids"
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), *columns
    ) == collect_sorted_tuples(packed_df, *columns)


def test_near_dedup_keeps_one_document_per_component_across_batches(spark, tmp_path):
    texts = make_near_duplicate_chain(40)
    expected_ids = set(
        brute_force_components(dict(enumerate(map(fingerprint, texts)))).values()
    )
    with settings(spark, ONE_TILE_PER_BATCH):
        deduplicated_df = corpus_pipeline.drop_near_duplicates(
            spark, documents(spark, texts), str(tmp_path)
        )
        assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
            (i, texts[i]) for i in sorted(expected_ids)
        ]


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_classifier", {None, 3, 4}),
        ("line_dedup", {None, 1, 2, 3, 4}),
        ("simhash_near_dedup", {None, 1, 3, 4}),
        ("suffix_array_dedup", {None, 1, 2, 4}),
        ("best_fit_packing", {None, 1, 2, 3, 4}),
    ],
)
def test_stage_handles_edge_cases_shuffle_loss_and_empty_input(
    spark, tmp_path, name, kept_ids
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 200))] * 2,
        (4, generate_text(4, 50_000)),
    ]
    input_df = documents(spark, rows, lang=None)
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    write_labels(spark, tmp_path, [(4, 1)])
    result = stage_fn(spark, with_conflicting_columns(input_df), str(tmp_path))
    assert {row.doc_id for row in result.collect()} == kept_ids
    assert result.dtypes == input_df.dtypes or name == "best_fit_packing"

    expected = collect_sorted_tuples(result)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_tuples(result) == expected
    assert stage_fn(spark, documents(spark, []), str(tmp_path)).collect() == []
