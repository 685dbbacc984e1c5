import pytest

import corpus_pipeline
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import DOCUMENTS_SCHEMA, random_words, add_conflicting_columns

BENCHMARK_ITEM = " ".join(random_words(100, 30))


def write_data_folder(spark, folder, rows) -> str:
    docs = add_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    items = create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    items.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_pipeline_drops_expected_rows_per_stage_and_packs_the_rest(spark, tmp_path):
    def make_text(seed: int, num_words: int = 120) -> str:
        return " ".join(random_words(seed, num_words))

    clean_rows = [(n, make_text(n), "en", "web") for n in range(60)]
    clean_rows += [
        (60, make_text(60, 30_000), None, None),
        (None, make_text(61), "en", "web"),
    ]
    dropped_by_stage = {
        "language_id": [
            (70, None, None, None),
            (71, "", "en", "web"),
            (72, "1 2 " * 50, "en", ""),
        ],
        "quality_rules": [
            (73, make_text(73, 5), "en", ""),
            (74, make_text(74).replace(" ", "# "), "", ""),
        ],
        "near_duplicates": [
            clean_rows[0],
            (75, make_text(1), "en", "web"),
            (76, make_text(2, 118), "en", "web"),
        ],
        "decontamination": [(77, f"{make_text(77)}\n{BENCHMARK_ITEM}", "en", "web")],
    }
    rows = clean_rows + sum(dropped_by_stage.values(), [])
    out = tmp_path / "out"
    packed_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows), str(out)
    )

    for stage, dropped_rows in dropped_by_stage.items():
        for row in dropped_rows:
            rows.remove(row)
        stage_df = spark.read.parquet(str(out / stage))
        assert (
            stage_df.columns
            == spark.read.parquet(str(tmp_path / "documents.parquet")).columns
        )
        actual = (row[:2] for row in stage_df.collect())
        assert sorted(actual, key=str) == sorted((row[:2] for row in rows), key=str)
    assert {row.doc_id for row in packed_df.collect()} == {row[0] for row in clean_rows}
    totals = packed_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tmp_path, stage):
    data_dir = write_data_folder(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir).collect() == []
