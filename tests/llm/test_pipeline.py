"""Test the corpus pipeline end to end on synthetic and edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_text,
    add_clashing_columns,
)


def generate_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(num_words))


def write_data_dir(docs, data_dir) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = pa.table({"item_id": [0], "text": [generate_random_text(0, 30)]})
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_expected_content_and_rerun_reuses_output(spark, tmp_path):
    rows = [
        (1, generate_random_text(1, 200), "aa"),
        (2, f"{generate_random_text(1, 200)} more", "aa"),
        (3, f"{generate_random_text(3, 80)}\n{generate_random_text(1, 60)}", None),
        (4, f"{generate_random_text(4, 80)} {generate_random_text(0, 30)}", "aa"),
        (5, "12345 !!!", "aa"),
    ]
    docs = add_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    data_dir = write_data_dir(docs, tmp_path)
    out_dir = tmp_path / "out"
    sequences = corpus_pipeline.run(spark, data_dir, str(out_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted(out_dir.glob("*/[1-4]-*"))
    ]
    assert [df.dtypes for df in stage_dfs] == [docs.dtypes] * 4
    edge_case_ids = [1004, 1005, 1006, 1007, 1008]
    assert [sorted(row.doc_id for row in df.collect())[1:-1] for df in stage_dfs] == [
        [1, 2, 3, 4, *edge_case_ids, 1008],
        [1, 3, 4, *edge_case_ids],
        [1, 3, 4, *edge_case_ids],
        [1, 3, *edge_case_ids],
    ]
    final_texts = {row.doc_id: row.text for row in stage_dfs[-1].collect()}
    assert final_texts[3] == generate_random_text(3, 80)
    num_tokens = sum(len(encode_text(text, 1)) for text in final_texts.values())
    assert sum(len(row.ids) for row in sequences) == 4 * num_tokens

    output_paths = sorted(out_dir.rglob("*"))
    assert corpus_pipeline.run(spark, data_dir, str(out_dir)).collect() == sequences
    assert sorted(out_dir.rglob("*")) == output_paths


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
