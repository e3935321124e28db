"""Test the pipeline end to end on a fully synthetic corpus with one test case per stage."""

import corpus_pipeline
from marketframe.sources.frames import create_local_df
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = random_text(-1, 40)


def write_inputs(spark, data_dir, rows, labels):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_local_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    texts = {
        n: random_text(1000 + n, 150) + " snarfing" * (n % 4 == 0) for n in range(200)
    }
    texts |= {
        201: replace_random_words(texts[1], 0, 1),
        202: texts[2],
        203: f"{random_text(203, 50)} {BENCHMARK_TEXT}",
        204: "log in with password=made9up7 today",
        205: None,
        206: random_text(1000, 150),
        None: "no id",
    }
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    data_dir = write_inputs(spark, tmp_path, [*texts.items(), (3, texts[3])], labels)

    result = corpus_pipeline.run(spark, data_dir)
    expected = {n: texts[n] for n in (*range(200), 206, None) if n is None or n % 4}
    expected |= {204: "log in with password=[REDACTED] today", 205: ""}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(result).items()
    } == expected
    assert result.where("size(ids) = n_tokens").count() == len(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).isEmpty()
