"""Test each pipeline stage and validate the queries against reference SQL and the sample labels."""

import numpy as np
import pytest

import corpus_pipeline
from eventlake.llm import queries
from eventlake.llm.corpus import materialize
from eventlake.plain_sql import load_statement
from eventlake.runtime import create_small_df
from tests.comparison import assert_matches_sql, run_sql
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_text


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("benchmark")
    benchmark_df = create_small_df(
        spark, [(1, generate_text("item", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(
    spark, awkward, benchmark_dir, plain_ids
):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 130)}
    dirty_texts = {
        200: generate_text(100, 200) + " with a new ending",
        201: f"{generate_text(201, 80)} {generate_text('item', 30)} {generate_text(-201, 80)}",
        # Dummy password for testing.
        202: f"{generate_text(202, 80)} password=7c1e09b4d2a85f36e1 {generate_text(-202, 80)}",
    }
    docs_df, stage_outputs = (
        awkward.unionByName(
            create_documents_df(spark, clean_texts | dirty_texts),
            allowMissingColumns=True,
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, benchmark_dir))
        assert docs_df.dtypes == awkward.dtypes
        stage_outputs.append(
            {doc_id: row.text for doc_id, row in collect_by_doc_id(docs_df).items()}
        )
    filtered, deduplicated, decontaminated, masked = stage_outputs
    assert filtered.keys() >= {
        *clean_texts,
        *dirty_texts,
        4,
        5,
        6,
        7,
    } and not filtered.keys() & {-1, 0, 1, 2, 3, 8, 9, 12}
    assert filtered.keys() - deduplicated.keys() == {
        5,
        6,
        200,
    } and deduplicated.keys() - decontaminated.keys() == {201}
    assert masked == {
        **decontaminated,
        202: dirty_texts[202].replace("7c1e09b4d2a85f36e1", "[SECRET]"),
    }
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, benchmark_dir)
    token_counts = dict(chunks_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) for doc_id, text in masked.items()
    }


def test_cli_writes_token_sequences_of_masked_texts(
    spark, tmp_path, monkeypatch, plain_ids
):
    # Dummy password for testing.
    texts = {
        1: generate_text(1, 40),
        2: generate_text(2, 50),
        3: f"{generate_text(3, 40)} password=7c1e09b4d2a85f36e1",
    }
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()
    tokens_by_doc = {}
    for row in spark.read.parquet(f"{tmp_path}/sequences").collect():
        tokens_by_doc.update(
            zip(
                row.doc_ids,
                map(list, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])),
            )
        )
    texts[3] = texts[3].replace("7c1e09b4d2a85f36e1", "[SECRET]")
    assert tokens_by_doc == {doc_id: plain_ids(text) for doc_id, text in texts.items()}


def test_pipeline_handles_empty_input(spark, no_documents, benchmark_dir):
    no_documents.write.parquet(f"{benchmark_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, benchmark_dir).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, data_root, query):
    assert_matches_sql(
        query(spark, f"{data_root}/sf0.01"),
        f"{data_root}/sf0.01",
        load_statement(query.__name__),
    )


def test_quality_verdicts_match_reference_sql_and_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    quality_df = materialize(queries.quality_verdicts(spark, data_dir))
    assert_matches_sql(
        quality_df.drop("kept", "perplexity", "outside"),
        data_dir,
        load_statement("text_statistics"),
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(
        data_dir,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    contaminated_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert sorted(contaminated_df.select("doc_id").collect()) == sorted(expected)
