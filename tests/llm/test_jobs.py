"""Integration tests for the LLM jobs and the corpus pipeline on full data directories."""

import random
from collections import Counter
from itertools import pairwise

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from doselens.llm import jobs, jobs_sql
from doselens.sources.output import get_latest_output
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, odd_rows, generate_text

JOB_TO_SQL = {
    jobs.deduplicated_lines: jobs_sql.LINE_DEDUP_SQL,
    jobs.near_duplicate_groups: jobs_sql.JACCARD_COMPONENTS_SQL,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_HITS_SQL,
}


def read_stage_results(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    run_dir = get_latest_output(spark, str(output_dir), "corpus_pipeline")
    return [pd.read_parquet(f"{run_dir}/{name}") for name, _ in corpus_pipeline.STAGES]


@pytest.mark.parametrize("job", JOB_TO_SQL, ids=lambda job: job.__name__)
def test_exact_jobs_match_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{medium_dir}/{name}.parquet')"
            )
        assert_same_rows(
            job(spark, medium_dir), pa.table(connection.sql(JOB_TO_SQL[job]).arrow())
        )


def test_each_stage_processes_previous_stage_output(
    spark, medium_dir, tokenizer, tmp_path
):
    raw_df, labels_df, benchmark_df = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    *filtered_dfs, mixed_df, packed_df = read_stage_results(spark, medium_dir, tmp_path)
    for input_df, output_df in pairwise([raw_df, *filtered_dfs, mixed_df]):
        assert list(output_df.columns) == list(raw_df.columns)
        assert len(output_df.merge(input_df)) == len(output_df)
    non_toxic_df, deduplicated_df, decontaminated_df = filtered_dfs

    retention_by_label = (
        labels_df.doc_id.isin(non_toxic_df.doc_id).groupby(labels_df.toxic).mean()
    )
    assert retention_by_label[0] > 0.99
    assert retention_by_label[1] < 0.15
    shingle_sets = dict(
        zip(
            non_toxic_df.doc_id,
            map(brute_force.shingle_set, non_toxic_df.text),
            strict=True,
        )
    )
    component_roots = brute_force.components(
        shingle_sets, brute_force.find_jaccard_pairs(shingle_sets)
    )
    assert sorted(deduplicated_df.doc_id) == sorted(set(component_roots.values()))
    contamination = brute_force.find_contamination(
        deduplicated_df[["doc_id", "text"]].to_numpy(), benchmark_df.to_numpy()
    )
    assert sorted(decontaminated_df.doc_id) == sorted(
        doc_id for doc_id, _, hit, _ in contamination if not hit
    )
    word_counts = [
        df.text.map(brute_force.words_of).map(len).sum()
        for df in (decontaminated_df, mixed_df)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.01)
    assert packed_df.n_tokens.sum() == sum(
        len(encoded) + 1 for encoded in tokenizer.encode_batch(list(mixed_df.text))
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd_rows", "no_rows"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    tables = {
        "documents": documents(
            spark,
            [(*row, None) for row in rows],
            "doc_id bigint, text string, source string",
        ),
        "labels": documents(spark, [(None, 1), (4, None)], "doc_id bigint, toxic int"),
        "benchmark": documents(
            spark,
            [(1, None), (2, generate_text(random.Random(3), 12))],
            "item_id bigint, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    *_, mixed_df, packed_df = read_stage_results(spark, tmp_path, tmp_path)
    assert list(mixed_df.columns) == tables["documents"].columns
    segments_df = packed_df.explode(["doc_ids", "doc_offsets"])
    assert Counter(segments_df.doc_ids[segments_df.doc_offsets == 0]) == Counter(
        mixed_df.doc_id
    )
    assert len(mixed_df) >= min(len(rows), 1)
