import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from sunwake.llm.corpus import stored
from sunwake.llm.queries import quality_scores
from sunwake.llm.tokenizing import load_encoder
from sunwake.sources.dataset import read_table
from tests.llm import test_decontamination
from tests.llm.corpora import BENCHMARK_ITEMS, DOCS_WITH_INVALID_IDS, frame, read_pairs
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_packing import assert_packed
from tests.support import assert_same_rows, list_files_recursively


def run_stages(spark, docs, data_dir) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_processes_output_of_previous_stage(spark, corpora):
    sample_dir = corpora["sample"]
    *stage_outputs, pieces = run_stages(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    filtered, deduplicated, decontaminated, masked = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )
    assert (
        len(read_pairs(sample_dir))
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )
    assert filtered.keys() == {
        row.doc_id
        for row in quality_scores(spark, sample_dir).collect()
        if row.predicted
    }
    assert deduplicated.keys() == {
        component
        for _, _, component in brute_force_components(list(filtered.items()), 5, 0.8)
    }
    overlaps = test_decontamination.brute_force(
        deduplicated.items(), read_pairs(sample_dir, "benchmark")
    )
    assert decontaminated.keys() == {
        overlap[0] for overlap in overlaps if not overlap[-1]
    }
    ids_with_secrets = {
        doc_id
        for doc_id, text in decontaminated.items()
        if re.search("[0-9a-f]{24}", text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in decontaminated if masked[doc_id] != decontaminated[doc_id]
    }
    assert not any(re.search("[0-9a-f]{24}", text) for text in masked.values())

    assert_packed(pieces, 2048)
    token_ids_by_doc = dict.fromkeys(masked, b"")
    tokenizer = load_encoder("byte_bpe_50k.json", 0).tokenizer()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids_by_doc[piece.doc_id] += piece.ids
    assert {
        doc_id: tokenizer.decode(np.frombuffer(token_ids, "<u4")[:-1].tolist())
        for doc_id, token_ids in token_ids_by_doc.items()
    } == masked


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, corpora):
    *_, masked, pieces = run_stages(
        spark, frame(spark, DOCS_WITH_INVALID_IDS), corpora["odd"]
    )
    assert len(masked) == sum(piece.piece == 0 for piece in pieces) > 0


def test_each_stage_keeps_expected_edge_case_rows(spark, corpora):
    docs = frame(spark, DOCS_WITH_INVALID_IDS)
    data_dir = corpora["odd"]
    filtered, deduplicated, decontaminated, masked, pieces = (
        stage(spark, docs, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        set(row[2:]) == {"extra"}
        for row in (*filtered, *deduplicated, *decontaminated, *masked)
    )
    high_quality_ids = [
        row[:1] for row in quality_scores(spark, data_dir).collect() if row.predicted
    ]
    assert 0 < len(high_quality_ids) < len(DOCS_WITH_INVALID_IDS)
    assert_same_rows([row[:1] for row in filtered], high_quality_ids)
    assert_same_rows(
        [row[:2] for row in deduplicated],
        {doc for doc in DOCS_WITH_INVALID_IDS if doc[0] not in (5, 11, 12, 15)},
    )
    contaminated = [
        doc
        for doc in DOCS_WITH_INVALID_IDS
        if doc[0] == 16 or doc[1] == BENCHMARK_ITEMS[0][1]
    ]
    assert_same_rows(
        [*(row[:2] for row in decontaminated), *contaminated], DOCS_WITH_INVALID_IDS
    )
    assert_same_rows(
        [row[:2] for row in masked if row.doc_id != 18],
        [doc for doc in DOCS_WITH_INVALID_IDS if doc[0] != 18],
    )
    assert ["ab12" in row.text for row in masked if row.doc_id == 18] == [False, False]
    assert_same_rows(
        [row[:1] for row in pieces if row.piece == 0],
        [doc[:1] for doc in DOCS_WITH_INVALID_IDS],
    )


def test_run_leaves_no_text_column_in_checkpoints(spark, corpora):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_files_recursively(checkpoint_dir)
    assert corpus_pipeline.run(spark, corpora["odd"]).count()
    new_files = [
        path
        for path in list_files_recursively(checkpoint_dir) - files_before
        if path.suffix == ".parquet"
    ]
    assert new_files and not any(
        "text" in pq.read_schema(path).names for path in new_files
    )


def test_empty_corpus_produces_no_pieces(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).collect() == []
