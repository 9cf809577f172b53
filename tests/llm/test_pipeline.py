"""End-to-end tests for the corpus pipeline. The documents and the credential in them are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from millwright.llm.queries import END_ID, PACKING_TOKENIZER
from millwright.llm.secret_scan import MASK
from millwright.llm.tokens import get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose


def test_pipeline_applies_all_stages_and_retains_only_stage_checkpoints(
    spark, tmp_path
):
    rng = random.Random(1)
    clean, duplicated, contaminated, sensitive, benchmark_text = (
        " ".join(prose(rng, 60)) for _ in range(5)
    )
    texts = [
        clean,
        duplicated,
        f"{duplicated} more",
        f"{contaminated} {benchmark_text}",
        f"{sensitive} password: made-up-1",
        "12 34",
    ]
    rows = [
        (doc_id, text, "en", None)
        for doc_id, text in [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected_docs = {
        (0, clean),
        (1, duplicated),
        (4, f"{sensitive} password: {MASK}"),
        *EDGE_CASE_DOCUMENTS[3:],
    }
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, END_ID], "<u4").tobytes())
        for doc_id, text in expected_docs
    ]
    assert_rows_equal(pieces_df.select("doc_id", "ids"), expected)
    checkpoint_names = sorted(
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_checkpoints
    )
    assert checkpoint_names == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_mask_secrets_updates_n_chars(spark, tiny_sample):
    docs = documents(
        spark,
        [(1, "token=made-up-12345", "en", 19), (2, None, None, 7), (3, "", None, None)],
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs, tiny_sample)
    assert_rows_equal(masked_df.select("doc_id", "n_chars"), [(1, 14), (2, 7), (3, 0)])


def test_all_stages_handle_empty_input(spark, tiny_sample):
    empty_df = documents(spark, [])
    results = [
        stage(spark, empty_df, tiny_sample) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
