"""The pipeline from raw documents to token ids on a small folder."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import SENTENCE


def test_every_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up documents: two good ones, a copy, a short one, one with a benchmark passage.
    text = lambda seed: " ".join(f"word{seed * i * i % 9973}" for i in range(1, 200))
    passage = " ".join(f"passage{i}" for i in range(100))
    rows = [
        (1, text(3)), (2, text(5) + " " + passage), (3, text(3)), (4, "too short"), (5, None),
        (6, text(7) + " " + SENTENCE), (7, passage + " " + text(11)),
    ]
    docs = spark.createDataFrame(
        [(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, SENTENCE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {row.doc_id: model.decode(list(row.pieces)) for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 2, 7}
    assert found[1] == text(3) and found[2] == text(5) + " " + passage
    assert found[7].strip() == text(11)  # the passage stays in the earlier document alone
