"""Image and token jobs against direct per-row computations on the smallest data folder."""

import os

import numpy as np
import pandas as pd
import pytest
from marketlens.jobs import listing_jobs, model_jobs


@pytest.fixture(scope="module")
def files(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "image_files.parquet"))


def _stem(name):
    head, dot, _ = name.rpartition(".")
    return head if dot and head else name


def test_tokenize_matches_independent_wordpiece(spark, small_dir):
    tokenizers = pytest.importorskip("tokenizers")
    pieces = pd.read_parquet(os.path.join(small_dir, "wordpieces.parquet"))
    vocab = dict(zip(pieces.piece, pieces.piece_id.astype(int)))
    tok = tokenizers.Tokenizer(tokenizers.models.WordPiece(vocab=vocab, unk_token="[UNK]", max_input_chars_per_word=100))
    tok.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    texts = {r.id: r.text for r in listing_jobs.concat_text(spark, small_dir).collect()}
    got = model_jobs.tokenize_fixed(spark, small_dir).collect()
    for row in got:
        ids = [vocab["[CLS]"]] + tok.encode(texts[row.id], add_special_tokens=False).ids + [vocab["[SEP]"]]
        if len(ids) > 512:
            ids = ids[:511] + [vocab["[SEP]"]]
        exp = ids + [vocab["[PAD]"]] * (512 - len(ids))
        assert list(row.input_ids) == exp
        assert list(row.attention_mask) == [1] * len(ids) + [0] * (512 - len(ids))
