from __future__ import annotations

from tokenizers import Tokenizer, models

from meterlake.llm.mixing import MixConfig, build_schedule
from meterlake.llm.packing import pack_sequences
from meterlake.llm.tokens import tokenizer_length
from tests.compare import assert_rows_equal
from tests.llm.samples import TEXT_SCHEMA, table


def test_packing_and_mixing_use_tokenizer_lengths(spark, tmp_path):
    # Synthetic vocabulary for this test.
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.add_special_tokens(["bb"])
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    token_count = tokenizer_length(spark, str(tmp_path / "vocabulary.json"))
    rows = [(1, "ababa", "s"), (2, "bb", "s"), (3, None, "s")]
    documents = table(spark, rows, f"{TEXT_SCHEMA}, source string")

    for spans in (
        pack_sequences(documents, tokens=token_count),
        build_schedule(documents, MixConfig(block_tokens=5), token_count),
    ):
        assert_rows_equal(spans.select("doc_id", "n_tokens"), [(1, 3), (2, 2), (3, 0)])
