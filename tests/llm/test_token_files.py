"""Binary token files: what is read back equals what the tokenizers library returns."""

import random

import numpy as np
from tokenizers import Tokenizer

from crease.llm import token_files, tokens
from crease.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, tokens string, name int"
SIGNS = [*"  \n\taabSTREVLMDsİßéÉ.,'’!½1٣東क\x1c\x85\xa0🎉\x00<|>ªΣς", "̇", "़"]


def read_back(spark, folder):
    return token_files.map_documents(spark, folder, lambda ids: (np.asarray(ids, dtype="<u4").tolist(),), "ids array<bigint>").collect()


def test_files_hold_all_documents_in_order(spark, scratch_dir):
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    texts = {5: "Hello, World's <|endoftext|> end", 1: None, 3: "", 9: "word. " * 30_000, 7: "Grüße 東京 🎉", 2: " \n "}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, "no id", "x", 1), (None, "no id", "x", 1), (5, "another text", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = token_files.write_token_files(docs, file, f"{scratch_dir}/files")
    found = sorted(read_back(spark, f"{scratch_dir}/files"), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 1, 2, 3, 5, 5, 7, 9]
    at = 0
    for row in found:
        assert row.start == at
        at += len(row.ids)
    assert at == sum(f["tokens"] for f in manifest["files"])
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _, _ in rows)
    assert sorted((str(r.doc_id), r.ids) for r in found) == expected
    # flat files: the offsets beside the ids are enough to read any document
    first = manifest["files"][0]["name"]
    ids, offsets = (np.memmap(f"{scratch_dir}/files/{first}.{kind}", dtype=d) for kind, d in (("tokens", "<u2"), ("offsets", "<u8")))
    assert offsets[0] == 0 and ids[: int(offsets[1])].tolist() == found[0].ids


def test_no_documents_give_no_files(spark, scratch_dir):
    manifest = token_files.write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json"), f"{scratch_dir}/none")
    assert manifest["files"] == [] and read_back(spark, f"{scratch_dir}/none") == []


def test_words_are_cut_where_no_token_reaches_across(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    monkeypatch.setattr(tokens, "BLOCK_CHARACTERS", 5_000)
    for name, split in (("word_bpe_49k.json", tokens.split_spaced), ("byte_bpe_50k.json", tokens.split_words)):
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        tokenizer.encode_special_tokens = True
        with open(tokenizer_file(name), encoding="utf-8") as file:
            encoder = tokens.library_encoder(file.read(), split)
        monkeypatch.setattr(encoder, "_memory", tokens.WordMemory(3_000))  # full many times over
        found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode([*texts, *texts])]
        assert found == 2 * [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
