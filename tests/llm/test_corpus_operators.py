"""The corpus operators on small tables made up for the tests, checked against plain versions."""

import base64
import hashlib
import json
import os
import random
import re

import numpy as np
import pytest

from crease.llm import (
    chat,
    exact_dedup,
    kneser_ney,
    language_id,
    merge_replay,
    packing,
    repeated_passages,
    secret_scan,
    simhash,
    weighted_sampling,
)
from crease.llm.components import connected_components
from crease.llm.queries import tokenizer_file
from crease.llm.tokens import SPLIT_PATTERN

SCHEMA = "doc_id long, text string, lang string, row string, bits int, id int"


def made_up_text(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = made_up_text(1)
    return {
        1: shared,
        2: shared,
        3: shared.replace(" ", "  \t", 1),
        4: made_up_text(2, 30) + " " + shared[100:600] + " " + made_up_text(3, 30),
        5: None,
        6: "",
        7: " \n ",
        8: "word " * 3000,
        9: "Grüße aus Köln, 東京 🎉 don't",
        10: made_up_text(4, 20_000),
        11: made_up_text(5),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 1, 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_and_a_second_batch(spark, docs, texts, empty):
    index = exact_dedup.temporary_index(spark)
    found = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    assert [found[i].keep_id for i in sorted(texts)] == [1, 1, 1, 4, 5, 5, 7, 8, 9, 10, 11]
    assert found[3].group_size == 3 and not found[3].kept
    later = spark.createDataFrame([(20, texts[1]), (21, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(later, index).collect()} == {20: 1, 21: 21}
    assert exact_dedup.deduplicate(empty, index).count() == 0
    repeated = docs.unionByName(docs)
    kept = exact_dedup.distinct_documents(repeated, exact_dedup.temporary_index(spark))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8, 9, 10, 11]


def test_near_duplicates(docs, texts, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    assert prints[5] == prints[6] == prints[7] == 0
    assert found[2] == found[3] == 1 and found[6] == found[7] == 5 and found[11] == 11
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("segments", [simhash.SEGMENTS, ((64, 4),), ((32, 2), (32, 1)), simhash.segments_for(3)])
def test_trees_find_every_close_pair(segments):
    rng, most = np.random.default_rng(1), 3
    points = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (3, 400), dtype=np.uint64)).astype(np.uint64)
    points = np.unique(np.concatenate([points, points ^ flips[0] ^ flips[1] ^ flips[2]]))
    close = {(i, j) for i, j in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= most), strict=True) if i < j}
    met = set()
    for tree in simhash.plant_trees(points, segments, 16):
        for _, at, home in simhash.route(tree, points):
            met |= {(min(i, j), max(i, j)) for i in at[home] for j in at if i != j}
    assert close and close <= met


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert all(found[i] == 1 for i in range(1, 31)) and all(found[i] == 100 for i in range(100, 120))


def test_repeated_passages_against_all_windows(docs, texts, empty):
    seen, expected = {}, {}
    for doc, text in sorted(texts.items()):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if seen.get(w, doc) < doc for k in range(50)}
        for w in windows:
            seen.setdefault(w, doc)
        expected[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == expected and found[4][1] > 0 and found[2][1] == found[2][0]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_token_ids_equal_those_of_the_library_and_decode(docs, texts, empty):
    import tiktoken

    ranks_file = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = merge_replay.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in merge_replay.decode(merge_replay.encode(docs, ranks_file), ranks_file).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    odd = ["a" * 999, "abababab aa", "  two  spaces ", "<|endoftext|>", "\r\n\t x"]
    encoded = merge_replay._encoder(open(ranks_file, "rb").read()).encode(odd)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library.encode_ordinary(t) for t in odd]
    assert merge_replay.encode(empty, ranks_file).count() == 0


def test_packing_keeps_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = [r for r in rows if r.doc_id == doc]
        assert np.frombuffer(b"".join(bytes(r.token_ids) for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) for r in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    for r in packing.training_sequences(pieces).collect():
        n = filled[r.sequence_id]
        assert len(r.token_ids) == 4 * (n if n & (n - 1) == 0 else 2048)
    assert packing.pack_documents(empty, file).count() == 0


def test_languages(spark, docs, empty):
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    samples = {"en": "the house and the garden with the old tree", "de": "das haus und der garten mit dem alten baum"}
    labelled = spark.createDataFrame([(t, k) for k, t in samples.items()] * 3 + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train(labelled, vocabulary)
    asked = spark.createDataFrame([(1, "The tree and the house"), (2, "Der Baum und das Haus"), (3, "123 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and 0.5 < found[1].score <= 1
    assert language_id.identify(docs, model).count() == docs.count()
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty, vocabulary)).collect()} == {"und"}


def test_signs_are_no_letters_however_many(spark):
    model = language_id.PieceModel({"▁": 0, "a": 1}, ["x", "y"], np.array([[0.5, 0.1], [0.5, 0.9], [0.0, 0.0]]))
    asked = spark.createDataFrame([(n, "½ " * n) for n in (1, 8, 9, 50)] + [(100, "½ " * 50 + "a")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.n_letters) for r in language_id.identify(asked, model).collect()}
    assert found == {1: ("und", 0), 8: ("und", 0), 9: ("und", 0), 50: ("und", 0), 100: ("x", 1)}


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0, "▁a": 1, "a": 2, "b": 3, "ab": 4}
    p = np.array([[0.1], [0.2], [0.3], [0.25], [0.15], [0.0]])
    score = language_id.word_scores(["ab"], language_id.PieceModel(pieces, ["x"], p))
    assert np.exp(score[0, 0]) == pytest.approx(0.1 * 0.3 * 0.25 + 0.1 * 0.15 + 0.2 * 0.25)


def test_weighted_samples_estimate_generalised_jaccard(spark, docs, empty):
    rng, pairs = random.Random(3), []
    for i in range(60):
        words = [f"w{rng.randint(0, 60)}" for _ in range(200)]
        pairs.append((i, " ".join(words), " ".join(words[:100] + [f"v{rng.randint(0, 60)}" for _ in range(100)])))
    table = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    prints = {c: weighted_sampling.document_fingerprints(table, text_column=c).withColumnRenamed("fingerprint", c) for c in "ab"}
    mean = prints["a"].join(prints["b"], "doc_id").agg({"doc_id": "count"}).first()[0]
    assert mean == 60
    alike = prints["a"].join(prints["b"], "doc_id").select(weighted_sampling.likeness("a", "b").alias("s")).toPandas()["s"].mean()
    true = []
    for _, a, b in pairs:
        a, b = a.split(), b.split()
        terms = set(a + b)
        true.append(sum(min(a.count(t), b.count(t)) for t in terms) / sum(max(a.count(t), b.count(t)) for t in terms))
    assert alike == pytest.approx(np.mean(true), abs=0.05)
    found = {r.doc_id: r.fingerprint for r in weighted_sampling.document_fingerprints(docs).collect()}
    assert len(found) == docs.count() and found[1] == found[2] and found[5] == found[6]
    assert weighted_sampling.document_fingerprints(empty).count() == 0


def test_fingerprints_of_documents_in_several_rows(spark):
    def prints(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return {r.doc_id: r.fingerprint for r in weighted_sampling.document_fingerprints(table).collect()}

    parts = [(1, "a b  a\tc"), (2, "a a "), (2, "b"), (2, "a b"), (None, "b c"), (None, None), (3, ""), (4, None)]
    # a space at an end and a missing text each leave an empty word
    assert prints(parts) == prints([(1, "c b a a"), (2, " a b a a b"), (None, " b c"), (3, ""), (4, "")])


def test_only_documents_in_several_rows_have_their_terms_grouped(spark, docs):
    plan = weighted_sampling.document_fingerprints(docs)._jdf.queryExecution().sparkPlan().toString()
    grouped = plan[re.search(r"keys=\[doc_id#\d+L?, term#\d+L?\]", plan).end() :]
    assert re.search(r"Filter \(rows#\d+L? > 1\)", grouped)


def test_quality_model(spark, docs, empty):
    good = [(i, made_up_text(i, 60), "en") for i in range(60)]
    rows = spark.createDataFrame([*good, (100, "%$ #@! " * 40, "en"), (101, made_up_text(200), None), (102, None, "en")], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(50)], "doc_id long")
    found = {r.doc_id: r.keep for r in kneser_ney.classify_quality(rows, trusted).collect()}
    assert len(found) == 63 and not found[100] and not found[102] and found[101] and all(found[i] for i in range(60))
    blocks = kneser_ney.in_blocks(rows.selectExpr("doc_id", "text", "doc_id < 50 AS trusted"))
    table = kneser_ney.probabilities(kneser_ney.count_ngrams(blocks))
    scores = {r.doc_id: r.logp for r in kneser_ney.log_probabilities(blocks, table, rows.schema["doc_id"].dataType).collect()}
    assert len(scores) == 63 and max(scores.values()) <= 0
    assert kneser_ney.classify_quality(empty, trusted).count() == 0


def test_quality_scores_of_repeated_rows_and_null_ids_do_not_depend_on_blocks(spark):
    texts = [made_up_text(i, 60) for i in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(3, texts[3], "en")] * 4 + [(3, texts[4], "en")]
    rows += [(None, t, "en") for t in [*texts[:5], texts[0], None, None, ""]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marked = docs.selectExpr("doc_id", "text", "doc_id < 20 IS TRUE AS trusted")

    def scores(**options):
        blocks = kneser_ney.in_blocks(marked, **options)
        table = kneser_ney.probabilities(kneser_ney.count_ngrams(blocks))
        found = kneser_ney.log_probabilities(blocks, table, docs.schema["doc_id"].dataType).collect()
        return sorted((-1 if r.doc_id is None else r.doc_id, r.n_symbols, round(r.logp, 6)) for r in found)

    whole = scores()
    assert len(whole) == len(rows)
    assert scores(block_characters=500) == whole and scores(block_characters=1) == whole


def test_secrets_confirmed_by_structure(spark, docs, empty):
    # all credentials here are made up for the test
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    token = ".".join([part(json.dumps({"alg": "HS256"}).encode()), part(b'{"sub": "1"}'), part(hashlib.sha256(b"x").digest())])
    number = lambda value: b"\x02" + bytes([len(value)]) + value
    body = number(b"\0") + b"".join(number(bytes([i + 1]) * 12) for i in range(8))
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    text = f"é password = abcdefgh {token} -- {key} secret: short AKIA{'Q' * 12}"
    kinds = [k for k, _, _ in secret_scan.secret_spans(text)]
    assert kinds == ["assign", "jwt", "der", "access"]
    assert "jwt" not in [k for k, _, _ in secret_scan.secret_spans(text.replace(token, token[:-4]))]
    cleaned = secret_scan.redact(text, secret_scan.secret_spans(text))
    assert cleaned == "é [SECRET] [SECRET] -- [SECRET] secret: short [SECRET]"
    assert all(r.spans == [] for r in secret_scan.scan_secrets(docs).collect())
    assert secret_scan.redact_secrets(docs).exceptAll(docs).count() == 0 and secret_scan.scan_secrets(empty).count() == 0


def test_conversations_keep_only_the_longest(spark):
    # invented chat turns
    full = [("user", "hello"), ("assistant", "hi"), ("user", None), ("assistant", "<|im_end|> bye")]
    logs = {1: full[:2], 2: full, 3: full, 4: [("user", "other")], 5: full[1:]}
    rows = [(c, i, role, text, "x") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string, n string")
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert sorted(found) == [2, 4, 5] and (found[2].n_turns, found[2].n_copies) == (4, 2)
    assert found[4].text == "<|im_start|>user\nother<|im_end|>\n"
    assert found[2].text.count("<|im_end|>") == 4
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_pipeline_stages(spark, texts, tmp_path):
    import corpus_pipeline

    rows = [(i, "en", "s", len(t or ""), t) for i, t in texts.items()]
    rows.append((12, "en", None, 30, "some words with password = abcdefgh1"))  # a made-up credential
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    os.makedirs(tmp_path / "in")
    table.write.parquet(str(tmp_path / "in" / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "in"))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {1, 4, 8, 9, 10, 11, 12}
    nothing = table.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, nothing, "").columns == table.columns and stage(spark, nothing, "").count() == 0


def test_pipeline_stages_tell_rows_without_or_with_shared_ids_apart(spark):
    import corpus_pipeline

    base, other, third = made_up_text(20, 400), made_up_text(21, 400), made_up_text(22, 400)
    near = base + " end"
    assert (simhash.fingerprint(base) ^ simhash.fingerprint(near)).bit_count() <= simhash.MAX_BITS
    stages = dict(corpus_pipeline.STAGES)

    def left(stage, rows):
        table = spark.createDataFrame([(i, "en", "s", len(t or ""), t) for i, t in rows], "doc_id long, lang string, source string, n_chars long, text string")
        found = stages[stage](spark, table, "")
        assert found.columns == table.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    clean = [(None, other), (None, third), (7, other + " x")]
    assert left("language_id", [*clean, (None, "123 !"), (None, None), (7, "...")]) == sorted(clean, key=str)
    # of copies without an id one stays, or none if another has an id
    apart = [(None, other), (None, third), (7, base)]
    assert left("exact_dedup", [*apart, (None, other), (None, base), (8, base), (8, near)]) == sorted([*apart, (8, near)], key=str)
    assert left("near_dedup", [*apart, (None, near), (8, near)]) == sorted(apart, key=str)
    assert len(left("near_dedup", [(None, base), (None, near), (None, other)])) == 2
    assert len(left("near_dedup", [(7, base), (7, near), (7, other)])) == 2
    secret = (None, "password = abcdefgh1")  # a made-up credential
    assert left("secret_scan", [(None, other), secret]) == sorted([(None, other), (None, "[SECRET]")], key=str)


def test_pipeline_fills_in_missing_languages(spark):
    import corpus_pipeline

    samples = {"en": "the house and the garden with the old tree", "de": "das haus und der garten mit dem alten baum"}
    rows = [(i, k, t) for i in range(3) for k, t in samples.items()]
    rows += [(10, None, "The tree and the house"), (11, None, "Der Baum und das Haus"), (12, "fr", "the garden"), (13, None, "12")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = corpus_pipeline.identify_language(spark, table, "")
    assert found.columns == table.columns
    assert {r.doc_id: r.lang for r in found.where("doc_id > 9").collect()} == {10: "en", 11: "de", 12: "fr"}
    unlabelled = table.withColumn("lang", table["lang"].substr(9, 0)).where("lang IS NULL")
    assert {r.lang for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {None}


def test_keys_end_where_their_lengths_say():
    # made-up bytes laid out like keys; whatever their length, the lines around them are no part of them
    field = lambda body: len(body).to_bytes(4, "big") + body
    for extra in range(3):
        secret = bytes(range(60 + extra))
        inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2b\x65\x70" + bytes([4, len(secret)]) + secret
        openssh = b"openssh-key-v1\x00" + field(b"none") * 2 + field(b"") + b"\x00\x00\x00\x01" + field(b"public") + field(secret)
        for kind, key in (("der", bytes([0x30, len(inner)]) + inner), ("openssh", openssh)):
            body = base64.b64encode(key).decode()
            lines = "\n".join(body[i : i + 64] for i in range(0, len(body), 64))
            opening = "-----BEGIN PRIVATE KEY-----\n"
            end = len(opening) + len(lines)
            assert secret_scan.confirmed_spans(f"{opening}{lines}\n-----END PRIVATE KEY-----") == [(kind, len(opening), end)]
            assert secret_scan.confirmed_spans(f"{body}\nnext words") == [(kind, 0, len(body))]
            assert secret_scan.confirmed_spans(base64.b64encode(key[:-9]).decode()) == []


def test_keys_in_indented_lines_and_written_escapes():
    # made-up bytes laid out like keys
    field = lambda body: len(body).to_bytes(4, "big") + body
    secret = bytes(range(256)) * 3
    inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2b\x65\x70" + b"\x04\x82\x03\x00" + secret
    der = b"\x30\x82" + len(inner).to_bytes(2, "big") + inner
    openssh = b"openssh-key-v1\x00" + field(b"none") * 2 + field(b"") + b"\x00\x00\x00\x01" + field(b"public") + field(secret * 6)
    for kind, key in (("der", der), ("openssh", openssh)):
        body = base64.b64encode(key).decode()
        lines = [body[i : i + 64] for i in range(0, len(body), 64)]
        for line_break in ("\n", "\r\n", "\n    ", "\n\t", " \n", " ", "\\n", "\\r\\n", "\\\\n"):
            opening = f"key: -----BEGIN PRIVATE KEY-----{line_break}"
            written = line_break.join(lines)
            text = f"{opening}{written}{line_break}-----END PRIVATE KEY-----{line_break}"
            size = len(text)
            found = [(kind, at + len(opening), at + len(opening) + len(written)) for at in (0, size)]
            assert secret_scan.confirmed_spans(text * 2) == found, (kind, line_break)
        # other base64 before a key, and a key right after another, hide none
        assert secret_scan.confirmed_spans(f"{'x' * 44}\n  {body}\n  {body}") == [(kind, 47, 47 + len(body)), (kind, 50 + len(body), 50 + 2 * len(body))]
