import os
import weakref

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelflow.llm import jobs, packing, token_counts, token_files
from parcelflow.llm.memos import worker_memo
from parcelflow.llm.near_duplicates import Shingler
from parcelflow.llm.tokenizing import WordMemoEncoder, worker_encoder

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
PIECES = st.sampled_from([" ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x01", "a", "The", "'s", "'", "9", "ß", "é", "e\u0301", "\u0301", "中", "!", "<|endoftext|>", "Σ", "🙂", "İ"])


@pytest.fixture(scope="module")
def encoders(tokenizer_path):
    made = {}
    for name in NAMES:
        with open(tokenizer_path(name), "rb") as f:
            data = f.read()
        made[name] = WordMemoEncoder(data, max_words=50), Tokenizer.from_buffer(data)
        assert made[name][0].by_word
    return made


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(PIECES, max_size=14))
def test_memo_gives_the_ids_of_whole_texts(encoders, parts):
    text = "".join(parts)
    for memo, plain in encoders.values():
        assert np.frombuffer(next(memo.encode([text])), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_word_after_a_line_break_is_known_from_one_after_a_space(tokenizer_path):
    with open(tokenizer_path(NAMES[1]), "rb") as f:
        memo = WordMemoEncoder(f.read())
    (first,) = memo.encode(["a green house. Another door"])
    known = set(memo.memo)
    assert list(memo.encode(["a green\nhouse.\nAnother\ndoor"])) == [first]
    assert set(memo.memo) == known


def test_a_worker_keeps_one_memo_at_a_time(tokenizer_path):
    with open(tokenizer_path(NAMES[0]), "rb") as f:
        definition = f.read()
    encoder = weakref.ref(worker_encoder(definition, "<u4"))
    assert worker_encoder(definition, "<u4") is encoder()
    shingler = worker_memo("shingles", Shingler)
    assert encoder() is None and worker_memo("shingles", Shingler) is shingler


def _ids(tokenizer_path, name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_counts_and_cache(spark, odd_documents, no_documents, tokenizer_path, tmp_path):
    cache = str(tmp_path / "cache")
    path = tokenizer_path(NAMES[0])
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for _ in range(2):
        rows = token_counts.count_tokens(odd_documents, path, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens, r.score) for r in rows} == {
            i: (len((t or "").encode()), len(_ids(tokenizer_path, NAMES[0], t)), "x") for i, t in texts.items()
        }
        # The second run finds everything in the cache: one entry for each distinct text.
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(no_documents, path).count() == 0


def test_token_files(spark, odd_documents, no_documents, tokenizer_path, tmp_path):
    texts = sorted((r.doc_id, r.text) for r in odd_documents.collect())
    folder = f"file:{tmp_path}/files"
    token_files.write_token_files(odd_documents, folder, tokenizer_path(NAMES[1]), end_id=1, parts=4)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    start = 0
    for (key, text), row in zip(texts, rows, strict=True):
        ids = [*_ids(tokenizer_path, NAMES[1], text), 1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert sum(os.path.getsize(tmp_path / "files" / f) for f in os.listdir(tmp_path / "files") if f.endswith(".ids")) == 2 * start
    token_files.write_token_files(no_documents, f"{tmp_path}/none", tokenizer_path(NAMES[1]), end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    with pytest.raises(ValueError):
        token_files.mapped_folder("s3a://bucket/folder")


def test_null_and_repeated_keys_in_token_files(spark, tokenizer_path, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (5, "a"), (5, "a")], "doc_id bigint, text string")
    token_files.write_token_files(rows, str(tmp_path / "f"), tokenizer_path(NAMES[1]), end_id=1, parts=3)
    read = token_files.read_token_files(spark, str(tmp_path / "f")).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in read] == [(None, 0), (5, 2), (5, 4)]


def check_packing(rows, capacity):
    """Sequences are gapless from 0 and never overfull; returns their number."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_pieces_and_packing(spark, odd_documents, no_documents, tokenizer_path):
    pieces = packing.encode_pieces(odd_documents, tokenizer_path(NAMES[0]), end_id=2)
    rows = packing.pack(pieces, ["doc_id", "piece"]).collect()
    check_packing(rows, 1024)
    by_document = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = by_document.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        assert r.length == 1024 or r.piece == 0
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert by_document == {r.doc_id: [*_ids(tokenizer_path, NAMES[0], r.text), 2] for r in odd_documents.collect()}
    sequences = packing.packed_sequences(packing.pack(pieces, ["doc_id", "piece"])).collect()
    assert all(len(s.ids) == 4 * s.n_tokens for s in sequences)
    assert packing.pack(packing.encode_pieces(no_documents, tokenizer_path(NAMES[0]), 2), ["doc_id"]).count() == 0


def _best_fit(lengths, capacity):
    """Plain best-fit decreasing, one piece at a time."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - n)
    return len(gaps)


@settings(max_examples=150, deadline=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=60))
def test_runs_pack_as_well_as_single_pieces(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken, ranks = {}, {}
    for length, first, n, sequence, offset in packing.place_runs(counts, 30):
        assert first == ranks.get(length, 0)
        ranks[length] = first + n
        for s in range(sequence, sequence + n):
            assert taken.get(s, 0) == offset
            taken[s] = offset + length
    assert ranks == counts and max(taken.values(), default=0) <= 30
    assert len(taken) <= _best_fit(lengths, 30) + 1


def test_packing_of_documents(spark, sf_tiny):
    rows = jobs.pack_documents(spark, sf_tiny).collect()
    total = sum(r.length for r in rows)
    assert check_packing(rows, 1024) <= 1.03 * total / 1024 + 1


def test_lengths_outside_the_capacity_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 9)], "id int, length int"), ["id"], capacity=8)
