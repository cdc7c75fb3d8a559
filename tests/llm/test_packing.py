import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderflow.llm import tokenization
from orderflow.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from orderflow.llm.plans import TOKENIZER_FILE, build_packing_manifest, sequence_packing
from orderflow.llm.tokenization import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sorted_rows,
    generate_text,
)


def encode_texts(
    texts: list[str | None], file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    return sorted_rows(
        (
            row[0],
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
            len(ids) + 1,
        )
        for row, ids in zip(rows, encode_texts([row[1] for row in rows]), strict=True)
        for start in range(0, len(ids) + 1, 4096)
        if (chunk := [*ids, 2][start : start + 4096])
    )


def check_sequence_lengths(chunks: list) -> list[int]:
    """Assert that each sequence's chunks are contiguous from offset zero and return the sequence lengths."""
    lengths = []
    for _, group in groupby(
        sorted(chunks, key=lambda c: (c.sequence_id, c.offset)),
        key=lambda c: c.sequence_id,
    ):
        offsets, sizes = zip(
            *((chunk.offset, chunk.length) for chunk in group), strict=True
        )
        assert [*offsets, sum(sizes)] == [0, *accumulate(sizes)]
        lengths.append(sum(sizes))
    return lengths


@pytest.mark.parametrize("window", [1, 64, 100])
def test_place_selects_best_fit_sequence(window):
    sequences, free_space = OpenSequences(window), []
    for length in random.Random(window).choices(range(1, window + 1), k=600):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        sequence_id, offset = sequences.place(length)
        free_space += [window] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == window - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize(
    ("file", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, file, by_word):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_WORDS", 300)
    parts = [*"aEΣİ'st1!. \n\t\x1c\x85\u00a0\u0301漢🙂\0", "<|endoftext|>"]
    encoder = Encoder(read_tokenizer(file))
    rng = random.Random(5)
    assert encoder.drops_white_space == by_word and encoder.splits_off_marks
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(80)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(texts, file)


def test_encoder_matches_tokenizer_on_latin_words_with_trailing_punctuation():
    rng = random.Random(6)
    letters = [
        chr(code_point) for code_point in [*range(0x41, 0x7B), *range(0xC0, 0x100)]
    ]
    words = [
        "".join(rng.choices(letters, k=n % 5) + rng.choices(".,;:!?)*#$%&'-", k=n % 11))
        for n in range(3000)
    ]
    ids, offsets = Encoder(read_tokenizer(TOKENIZER_FILE)).encode(pa.array(words))
    assert [
        word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])
    ] == encode_texts(words)


def test_documents_round_trip_through_padded_sequences(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(120)]
    chunks_df = tokenize_and_chunk(
        make_documents(spark, rows), read_tokenizer(TOKENIZER_FILE), end_id=2, window=48
    )
    packed_df, tokens_by_chunk = pack_chunks(chunks_df, 48, pieces_per_shard=50), {}
    for sequence in assemble_sequences(packed_df, pad_id=70_000, window=48).collect():
        ids, is_power_of_two = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.n_tokens.bit_count() == 1,
        )
        assert ids[sequence.n_tokens :] == (
            [] if is_power_of_two else [70_000] * (48 - sequence.n_tokens)
        )
        tokens_by_chunk |= {
            (c.doc_id, c.start): ids[c.offset : c.offset + c.length]
            for c in sequence.pieces
        }
    tokens = [
        token for key in sorted(tokens_by_chunk) for token in tokens_by_chunk[key]
    ]
    assert tokens == [
        token for ids in encode_texts([text for _, text in rows]) for token in [*ids, 2]
    ]


def test_packs_each_token_of_edge_case_documents_once(odd_docs):
    chunks = build_packing_manifest(odd_docs).collect()
    assert sorted_rows(chunk[:5] for chunk in chunks) == expected_pieces(
        EDGE_CASE_DOCUMENTS
    )
    assert max(check_sequence_lengths(chunks)) == 4096


def test_empty_input_returns_no_rows(no_docs):
    assert build_packing_manifest(no_docs).collect() == []


def test_plan_packs_all_tokens_with_low_padding_overhead(spark, samples):
    rows = [
        tuple(row.values())
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    chunks = sequence_packing(spark, str(samples / "sf0.001")).collect()
    assert sorted_rows(chunk[:5] for chunk in chunks) == expected_pieces(rows)
    lengths = check_sequence_lengths(chunks)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2
