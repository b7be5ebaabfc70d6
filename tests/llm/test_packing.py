import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stopclock.llm.packing import DEFAULT_TOKENIZER, OpenWindows, Piece, SequencePacker
from stopclock.llm.tokenization import BatchEncoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    rng = random.Random(9)
    fragments = [
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
        " ",
        "\x1c",
        "'",
        "s",
        "ll",
        "the",
        ".",
        "!?",
        "1",
        "é",
        "日本",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(6000)]
    texts += [None, "Привет, мир ÿ×ɏ", "a <|endoftext|> b"]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = BatchEncoder(read_tokenizer_definition(name))
    for batch in (texts[:3000], texts[3000:], [""], texts[-1:]):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(batch, pa.string()))
        ] == expected


@pytest.mark.parametrize(
    ("max_padding", "emitted", "left"),
    [(10, [[6, 3]], [[7], [5]]), (0, [[6, 3, 1]], [[6], [5]])],
)
def test_place_uses_best_fit_and_evicts_fullest_window(max_padding, emitted, left):
    packer = OpenWindows(capacity=10, limit=2, max_padding=max_padding)
    closed_windows = [
        window
        for length in (5, 6, 3, 7)
        for window in packer.place(Piece(0, 0, length, bytes(4 * length)))
    ]
    assert [[piece.length for piece in window] for window in closed_windows] == emitted
    assert [[piece.length for piece in window] for window in packer.windows] == left


def test_packs_every_token_exactly_once_into_nearly_full_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    documents = [
        (n, generate_text(n, rng.randint(0, 50))) for n in range(300)
    ] + make_edge_case_documents()
    packer = SequencePacker(
        capacity=128, open_windows=8, max_padding=2, merged_partitions=2
    )
    pieces_df = packer.pieces(
        with_conflicting_columns(create_documents_df(spark, documents)).repartition(5)
    )
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    for row in pieces_df.orderBy("offset").collect():
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, position, token)
            for position, token in enumerate(token_ids, row.start)
        )
        sequences[row.sequence_id].append(row)
    assert actual == expected

    for rows in sequences.values():
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.length for row in rows[:-1]),
        ]
    lengths = sorted(sum(row.length for row in rows) for rows in sequences.values())
    assert lengths[1] >= 126 and lengths[-1] == 128
    for row in packer.sequences(pieces_df).where("length > 64").collect():
        assert row.ids == b"".join(
            piece.ids for piece in sequences[row.sequence_id]
        ).ljust(4 * 128, b"\0")


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_pieces(spark):
    packer = SequencePacker()
    (row,) = packer.sequences(
        packer.pieces(create_documents_df(spark, [(1, "a b"), (2, None)]))
    ).collect()
    assert (row.doc_ids, row.offsets, len(row.ids)) == ([1, 2], [0, 3], 4 * 4)
    assert packer.pieces(create_documents_df(spark, [])).collect() == []
