import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringback.llm import queries
from ringback.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_rows

TOKENIZER_PATH = queries.tokenizer_file(queries.TOKENIZER_FILE)


def expected_pieces(documents, capacity, tokenizer_path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def validate_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    return sequences


def test_sample_documents_are_packed_near_optimally(spark, sample_tables):
    pieces = queries.packed_sequences(spark, sample_tables).collect()
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    ]
    assert_same_rows(
        [piece[:5] for piece in pieces], list(expected_pieces(documents, 2048))
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_sequences(pieces, 2048)) <= 1.005 * min_sequences


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("file_name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packs_edge_case_long_and_duplicate_rows_across_shards(frame, file_name):
    tokenizer_path = queries.tokenizer_file(file_name)
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        prose(0, 5000),
        *(prose(n, n % 30) for n in range(200)),
    ]
    documents = [*enumerate(texts), (None, "no id"), *[(7, "one and the same")] * 100]
    docs_df = frame(
        [(*row, 1, 1) for row in documents],
        "doc_id long, text string, length int, piece int",
    )
    packed_df = pack_documents(
        docs_df, tokenizer_path, capacity=64, pieces_per_shard=100
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces],
        list(expected_pieces(documents, 64, tokenizer_path)),
    )
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.token_ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_sequences(pieces, 64).items()
    }


def test_replaces_shortest_piece_with_two_when_greedy_fill_leaves_gap():
    # Greedy packing alone needs three bins: [5, 4], [4, 3, 2] and [2].
    bins = [
        sorted(lengths) for lengths, _ in best_two_fit(Counter([5, 4, 4, 3, 2, 2]), 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("seed", range(30))
def test_every_length_is_used_once_and_no_bin_overflows(seed):
    rng = Random(seed)
    lengths = rng.choices(rng.sample(range(1, 51), rng.randint(1, 20)), k=80)
    patterns = list(best_two_fit(Counter(lengths), 50))
    assert all(sum(pattern) <= 50 and bin_count > 0 for pattern, bin_count in patterns)
    assert sorted(
        length for pattern, bin_count in patterns for length in pattern * bin_count
    ) == sorted(lengths)
