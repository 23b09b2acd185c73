import io
import json
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketwise.llm import queries
from basketwise.llm.token_records import (
    CorruptRecordError,
    encode_frame,
    read_frame,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from basketwise.llm.tokens import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.samples import create_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.RECORD_TOKENIZER, end_id=1)


def test_round_trip_returns_all_documents_in_order(
    spark, corpus_dir, corpus_rows, vocabulary
):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in corpus_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, len(ids), zlib.crc32(ids)))
    records = queries.stored_token_records(spark, corpus_dir).toArrow().sort_by("start")
    assert_same_rows(records.drop_columns("start"), expected)
    assert records["doc_id"].to_pylist() == sorted(
        (row[0] for row in expected), key=lambda i: (i is not None, i)
    )
    assert records["start"].to_pylist() == [0, *np.cumsum(records["n_tokens"])][:-1]


def test_shuffled_reads_return_all_records_via_index(spark, tmp_path, vocabulary):
    path = f"{tmp_path}/with space"
    write_token_records(
        create_documents_df(spark, [(i, generate_text(i, i)) for i in range(60)]),
        path,
        vocabulary,
        n_shards=3,
    )
    assert (
        len(list(tmp_path.glob("*/*.rec"))) == len(list(tmp_path.glob("*/*.idx"))) == 3
    )
    ordered_rows = read_token_records(spark, path).collect()
    shuffled_rows, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, path, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        sorted(shuffled_rows)
        == sorted(other_seed_rows)
        == ordered_rows
        != shuffled_rows
        == same_seed_rows
        != other_seed_rows
    )
    with pytest.raises(FileExistsError):
        write_token_records(create_documents_df(spark, []), path, vocabulary)


def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, tmp_path, vocabulary
):
    rows = [(i, generate_text(i, 3)) for i in range(200)] + [(100, "the same")] * 600
    write_token_records(
        create_documents_df(spark, rows), f"{tmp_path}/records", vocabulary, n_shards=4
    )
    shards = json.loads((tmp_path / "records/manifest.json").read_text())["shards"]
    assert max(shard["n_records"] for shard in shards) < 300
    records = (
        read_token_records(spark, f"{tmp_path}/records").orderBy("start").collect()
    )
    assert [record.doc_id for record in records] == sorted(doc_id for doc_id, _ in rows)


def test_read_frame_detects_bit_flips_and_truncation():
    record = encode_frame(b"some payload")
    assert read_frame(io.BytesIO(record)) == b"some payload"
    assert record[:8] == (12).to_bytes(8, "little") and record[-4:] != zlib.crc32(
        b"some payload"
    ).to_bytes(4, "little")
    for offset in range(len(record)):
        # Simulate corruption by truncating the record or flipping a bit at this offset.
        for corrupt_record in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupt_record))
