"""Token files against the tokenizer's own ids, read in order and at random places."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from plantstream.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch, tokenizer_path):
    from tokenizers import Tokenizer
    # Made-up texts, among them none, an empty one, a special token spelled out, a long one and repeated rows.
    texts = {5: "plain words", 1: None, 2: "", 9: "a <|endoftext|> b #", 7: "naïve wörds… " * 4000, 3: "x" * 3000}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5]), (None, "no id")], "doc_id long, text string").repartition(3)
    places = token_files.write_sequences(docs, tokenizer_path, scratch, length=16)
    rows = sorted(token_files.token_checksums(places, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 5, 5, 7, 9]
    tokenizer, start = Tokenizer.from_file(tokenizer_path), 0
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_sequences(docs.limit(0), tokenizer_path, scratch).count() == 0


def test_any_sequence_is_found_without_a_scan(scratch):
    ids = np.random.default_rng(1).integers(0, 1 << 16, 10 * token_files.SEQUENCES_PER_BATCH * 8 + 13)
    path = f"{scratch}/one.arrow"
    writer = token_files.SequenceWriter(pa.OSFile(path, "wb"), 8, np.dtype(np.uint16))
    assert [writer.add(part) for part in np.split(ids, [3, 3000])] == [0, 3, 3000]
    writer.close()
    file = token_files.TokenFile(f"file://{path}")
    for number in (0, 63, 64, 500, len(ids) // 8):
        found, mask = file.sequence(number)
        assert found[mask].tolist() == ids[8 * number:8 * number + 8].tolist() and len(found) == 8
    assert np.concatenate(list(file.tokens(700, 2000))).tolist() == ids[700:2700].tolist()
    with pa.ipc.open_stream(path) as stream:  # also a plain Arrow stream
        whole = stream.read_all()
    assert np.concatenate([c.flatten().to_numpy() for c in whole["ids"].iterchunks()])[:len(ids)].tolist() == ids.tolist()
