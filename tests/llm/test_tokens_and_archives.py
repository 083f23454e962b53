"""Round trips of token files, packed sequences and web archives."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from profitlake.llm import packing, token_files, tokens, warc

# Made-up texts with white space, marks and symbols in every place.
TEXTS = [None, "", " ", "one", "  two spaces  here ", "line\nbreak \n x", "don't stop. Now!", "é à ü",
         "a <|endoftext|> b", "tab\tand nbsp x", "numbers 12 345,6", "word, word. word;word", "日本語 テキスト",
         "ends with space ", " starts", "İstanbul ΑΣ ΑΣ.", "é combined", "x" * 3000, "a b \x1c c", "a\nb\n" * 3000 + "c"]


def texts(seed=3):
    rng = random.Random(seed)
    return TEXTS + ["".join(rng.choice(["the ", "of, ", "Wort ", "\n", "x1 ", "'s ", "  ", "!? ", "élan. "])
                            for _ in range(rng.randrange(900))) for _ in range(60)]


def ids_of(tokenizer, text, end):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_same_ids(name):
    path = tokens.tokenizer_path(name)
    whole, encode = Tokenizer.from_file(path), tokens.TextEncoder(path)
    for text in texts() * 2:
        assert encode(text).tolist() == ids_of(whole, text, 0).tolist()[:-1], text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("size", [1, 3000, 1 << 20])
def test_texts_cut_together_give_the_same_ids(name, size, monkeypatch):
    monkeypatch.setattr(tokens, "_TEXT_BYTES", size)
    path = tokens.tokenizer_path(name)
    # Made-up words with runs of marks, and letters that are not composed.
    rows = ["x"] + texts() + ["well,*** (so) it's,, a\xa0b c\u0301a, 12%% élan!? Çà\xa0 ok"] + texts(4)
    whole, encode = Tokenizer.from_file(path), tokens.TextEncoder(path)
    got = [ids.tolist() for ids in encode.each(pa.array(rows)[1:])]
    assert got == [ids_of(whole, text, 0).tolist()[:-1] for text in rows[1:]]


def test_the_model_takes_many_new_words_at_once():
    encode, calls = tokens.TextEncoder(tokens.tokenizer_path("byte_bpe_50k.json")), []

    class Model:
        def tokenize(self, text, model=encode.pieces.model):
            calls.append(text)
            return model.tokenize(text)

    encode.pieces.model = Model()
    rng = random.Random(5)
    words = {"".join(rng.choices("abcdefgé", k=9)) for _ in range(2000)}
    encode("Start " + ", ".join(words))
    assert len(calls) < len(words) / 20


def test_token_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rows = [(i * 3 - 40, t, "x", 0) for i, t in enumerate(texts())] + [(None, "no id", "x", 0), (2, "b", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, before int").repartition(4)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
    got = sorted(token_files.token_file_report(docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got[1:]] == sorted(r[0] for r in rows if r[0] is not None)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:n]) for n in range(len(got))]
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == Counter(
        (r[0], zlib.crc32(ids_of(tokenizer, r[1], 0))) for r in rows)
    assert token_files.token_file_report(docs.limit(0)).count() == 0


def test_coded_parts_decode_alone():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 900_000), 60_000).astype(np.uint32)
    table = token_files.Table.from_counts(np.bincount(ids, minlength=1 << 16))
    data = token_files.encode_ids(ids, table)
    coded = token_files.CodedIds(memoryview(data), table)
    size = token_files.CHECKPOINT_ROWS * coded.lanes
    assert coded.parts > 1 and (coded.part(1) == ids[size:2 * size]).all()
    assert (coded.all() == ids).all() and len(data) < 2 * len(ids)
    broken = bytearray(data)
    broken[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        token_files.CodedIds(memoryview(bytes(broken)), table).all()


def test_tightest_window_is_taken():
    tree = packing.RoomTree(10)
    for sequence, room in enumerate([7, 3, 10, 3]):
        tree.add(room, sequence)
    assert [tree.take(n) for n in (3, 3, 3, 8, 1)] == [(3, 3), (3, 1), (7, 0), (10, 2), None]


def test_packing_matches_a_plain_best_fit():
    lengths = np.random.default_rng(4).integers(1, 65, 700)
    sequences, offsets = packing.pack(lengths, 64)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - length)
    filled = np.bincount(sequences, lengths)
    assert sorted(64 - filled) == sorted(rooms)
    for sequence in range(len(filled)):
        own = np.flatnonzero(sequences == sequence)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


def test_packed_documents(spark):
    rows = [(i, t, 0, "x") for i, t in enumerate(texts())] + [(None, "no id", 0, "x"), (5, "again", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group int, length string")
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path("word_bpe_49k.json"))
    sequences = packing.packed_documents(docs, window=128).checkpoint()
    got = packing.piece_report(sequences).toPandas()
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = ids_of(tokenizer, text, 1)
        pieces.update((doc_id or 0, at, len(ids[at:at + 128]), zlib.crc32(ids[at:at + 128]), len(ids))
                      for at in range(0, len(ids), 128))
    assert pieces == Counter(got[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]]
                             .fillna(0).astype(int).itertuples(index=False, name=None))
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 128
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_packed_sequences_hold_the_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path("word_bpe_49k.json"))
    found, rows = {}, packing.packed_documents(docs, window=128).collect()
    for r in rows:
        assert len(r.tokens) == sum(p.length for p in r.pieces) <= r.padded_length <= 128
        for p in r.pieces:
            found.setdefault(p.doc_id, {})[p.start] = r.tokens[p.offset:p.offset + p.length]
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in enumerate(texts()):
        ids = [i for _, part in sorted(found[doc_id].items()) for i in part]
        assert ids == ids_of(tokenizer, text, 1).tolist()


def test_archives_round_trip(spark):
    # Made-up pages, with an address that would break a header if written as it is.
    rows = [(i, f"http://x.test/{i}\r\nWARC-Type: no", f"<p>{i % 7}</p>\r\n\r\n" * (i % 9), i)
            for i in range(90)]
    rows += [(200, None, None, 0), (201, "u", "", 0), (None, "u", "only here", 0), (300, "ü", "é" * 90_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n int").repartition(3)
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    last = {p: max(i or 0 for i, q in payloads.items() if q == p) for p in payloads.values()}
    got = warc.archived_pages(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        payload = payloads[r.page_id]
        first = r.page_id in (None, last[payload])
        assert (r.payload_bytes, r.record_type, r.refers_to) == (
            len(payload), "response" if first else "revisit", None if first else last[payload])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_archives_with_wrong_records_are_refused():
    good = warc.record_bytes(1, "u", b"payload", None, False, "2000-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good.replace(b"payload", b"paYload"), good[:-1], good + b"x", b"x" + good,
                good.replace(b"WARC-Type: response", b"WARC-Type: other"),
                good.replace(b"WARC-Record-ID", b"WARC-Record")):
        with pytest.raises(warc.WarcError):
            warc.parse_record(bad)
    with pytest.raises(warc.WarcError):  # a record before any dictionary
        list(warc.records(zstandard.compress(good)))


def test_archives_from_elsewhere(spark, tmp_path):
    # Made-up records as a crawler writes them, with a trained and compressed dictionary.
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Date: 2020-01-01T00:00:00Z", *fields,
                f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http, ids = "Content-Type: application/http; msgtype=response", [f"<urn:uuid:{n}>" for n in range(5)]
    body = b"<p>made up</p>"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    made = [record("warcinfo", b"software: made up\r\n", f"WARC-Record-ID: {ids[0]}"),
            record("request", b"GET / HTTP/1.1\r\nHost: x.test\r\n\r\n", f"WARC-Record-ID: {ids[1]}", http),
            record("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\n" + body, f"WARC-Record-ID: {ids[2]}",
                   http, f"WARC-Payload-Digest: sha1:{digest}"),
            record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n",
                   f"WARC-Record-ID: {ids[3]}", http, f"WARC-Payload-Digest: sha1:{digest}"),
            record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", f"WARC-Record-ID: {ids[4]}", http,
                   f"WARC-Refers-To: {ids[2]}")]
    samples = [record("metadata", f"sample {n} {n * n}".encode() * 9, f"WARC-Record-ID: {n}") for n in range(300)]
    shared = zstandard.train_dictionary(4096, samples)
    packed = zstandard.compress(shared.as_bytes())
    writer = zstandard.ZstdCompressor(dict_data=shared, write_content_size=False)
    (tmp_path / "crawl-0001.warc.zst").write_bytes(
        (0x184D2A5D).to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
        + b"".join(map(writer.compress, made)))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert [got[i.strip("<>")].record_type for i in ids] == ["warcinfo", "request", "response", "response", "revisit"]
    assert got["urn:uuid:2"].payload == body and got["urn:uuid:2"].payload_digest == digest
    assert got["urn:uuid:3"].payload.startswith(b"2\r\nab") and got["urn:uuid:0"].payload.startswith(b"software")
    assert got["urn:uuid:4"].refers_to_id == "urn:uuid:2" and got["urn:uuid:4"].payload_bytes is None
    with pytest.raises(warc.WarcError, match="digest"):
        warc.parse_record(made[2].replace(b"made up", b"mad3 up"))
