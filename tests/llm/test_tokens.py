"""Tokenizer operators against the tokenizer libraries, and files against what was written."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heliomet.llm import files
from heliomet.llm.files import written
from heliomet.llm.pieces import codec, encode_pieces
from heliomet.llm.token_counts import bytes_within, count_tokens, counter, store_prefix_counts, tokens_upto
from heliomet.llm.token_files import TokenFile, read_documents, write_token_files
from heliomet.llm.warc import _record, read_archives, write_archives

FILES = os.environ["TOKENIZER_DIR"]
PIECES, WORDS, BYTES = (os.path.join(FILES, f) for f in ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"))


def test_pieces_match_the_library(documents, empty):
    library = codec(PIECES).model
    for r in encode_pieces(documents, PIECES).collect():
        assert r.token_ids == library.encode(r.document.text or "") and r.restored
    assert encode_pieces(empty, PIECES).count() == 0


def test_scores_alone_give_the_best_path():
    pieces = codec(PIECES, merges=False)
    found = pieces.encode_chunk(" understanding")
    best = [0.0] + [-np.inf] * 14
    for end in range(1, 15):
        for begin in range(end):
            id = pieces.ids.get(" understanding"[begin:end])
            if id is not None:
                best[end] = max(best[end], best[begin] + pieces.score[id])
    assert sum(pieces.score[i] for i in found) == best[-1]


def test_token_counts(documents, texts, empty):
    library = Tokenizer.from_file(WORDS)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in count_tokens(documents, WORDS, budget=50).collect():
        data = (r.document.text or "").encode()
        assert (r.n_bytes, r.n_tokens) == (len(data), count(data.decode()))
        assert (r.fit_bytes == len(data)) == (r.n_tokens <= 50) and count(data[: r.fit_bytes].decode(errors="ignore")) <= 50
    for text in (t for t in texts if t and len(t) < 300):
        ends = np.cumsum([len(c.encode()) for c in text]) - 1
        assert [counter(WORDS).prefix_counts(text)[e] for e in ends] == [count(text[: i + 1]) for i in range(len(text))]
    assert count_tokens(empty, WORDS).count() == 0


def test_token_counts_of_hard_texts():
    # Made-up texts: many special strings side by side, letters with separate marks, and a long text without spaces.
    library, han = Tokenizer.from_file(WORDS), "".join(chr(0x4E00 + i * 37 % 5000) for i in range(6000))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    hard = ["<|endoftext|>" * 1500, han[:3000] + "e\u0301" + han[3000:], "e\u0301o\u0308\u0304" * 1500, ("<|endoftext|>" + han[:9]) * 300]
    found = counter(WORDS).counts(pa.array(hard), 1000)
    assert found[1].tolist() == [count(text) for text in hard]
    for text, fits in zip(hard, found[2]):
        assert count(text.encode()[:fits].decode(errors="ignore")) <= 1000
    for text in ("ae\u0301<|endoftext|><|endo", "  \u00a0\u3000İe\u0323\u0301 x", "é<|startoftext|>ie\u0301n'll", "\u0301a\uac00\u11a8b"):
        ends = np.cumsum([len(c.encode()) for c in text]) - 1
        assert [counter(WORDS).prefix_counts(text)[e] for e in ends] == [count(text[: i + 1]) for i in range(len(text))]


def test_stored_counts_answer_any_budget(documents, empty):
    library = Tokenizer.from_file(WORDS)
    count = lambda data: len(library.encode(data.decode(), add_special_tokens=False).ids)
    stored = store_prefix_counts(documents, WORDS).select("*", bytes_within(40).alias("fits"), tokens_upto(bytes_within(40)).alias("tokens"))
    for r in stored.collect():
        data = (r.document.text or "").encode()
        assert sum(r.chunk_bytes) == len(data) and sum(r.chunk_tokens) == count(data)
        assert count(data[: r.fits]) == r.tokens <= 40
        more = next((b for b in np.cumsum([0, *r.chunk_bytes]) if b > r.fits), None)
        assert more is None or count(data[:more]) > 40
    assert store_prefix_counts(empty, WORDS).count() == 0


def test_token_files(documents, empty, tmp_path):
    library = Tokenizer.from_file(BYTES)
    parts = write_token_files(documents, f"file:{tmp_path}/tokens", BYTES, end_id=2, length=16)
    got = sorted(read_documents(parts).collect(), key=lambda r: r.start)
    want = {(str(r.doc_id), len(ids), zlib.crc32(ids.tobytes())) for r in documents.collect()
            for ids in [np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")]}
    assert {(str(r.id), r.n_tokens, r.ids_crc32) for r in got} == want and len(got) == documents.count()
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.id for r in got] == sorted((r.id for r in got), key=lambda i: -1 if i is None else i)
    part = parts.first()
    file = TokenFile(part.file)
    ids, mask = file.sequence(part.n_tokens // 16)
    assert len(ids) == 16 and sum(mask.to_pylist()) == part.n_tokens % 16
    assert (file.sequence(300)[0] == file.ids(300 * 16, 16)).all()
    assert read_documents(write_token_files(empty, f"{tmp_path}/none", BYTES, end_id=2)).count() == 0


@pytest.mark.parametrize("size", [64, 1000, 2**24])
def test_archives_pass_over_records_inside_pages(spark, tmp_path, size):
    # Made-up pages; one holds a whole record and one the beginning of one.
    inner = _record("99", "http://fake.test/", b"fake", base64.b32encode(hashlib.sha1(b"fake").digest()).decode(), None).decode()
    html = ["<p>a</p>", inner * 3, "WARC/1.1\r\n", None, "", "<p>a</p>", "é" * 900, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.test/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = write_archives(pages.coalesce(2), f"{tmp_path}/warc")
    got = {int(r.record_id): r for r in read_archives(archives, range_bytes=size).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, last = (h or "").encode(), max(j for j, o in enumerate(html) if (o or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), digest)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert got[i].payload == (data if i == last else None)
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_a_failed_task_leaves_no_file(tmp_path):
    with pytest.raises(RuntimeError), written(f"{tmp_path}/a/b.bin") as out:
        out.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "a/b.bin").exists()


def test_archives_of_other_programs(spark, tmp_path):
    def record(version, fields, block):
        lines = "".join(f"{k}:{v}\r\n" for k, v in fields.items())
        return f"WARC/{version}\r\n{lines}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    body = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nno\r\n\r\n" * 3
    http = {"WARC-Type": " response", "Content-Type": " application/http;msgtype=response", "WARC-Record-ID": " <urn:uuid:2>"}
    archive = (record("1.0", {"WARC-Type": " warcinfo", "Content-Type": "application/warc-fields", "WARC-Record-ID": "<urn:uuid:1>"}, b"software: x\r\n")
               + record("1.0", http, b"HTTP/1.1 200 OK\r\n\r\n" + body)
               + record("1.1", http | {"WARC-Payload-Digest": "md5:xyz"}, b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n")
               + record("1.0", {"WARC-Type": "revisit", "Content-Type": "application/http", "WARC-Refers-To": "<urn:uuid:2>"}, b"HTTP/1.1 200 OK\r\n\r\n"))
    (tmp_path / "a.warc").write_bytes(archive)
    listed = spark.createDataFrame([(f"{tmp_path}/a.warc", len(archive))], "file string, bytes long")
    for size in (50, 10**6):
        got = sorted(((r.record_type, r.record_id, r.refers_to, r.payload_bytes, r.payload) for r in read_archives(listed, range_bytes=size).collect()), key=repr)
        assert got == [("response", "urn:uuid:2", None, 0, b""), ("response", "urn:uuid:2", None, len(body), body),
                       ("revisit", None, "urn:uuid:2", None, None), ("warcinfo", "urn:uuid:1", None, 13, b"software: x\r\n")]
    damaged = record("1.0", http | {"WARC-Payload-Digest": "sha1:AAAA"}, b"HTTP/1.1 200 OK\r\n\r\nx")
    for name, data, message in (("b.warc", damaged, "damaged"), ("c.warc.gz", gzip.compress(archive), "unpack")):
        (tmp_path / name).write_bytes(data)
        with pytest.raises(Exception, match=message):
            read_archives(spark.createDataFrame([(f"{tmp_path}/{name}", len(data))], "file string, bytes long")).collect()


def test_store_addresses(monkeypatch):
    asked = []
    monkeypatch.setattr(files.fs, "FileSystem", type("Known", (), {"from_uri": staticmethod(lambda uri: asked.append(uri) or (None, uri))}))
    for uri in ("s3a://bucket/a/b.arrow", "s3n://bucket/a", "hdfs://host:8020/a"):
        files.store(uri)
    assert asked == ["s3://bucket/a/b.arrow", "s3://bucket/a", "hdfs://host:8020/a"]
    assert [files.store(u)[1] for u in ("file:/a/b", "file:///a/b", "/a/b", "dbfs:/a/b")] == ["/a/b", "/a/b", "/a/b", "/dbfs/a/b"]
