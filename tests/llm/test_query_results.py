"""Results of the corpus queries, digests included, against plain Python on small odd tables."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib

import pytest
from tokenizers import Tokenizer

from stowkpi.llm import queries, warc

#: Texts made up for the tests; the personal data and secrets in them are invented.
TEXTS = {
    7: None, 1: "", 2: " \n", 3: "one two  three", 4: "one two  three", 5: "word, " * 9000, 6: "日本語 🙂 <|endoftext|> é",
    8: "🙂 mail a.b@c-d.example, x@y.z.org; call +1 (555) 123-4567 or +12 34; 4111 1111 1111 1111, 4111-1111-1111-1112",
    9: "10.0.0.1 300.1.1.1 1.2.3.4.5 a@b 255.255.255.255",
    10: "é token = 'abcdefgh' Token=abc API_KEY: \"Zz9/+=.\" AKIA" + "A1" * 9 + " AKIA12 " + "0a" * 14 + " passwd:token:abcdefg",
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, "clash", "clash", 1) for key, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, spans string, n_tokens int").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    return folder


def luhn(digits):
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


@pytest.mark.parametrize("query,kinds,by_start", [(queries.personal_data, PERSONAL, False), (queries.secrets_found, SECRET, True)])
def test_spans_equal_plain_patterns(spark, tables, no_rows, query, kinds, by_start):
    found = {row.doc_id: row for row in query(spark, tables).collect()}
    assert set(found) == set(TEXTS)
    for key, text in TEXTS.items():
        spans = [(rank, m.start(), m.end(), kind) for rank, (kind, (pattern, holds)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if holds(m)]
        spans.sort(key=lambda span: (span[1], span[0]) if by_start else span)
        assert found[key].base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for _, start, end, kind in spans)), key
        for kind in kinds:
            assert found[key][f"n_{kind}"] == sum(span[3] == kind for span in spans)
        assert {f"{kind}:{start}:{end}" for _, start, end, kind in spans} <= set(found[key].spans.split(","))
    assert query(spark, no_rows).count() == 0


def test_tokens_counted_and_packed_equal_the_library(spark, tables, no_rows):
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    ids = {key: library.encode(text or "", add_special_tokens=False).ids for key, text in TEXTS.items()}
    counted = {row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit) for row in queries.token_counts(spark, tables).collect()}
    assert counted == {key: (len((text or "").encode()), len(ids[key]), len(ids[key]) > 2048) for key, text in TEXTS.items()}
    packed = {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in queries.packed_sequences(spark, tables).collect()}
    expected = {}
    for key, own in ids.items():
        own = [*own, 1]
        for start in range(0, len(own), 4096):
            part = own[start:start + 4096]
            expected[key, start // 4096] = (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    assert packed == expected and len(packed) > len(TEXTS)
    assert queries.token_counts(spark, no_rows).count() == queries.packed_sequences(spark, no_rows).count() == 0


def test_byte_tokens_decode_to_the_texts(spark, tables, no_rows):
    found = {row.doc_id: row.decoded_sha256 for row in queries.byte_tokens(spark, tables).collect()}
    assert found == {key: sha(text or "") for key, text in TEXTS.items()}
    assert queries.byte_tokens(spark, no_rows).count() == 0


def record(kind, name, block, *fields):
    return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id:<urn:uuid:{name}>", *fields,
                        f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_packages_of_other_writers_are_read(spark, tmp_path):
    # A made-up package: index first and out of order, two archives (one not gzipped), records that state little.
    http = "Content-Type: application/http; msgtype=response"
    records = {"one.warc.gz": [record("warcinfo", "a", b"software: x"), record("response", "b", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nhello", http)],
               "two.warc": [record("revisit", "c", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:b>"),
                            record("resource", "d", b"plain", "WARC-Target-URI: urn:d", "WARC-Payload-Digest: sha256:00")]}
    lines, archives = [], {}
    for name, own in records.items():
        data = io.BytesIO()
        for each in own:
            each = gzip.compress(each) if name.endswith(".gz") else each
            lines.append(f"com,example)/ 20260101 " + json.dumps({"offset": str(data.tell()), "length": str(len(each)), "filename": name}))
            data.write(each)
        archives[name] = data.getvalue()
    path = str(tmp_path / "other.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(reversed(lines)).encode()))
        package.writestr("datapackage.json", "{}")
        for name, data in archives.items():
            package.writestr(f"archive/{name}", data)
    frame = spark.createDataFrame([(path,)], "path string")
    rows = {row.record_id[10:-1]: row for row in warc.read_archives(frame, f"file://{tmp_path}").collect()}
    assert {key: (row.record_type, row.payload_bytes, row.payload and bytes(row.payload)) for key, row in rows.items()} == {
        "a": ("warcinfo", 11, b"software: x"), "b": ("response", 5, b"hello"), "c": ("revisit", None, None), "d": ("resource", 5, b"plain")}
    assert rows["c"].refers_to_record == "<urn:uuid:b>" and rows["d"].url == "urn:d" and rows["d"].payload_digest == "sha256:00"
    assert {row.page_id for row in rows.values()} == {None}
