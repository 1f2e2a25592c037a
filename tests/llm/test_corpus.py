"""Corpus operators against brute force, round trips and public tokenizer libraries, on small odd rows."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stowkpi.llm import byte_bpe, exact_dedup, fingerprints, near_dedup, packing, pii, quality, queries, secrets, warc, word_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()

#: Texts made up for the tests: null, empty, blank, repeated, near copies, signs of many kinds, one very long.
TEXTS = [
    None, "", "  \n", "One", "one", "ONE", "É one", "é one", " ".join(WORDS * 3), " ".join(WORDS * 3) + " end",
    " ".join(WORDS * 3).upper(), "it's ''s  two\n\n spaces\t\ttabs ", "日本語 🙂🙂 <|endoftext|> x", "a" * 3000, "word " * 30_000,
    "call +1 (555) 123-4567, mail a.b@c-d.example or x@y@z.org", "4111 1111 1111 1111 and 10.0.0.1 not 300.1.1.1",
    "token = 'abcdefgh' token=abc AKIA" + "A1" * 9 + " " + "0a" * 14 + " passwd:token:abcdefg",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, "en", f"s{number % 3}", 0, "clash", None) for number, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None), rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def test_exact_duplicates_match_grouping_by_text(docs, empty):
    rows = exact_dedup.mark_duplicates(docs, keep="max").select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    groups = {}
    for row in rows:
        groups.setdefault(lowered(row.text), []).append(row)
    assert len(rows) == len(TEXTS) + 2
    for text, group in groups.items():
        assert {(row.group_size, row.text_sha256) for row in group} == {(len(group), hashlib.sha256(text).hexdigest())}
        assert {row.keep_id for row in group} == {max((row.doc_id for row in group if row.doc_id is not None), default=None)}
        assert sum(row.kept for row in group) == 1
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_a_text_with_most_rows_is_counted_whole(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "Hot").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.mark_duplicates(rows).where("lower(doc.text) = 'hot'")
    assert tuple(found.agg(F.min("keep_id"), F.max("keep_id"), F.max("group_size"), F.sum(F.col("kept").cast("int"))).first()) == (1, 1, 6000, 1)


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, sf001, docs, empty, width, percent):
    whole = docs.select("doc_id", "text").where("doc_id is not null").distinct() \
        .unionByName(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text"))
    sets, root = {}, {}
    for row in whole.collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", lowered(row.text))
        sets[row.doc_id] = {tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()
        root[row.doc_id] = row.doc_id

    def top(node):
        return node if root[node] == node else top(root[node])
    ids = sorted(sets)
    for place, one in enumerate(ids):
        for other in ids[place + 1:]:
            common = len(sets[one] & sets[other])
            if common and 100 * common >= percent * (len(sets[one]) + len(sets[other]) - common):
                low, high = sorted((top(one), top(other)))
                root[high] = low
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept)
             for row in near_dedup.near_duplicates(whole, width=width, percent=percent).collect()}
    assert found == {node: (len(sets[node]), top(node), top(node) == node) for node in ids}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark, docs, empty):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, ranks, queries.SPLIT_PATTERN)
    for row in docs.select("text", bpe.encode(F.col("text")).alias("ids")).select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert empty.select(bpe.encode(F.col("text"))).count() == 0


def test_tables_of_known_words_keep_within_their_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "TABLE_BYTES", 200_000)
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary, words = byte_bpe.Vocabulary(ranks, queries.SPLIT_PATTERN), byte_bpe.KnownWords()
    for turn in range(60):
        # Made-up words, long and short, that no other text has, between some that all have.
        text = " ".join(f"the fox, don't {'qz' * (place * turn % 1500)}{turn}x{place} xyzzy{chr(97 + turn % 26) * place}." for place in range(40))
        assert np.frombuffer(vocabulary.encode(text, words), np.int32).tolist() == library.encode_ordinary(text)
        tables = words.bare, words.after_space, words.pieces
        assert sum(len(word) + len(ids) for table in tables for word, ids in table.items()) <= 200_000


def test_perfect_hash_has_no_gap():
    keys = [str(number).encode() for number in range(5000)]
    places = byte_bpe.PerfectHash(keys)
    assert sorted(map(places, keys)) == list(range(5000))


def test_token_counts_and_packed_pieces(spark, docs):
    path = queries.tokenizer_file("word_bpe_49k.json")
    library, definition = Tokenizer.from_file(path), word_tokens.read_definition(path)
    count = word_tokens.token_counter(spark, definition)
    for row in docs.select("text", count(F.col("text")).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(packing.tokenised_pieces(unique, definition, tokens=256), tokens=256).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len({row.doc_id for row in rows}) == len(TEXTS)


def test_a_word_is_tokenised_once_whatever_signs_are_around_it():
    table = word_tokens.WordTokens(word_tokens.read_definition(queries.tokenizer_file("word_bpe_49k.json")), word_tokens.as_bytes)
    list(word_tokens.encode(table, pa.array(["fox fox, (fox) fox!! fox.%%% [fox]: \"fox\"", None, "élan; élan&&&"])))
    assert {word.decode() for word in table if word.decode().isalpha() or b"fox" in word} == {"fox", "élan"}


def test_cut_words_have_the_tokens_of_whole_texts():
    # Made-up strings of parts that meet without a space: letters, digits, signs, marks that join letters, special tokens.
    path = queries.tokenizer_file("word_bpe_49k.json")
    library, table = Tokenizer.from_file(path), word_tokens.WordTokens(word_tokens.read_definition(path), word_tokens.as_bytes)
    parts = ["fox", "J", "T", "é", "É", "ß", "×", "÷", "7", "42", ".", ",!", "'", "'s", "'LL", "_", "<", "=", "\u0338", "\u030c", "\u0308",
             "“", "ж", "語", "🙂", " ", "\n", "\u00a0", "\x01", "<|", "|>", "<|ENDOFTEXT|>"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts, 12)) for _ in range(4000)]
    for own in (texts, [text + "<|endoftext|>" + text for text in texts[:500]]):
        expected = [word_tokens.as_bytes(library.encode(text, add_special_tokens=False).ids) for text in own]
        assert [ids for text in own for ids in word_tokens.encode(table, pa.array([text]))] == expected


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, 100, documents=4, attention=10_000, weights=(1, 0.5, 0.5), rule=rule)
    for name in set(sequence.tolist()):
        own = lengths[sequence == name]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 10_000
    free, _ = packing.best_fit(lengths, 100)
    assert free.max() + 1 <= 1.05 * lengths.sum() / 100 + 1


def test_best_fit_looks_at_more_than_tokens():
    # By tokens alone, the last piece would go to the second sequence, which has less of them left.
    assert packing.best_fit(np.array([8, 6, 3, 1]), 10)[0].tolist() == [0, 1, 1, 0]


def test_fingerprints_of_equal_and_unlike_texts(docs):
    one, other = "The river of stones and the old bridge were in a long valley", "The price of bread and the new taxes were in a bad state"
    frame = docs.sparkSession.createDataFrame([(one, one), (one, other), (None, ""), ("", one)], "a string, b string")
    prints = frame.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    assert [row[0] for row in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0, 0.0]


def test_small_likeness_is_exact_unless_a_search_sets_a_limit(spark):
    frame = spark.createDataFrame([(list(range(100)), list(range(98, 198))), ([1], list(range(50)))], "a array<int>, b array<int>")
    exact, limited = (fingerprints.likeness(F.col("a"), F.col("b"), least) for least in (0.0, fingerprints.LEAST))
    assert [tuple(row) for row in frame.select(exact, limited).collect()] == [(2 / 198, 0.0), (1 / 50, 0.0)]


@pytest.mark.parametrize("text", [
    " ".join(f"item{n}" for n in range(400)),
    " ".join(f"the, ({n}) &&and&&& stone{n}; „der“ «fluss{n}»" for n in range(80)),
    "the " * 20 + " ".join(f"{WORDS[n % 18]}{n} {WORDS[n % 7]}," for n in range(200)),
])
def test_an_unchanged_half_keeps_its_signatures(text):
    # Made-up lists and words with signs attached; running text takes the place of the second half.
    kept = text[:len(text) // 2].rpartition(" ")[0]
    edited = kept + " " + " ".join(f"the river{n} of old{n} stones" for n in range(60))
    half, whole, changed = fingerprints.signature_sets([kept.encode(), text.encode(), edited.encode()])
    assert len(half) > 20 and min(len(np.intersect1d(half, whole)), len(np.intersect1d(half, changed))) >= 0.9 * len(half)


def test_signs_around_common_words_do_not_hide_them():
    # Made-up sentences; only the signs around common words differ.
    plain, signed = "the river of stones and old bridges", "(the) river 'of' stones and, old bridges"
    one, other, none = fingerprints.signature_sets([plain.encode(), signed.encode(), b"&&& !!!"])
    assert one.tolist() == other.tolist() and len(none) == 1


def test_quality_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    scored = queries.quality_scores(spark, sf01).join(labels, "doc_id").where("held_out")
    right, good_lost, rows = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                                        F.count_if(F.expr("quality = 1 AND predicted = 0")), F.count("*")).first()
    assert rows > 50 and right > 0.9 and good_lost <= 0.02 * rows
    none = quality.QualityClassifier.train(docs, labels.limit(0))
    assert docs.limit(3).select(none.score(F.col("text"))).first()[0] == pytest.approx(0.5)


def test_pairs_term_equals_the_double_sum():
    random = np.random.default_rng(2)
    model = quality.FactorisationMachine(0.3, random.normal(size=6), random.normal(size=(6, 3)))
    row = random.normal(size=(1, 6))
    pairs = sum(model.factors[i] @ model.factors[j] * row[0, i] * row[0, j] for i in range(6) for j in range(i))
    assert model.margin(row)[0] == pytest.approx(0.3 + row[0] @ model.linear + pairs)


def test_personal_data_is_found_and_masked(docs):
    text = TEXTS[15]
    assert [text[start:end] for _, start, end in pii.propose(text)] == ["a.b@c-d.example", "y@z.org", "+1 (555) 123-4567"]
    masked = {row.doc_id: row for row in pii.redact_documents(docs).collect()}
    assert masked[16].text == "[card] and [ip] not 300.1.1.1" and masked[16].n_chars == len(masked[16].text)
    assert masked[0].text is None and masked[8].text == TEXTS[8]


def test_secrets_and_copied_examples(spark, docs):
    found = {row.doc_id: row.spans for row in secrets.find_secrets(docs).collect()}
    text = TEXTS[17]
    assert [(secrets.KINDS[span.kind], text[span.start:span.end]) for span in found[17]] == [
        ("assign", "token = 'abcdefgh"), ("access", "AKIA" + "A1" * 9), ("hex", "0a" * 14)]
    assert found[0] == [] and all(span.live for span in found[17])
    # An example key, made up for the test, that many owners have copied.
    copied = spark.createDataFrame([(n, "key AKIA" + "B" * 16, f"owner{n}") for n in range(5)], "doc_id long, text string, source string")
    assert {span.live for row in secrets.find_secrets(copied).collect() for span in row.spans} == {False}


def test_shared_opaque_strings_stay_and_are_marked(spark):
    # Made-up strings: one in a text that three sources have, one of a single source.
    shared, own = "Qz7" * 12, "Xy9" * 12
    texts = [(1, f"key {shared}", "a"), (2, f"key {shared}", "b"), (3, f"key {shared} {own}", "c")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {row.doc_id: [(span.start, span.end, span.live) for span in row.spans] for row in secrets.find_secrets(frame).collect()}
    assert found == {1: [(4, 40, False)], 2: [(4, 40, False)], 3: [(4, 40, False), (41, 77, True)]}


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/\r\nX: y", None), (4, "u", ""), (5, "u", "é" * 70_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    rows = {row.page_id: row for row in warc.read_archives(warc.write_archives(frame, folder), folder).collect()}
    for number, _, html in pages:
        data = (html or "").encode()
        row, first = rows[number], {2: 1, 4: 3}.get(number)
        assert (row.record_type, row.refers_to, row.payload_bytes) == ("revisit" if first else "response", first, len(data))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload is None if first else bytes(row.payload) == data
    assert warc.archived(frame.limit(0), folder).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialise(stage(spark, docs, sf001), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
